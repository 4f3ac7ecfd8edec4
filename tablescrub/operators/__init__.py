"""Table operators: row cleaning, ordering, column operations, profiles and summaries."""
from .describe import (
    describe_column,
    describe_numeric,
    describe_table,
    describe_text,
    distinct_counts_approx,
)
from .lookup import attach_lookup
from .profile import (
    column_info,
    duplicate_count,
    duplicate_count_approx,
    duplicate_histogram,
    null_counts,
    null_mask,
    null_total,
    select_column,
    shape_counts,
    table_shape,
)
from .quantiles import exact_quantiles
from .rows import (
    dedup_by_key,
    dedup_by_key_dropped,
    dedup_rows,
    drop_nulls,
    duplicate_flag,
    duplicate_groups,
    with_group_min,
)

__all__ = [
    "attach_lookup",
    "column_info",
    "dedup_by_key",
    "dedup_by_key_dropped",
    "dedup_rows",
    "describe_column",
    "describe_numeric",
    "describe_table",
    "describe_text",
    "distinct_counts_approx",
    "drop_nulls",
    "duplicate_count",
    "duplicate_count_approx",
    "duplicate_flag",
    "duplicate_groups",
    "duplicate_histogram",
    "exact_quantiles",
    "null_counts",
    "null_mask",
    "null_total",
    "select_column",
    "shape_counts",
    "table_shape",
    "with_group_min",
]
