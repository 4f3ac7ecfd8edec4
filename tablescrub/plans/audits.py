"""Read-only profiles of a table: one row per column with table-level counts repeated.

An audit reports, per column, its position, type and non-missing count, and,
repeated on every row, the table's shape, missing cells and duplicate rows.
Numeric or text summaries are attached per column. The table itself is not
changed. All the counts come from one aggregate over the table; summaries are
joined on the column name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.missing import missing_of
from ..operators.describe import describe_numeric, describe_text
from ..operators.profile import null_cells, type_name
from ..operators.rows import row_key

SUMMARY_COLUMNS = ("n", "mean", "std", "min", "p25", "p50", "p75", "max")


def column_report(df: DataFrame, repeats_style: bool = False) -> DataFrame:
    """One row per column: position, column_name, data_type, n_non_null and table counts.

    Table counts are ``n_rows``, ``n_columns``, ``n_null`` and ``n_duplicate``;
    with ``repeats_style`` they are ``n_rows``, ``n_distinct_rows`` and
    ``n_repeats`` instead (first copies versus repeats).
    """
    names = df.columns
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(F.sum(null_cells(df)), F.lit(0)).cast("long").alias("_nulls"),
        F.count_distinct(row_key(df)).alias("_distinct"),
        *[F.count_if(~missing_of(df, n)).alias(f"_c{i}") for i, n in enumerate(names)],
    )
    if repeats_style:
        table_fields = [
            F.col("_rows").alias("n_rows"),
            F.col("_distinct").alias("n_distinct_rows"),
            (F.col("_rows") - F.col("_distinct")).alias("n_repeats"),
        ]
    else:
        table_fields = [
            F.col("_rows").alias("n_rows"),
            F.lit(len(names)).cast("int").alias("n_columns"),
            F.col("_nulls").alias("n_null"),
            (F.col("_rows") - F.col("_distinct")).alias("n_duplicate"),
        ]
    fields = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(n).alias("column_name"),
            F.lit(type_name(df, n)).alias("data_type"),
            F.col(f"_c{i}").alias("n_non_null"),
            *table_fields,
        )
        for i, n in enumerate(names)
    ]
    return stats.select(F.inline(F.array(*fields)))


def _with_summary(report: DataFrame, summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Left-join per-column summaries onto the report; other columns get ``NULL``."""
    out = report.join(summary, on="column_name", how="left")
    first = report.columns
    return out.select(*first, *columns).orderBy("position")


def audit_with_numeric_summary(
    df: DataFrame, columns: Sequence[str], repeats_style: bool = False, exact: bool = True
) -> DataFrame:
    """Column report plus n, mean, std, min, quartiles and max on the ``columns`` rows."""
    summary = describe_numeric(df, list(columns), exact=exact, count_name="n")
    return _with_summary(column_report(df, repeats_style), summary, SUMMARY_COLUMNS)


def audit_with_text_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Column report plus distinct count, most frequent value and its count per text column."""
    summary = describe_text(df, columns, names=("_count", "n_unique", "top", "top_freq")).drop(
        "_count"
    )
    return _with_summary(column_report(df), summary, ("n_unique", "top", "top_freq"))


def double_columns(df: DataFrame) -> list[str]:
    return [n for n in df.columns if type_name(df, n) in ("double", "float")]
