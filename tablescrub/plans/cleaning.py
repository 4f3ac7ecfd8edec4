"""The cleaning pipelines: complete unique rows, orders, reviews.

Each pipeline is a pure function from a raw DataFrame to a :class:`Cleaned`
result: the cleaned table plus report DataFrames (stage counts, null counts).
Nothing runs until a report or the table is used; the runs in :mod:`.runs`
write the table and its reports.

Step order matters and follows the cleaning rules:

- orders are deduplicated on the raw text before times are parsed, so two
  rows spelling a time differently (``9:05:00``, ``09:05:00``) both survive;
- order null counts are taken before parsing, review null counts after it;
- the review score is cast, and checked over every row, before the first row
  per review id is kept, so a bad score fails the job even in a row that
  would have been dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.casts import cast_int_column
from ..functions.missing import col
from ..functions.timestamps import TIME_SHAPE, format_timestamp, parse_timestamp, parses
from ..operators.columns import drop_columns
from ..operators.order import sort_rows
from ..operators.profile import null_counts, shape_counts
from ..operators.rows import dedup_by_key, dedup_rows, drop_nulls
from .tables import (
    ORDER_PURCHASE_TIME,
    ORDER_TIME_COLUMNS,
    REVIEW_COMMENT_COLUMNS,
    REVIEW_FILE_ORDER,
    REVIEW_ID,
    REVIEW_SCORE,
    REVIEW_TIME_COLUMNS,
)

CLEAN_SUFFIX = "_clean"


@dataclass
class Cleaned:
    """A cleaned table and the reports produced on the way."""

    table: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)
    stages: list[tuple[str, DataFrame]] = field(default_factory=list)

    def stage_counts(self, table_name: str) -> DataFrame:
        """One row per stage: rows, columns, missing cells and duplicate rows."""
        parts = [
            shape_counts(df).select(
                F.lit(table_name).alias("table_name"), F.lit(stage).alias("stage"), "*"
            )
            for stage, df in self.stages
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def parse_time_columns(
    df: DataFrame, names: Sequence[str], shapes: dict[str, str] | None = None
) -> DataFrame:
    """Replace each time-text column by its parsed ``timestamp_ntz``.

    ``shapes`` gives a column its own accepted layout (see
    :func:`~tablescrub.functions.timestamps.parse_timestamp`); the others use
    the default shape.
    """
    shapes = shapes or {}
    return df.withColumns(
        {n: parse_timestamp(col(n), shapes.get(n, TIME_SHAPE)) for n in names}
    )


def add_clean_text(df: DataFrame, names: Sequence[str], suffix: str = CLEAN_SUFFIX) -> DataFrame:
    """Append ``<name><suffix>``: each timestamp as zero-padded ``yyyy-MM-dd HH:mm:ss`` text."""
    return df.withColumns({f"{n}{suffix}": format_timestamp(col(n)) for n in names})


def clean_complete_unique(raw: DataFrame) -> Cleaned:
    """Drop rows with any missing cell, then exact duplicate rows (products, sellers).

    Both steps commute and are idempotent; the result has no missing cell and
    no repeated row.
    """
    complete = drop_nulls(raw)
    unique = dedup_rows(complete)
    return Cleaned(
        table=unique,
        stages=[("raw", raw), ("no_nulls", complete), ("deduplicated", unique)],
    )


def clean_orders(
    raw: DataFrame,
    time_columns: Sequence[str] = ORDER_TIME_COLUMNS,
    purchase_time: str = ORDER_PURCHASE_TIME,
    time_shapes: dict[str, str] | None = None,
) -> Cleaned:
    """Remove exact copies, parse the times, add padded text copies, drop orders without a purchase time.

    Reports: ``duplicates`` (copies before and after deduplication) and
    ``null_counts`` (per column, on the deduplicated raw text). ``time_shapes``
    gives a time column its own accepted layout.
    """
    deduped = dedup_rows(raw)
    parsed = add_clean_text(
        parse_time_columns(deduped, time_columns, time_shapes), time_columns
    )
    cleaned = parsed.where(col(purchase_time).isNotNull())
    duplicates = (
        shape_counts(raw).select(F.lit("raw").alias("stage"), "n_rows", "n_duplicate")
        .unionByName(
            shape_counts(deduped).select(
                F.lit("deduplicated").alias("stage"), "n_rows", "n_duplicate"
            )
        )
    )
    return Cleaned(
        table=cleaned,
        reports={"duplicates": duplicates, "null_counts": null_counts(deduped)},
        stages=[("raw", raw), ("deduplicated", deduped), ("cleaned", cleaned)],
    )


def order_rejects(
    raw: DataFrame, purchase_time: str = ORDER_PURCHASE_TIME
) -> DataFrame:
    """The deduplicated order rows that order cleaning drops, raw text kept, with a reason.

    ``missing`` when the purchase time is ``NULL``, ``unparseable`` when its
    text does not parse. With the cleaned rows they make up the deduplicated
    table.
    """
    deduped = dedup_rows(raw)
    t = col(purchase_time)
    reason = F.when(t.isNull(), F.lit("missing")).when(~parses(t), F.lit("unparseable"))
    return deduped.withColumn("reason", reason).where(F.col("reason").isNotNull())


def clean_reviews(
    raw: DataFrame,
    time_columns: Sequence[str] = REVIEW_TIME_COLUMNS,
    comment_columns: Sequence[str] = REVIEW_COMMENT_COLUMNS,
    key: str = REVIEW_ID,
    score: str = REVIEW_SCORE,
    file_order: str = REVIEW_FILE_ORDER,
    validate: bool = True,
    sort: bool = True,
    time_shapes: dict[str, str] | None = None,
) -> Cleaned:
    """Parse dates, cast the score strictly, drop comments, keep the first row per id, sort.

    With ``validate`` the score is checked over every row now, so a missing or
    infinite score raises even if only a count is asked for later. Report:
    ``null_counts`` per column after parsing (values that failed to parse
    count as missing). ``time_shapes`` gives a date column its own layout.
    """
    parsed = parse_time_columns(raw, time_columns, time_shapes)
    scored = cast_int_column(parsed, score, validate=validate)
    narrow = drop_columns(scored, comment_columns)
    first = dedup_by_key(narrow, key, order_by=file_order)
    table = sort_rows(first, score, file_order) if sort else first
    return Cleaned(
        table=table,
        reports={"null_counts": null_counts(scored)},
        stages=[("raw", raw), ("cleaned", first)],
    )
