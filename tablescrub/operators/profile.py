"""Table profiles: shape, column types, missing values and duplicate rows.

Each report is a small DataFrame computed by one aggregate over the table
(partial aggregates per task, one tiny final merge), then turned into one row
per column with ``inline``. No table data is collected to the Python driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.missing import col, comparable_of, missing_of
from .rows import row_key


def type_name(df: DataFrame, name: str) -> str:
    """Spark SQL type name in lower case, e.g. ``string``, ``double``, ``bigint``."""
    return df.schema[name].dataType.simpleString()


def null_cells(df: DataFrame) -> Column:
    """Per-row number of missing cells, for summing into a table total."""
    total = F.lit(0).cast("long")
    for n in df.columns:
        total = total + missing_of(df, n).cast("long")
    return total


def _per_column(stats: DataFrame, fields: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into rows via ``inline`` of an array of structs."""
    return stats.select(F.inline(F.array(*fields)))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (every row, copies included) and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def column_info(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, type and non-missing count."""
    stats = df.agg(
        *[F.count_if(~missing_of(df, n)).alias(f"c{i}") for i, n in enumerate(df.columns)]
    )
    fields = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(n).alias("column_name"),
            F.lit(type_name(df, n)).alias("data_type"),
            F.col(f"c{i}").alias("n_non_null"),
        )
        for i, n in enumerate(df.columns)
    ]
    return _per_column(stats, fields)


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column in table order: the number of missing cells.

    Missing means ``NULL``, or ``NaN`` in a float column. Text that only looks
    missing (``''``, ``'NULL'``) is a value.
    """
    stats = df.agg(
        *[F.count_if(missing_of(df, n)).alias(f"c{i}") for i, n in enumerate(df.columns)]
    )
    fields = [
        F.struct(F.lit(n).alias("column_name"), F.col(f"c{i}").alias("n_null"))
        for i, n in enumerate(df.columns)
    ]
    return _per_column(stats, fields)


def null_total(df: DataFrame) -> DataFrame:
    """One row: ``n_null``, the missing cells of the table (cells, not rows)."""
    return df.agg(F.sum(null_cells(df)).alias("n_null")).select(
        F.coalesce("n_null", F.lit(0)).cast("long").alias("n_null")
    )


def null_mask(df: DataFrame) -> DataFrame:
    """The same shape as ``df``, each cell replaced by "is it missing?"."""
    return df.select(*[missing_of(df, n).alias(n) for n in df.columns])


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: ``n_duplicate``, rows minus distinct rows; missing equals missing."""
    return df.agg(
        (F.count(F.lit(1)) - F.count_distinct(row_key(df))).alias("n_duplicate")
    )


def duplicate_histogram(df: DataFrame) -> DataFrame:
    """Up to two rows: first copies (``false``) and repeats (``true``), larger first.

    A value that does not occur has no row, so a table without repeats gives
    only the ``false`` row.
    """
    stats = df.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(row_key(df)).alias("n_distinct")
    )
    rows = stats.select(
        F.inline(
            F.array(
                F.struct(F.lit(False).alias("is_duplicate"), F.col("n_distinct").alias("n")),
                F.struct(
                    F.lit(True).alias("is_duplicate"),
                    (F.col("n_rows") - F.col("n_distinct")).alias("n"),
                ),
            )
        )
    )
    return rows.where(F.col("n") > 0).orderBy(F.desc("n"), "is_duplicate")


def shape_counts(df: DataFrame) -> DataFrame:
    """One row: ``n_rows``, ``n_columns``, ``n_null`` (missing cells) and ``n_duplicate``.

    The four numbers every stage of a cleaning run reports, in one pass.
    """
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(null_cells(df)), F.lit(0)).cast("long").alias("n_null"),
        F.count_distinct(row_key(df)).alias("_n_distinct"),
    ).select(
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        "n_null",
        (F.col("n_rows") - F.col("_n_distinct")).alias("n_duplicate"),
    )


def select_column(df: DataFrame, name: str) -> DataFrame:
    """Project one column by exact name; an unknown name is an error."""
    if name not in df.columns:
        raise ValueError(f"unknown column {name!r}; the table has {df.columns}")
    return df.select(col(name))


def row_hash(df: DataFrame) -> Column:
    """64-bit hash of a row's comparable values, with a missing-marker per column.

    Spark's hash skips ``NULL`` fields, so without the markers ``(NULL, 1)``
    and ``(1, NULL)`` would hash alike.
    """
    parts = []
    for n in df.columns:
        v = comparable_of(df, n)
        parts += [v.isNull(), v]
    return F.xxhash64(*parts)


def duplicate_count_approx(df: DataFrame, lg_k: int = 16) -> DataFrame:
    """One row: exact ``n_rows`` and an estimate of rows minus distinct rows.

    Distinct rows are estimated with a HyperLogLog sketch of the row hashes
    (``2**lg_k`` registers, 0.4% relative error at the default) instead of an
    exact distinct pass that shuffles every distinct row. The error is a
    fraction of the distinct count, which is at most the row count, so it
    stays well inside 2% of the rows. The estimate is clamped to
    [0, n_rows - 1], the range rows minus distinct rows can take.
    """
    stats = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(row_hash(df), lg_k)), F.lit(0)
        ).alias("_d"),
    )
    estimate = F.greatest(F.lit(0), F.least(F.col("n_rows") - F.col("_d"), F.col("n_rows") - 1))
    return stats.select("n_rows", estimate.cast("long").alias("n_duplicate_approx"))
