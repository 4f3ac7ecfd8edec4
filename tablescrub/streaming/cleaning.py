"""The cleanings as Structured Streaming jobs over export files arriving in a folder.

Each job reads new files as they land, applies the same rules as the batch
cleaning, and keeps its progress in a checkpoint folder, so a stopped job
restarted with the same folders resumes where it stopped and produces each
result exactly once.

- :func:`start_clean_orders` removes exact copies across everything seen
  (streaming deduplication keeps one state entry per distinct raw row), parses
  the times and appends cleaned rows to a Parquet folder. The file sink's log
  makes appends exactly-once.
- :func:`start_clean_reviews` keeps, per review id, the row with the smallest
  file position seen so far (a streaming ``min`` aggregate). When an earlier
  row arrives later it replaces the kept one: each micro-batch writes the ids
  whose kept row changed, and :func:`read_clean_reviews` picks the final row
  per id.
- :func:`start_geolocation_audit` keeps running counts: rows and missing cells
  are summed per micro-batch; distinct rows come from a second query that
  deduplicates across all batches. :func:`read_geolocation_audit` adds them up.

Micro-batch outputs are written to ``batch_id=<n>`` folders with overwrite, so
a batch re-run after a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.casts import cast_int_strict
from ..functions.missing import col, comparable_of, field_type
from ..operators.profile import null_cells
from ..plans.cleaning import add_clean_text, parse_time_columns
from ..plans.tables import (
    ORDER_PURCHASE_TIME,
    ORDER_TIME_COLUMNS,
    REVIEW_COMMENT_COLUMNS,
    REVIEW_FILE_ORDER,
    REVIEW_ID,
    REVIEW_SCORE,
    REVIEW_TIME_COLUMNS,
)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_clean_orders(
    source: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str | None = None,
    time_columns: Sequence[str] = ORDER_TIME_COLUMNS,
    purchase_time: str = ORDER_PURCHASE_TIME,
) -> StreamingQuery:
    """Clean a stream of raw order rows into Parquet files under ``output_dir``.

    ``source`` is a streaming DataFrame of the raw export (all columns text).
    Copies are removed across all batches before parsing, so a copy arriving
    in a later file than its original is dropped too.
    """
    deduped = source.dropDuplicates()
    parsed = add_clean_text(parse_time_columns(deduped, time_columns), time_columns)
    cleaned = parsed.where(col(purchase_time).isNotNull())
    writer = (
        cleaned.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def _write_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def start_clean_reviews(
    source: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the cleaned first row per review id of a stream of raw reviews.

    A missing or infinite score in any arriving row fails the query. The kept
    row per id lives in the aggregation state; changed ids are written per
    micro-batch under ``output_dir``.
    """
    parsed = parse_time_columns(source, REVIEW_TIME_COLUMNS)
    scored = parsed.withColumn(
        REVIEW_SCORE,
        cast_int_strict(col(REVIEW_SCORE), field_type(parsed, REVIEW_SCORE), REVIEW_SCORE),
    )
    narrow = scored.drop(*REVIEW_COMMENT_COLUMNS)
    rest = [n for n in narrow.columns if n != REVIEW_FILE_ORDER]
    packed = F.struct(col(REVIEW_FILE_ORDER).alias(REVIEW_FILE_ORDER), *[col(n) for n in rest])
    kept = narrow.groupBy(REVIEW_ID).agg(F.min(packed).alias("_first"))
    rows = kept.select(*[F.col("_first").getField(n).alias(n) for n in narrow.columns])
    writer = (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_write_batch(f"{output_dir}/changes"))
    )
    return _trigger(writer, available_now, interval).start()


def read_clean_reviews(spark: SparkSession, output_dir: str) -> DataFrame:
    """The cleaned reviews so far: per id, the kept row with the smallest file position."""
    changes = spark.read.parquet(f"{output_dir}/changes").drop("batch_id")
    columns = changes.columns
    rest = [n for n in columns if n != REVIEW_FILE_ORDER]
    packed = F.struct(col(REVIEW_FILE_ORDER).alias(REVIEW_FILE_ORDER), *[col(n) for n in rest])
    first = changes.groupBy(REVIEW_ID).agg(F.min(packed).alias("_first"))
    return first.select(*[F.col("_first").getField(n).alias(n) for n in columns])


def start_geolocation_audit(
    source: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Running audit counts of a stream of rows: two queries, one per kind of count.

    The first sums rows and missing cells per micro-batch (no state). The
    second drops rows already seen in any batch (missing equals missing, NaN
    equals NULL) and counts the new distinct rows per micro-batch.
    """
    width = len(source.columns)
    raw_writer = (
        source.writeStream.option("checkpointLocation", f"{checkpoint_dir}/rows")
        .foreachBatch(_counts_writer(f"{output_dir}/rows", width))
    )
    comparable = source.select(*[comparable_of(source, n).alias(n) for n in source.columns])
    distinct = comparable.dropDuplicates()
    distinct_writer = (
        distinct.writeStream.option("checkpointLocation", f"{checkpoint_dir}/distinct")
        .foreachBatch(_distinct_writer(f"{output_dir}/distinct"))
    )
    return (
        _trigger(raw_writer, available_now, interval).start(),
        _trigger(distinct_writer, available_now, interval).start(),
    )


def _counts_writer(path: str, width: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        stats = batch.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(F.sum(null_cells(batch)), F.lit(0)).cast("long").alias("n_null"),
        ).withColumn("n_columns", F.lit(width).cast("int"))
        stats.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _distinct_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.agg(F.count(F.lit(1)).alias("n_new_distinct")).write.mode("overwrite").parquet(
            f"{path}/batch_id={batch_id}"
        )

    return write


def read_geolocation_audit(spark: SparkSession, output_dir: str, n_columns: int) -> DataFrame:
    """One row: rows, columns, missing cells and duplicate rows over all batches so far."""
    rows = spark.read.parquet(f"{output_dir}/rows").select(
        "n_rows", "n_null", F.lit(0).cast("long").alias("_d")
    )
    distinct = spark.read.parquet(f"{output_dir}/distinct").select(
        F.lit(0).cast("long").alias("n_rows"),
        F.lit(0).cast("long").alias("n_null"),
        F.col("n_new_distinct").alias("_d"),
    )
    both = rows.unionByName(distinct).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_null", "_d")]
    )
    return both.select(
        "n_rows",
        F.lit(n_columns).cast("int").alias("n_columns"),
        "n_null",
        (F.col("n_rows") - F.col("_d")).alias("n_duplicate"),
    )
