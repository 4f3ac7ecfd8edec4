"""Numbering the rows of a table in a global order, without a task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import output_path
from .text import free_name

#: ``monotonically_increasing_id`` keeps the number of the task above these bits.
ROW_BITS = 33


def with_positions(rows: DataFrame, order: list[Column], into: str = "position") -> DataFrame:
    """``rows`` with a column ``into``: 1, 2, 3... in the given order.

    Rows are dealt to tasks by ranges of the order, numbered within each task
    and written; the counts of the ranges before add the rest. Rows that are
    equal in the order are numbered one after the other.
    """
    spark, path = rows.sparkSession, output_path(rows.sparkSession, "positions")
    at, part, before = (free_name(rows, name) for name in ("row_at", "row_part", "rows_before"))
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_rows.withColumn(at, F.monotonically_increasing_id()).write.parquet(path)
    found = spark.read.parquet(path).withColumn(part, F.shiftright(at, ROW_BITS))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)  # a row for each task that wrote
    counts = found.groupBy(part).agg(F.count("*").alias(before))
    starts = counts.select(part, F.coalesce(F.sum(before).over(earlier), F.lit(0)).alias(before))
    number = F.col(before) + F.col(at).bitwiseAND(F.lit((1 << ROW_BITS) - 1)) + 1
    return found.join(starts, part).withColumn(into, number).drop(at, part, before)
