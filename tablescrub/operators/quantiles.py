"""Exact quantiles by linear interpolation, without holding a column in one task.

The quantile at level q of n sorted values is the value at 0-based position
q(n - 1), interpolated between the two closest ranks (1, 2, 3, 10 gives 1.75,
2.5 and 4.75 at the quartiles).

Values are first counted per group, each task adding up its own rows, and the
counts are written in ranges of (group, value). Totals per range, a small
table, say which ranges hold the wanted ranks; only these are counted through.
Every group goes this way, whatever its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.missing import col
from ..session import output_path


def _inside(wanted: Column) -> Column:
    """The wanted ranks from ``start`` up to, not including, ``stop``."""
    return F.filter(wanted, lambda w: (w["rank"] >= F.col("start")) & (w["rank"] < F.col("stop")))


def exact_quantiles(
    values: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
) -> DataFrame:
    """Per group, the exact quantiles of ``value`` at ``probs``, as double columns ``names``.

    ``values`` holds one row per observation; ``NULL`` values are skipped and
    groups without values give no row. Missing group keys form a group. The
    counting pass runs now; the returned DataFrame is lazy.
    """
    spark = values.sparkSession
    path = output_path(spark, "value_counts")
    # A struct compares its fields null-safely, so a missing key joins like any other.
    key = F.struct(*[col(g).alias(f"k{i}") for i, g in enumerate(groups)], F.lit(0).alias("all"))
    counts = (
        values.select(key.alias("key"), col(value).cast("double").alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("key", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranged = counts.repartitionByRange("key", "value").withColumn("part", F.spark_partition_id())
    ranged.write.parquet(path)
    ranged = spark.read.parquet(path)

    by_key = Window.partitionBy("key")
    so_far = by_key.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = (
        ranged.groupBy("key", "part")
        .agg(F.sum("n").alias("n"))
        .select("key", "part", F.sum("n").over(so_far).alias("stop"), F.sum("n").over(by_key).alias("total"), "n")
        .withColumn("start", F.col("stop") - F.col("n"))
    )
    wanted = []
    for i, q in enumerate(probs):
        at = F.lit(float(q)) * (F.col("total") - 1)
        for upper, rank in ((False, F.floor(at)), (True, F.ceil(at))):
            wanted.append(
                F.struct(F.lit(i).alias("i"), F.lit(upper).alias("upper"), rank.alias("rank"), (at - F.floor(at)).alias("rest"))
            )
    needed = parts.select("key", "part", "start", _inside(F.array(*wanted)).alias("wanted")).where(F.size("wanted") > 0)

    within = Window.partitionBy("key", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (
        ranged.join(needed, ["key", "part"])
        .withColumn("stop", F.col("start") + F.sum("n").over(within))
        .withColumn("start", F.col("stop") - F.col("n"))
    )
    found = counted.select("key", "value", F.inline(_inside(F.col("wanted"))))
    ends = found.groupBy("key").agg(
        *[
            F.max(F.when((F.col("i") == i) & (F.col("upper") == upper), F.col(field))).alias(f"{name}{i}")
            for i in range(len(probs))
            for name, upper, field in (("low", False, "value"), ("high", True, "value"), ("rest", True, "rest"))
        ]
    )
    quantiles = []
    for i, name in enumerate(names):
        low, high = F.col(f"low{i}"), F.col(f"high{i}")
        quantiles.append(F.when(low == high, low).otherwise(low + F.col(f"rest{i}") * (high - low)).alias(name))
    return ends.select(*[F.col("key")[f"k{i}"].alias(g) for i, g in enumerate(groups)], *quantiles)
