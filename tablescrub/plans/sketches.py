"""A store of monthly summaries, from which the profile of any longer period follows.

:func:`add_batch` summarises new rows by month and keeps only that: counts,
sums, extremes, and two sketches of fixed size, one for distinct values and
one for quantiles. :func:`period_profiles` merges the stored summaries into
months, years and everything, so neither adding rows nor asking for a longer
period reads earlier rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timestamps import parse_timestamp
from ..operators.describe import QUARTILE_NAMES, QUARTILES, SKETCH_K, SKETCH_STEPS, sketch_quantile
from ..session import output_path
from .tables import ORDER_LINES, SHIPPING_LIMIT_TIME, load_table

#: 2 to this power registers estimate distinct values, within about 0.8%.
DISTINCT_LG_K = 14


def add_batch(rows: DataFrame, time: Column, columns: Sequence[str], store: str, batch: str) -> None:
    """Add the summaries of ``rows`` to the folder ``store``, by month of ``time``.

    A batch has a name, and adding the same one twice is an error, so a run
    that is repeated can't count its rows twice. Rows without a time count for
    no month. ``NULL`` and ``NaN`` values are skipped.
    """
    values = []
    for name in columns:
        value = F.col(name).cast("double")
        values.append(F.struct(F.lit(name).alias("column_name"), F.when(~F.isnan(value), value + 0.0).alias("value")))
    long = rows.select(F.substring(time.cast("string"), 1, 7).alias("month"), F.inline(F.array(*values)))
    long.groupBy("month", "column_name").agg(
        F.count("value").alias("n"),
        F.sum("value").alias("total"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.hll_sketch_agg(F.when(F.col("value").isNotNull(), F.xxhash64("value")), DISTINCT_LG_K).alias("distinct_values"),
        F.kll_sketch_agg_double("value", F.lit(SKETCH_K)).alias("quantiles"),
    ).write.mode("errorifexists").parquet(f"{store}/batch={batch}")


def period_profiles(spark: SparkSession, store: str) -> DataFrame:
    """One row per period (``2018-03``, ``2018`` or ``all``) and column, from the stored summaries alone."""
    periods = F.array_compact(F.array("month", F.substring("month", 1, 4), F.lit("all")))
    merged = spark.read.parquet(store).withColumn("period", F.explode(periods)).groupBy("period", "column_name").agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_values")).alias("n_distinct"),
        F.kll_merge_agg_double("quantiles").alias("quantiles"),
    )
    ranks = F.array(*[F.lit(k / SKETCH_STEPS) for k in range(SKETCH_STEPS + 1)])
    n = F.col("n")
    merged = merged.withColumn("ranked", F.when(n > 0, F.kll_sketch_get_quantile_double("quantiles", ranks)))
    quartiles = [sketch_quantile(F.col("ranked"), n, q).alias(name) for q, name in zip(QUARTILES, QUARTILE_NAMES)]
    mean = F.try_divide("total", "n").alias("mean")
    return merged.select("period", "column_name", "n", mean, "min", "max", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"), *quartiles)


def line_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prices and freight of the order lines by month, year and in total, by way of stored monthly summaries."""
    lines, store = load_table(spark, source_dir, ORDER_LINES), output_path(spark, "line-summaries")
    add_batch(lines, parse_timestamp(F.col(SHIPPING_LIMIT_TIME)), ("price", "freight_value"), store, "first")
    return period_profiles(spark, store)
