"""Summary statistics: numeric columns (count, mean, deviation, quartiles) and text columns.

Numeric summaries follow the usual ``describe`` definition: over the
non-missing values (``NULL`` and ``NaN`` skipped) the count, mean, sample
standard deviation (divisor n - 1, ``NULL`` below two values), minimum, the
quartiles and maximum. Integer columns are summarised as doubles.

Moments come from one aggregate over the wide table. Quartiles are either
exact (:mod:`.quantiles`, distributed) or approximate with bounded rank error
(a mergeable KLL sketch computed in the same single pass, between whose ranks
the quartiles are interpolated like the exact ones).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.missing import comparable_of, field_type, is_numeric, col
from .quantiles import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("p25", "p50", "p75")

# Size parameter of the KLL sketches: columns of up to so many values are held
# whole, and the rank error of longer ones is about 0.1% of the rows.
SKETCH_K = 4096
# Sketches take only constant ranks: they are asked for so many even steps.
SKETCH_STEPS = 1000


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer, decimal and floating columns, in table order."""
    return [n for n in df.columns if is_numeric(field_type(df, n))]


def text_columns(df: DataFrame) -> list[str]:
    return [n for n in df.columns if isinstance(field_type(df, n), T.StringType)]


def _value(df: DataFrame, name: str):
    return comparable_of(df, name).cast("double")


def sketch_quantile(values: Column, n: Column, q: float) -> Column:
    """The quantile at level ``q`` of ``n`` sketched values, interpolated between neighbouring ranks.

    ``values`` are the sketch's values at the ranks of :data:`SKETCH_STEPS`
    even steps, which is as exact as ranks can be up to so many values.
    """
    at = F.lit(q) * (n - 1)
    low, high = (
        F.when(n > 0, F.get(values, F.round((rank + 0.5) / n * SKETCH_STEPS).cast("int")))
        for rank in (F.floor(at), F.ceil(at))
    )
    return F.when(low == high, low).otherwise(low + (at - F.floor(at)) * (high - low))


def _moments(df: DataFrame, names: Sequence[str], count_name: str, approx: bool) -> DataFrame:
    """One row per column: position, column_name and the moments (plus sketches if ``approx``)."""
    aggs = []
    for i, n in enumerate(names):
        v = _value(df, n)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
        if approx:
            aggs.append(F.kll_sketch_agg_double(v, F.lit(SKETCH_K)).alias(f"q{i}"))
    stats = df.agg(*aggs)
    if approx:
        ranks = F.array(*[F.lit(k / SKETCH_STEPS) for k in range(SKETCH_STEPS + 1)])
        stats = stats.withColumns(
            {f"q{i}": F.when(F.col(f"n{i}") > 0, F.kll_sketch_get_quantile_double(f"q{i}", ranks)) for i in range(len(names))}
        )
    fields = []
    for i, n in enumerate(names):
        parts = [
            F.lit(i).cast("int").alias("_position"),
            F.lit(n).alias("column_name"),
            F.col(f"n{i}").alias(count_name),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
        ]
        if approx:
            parts += [
                sketch_quantile(F.col(f"q{i}"), F.col(f"n{i}"), p).alias(name)
                for p, name in zip(QUARTILES, QUARTILE_NAMES)
            ]
        fields.append(F.struct(*parts))
    return stats.select(F.inline(F.array(*fields)))


def long_values(df: DataFrame, names: Sequence[str], label: str = "column_name") -> DataFrame:
    """(``label``, ``_x``) pairs of every non-missing value of ``names``, as doubles."""
    pairs = F.array(
        *[F.struct(F.lit(n).alias(label), _value(df, n).alias("_x")) for n in names]
    )
    return df.select(F.inline(pairs)).where(F.col("_x").isNotNull())


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    exact: bool = True,
    count_name: str = "count",
) -> DataFrame:
    """One row per numeric column: count, mean, std, min, p25, p50, p75, max.

    ``exact=False`` takes the quartiles from a sketch with a rank error of
    about 0.1% of the rows, in the same pass as the moments; use it for
    very large columns where an exact answer is not needed.
    """
    names = list(numeric_columns(df) if columns is None else columns)
    out_cols = ["column_name", count_name, "mean", "std", "min", *QUARTILE_NAMES, "max"]
    if not names:
        schema = (
            f"column_name string, {count_name} bigint, mean double, std double, min double, "
            "p25 double, p50 double, p75 double, max double"
        )
        return df.sparkSession.createDataFrame([], schema)
    if not exact:
        return _moments(df, names, count_name, approx=True).orderBy("_position").select(*out_cols)
    moments = _moments(df, names, count_name, approx=False)
    quartiles = exact_quantiles(
        long_values(df, names), ["column_name"], "_x", QUARTILES, QUARTILE_NAMES
    )
    joined = moments.join(quartiles, on="column_name", how="left")
    return joined.orderBy("_position").select(*out_cols)


def describe_column(df: DataFrame, name: str, exact: bool = True) -> DataFrame:
    """The numeric summary of one column, with its count named ``n``."""
    if name not in df.columns:
        raise ValueError(f"unknown column {name!r}; the table has {df.columns}")
    return describe_numeric(df.select(col(name)), [name], exact=exact, count_name="n")


def describe_text(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    names: tuple[str, str, str, str] = ("count", "unique", "top", "freq"),
) -> DataFrame:
    """One row per column: non-null count, distinct values, most frequent value and its count.

    A tie for the most frequent value goes to the smallest value in code-point
    order. Values are counted per (column, value) with a partial aggregate,
    then reduced per column with ``min(struct(-count, value))``, so no task
    holds all values of a column. A column with no values gives count 0,
    unique 0 and ``NULL`` top and frequency.
    """
    cols = list(text_columns(df) if columns is None else columns)
    count_name, unique_name, top_name, freq_name = names
    spark = df.sparkSession
    listing = spark.createDataFrame(
        [(i, n) for i, n in enumerate(cols)], "_position int, column_name string"
    )
    if not cols:
        return listing.select(
            "column_name",
            F.lit(0).cast("long").alias(count_name),
            F.lit(0).cast("long").alias(unique_name),
            F.lit(None).cast("string").alias(top_name),
            F.lit(None).cast("long").alias(freq_name),
        )
    pairs = F.array(
        *[F.struct(F.lit(n).alias("column_name"), col(n).cast("string").alias("_x")) for n in cols]
    )
    values = df.select(F.inline(pairs)).where(F.col("_x").isNotNull())
    per_value = values.groupBy("column_name", "_x").agg(F.count(F.lit(1)).alias("_c"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("_c").alias(count_name),
        F.count(F.lit(1)).alias(unique_name),
        F.min(F.struct((-F.col("_c")).alias("_neg"), F.col("_x").alias("_x"))).alias("_top"),
    )
    out = F.broadcast(listing).join(per_column, on="column_name", how="left")
    return out.orderBy("_position").select(
        "column_name",
        F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
        F.coalesce(F.col(unique_name), F.lit(0)).cast("long").alias(unique_name),
        F.col("_top._x").alias(top_name),
        (-F.col("_top._neg")).alias(freq_name),
    )


def _hashed(v: Column) -> Column:
    """64-bit hash of a value; ``NULL`` stays ``NULL`` so sketches skip it."""
    return F.when(v.isNotNull(), F.xxhash64(v))


def distinct_counts_approx(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """One row per column: an estimate of its distinct non-missing values.

    Each column feeds a HyperLogLog sketch with ``2**lg_k`` registers (about
    ``1.04 / sqrt(2**lg_k)`` relative error, 0.8% at the default); sketches
    have a fixed size and merge across tasks, so this is one pass with no
    shuffle of values. Values are hashed to 64 bits first, so every column type
    is accepted; doubles compare by value.
    """
    stats = df.agg(
        *[
            F.coalesce(
                F.hll_sketch_estimate(F.hll_sketch_agg(_hashed(comparable_of(df, n)), lg_k)),
                F.lit(0),
            ).alias(f"d{i}")
            for i, n in enumerate(df.columns)
        ]
    )
    fields = [
        F.struct(
            F.lit(i).alias("_position"),
            F.lit(n).alias("column_name"),
            F.col(f"d{i}").cast("long").alias("n_distinct_approx"),
        )
        for i, n in enumerate(df.columns)
    ]
    return (
        stats.select(F.inline(F.array(*fields)))
        .orderBy("_position")
        .select("column_name", "n_distinct_approx")
    )


def describe_table(df: DataFrame, exact: bool = True) -> DataFrame:
    """The usual table summary: numeric columns if the table has any, else its text columns.

    With numeric columns the result is :func:`describe_numeric`; a table of
    text only gets :func:`describe_text` (count, distinct values, most frequent
    value and its count) instead.
    """
    if numeric_columns(df):
        return describe_numeric(df, exact=exact)
    return describe_text(df)
