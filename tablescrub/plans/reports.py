"""Reports over several tables at once: null profiles, numeric summaries, time parsing, schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.missing import col, comparable_of, is_numeric, missing_of
from ..functions.timestamps import format_timestamp, parses
from ..operators.describe import QUARTILE_NAMES, QUARTILES, numeric_columns
from ..operators.quantiles import exact_quantiles
from .tables import (
    FREIGHT_VALUE,
    ORDER_LINES,
    ORDER_TIME_COLUMNS,
    ORDERS,
    REVIEW_COMMENT_COLUMNS,
    REVIEW_ID,
    REVIEW_SCORE,
    REVIEW_TIME_COLUMNS,
    REVIEWS,
    SHIPPING_LIMIT_TIME,
)


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of every table: rows, missing cells and their fraction.

    One aggregate per table; the small results are unioned.
    """
    parts = []
    for name, df in tables.items():
        stats = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(missing_of(df, n)).alias(f"_m{i}") for i, n in enumerate(df.columns)],
        )
        fields = [
            F.struct(
                F.lit(i).alias("_position"),
                F.lit(name).alias("table_name"),
                F.lit(n).alias("column_name"),
                F.col("_rows").alias("n_rows"),
                F.col(f"_m{i}").alias("n_null"),
            )
            for i, n in enumerate(df.columns)
        ]
        parts.append(stats.select(F.inline(F.array(*fields))))
    out = union_all(parts)
    fraction = F.when(F.col("n_rows") > 0, F.col("n_null") / F.col("n_rows"))
    return out.select(
        "table_name", "column_name", "n_rows", "n_null", fraction.cast("double").alias("null_fraction")
    )


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Numeric summary of every integer or floating column of every table, in one job.

    Moments come from one aggregate per table; the exact quartiles of all
    columns of all tables are computed together by one distributed quantile
    plan over the unioned (table, column, value) rows.
    """
    moments = []
    values = []
    for name, df in tables.items():
        names = numeric_columns(df)
        if not names:
            continue
        aggs = []
        for i, n in enumerate(names):
            v = comparable_of(df, n).cast("double")
            aggs += [
                F.count(v).alias(f"n{i}"),
                F.avg(v).alias(f"a{i}"),
                F.stddev_samp(v).alias(f"s{i}"),
                F.min(v).alias(f"lo{i}"),
                F.max(v).alias(f"hi{i}"),
            ]
        fields = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(n).alias("column_name"),
                F.col(f"n{i}").alias("count"),
                F.col(f"a{i}").alias("mean"),
                F.col(f"s{i}").alias("std"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, n in enumerate(names)
        ]
        moments.append(df.agg(*aggs).select(F.inline(F.array(*fields))))
        pairs = F.array(
            *[
                F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(n).alias("column_name"),
                    comparable_of(df, n).cast("double").alias("_x"),
                )
                for n in names
            ]
        )
        values.append(df.select(F.inline(pairs)).where(F.col("_x").isNotNull()))
    columns = [
        "table_name", "column_name", "count", "mean", "std", "min", *QUARTILE_NAMES, "max"
    ]
    if not moments:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame(
            [], ", ".join(f"{c} {'string' if c.endswith('name') else 'double'}" for c in columns)
        )
    quartiles = exact_quantiles(
        union_all(values), ["table_name", "column_name"], "_x", QUARTILES, QUARTILE_NAMES
    )
    joined = union_all(moments).join(quartiles, on=["table_name", "column_name"], how="left")
    return joined.select(*columns)


def time_parse_counts(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per time-text column: rows, ``NULL`` values, values that do not parse, values that do.

    ``tables`` maps a table name to (DataFrame, time columns). One aggregate
    per table.
    """
    parts = []
    for name, (df, names) in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, n in enumerate(names):
            c = col(n)
            aggs += [
                F.count_if(c.isNull()).alias(f"_z{i}"),
                F.count_if(parses(c)).alias(f"_p{i}"),
            ]
        fields = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(n).alias("column_name"),
                F.col("_rows").alias("n_rows"),
                F.col(f"_z{i}").alias("n_null"),
                (F.col("_rows") - F.col(f"_z{i}") - F.col(f"_p{i}")).alias("n_unparsed"),
                F.col(f"_p{i}").alias("n_parsed"),
            )
            for i, n in enumerate(names)
        ]
        parts.append(df.agg(*aggs).select(F.inline(F.array(*fields))))
    return union_all(parts)


def default_time_columns(tables: Mapping[str, DataFrame]) -> dict[str, tuple[DataFrame, Sequence[str]]]:
    """The time-text columns the cleaning jobs parse, per export."""
    return {
        ORDERS: (tables[ORDERS], ORDER_TIME_COLUMNS),
        REVIEWS: (tables[REVIEWS], REVIEW_TIME_COLUMNS),
        ORDER_LINES: (tables[ORDER_LINES], (SHIPPING_LIMIT_TIME,)),
    }


# Columns the cleaning jobs rely on, and the kind of type each must have.
REQUIRED_COLUMNS = (
    *[(ORDERS, c, "string") for c in ORDER_TIME_COLUMNS],
    (REVIEWS, REVIEW_ID, "string"),
    *[(REVIEWS, c, "string") for c in REVIEW_COMMENT_COLUMNS],
    *[(REVIEWS, c, "string") for c in REVIEW_TIME_COLUMNS],
    (REVIEWS, REVIEW_SCORE, "numeric"),
    (ORDER_LINES, FREIGHT_VALUE, "numeric"),
)


def schema_check(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    required: Sequence[tuple[str, str, str]] = REQUIRED_COLUMNS,
    fail: bool = True,
) -> DataFrame:
    """Check that each required column exists, by exact name, with the required kind of type.

    Only schemas are read, never data. With ``fail`` the check raises a
    ``ValueError`` listing every column that is not usable; otherwise the
    report is returned either way.
    """
    rows = []
    for table, column, kind in required:
        fields = {f.name: f.dataType for f in tables[table].schema.fields}
        dtype = fields.get(column)
        actual = dtype.simpleString() if dtype is not None else None
        if dtype is None:
            ok = False
        elif kind == "numeric":
            ok = is_numeric(dtype)
        else:
            ok = isinstance(dtype, T.StringType)
        rows.append((table, column, kind, actual, ok))
    bad = [r for r in rows if not r[4]]
    if bad and fail:
        listing = "; ".join(
            f"{t}.{c}: needs {k}, found {a or 'no such column'}" for t, c, k, a, _ in bad
        )
        raise ValueError(f"the exports cannot be cleaned: {listing}")
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, required_type string, actual_type string, ok boolean",
    )


def answer_delay_by_score(cleaned_reviews: DataFrame) -> DataFrame:
    """Per score of the cleaned reviews: how long answers took, in hours.

    The delay is the answer time minus the creation time, over the reviews
    where both parsed. Per ``review_score``: ``n``, ``mean``, ``std``
    (sample), ``min``, exact ``p25``, ``p50``, ``p75`` and ``max``. Moments
    are one grouped aggregate; quartiles come from the grouped exact quantiles.
    """
    delay = (
        F.timestamp_diff("SECOND", F.col("review_creation_date"), F.col("review_answer_timestamp"))
        / F.lit(3600.0)
    )
    delays = cleaned_reviews.select(REVIEW_SCORE, delay.alias("_hours")).where(
        F.col("_hours").isNotNull()
    )
    moments = delays.groupBy(REVIEW_SCORE).agg(
        F.count("_hours").alias("n"),
        F.avg("_hours").alias("mean"),
        F.stddev_samp("_hours").alias("std"),
        F.min("_hours").alias("min"),
        F.max("_hours").alias("max"),
    )
    quartiles = exact_quantiles(delays, [REVIEW_SCORE], "_hours", QUARTILES, QUARTILE_NAMES)
    joined = moments.join(quartiles, on=REVIEW_SCORE, how="left")
    return joined.select(REVIEW_SCORE, "n", "mean", "std", "min", *QUARTILE_NAMES, "max")


def delivery_durations(cleaned_orders: DataFrame) -> DataFrame:
    """Hours from purchase to carrier and to customer, per order status and purchase month.

    Each order counts once: the cleaned table can hold an order twice when a
    time was spelled two ways, so distinct (order, status, times) rows are
    used. Per ``order_status``, ``purchase_month`` (``yyyy-MM``) and
    ``measure`` (``to_carrier``, ``to_customer``): ``n``, ``mean``, ``min``,
    exact ``p25``, ``p50``, ``p75`` and ``max`` over the orders where both
    times are present.
    """
    purchase = F.col("order_purchase_timestamp")
    orders = cleaned_orders.select(
        "order_id",
        "order_status",
        purchase,
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ).distinct()
    hours = {
        "to_carrier": F.col("order_delivered_carrier_date"),
        "to_customer": F.col("order_delivered_customer_date"),
    }
    pairs = F.array(
        *[
            F.struct(
                F.lit(name).alias("measure"),
                (F.timestamp_diff("SECOND", purchase, end) / F.lit(3600.0)).alias("_hours"),
            )
            for name, end in hours.items()
        ]
    )
    long = orders.select(
        "order_status",
        F.substring(format_timestamp(purchase), 1, 7).alias("purchase_month"),
        F.inline(pairs),
    ).where(F.col("_hours").isNotNull())
    keys = ["order_status", "purchase_month", "measure"]
    moments = long.groupBy(*keys).agg(
        F.count("_hours").alias("n"),
        F.avg("_hours").alias("mean"),
        F.min("_hours").alias("min"),
        F.max("_hours").alias("max"),
    )
    quartiles = exact_quantiles(long, keys, "_hours", QUARTILES, QUARTILE_NAMES)
    joined = moments.join(quartiles, on=keys, how="left")
    return joined.select(*keys, "n", "mean", "min", *QUARTILE_NAMES, "max")
