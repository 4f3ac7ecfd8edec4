"""Strict casts that fail instead of letting a bad value through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .missing import col, field_type, is_float


def _infinite(c: Column) -> Column:
    return (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))


def bad_for_int(c: Column, dtype: T.DataType) -> Column:
    """True where an integer cast cannot represent the value: missing or infinite."""
    if is_float(dtype):
        return c.isNull() | F.isnan(c) | _infinite(c)
    return c.isNull()


def cast_int_strict(c: Column, dtype: T.DataType, name: str = "value") -> Column:
    """Cast to ``bigint``, truncating toward zero; a missing or infinite value raises.

    The guard is explicit so the outcome does not depend on ANSI mode. It fires
    only where the column is evaluated; use :func:`require_castable` for a check
    over every row that does not depend on what the caller asks for.
    """
    return F.when(
        bad_for_int(c, dtype),
        F.raise_error(F.lit(f"cannot cast a missing or infinite {name} to an integer")),
    ).otherwise(c.cast("long"))


def score_check_counts(df: DataFrame, name: str) -> DataFrame:
    """One row: how many values of ``name`` are missing, infinite or fractional.

    A single aggregate pass over every row, partially aggregated per task.
    """
    dtype = field_type(df, name)
    c = col(name)
    if is_float(dtype):
        n_missing = F.count_if(c.isNull() | F.isnan(c))
        n_infinite = F.count_if(_infinite(c))
        n_fraction = F.count_if(~F.isnan(c) & ~_infinite(c) & (c != F.floor(c)))
    else:
        n_missing = F.count_if(c.isNull())
        n_infinite = F.lit(0).cast("long")
        n_fraction = F.lit(0).cast("long")
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        n_missing.alias("n_missing"),
        n_infinite.alias("n_infinite"),
        n_fraction.alias("n_fractional"),
    )
    return counts.withColumn("valid", (F.col("n_missing") + F.col("n_infinite")) == 0)


def require_castable(df: DataFrame, name: str) -> None:
    """Run the check now, over every row, and raise if any value cannot be cast."""
    row = score_check_counts(df, name).first()
    if not row["valid"]:
        raise ValueError(
            f"column {name!r} cannot be cast to an integer: "
            f"{row['n_missing']} missing and {row['n_infinite']} infinite value(s)"
        )


def cast_int_column(df: DataFrame, name: str, validate: bool = True) -> DataFrame:
    """Replace ``name`` by its strict integer cast, checking every row first if ``validate``."""
    if validate:
        require_castable(df, name)
    return df.withColumn(name, cast_int_strict(col(name), field_type(df, name), name))
