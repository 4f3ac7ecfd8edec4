"""What counts as a missing value, and how equal rows are compared.

Raw exports carry two kinds of "no value": SQL ``NULL`` and, in floating
columns, ``NaN``. Profiling and cleaning treat both as missing, and row
comparisons treat them as equal to each other. Spark on its own keeps ``NaN``
and ``NULL`` apart when grouping, so every comparison goes through
:func:`comparable`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT_TYPES = (T.FloatType, T.DoubleType)
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
NUMERIC_TYPES = INTEGER_TYPES + FLOAT_TYPES + (T.DecimalType,)


def quote(name: str) -> str:
    """Back-quote a column name so dots, spaces and keywords are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that survives names such as ``a.b`` or ``a b``."""
    return F.col(quote(name))


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOAT_TYPES)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def missing(c: Column, dtype: T.DataType) -> Column:
    """True when the cell is missing: ``NULL``, or ``NaN`` in a float column."""
    if is_float(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def comparable(c: Column, dtype: T.DataType) -> Column:
    """The value used to compare cells: ``NaN`` becomes ``NULL``, the rest is unchanged."""
    if is_float(dtype):
        return F.when(~F.isnan(c), c)
    return c


def missing_of(df: DataFrame, name: str) -> Column:
    return missing(col(name), field_type(df, name))


def comparable_of(df: DataFrame, name: str) -> Column:
    return comparable(col(name), field_type(df, name))


def check_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return ``names`` as a list, raising ``ValueError`` if one is not in ``df``.

    Matching is exact and case-sensitive, whatever ``spark.sql.caseSensitive`` says.
    """
    names = list(names)
    present = set(df.columns)
    unknown = [n for n in names if n not in present]
    if unknown:
        raise ValueError(f"unknown column(s) {unknown}; the table has {df.columns}")
    return names


def check_comparable(df: DataFrame, names: Sequence[str]) -> None:
    """Spark cannot group or compare map columns; say so before a job fails deep inside."""
    maps = [n for n in names if isinstance(field_type(df, n), T.MapType)]
    if maps:
        raise ValueError(f"rows with map columns {maps} cannot be compared for equality")


def fresh_name(df: DataFrame, base: str) -> str:
    """A helper-column name that does not collide with any column of ``df``."""
    taken = set(df.columns)
    name = base
    i = 0
    while name in taken:
        i += 1
        name = f"{base}_{i}"
    return name
