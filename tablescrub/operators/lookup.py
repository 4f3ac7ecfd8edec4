"""Attaching values from a lookup table, with a broadcast only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.missing import check_columns, col

# A lookup is broadcast to every task only when it has at most this many rows;
# beyond that the join shuffles both sides by key instead.
BROADCAST_MAX_ROWS = 100_000


def lookup_fits_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Count at most ``max_rows + 1`` rows of ``lookup``: a cheap, bounded size check."""
    return lookup.limit(max_rows + 1).count() <= max_rows


def require_unique_key(lookup: DataFrame, key: str) -> None:
    """Raise if ``key`` repeats in ``lookup``: a repeated key would multiply rows."""
    repeated = lookup.groupBy(col(key)).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError(f"lookup key {key!r} is not unique; the join would multiply rows")


def attach_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    values: list[str],
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    check_unique: bool = True,
) -> DataFrame:
    """Every row of ``df`` plus ``values`` from the ``lookup`` row whose ``key`` equals its own.

    A left join on exact equality: rows without a match (or with a ``NULL``
    key) get ``NULL``. ``df``'s rows never multiply, because the lookup key is
    checked to be unique first. The lookup is broadcast only after a bounded
    row count shows it is small; otherwise Spark runs a shuffled join.
    """
    check_columns(df, [key])
    check_columns(lookup, [key, *values])
    right = lookup.select(col(key), *[col(v) for v in values])
    if check_unique:
        require_unique_key(right, key)
    if lookup_fits_broadcast(right, max_broadcast_rows):
        right = F.broadcast(right)
    joined = df.join(right, on=key, how="left")
    return joined.select(*[col(n) for n in df.columns], *[col(v) for v in values])
