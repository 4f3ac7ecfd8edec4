"""Row-level cleaning: drop incomplete rows, remove copies, keep the first row per key.

Rows are compared through a struct of their comparable values (``NaN`` read as
``NULL``). Spark compares struct fields null-safely, so a row with missing
values can equal another one, as the cleaning rules require.

Skew: any of these keys may hold a large share of all rows (a hot postal code,
a reused id, a block of identical copies). Every operator here either reduces
a group with a partial (map-side) aggregate before the shuffle, or cuts it
into pieces by a hash of the row before joining it back, so no task receives a
whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.missing import (
    check_columns,
    check_comparable,
    col,
    comparable_of,
    fresh_name,
    is_float,
    missing_of,
)

def row_key(df: DataFrame, names: Sequence[str] | None = None) -> Column:
    """Struct of the comparable values of ``names`` (all columns by default)."""
    names = list(df.columns if names is None else names)
    check_comparable(df, names)
    return F.struct(*[comparable_of(df, n).alias(n) for n in names])


def complete_rows(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """True for rows with no missing cell among ``subset`` (all columns by default)."""
    names = check_columns(df, df.columns if subset is None else subset)
    cond = F.lit(True)
    for n in names:
        cond = cond & ~missing_of(df, n)
    return cond


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no missing cell (``NULL``, or ``NaN`` in a float column).

    With ``subset``, only those columns are checked. Written as a ``where`` of
    ``isNotNull`` tests so Spark pushes it into the Parquet scan, which
    ``DataFrame.dropna`` does not.
    """
    return df.where(complete_rows(df, subset))


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one row of each set of equal rows; missing equals missing.

    Planned as a partial aggregate per task, a shuffle of the surviving rows,
    and a final aggregate, so a block of copies collapses before it moves.
    When float columns exist, ``NaN`` and ``NULL`` are made equal through key
    columns; the row kept carries its own original values.
    """
    check_comparable(df, df.columns)
    floats = [n for n in df.columns if is_float(df.schema[n].dataType)]
    if not floats:
        return df.dropDuplicates()
    keyed = {fresh_name(df, f"_k_{i}"): comparable_of(df, n) for i, n in enumerate(df.columns)}
    others = [n for n in df.columns]
    key_names = list(keyed)
    out = df.withColumns(keyed).groupBy(*key_names).agg(
        *[F.first(col(n)).alias(n) for n in others]
    )
    return out.select(*[col(n) for n in df.columns])


def duplicate_groups(df: DataFrame, count_name: str = "n_copies") -> DataFrame:
    """Each set of equal rows with at least two members, with its size.

    Values are the comparable ones, so a ``NaN`` shows as ``NULL``.
    """
    names = list(df.columns)
    check_comparable(df, names)
    counted = df.groupBy(*[comparable_of(df, n).alias(n) for n in names]).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    return counted.where(F.col(count_name) > 1)


def _first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """``keys`` plus the whole first row of each key as one struct column ``_first``.

    ``min(struct(order, cols...))`` is an ordinary aggregate: each task keeps
    only its best row per key before the shuffle, so a hot key costs one row
    per task, not one row per occurrence. Ties in ``order_by`` are broken by
    the remaining columns, so the choice is deterministic.
    """
    rest = [n for n in df.columns if n != order_by]
    packed = F.struct(col(order_by).alias(order_by), *[col(n).alias(n) for n in rest])
    return df.groupBy(*[col(k) for k in keys]).agg(F.min(packed).alias("_first"))


def dedup_by_key(df: DataFrame, keys: Sequence[str] | str, order_by: str) -> DataFrame:
    """Keep, per key, the row with the smallest ``order_by``; keys compare exactly.

    Missing keys form one group. ``order_by`` supplies file order (a line
    number, say); Spark rows have no order of their own, so "keep the first"
    needs one.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    check_columns(df, [*keys, order_by])
    first = _first_per_key(df, keys, order_by)
    return first.select(*[F.col("_first").getField(n).alias(n) for n in df.columns])


def _salt_count(df: DataFrame) -> int:
    """How many pieces a hot key is cut into: at least one per input partition."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(df.rdd.getNumPartitions(), parts)


def with_group_min(df: DataFrame, key: Column, value: Column, name: str) -> DataFrame:
    """Attach to every row the minimum of ``value`` over the rows sharing ``key``.

    A plain ``join`` of rows to per-key results would send every row of a hot
    key to one task. Instead each key is cut into pieces by a hash of the
    whole row (as many pieces as input partitions): the minimum is taken per
    (key, piece) with a partial aggregate, then per key over those pieces,
    joined back to the (key, piece) table, and finally to the rows on (key,
    piece). The piece is a function of the row's values, so it is the same
    whenever a task is recomputed.
    """
    v = fresh_name(df, "_val")
    k = fresh_name(df, "_key")
    piece = fresh_name(df, "_piece")
    pieces = _salt_count(df)
    base = df.withColumn(v, value).withColumn(k, key)
    base = base.withColumn(
        piece, F.pmod(F.xxhash64(*[col(n) for n in df.columns]), F.lit(pieces))
    )
    per_piece = base.groupBy(k, piece).agg(F.min(v).alias("_piece_min"))
    per_key = per_piece.groupBy(k).agg(F.min("_piece_min").alias(name))
    piece_min = per_piece.join(per_key, on=k).select(k, piece, name)
    out = base.join(piece_min, on=[k, piece])
    return out.drop(k, v, piece)


# Copies of one row are written out in chunks of at most this many rows, each
# chunk in its own task when a row has more copies than one chunk.
FLAG_CHUNK_ROWS = 65_536


def duplicate_flag(
    df: DataFrame, name: str = "is_duplicate", chunk_rows: int = FLAG_CHUNK_ROWS
) -> DataFrame:
    """Every row plus ``name``: true when it repeats an earlier equal row.

    Of each set of c equal rows exactly one is false and c - 1 are true. Equal
    rows cannot be told apart, so the result is built from counts instead of
    joining a flag back to every row:

    1. count each exact variant of a row (a partial aggregate, so a block of
       copies collapses before the shuffle); ``NaN`` and ``NULL`` are different
       variants here, so each output row keeps its own value;
    2. rows whose float columns all hold numbers are their own group; only
       variants with a missing float can share a group (``NaN`` equals
       ``NULL``), and among those the first by a fixed order carries the
       first copy;
    3. each variant is written out as its count of rows, the first of the
       first variant flagged false. A variant with more copies than
       ``chunk_rows`` is cut into chunks that are spread over tasks by hash,
       so no task writes out a hot group alone.
    """
    names = list(df.columns)
    check_comparable(df, names)
    n = fresh_name(df, "_n")
    first = fresh_name(df, "_first")
    variants = df.groupBy(*[col(c) for c in names]).agg(F.count(F.lit(1)).alias(n))
    floats = [c for c in names if is_float(df.schema[c].dataType)]
    if floats:
        any_missing = F.lit(False)
        for c in floats:
            any_missing = any_missing | missing_of(df, c)
        plain = variants.where(~any_missing).withColumn(first, F.lit(True))
        mixed = variants.where(any_missing)
        order = F.struct(*[F.isnan(col(c)) for c in floats])
        group = Window.partitionBy(*[comparable_of(df, c) for c in names]).orderBy(order)
        mixed = mixed.withColumn(first, F.row_number().over(group) == 1)
        variants = plain.unionByName(mixed)
    else:
        variants = variants.withColumn(first, F.lit(True))

    chunk = fresh_name(df, "_chunk")
    size = fresh_name(df, "_size")
    copy = fresh_name(df, "_copy")
    small = variants.where(F.col(n) <= chunk_rows).select(
        *[col(c) for c in names], first, F.lit(0).cast("long").alias(chunk), F.col(n).alias(size)
    )
    large = variants.where(F.col(n) > chunk_rows)
    large = large.select(
        *[col(c) for c in names],
        first,
        n,
        F.explode(
            F.sequence(F.lit(0).cast("long"), F.floor((F.col(n) - 1) / chunk_rows).cast("long"))
        ).alias(chunk),
    )
    large = large.select(
        *[col(c) for c in names],
        first,
        chunk,
        F.least(F.lit(chunk_rows).cast("long"), F.col(n) - F.col(chunk) * chunk_rows).alias(size),
    ).repartition(F.xxhash64(*[col(c) for c in names], F.col(chunk)))
    chunks = small.unionByName(large)
    rows = chunks.select(
        *[col(c) for c in names],
        first,
        chunk,
        F.explode(F.sequence(F.lit(1).cast("long"), F.col(size))).alias(copy),
    )
    is_first = F.col(first) & (F.col(chunk) == 0) & (F.col(copy) == 1)
    return rows.select(*[col(c) for c in names], (~is_first).alias(name))


def dedup_by_key_dropped(
    df: DataFrame, keys: Sequence[str] | str, order_by: str, kept_name: str | None = None
) -> DataFrame:
    """The rows :func:`dedup_by_key` discards, each with the ``order_by`` of the row kept.

    Together with the ``dedup_by_key`` result these are exactly the input rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    check_columns(df, [*keys, order_by])
    kept_name = kept_name or f"kept_{order_by}"
    key = F.struct(*[col(k).alias(k) for k in keys])
    out = with_group_min(df, key, col(order_by), kept_name)
    return out.where(col(order_by) != F.col(kept_name)).select(
        *[col(n) for n in df.columns], F.col(kept_name)
    )
