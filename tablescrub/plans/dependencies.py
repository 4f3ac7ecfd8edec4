"""How the columns of the exports depend on each other: references between tables, and keys within them."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from .tables import CATEGORY_NAMES, RAW_TABLES, load_tables

#: About how many rows of a table first rule out column sets as determinants; the sets left are tried on all rows.
FIRST_ROWS = 50_000
#: Groups that show why a column set isn't a determinant.
SHOWN_GROUPS = 100


def _comparable(kind: T.DataType) -> str:
    """The type as which values are compared: whole numbers of any width are alike, and so are fractions."""
    if isinstance(kind, T.IntegralType):
        return "bigint"
    return "double" if isinstance(kind, (T.FloatType, T.DoubleType)) else kind.simpleString()


def _bit(position: int, length: int) -> list[Column]:
    """A set with one member as columns ``held0``, ``held1`` and so on, of 64 bits each."""
    one = 1 << position % 64
    word = one - (1 << 64) if one >> 63 else one
    return [F.lit(word if k == position // 64 else 0).cast("bigint").alias(f"held{k}") for k in range(1 + (length - 1) // 64)]


def column_inclusions(tables: dict[str, DataFrame]) -> DataFrame:
    """For each two columns of ``tables`` that share a value, whether the first holds only values of the second.

    Nulls and ``NaN`` are no values. Each distinct value is first given the set
    of columns that hold it. Few different sets occur, so pairs of columns are
    formed from the counted sets, not from the values.
    """
    columns = [(name, field.name, _comparable(field.dataType)) for name, df in tables.items() for field in df.schema]
    held = []
    for kind in sorted({kind for *_, kind in columns}):
        cells = []
        for name, df in tables.items():
            own = [(i, column) for i, (table, column, k) in enumerate(columns) if (table, k) == (name, kind)]
            if own:
                pairs = [F.struct(F.col(f"`{c}`").cast(kind).alias("value"), *_bit(i, len(columns))) for i, c in own]
                cells.append(df.select(F.inline(F.array(*pairs))))
        values = reduce(DataFrame.union, cells).where("value IS NOT NULL")
        if kind == "double":
            values = values.where(~F.isnan("value"))
        words = values.columns[1:]
        sets = values.groupBy("value").agg(*[F.bit_or(w).alias(w) for w in words])
        held.append(sets.groupBy(*words).agg(F.count("*").alias("n")))
    members = [F.when(F.getbit(f"held{i // 64}", F.lit(i % 64)) == 1, F.lit(i)) for i in range(len(columns))]
    pairs = (
        reduce(DataFrame.union, held)
        .select(F.array_compact(F.array(*members)).alias("columns"), "n")
        .select(F.explode("columns").alias("a"), "columns", "n")
        .select("a", F.explode("columns").alias("b"), "n")
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n_shared"))
        .withColumn("n_values", F.max(F.when(F.col("a") == F.col("b"), F.col("n_shared"))).over(Window.partitionBy("a")))
    )
    tables_of, names = (F.array(*[F.lit(c[part]) for c in columns]) for part in (0, 1))
    return pairs.where("a != b").select(
        tables_of[F.col("a")].alias("table_name"),
        names[F.col("a")].alias("column_name"),
        tables_of[F.col("b")].alias("other_table"),
        names[F.col("b")].alias("other_column"),
        "n_values",
        "n_shared",
        (F.col("n_shared") == F.col("n_values")).alias("included"),
    )


def smallest_determinants(dependent: int, n_columns: int, agreements: set[frozenset[int]]) -> set[frozenset[int]]:
    """The smallest column sets that could decide ``dependent``.

    ``agreements`` are column sets in which some rows agree that differ in
    every other column. A determinant needs a column outside of each of them
    that lacks the dependent column.
    """
    found = {frozenset()}
    for agreement in agreements:
        if dependent in agreement:
            continue
        outside = set(range(n_columns)) - agreement - {dependent}
        met = {s for s in found if s & outside}
        longer = {s | {c} for s in found - met for c in outside}
        found = met | {s for s in longer if not any(other < s for other in longer | met)}
    return found


def _digest(columns: Iterable[int]) -> Column:
    """A hash of the hashed columns ``h0``, ``h1`` and so on."""
    return F.xxhash64(F.lit(0), *[F.col(f"h{i}") for i in sorted(columns)])


def _agreements(hashed: DataFrame, taken: dict[frozenset[int], Column]) -> set[frozenset[int]]:
    """In which columns the rows of a group agree, for the groups by each column set that don't agree in all.

    Each column set comes with a condition for the rows to group. A second
    hash, of the values themselves, parts groups whose first one is the same.
    """
    hashes = [c for c in hashed.columns if c.startswith("h")]
    keys = []
    for i, (s, rows) in enumerate(taken.items()):
        values = [part for c in sorted(s) for part in (F.col(f"c{c}"), F.col(f"c{c}").isNull())]
        group = F.struct(F.lit(i).alias("set"), _digest(s).alias("key"), F.xxhash64(F.lit(1), *values).alias("other_key"))
        keys.append(F.when(rows, group))
    groups = hashed.select(F.explode(F.array_compact(F.array(*keys))).alias("group"), *hashes).groupBy("group")
    constant = F.array(*[F.min(h) == F.max(h) for h in hashes])
    patterns = groups.agg(constant.alias("constant")).where(F.exists("constant", lambda c: ~c)).select("constant").distinct()
    return {frozenset(i for i, same in enumerate(row.constant) if same) for row in patterns.collect()}


def _contradictions(hashed: DataFrame, tried: dict[frozenset[int], set[int]]) -> dict[frozenset[int], list[int]]:
    """For column sets that don't decide all of their dependent columns, the keys of up to ``SHOWN_GROUPS`` groups that show it.

    Only two hashes of each row are shuffled for a column set. Each set reads
    the table by itself, so that a task combines the rows of one set at a time.
    """
    sets = list(tried)
    rows = [hashed.select(F.lit(i).alias("set"), _digest(s).alias("key"), _digest(tried[s]).alias("value")) for i, s in enumerate(sets)]
    groups = reduce(DataFrame.union, rows).groupBy("set", "key").agg(F.min("value").alias("least"), F.max("value").alias("most"))
    shown = groups.where("least != most").groupBy("set", F.pmod("key", F.lit(SHOWN_GROUPS))).agg(F.min("key").alias("key"))
    found: dict[frozenset[int], list[int]] = {}
    for row in shown.collect():
        found.setdefault(sets[row.set], []).append(row.key)
    return found


def determinants(df: DataFrame) -> list[tuple[tuple[str, ...], str]]:
    """All pairs of a smallest deciding column set and the column that it decides.

    Column sets that may still be determinants are tried together, by grouping
    the rows by each of them. Within a group some columns are constant and the
    others aren't, so the constant ones don't decide the others. Only these
    distinct column sets reach the driver. They rule out sets of any size, and
    what they leave is tried next, until nothing new is ruled out.

    In a large table some of the groups rule out most sets. The sets that these
    leave are then tried on all rows, and count as determinants only if no
    group contradicts them.
    """
    names = df.columns
    plain = df.toDF(*[f"c{i}" for i in range(len(names))])
    hashed = plain.select("*", *[F.xxhash64(c).alias(f"h{c[1:]}") for c in plain.columns])
    hashed = hashed.withColumn("row", _digest(range(len(names))))
    parts = max(1, df.count() // FIRST_ROWS)
    agreements: set[frozenset[int]] = set()
    begun: set[frozenset[int]] = set()
    certain: set[tuple[frozenset[int], int]] = set()
    while True:
        found = {d: smallest_determinants(d, len(names), agreements) for d in range(len(names))}
        untried: dict[frozenset[int], set[int]] = {}
        for d, sets in found.items():
            for s in sets:
                if (s, d) not in certain:
                    untried.setdefault(s, set()).add(d)
        if not untried:
            break
        if new := untried.keys() - begun:
            # whole groups show what many small groups contradict, and single rows what a few large ones do
            agreements |= _agreements(hashed, {s: (_digest(s) % parts == 0) | (F.col("row") % parts == 0) for s in new})
            begun |= new
            if parts == 1:
                certain |= {(s, d) for s in new for d in range(len(names))}
            continue
        if shown := _contradictions(hashed, untried):
            agreements |= _agreements(hashed, {s: _digest(s).isin(keys) for s, keys in shown.items()})
        for s, dependents in untried.items():
            if not any(s <= agreement and dependents - agreement for agreement in agreements):
                certain |= {(s, d) for d in dependents}
    return [(tuple(names[i] for i in sorted(s)), names[d]) for d, sets in found.items() for s in sets]


def inclusion_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which columns of the raw exports hold only values of another one, to find out how the tables refer to each other."""
    return column_inclusions(load_tables(spark, source_dir, (*RAW_TABLES, CATEGORY_NAMES)))


def functional_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which columns of each raw export decide another one: its keys and its redundant columns."""
    tables = load_tables(spark, source_dir, (*RAW_TABLES, CATEGORY_NAMES))
    with ThreadPoolExecutor(len(tables)) as pool:
        found = dict(zip(tables, pool.map(inheritable_thread_target(spark)(determinants), tables.values())))
    rows = [(name, ",".join(columns), dependent) for name, pairs in found.items() for columns, dependent in pairs]
    return spark.createDataFrame(rows, "table_name string, determinant string, dependent string")
