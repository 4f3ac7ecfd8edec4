"""Dependencies between columns, against plain set comparisons and a trial of every column set."""

from __future__ import annotations

from itertools import combinations, permutations

import pandas as pd
import pytest

from tablescrub.plans import dependencies
from tablescrub.plans.tables import CATEGORY_NAMES, RAW_TABLES


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def exports(request, data_root, odd_dir):
    """The folder of the small tables, and each of them as a pandas table."""
    folder = odd_dir if request.param == "odd" else f"{data_root}/{request.param}"
    return folder, {n: pd.read_parquet(f"{folder}/{n}.parquet") for n in (*RAW_TABLES, CATEGORY_NAMES)}


def every_determinant(table: pd.DataFrame) -> set[tuple[str, str]]:
    """All smallest deciding sets, found by trying every set of columns."""
    codes = pd.DataFrame({c: pd.factorize(table[c], use_na_sentinel=False)[0] for c in table}).drop_duplicates()
    groups = {(): min(1, len(codes))}
    for size in range(1, len(codes.columns) + 1):
        for columns in combinations(codes.columns, size):
            groups[columns] = len(codes.drop_duplicates(list(columns)))
    found: dict[str, list[tuple[str, ...]]] = {c: [] for c in codes}
    for columns in groups:
        for dependent in set(codes) - set(columns):
            both = tuple(c for c in codes if c in columns or c == dependent)
            if groups[both] == groups[columns] and not any(set(s) <= set(columns) for s in found[dependent]):
                found[dependent].append(columns)
    return {(",".join(columns), dependent) for dependent, sets in found.items() for columns in sets}


def test_inclusions_equal_a_set_comparison(spark, exports):
    folder, tables = exports
    # pandas reads whole numbers with nulls as fractions, so the types come from the files
    kinds = {n: dict(spark.read.parquet(f"{folder}/{n}.parquet").dtypes) for n in tables}
    values = {(n, c): set(df[c].dropna()) for n, df in tables.items() for c in df}
    expected = {
        (*a, *b, len(values[a]), len(values[a] & values[b]), values[a] <= values[b])
        for a, b in permutations(values, 2)
        if kinds[a[0]][a[1]] == kinds[b[0]][b[1]] and values[a] & values[b]
    }
    found = dependencies.inclusion_dependencies(spark, folder).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_determinants_equal_a_trial_of_every_column_set(spark, exports):
    folder, tables = exports
    found = dependencies.functional_dependencies(spark, folder).collect()
    expected = {(name, *pair) for name, df in tables.items() for pair in every_determinant(df)}
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_determinants_that_a_few_rows_dont_settle(spark, exports, monkeypatch):
    monkeypatch.setattr(dependencies, "FIRST_ROWS", 40)
    monkeypatch.setattr(dependencies, "SHOWN_GROUPS", 2)
    test_determinants_equal_a_trial_of_every_column_set(spark, exports)


def shuffled_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    executors = context.statusStore().executorList(False)
    return sum(executors.apply(i).totalShuffleWrite() for i in range(executors.size()))


def test_determinants_of_a_large_table_shuffle_little(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "FIRST_ROWS", 500, raising=False)
    texts = [f"sha2(concat({i}, id), 512) AS text{i}" for i in range(4)]
    table = spark.range(20_000).selectExpr("id", *texts, "id % 9973 % 7 AS few")
    before = shuffled_bytes(spark)
    assert len(dependencies.determinants(table)) == 5 * 5
    # each of the five keys needs two hashes a row
    assert shuffled_bytes(spark) - before < 5 * 20_000 * 50


def test_determinants_of_nulls_nans_and_constants(spark):
    nan = float("nan")
    rows = [(1, None, nan, "x"), (1, None, nan, "x"), (2, None, 0.0, "x"), (3, 5, -0.0, "x"), (4, 5, None, "x")]
    table = spark.createDataFrame(rows, "id int, some int, number double, same string")
    assert set(dependencies.determinants(table)) == {
        ((), "same"), (("id",), "some"), (("id",), "number"), (("some", "number"), "id"),
    }
    assert set(dependencies.determinants(table.limit(0))) == {((), c) for c in table.columns}
    assert dependencies.column_inclusions({"t": table.limit(0)}).count() == 0


def test_inclusions_among_more_than_64_columns(spark):
    table = spark.range(3).selectExpr(*[f"id + {i // 2 * 3} AS c{i}" for i in range(130)])
    found = dependencies.column_inclusions({"t": table}).collect()
    expected = {("t", f"c{i}", "t", f"c{i ^ 1}", 3, 3, True) for i in range(130)}
    assert len(found) == 130 and set(map(tuple, found)) == expected
