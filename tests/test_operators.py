"""Operators on small hand-made tables, checked against brute force in Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tablescrub.operators import (
    attach_lookup,
    dedup_by_key,
    dedup_by_key_dropped,
    dedup_rows,
    describe_numeric,
    describe_text,
    drop_nulls,
    duplicate_count,
    duplicate_count_approx,
    duplicate_flag,
    duplicate_groups,
    duplicate_histogram,
    exact_quantiles,
    null_counts,
    null_mask,
    null_total,
    table_shape,
)

NAN = float("nan")


def _comparable(row):
    return tuple(None if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_nan_and_null_are_missing_and_equal(spark):
    df = spark.createDataFrame([(1, NAN), (1, None), (1, None)], "a long, b double")
    assert null_total(df).first().n_null == 3
    assert duplicate_count(df).first().n_duplicate == 2
    assert drop_nulls(df).count() == 0
    assert dedup_rows(df).count() == 1
    assert [tuple(r) for r in null_counts(df).collect()] == [("a", 0), ("b", 3)]


def test_histogram_without_repeats_has_only_first_copies(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "a long")
    assert [tuple(r) for r in duplicate_histogram(df).collect()] == [(False, 3)]


def test_histogram_orders_larger_count_first(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,)], "a long")
    assert [tuple(r) for r in duplicate_histogram(df).collect()] == [(False, 2), (True, 2)]


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = describe_numeric(df).first()
    assert r["count"] == 4 and r.mean == 4.0
    assert math.isclose(r.std, 4.08248290463863, rel_tol=1e-12)
    assert (r.p25, r.p50, r.p75, r["min"], r["max"]) == (1.75, 2.5, 4.75, 1.0, 10.0)


def test_describe_one_value_and_no_value(spark):
    one = describe_numeric(spark.createDataFrame([(7,)], "x long")).first()
    assert one["count"] == 1 and one.std is None and one.p50 == 7.0
    empty = describe_numeric(spark.createDataFrame([(None,), (NAN,)], "x double")).first()
    assert empty["count"] == 0
    assert all(empty[c] is None for c in ("mean", "std", "min", "p25", "p50", "p75", "max"))


def test_exact_quantiles_match_brute_force_in_groups_of_any_size(spark):
    rng = random.Random(7)
    values = [rng.choice([0.0, 0.0, 0.0, rng.uniform(-50, 50)]) for _ in range(3000)]
    groups = {"g1": values, "g2": [float(i) for i in range(11)], None: [1.0, math.inf, math.inf, math.inf], "one": [4.0]}
    rows = [(g, v) for g, vals in groups.items() for v in vals] + [("none", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    names = [f"q{i}" for i in range(len(probs))]
    got = {r.g: [r[n] for n in names] for r in exact_quantiles(df, ["g"], "x", probs, names).collect()}
    assert set(got) == set(groups)
    for g, vals in groups.items():
        s = sorted(vals)
        for p, q in zip(probs, got[g]):
            pos = p * (len(s) - 1)
            lo, hi = s[math.floor(pos)], s[math.ceil(pos)]
            assert math.isclose(q, lo if lo == hi else lo + (pos % 1) * (hi - lo), abs_tol=1e-9)


@pytest.mark.parametrize("n", [1, 2, 4, 50, 30_000])
def test_approximate_quartiles_stay_within_one_percent_of_the_rows(spark, n):
    values = sorted(random.Random(n).expovariate(0.1) for _ in range(n))
    row = describe_numeric(spark.createDataFrame([(v,) for v in values], "x double"), exact=False).first()

    def exact(level):
        pos = min(max(level, 0), 1) * (n - 1)
        return values[math.floor(pos)] + (pos % 1) * (values[math.ceil(pos)] - values[math.floor(pos)])

    for q, found in zip((0.25, 0.5, 0.75), (row.p25, row.p50, row.p75)):
        assert exact(q - 0.01) - 1e-9 <= found <= exact(q + 0.01) + 1e-9


def test_first_row_per_key_takes_names_with_dots(spark):
    df = spark.createDataFrame([(1, 2, "b"), (1, 1, "a")], "`a.b` int, n int, `c d` string")
    assert [tuple(r) for r in dedup_by_key(df, "a.b", "n").collect()] == [(1, 1, "a")]


def test_text_summary_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    r = describe_text(df).first()
    assert (r["count"], r.unique, r.top, r.freq) == (4, 2, "a", 2)


def test_text_summary_of_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "c string")
    r = describe_text(df).first()
    assert (r["count"], r.unique, r.top, r.freq) == (0, 0, None, None)


def test_first_row_per_key_in_file_order(spark):
    df = spark.createDataFrame(
        [("r1", 2, 0), ("r1", 5, 1), (None, 1, 2), (None, 4, 3)], "id string, score long, pos long"
    )
    kept = {tuple(r) for r in dedup_by_key(df, "id", "pos").collect()}
    assert kept == {("r1", 2, 0), (None, 1, 2)}
    dropped = {tuple(r) for r in dedup_by_key_dropped(df, "id", "pos").collect()}
    assert dropped == {("r1", 5, 1, 0), (None, 4, 3, 2)}


def _random_rows(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            rows.append(("hot", 1.0))  # one group holds a third of the rows
        else:
            rows.append((rng.choice(["a", "b", None]), rng.choice([1.0, 2.0, NAN, None])))
    return rows


@pytest.mark.parametrize("partitions,chunk_rows", [(1, 65536), (7, 65536), (40, 7), (3, 1)])
def test_duplicate_flag_matches_brute_force(spark, partitions, chunk_rows):
    rows = _random_rows(2000, 3)
    df = spark.createDataFrame(rows, "k string, v double").repartition(partitions)
    flagged = duplicate_flag(df, chunk_rows=chunk_rows).collect()
    assert len(flagged) == len(rows)
    by_group = Counter()
    falses = Counter()
    for r in flagged:
        key = _comparable((r.k, r.v))
        by_group[key] += 1
        falses[key] += 0 if r.is_duplicate else 1
    assert by_group == Counter(_comparable(r) for r in rows)
    assert all(falses[k] == 1 for k in by_group)


def test_duplicate_groups_and_counts_agree(spark):
    rows = _random_rows(500, 5)
    df = spark.createDataFrame(rows, "k string, v double")
    expected = Counter(_comparable(r) for r in rows)
    groups = {(_comparable((r.k, r.v))): r.n_copies for r in duplicate_groups(df).collect()}
    assert groups == {k: c for k, c in expected.items() if c > 1}
    assert duplicate_count(df).first().n_duplicate == len(rows) - len(expected)
    approx = duplicate_count_approx(df).first()
    assert abs(approx.n_duplicate_approx - (len(rows) - len(expected))) <= 0.02 * len(rows)


def test_dedup_by_key_parts_make_up_the_input(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["x", "y", "z", None]), i, rng.random()) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, pos long, v double").repartition(5)
    kept = dedup_by_key(df, "id", "pos").collect()
    dropped = dedup_by_key_dropped(df, "id", "pos").collect()
    assert len(kept) + len(dropped) == len(rows)
    first = {}
    for r in rows:
        first.setdefault(r[0], r[1])
    assert {r.id: r.pos for r in kept} == first
    assert all(r.kept_pos == first[r.id] and r.pos > r.kept_pos for r in dropped)
    assert dedup_by_key(dedup_by_key(df, "id", "pos"), "id", "pos").count() == len(kept)


def test_lookup_keeps_every_row_and_rejects_repeated_keys(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "a")], "id long, cat string")
    lookup = spark.createDataFrame([("a", "A"), ("b", "B")], "cat string, name string")
    for limit in (0, 100):
        out = attach_lookup(left, lookup, "cat", ["name"], max_broadcast_rows=limit)
        assert sorted(tuple(r) for r in out.collect()) == [
            (1, "a", "A"), (2, "b", "B"), (3, None, None), (4, "a", "A"),
        ]
    repeated = spark.createDataFrame([("a", "A"), ("a", "Z")], "cat string, name string")
    with pytest.raises(ValueError):
        attach_lookup(left, repeated, "cat", ["name"])


def test_dedup_rows_is_idempotent(spark):
    df = spark.createDataFrame(_random_rows(300, 9), "k string, v double")
    once = dedup_rows(df)
    assert duplicate_count(once).first().n_duplicate == 0
    assert dedup_rows(once).count() == once.count()
    assert df.count() - once.count() == duplicate_count(df).first().n_duplicate


def test_describe_falls_back_to_text_without_numeric_columns(spark):
    from tablescrub.operators import describe_table

    text_only = spark.createDataFrame([("x", "a"), ("x", None)], "c string, d string")
    assert describe_table(text_only).columns == ["column_name", "count", "unique", "top", "freq"]
    numeric = spark.createDataFrame([("x", 1.0)], "c string, v double")
    assert [r.column_name for r in describe_table(numeric).collect()] == ["v"]
