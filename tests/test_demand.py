"""Lasting changes in daily orders: against every way to cut a series, and with planted shifts."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import combinations
from math import log

import numpy as np

from tablescrub.plans import demand


def test_shifts_equal_every_way_to_cut():
    rng = np.random.default_rng(1)
    for trial in range(40):
        counts = np.concatenate([rng.poisson(rng.choice([0, 1, 9]), rng.integers(3, 7)) for _ in range(3)])
        n, ways = len(counts), []
        for k in range(n // 3):
            for cuts in combinations(range(1, n), k):
                pieces = [counts[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
                if min(map(len, pieces)) >= 3:
                    worth = sum(p.sum() * log(p.sum() / len(p)) for p in pieces if p.sum()) - 2 * log(n) * k
                    ways.append((-round(worth, 9), k, cuts))
        assert tuple(demand.level_shifts(counts, 3)) == min(ways)[2], trial


def test_planted_shifts_are_found(spark):
    first, rows = demand.FIRST_DAY, []
    for k in range(730):
        day = first + timedelta(days=k)
        rows += [("steady", f"s{k}", day)] + [(None, f"n{k}-{j}", day) for j in range(2 if k < 300 else 6)]
    rows += [("outside", "x", date(2018, 9, 1)), ("undated", "y", None)]
    orders = spark.createDataFrame(rows, "category string, order_id string, day date")
    found = [tuple(r) for r in demand.volume_shifts(orders).collect()]
    assert found == [(None, first + timedelta(days=300), 2.0, 6.0)]


def test_shifts_of_the_exports(spark, tables_dir):
    found = demand.order_volume_shifts(spark, tables_dir).collect()
    assert found and all(r.before != r.after and demand.FIRST_DAY < r.shift_day <= demand.LAST_DAY for r in found)
