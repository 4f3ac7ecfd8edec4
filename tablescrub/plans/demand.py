"""Lasting changes in demand: the days on which daily orders moved to another level."""

from __future__ import annotations

from datetime import date, timedelta
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .marketplace import dated_lines

#: The days that every series covers.
FIRST_DAY, LAST_DAY = date(2016, 9, 1), date(2018, 8, 31)
#: The fewest days between two shifts.
SHORTEST_PIECE = 28
SHIFTS = "category string, shift_day date, before double, after double"


def level_shifts(counts: np.ndarray, shortest: int = SHORTEST_PIECE) -> list[int]:
    """Where to cut a series of counts so that each piece keeps one level.

    A piece of L days with N events is worth N ln(N / L), its likelihood under
    a constant rate; a cut costs 2 ln of the series' length. Of all ways to cut
    the series into pieces of at least ``shortest`` days the worthiest is
    returned; of equal ones that with the fewest cuts, then the earliest.
    """
    size = len(counts)
    total = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    worth = np.full(size + 1, -np.inf)  # of the best cuts up to each day
    cuts: list[tuple[int, ...]] = [()] * (size + 1)
    for end in range(shortest, size + 1):
        starts = np.append(0, np.arange(shortest, end - shortest + 1))
        events, days = total[end] - total[starts], end - starts
        values = events * np.log(np.maximum(events, 1) / days)
        values[1:] += worth[starts[1:]] - 2 * log(size)
        worth[end] = values.max()
        ways = [(*cuts[s], int(s)) if s else () for s in starts[values >= worth[end] - 1e-9]]
        cuts[end] = min(ways, key=lambda way: (len(way), way))
    return list(cuts[size])


def volume_shifts(orders: DataFrame, first: date = FIRST_DAY, last: date = LAST_DAY) -> DataFrame:
    """Days on which the daily number of orders changed for good, with the mean before and after.

    ``orders`` has one row per ``category`` and ``order_id`` with the ``day``
    of purchase. Days without an order count as 0. Categories without an order
    from ``first`` to ``last`` have no shifts.
    """
    size = (last - first).days + 1
    # One short series per category reaches a task, however many orders it stands for.
    daily = orders.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy("category", "day").agg(F.count("*").alias("n"))
    daily = daily.select("category", F.date_diff("day", F.lit(first)).alias("at"), "n")

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(size, np.int64)
        counts[rows["at"]] = rows["n"]
        edges = [0, *level_shifts(counts), size]
        means = [float(counts[a:b].mean()) for a, b in zip(edges, edges[1:])]
        found = [(rows["category"].iloc[0], first + timedelta(days=e), a, b) for e, a, b in zip(edges[1:-1], means, means[1:])]
        return pd.DataFrame(found, columns=["category", "shift_day", "before", "after"])

    return daily.groupBy("category").applyInPandas(shifts, SHIFTS)


def order_volume_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each English product category, the days on which its daily orders changed for good."""
    lines = dated_lines(spark, source_dir).select("category", "order_id", F.col("bought").cast("date").alias("day"))
    return volume_shifts(lines.distinct())
