"""Connected components of a graph of links, without gathering the links anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import output_path


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the smallest one reachable over the links between places ``a`` and ``b``."""
    label = np.arange(n)
    while True:
        one, other = label[a], label[b]
        low, high = np.minimum(one, other), np.maximum(one, other)
        if (low == high).all():
            return label
        np.minimum.at(label, high, low)
        while (further := label[label]).tobytes() != label.tobytes():
            label = further


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links``, whose two columns are numbers of nodes.

    ``component`` is the smallest node reachable. Each round links every
    node's neighbours to the smallest of them, first the larger neighbours,
    then the smaller ones, until each component is a star; the number of
    rounds grows with the logarithm of the longest chain. Every round is
    written to the shared folder, so a lost executor costs no earlier round.
    """
    spark, (a, b) = links.sparkSession, links.columns
    path = output_path(spark, "components")
    links = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")
    )
    state, n_round = None, 0
    while True:
        links.distinct().write.parquet(f"{path}/{n_round}")
        links = spark.read.parquet(f"{path}/{n_round}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == state:
            return links.unionByName(links.select("component", F.col("component").alias("node")).distinct())
        state, n_round = now, n_round + 1
        both = links.union(links.select("component", "node")).toDF("node", "next")
        lowest = both.groupBy("node").agg(F.least("node", F.min("next")).alias("component"))
        larger = both.where("next > node").join(lowest, "node").select(F.col("next").alias("node"), "component")
        lowest = larger.groupBy("node").agg(F.min("component").alias("lowest"))
        smaller = larger.join(lowest, "node")
        links = smaller.where("component != lowest").select(F.col("component").alias("node"), F.col("lowest").alias("component"))
        links = links.union(lowest.select("node", "lowest"))
