"""Hard negatives against scoring every pair."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescrub.llm import negatives
from tablescrub.llm.negatives import hard_negatives, merge, summarise

ROW = "vec_id bigint, label int, embedding array<float>, rank string"


def plain_negatives(rows, is_anchor, n=5, least=80):
    known = {}
    for vec_id, label, vector, _ in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            known[vec_id] = min(known.get(vec_id, row), row)

    def score(a, b):
        return sum(x * y for x, y in zip(known[a][1], known[b][1]))

    found = set()
    for a in filter(is_anchor, known):
        others = sorted((k for k in known if k != a), key=lambda k: (-score(a, k), k))
        for p in [k for k in others if known[k][0] == known[a][0]][:n]:
            top = score(a, p)
            fit = [k for k in others if known[k][0] != known[a][0] and least * top <= 100 * score(a, k) <= 100 * top]
            found |= {(a, p, r + 1, k, top, score(a, k)) for r, k in enumerate(fit[:n])}
    return found


@pytest.mark.parametrize("at_once", [1 << 15, 7])
def test_negatives_equal_scoring_all_pairs(spark, monkeypatch, at_once):
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", at_once)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 20))
    rows = [(k, k % 4, (centres[k % 4] * 0.7 + centres[k % 3] * 0.5 + rng.normal(size=20) * 0.4).tolist(), "x") for k in range(300)]
    rows += [(k + 400, k % 3, rows[k][2], None) for k in range(0, 60)]  # equal vectors tie
    rows += [(5, 1, rows[5][2], "x"), (5, 1, rows[6][2], "x"), (None, 1, rows[5][2], None), (900, None, rows[5][2], None)]
    rows += [(901, 1, None, None), (902, 1, [1.0, None], None), (903, 1, [math.nan] * 20, None), (904, 1, [math.inf] * 20, None)]
    rows += [(910, 1, [3.0, 1.0], None), (920, 9, [0.5] * 20, None), (930, 1, [], None)]
    found = hard_negatives(spark.createDataFrame(rows, ROW).repartition(5), F.col("vec_id") % 10 == 0).collect()
    expected = plain_negatives(rows, lambda k: k % 10 == 0)
    assert len(found) == len(expected) > 100 and set(map(tuple, found)) == expected


def test_no_rows_and_no_anchors(spark):
    some = spark.createDataFrame([(1, 1, [1.0], None)], ROW)
    for rows in (some.limit(0), some):
        assert hard_negatives(rows, F.col("vec_id") == 2).count() == 0


def test_summaries_bound_every_score():
    values = np.random.default_rng(1).integers(-300, 300, (50, 64))
    short = summarise(values)
    scores = values @ values.T
    widths = []
    for means, deviations in (merge(*short), short):
        middle, around = means @ means.T, deviations @ deviations.T
        assert (np.abs(scores - middle) <= around + 1e-6).all()
        widths.append(around.mean())
    assert widths[0] > widths[1]
