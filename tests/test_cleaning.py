"""The cleaning pipelines' ordering rules on small hand-made tables."""

from __future__ import annotations

import pytest

from tablescrub.plans import clean_complete_unique, clean_orders, clean_reviews
from tablescrub.plans.tables import layout_ddl


def _order(oid, approved):
    # Made-up order rows; only the time spellings differ.
    return (oid, "c1", "delivered", "2018-01-01 08:00:00", approved, None, None, "2018-01-20 00:00:00")


def test_orders_spelled_differently_both_survive(spark):
    raw = spark.createDataFrame(
        [_order("o1", "2018-01-01 9:05:00"), _order("o1", "2018-01-01 09:05:00"),
         _order("o1", "2018-01-01 09:05:00")],
        layout_ddl("shop_orders"),
    )
    result = clean_orders(raw)
    rows = result.table.collect()
    assert len(rows) == 2
    assert {r.order_approved_at_clean for r in rows} == {"2018-01-01 09:05:00"}
    dup = {r.stage: r.n_duplicate for r in result.reports["duplicates"].collect()}
    assert dup == {"raw": 1, "deduplicated": 0}


def _review(rid, score, src_line):
    # Made-up review rows.
    return (rid, "o1", score, None, None, "2018-01-01 00:00:00", "2018-01-02 10:00:00", src_line)


def test_missing_score_in_a_row_that_would_be_dropped_still_fails(spark):
    raw = spark.createDataFrame(
        [_review("r1", 4.0, 1), _review("r1", None, 2)], layout_ddl("reviews")
    )
    with pytest.raises(ValueError):
        clean_reviews(raw)


def test_first_row_wins_over_a_better_later_score(spark):
    raw = spark.createDataFrame(
        [_review("r1", 2.0, 1), _review("r1", 5.0, 2), _review("r2", 4.5, 3)], layout_ddl("reviews")
    )
    rows = clean_reviews(raw).table.collect()
    assert [(r.review_id, r.review_score, r.src_line) for r in rows] == [("r2", 4, 3), ("r1", 2, 1)]
    assert rows[0].review_creation_date is not None


def test_complete_unique_steps_commute_and_are_idempotent(spark):
    nan = float("nan")
    rows = [("p1", 1.0), ("p1", 1.0), ("p2", None), ("p3", nan), ("p4", 0.0), ("p4", 0.0)]
    raw = spark.createDataFrame(rows, "id string, w double")
    once = clean_complete_unique(raw).table
    assert sorted(tuple(r) for r in once.collect()) == [("p1", 1.0), ("p4", 0.0)]
    again = clean_complete_unique(once).table
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in once.collect())
    counts = {r.stage: (r.n_rows, r.n_null, r.n_duplicate)
              for r in clean_complete_unique(raw).stage_counts("t").collect()}
    assert counts == {"raw": (6, 2, 2), "no_nulls": (4, 0, 2), "deduplicated": (2, 0, 0)}
