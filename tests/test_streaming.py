"""Streaming cleanings over files arriving in a folder, with restarts between files."""

from __future__ import annotations

import tempfile

import pytest

from tablescrub.plans.tables import layout_ddl
from tablescrub.streaming import (
    read_clean_reviews,
    read_geolocation_audit,
    start_clean_orders,
    start_clean_reviews,
    start_geolocation_audit,
)

REVIEW_SCHEMA = layout_ddl("reviews")
ORDER_SCHEMA = layout_ddl("shop_orders")


def _run_batches(spark, schema, batches, start):
    """Append each batch as new files and run the job once per batch (a restart each time)."""
    root = tempfile.mkdtemp(prefix="tablescrub-stream-")
    inbox, out, progress = f"{root}/in", f"{root}/out", f"{root}/progress"
    for rows in batches:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(inbox)
        source = spark.readStream.schema(schema).parquet(inbox)
        queries = start(source, out, progress)
        for q in queries if isinstance(queries, tuple) else (queries,):
            q.awaitTermination()
            q.stop()
    return out


def _review(rid, score, src_line, answer="2018-01-02 03:04:05"):
    # Made-up review rows; only the fields the cleaning reads matter.
    return (rid, "o1", score, "title", "message", "2018-01-01 00:00:00", answer, src_line)


def test_earlier_review_arriving_later_replaces_the_kept_row(spark):
    batches = [
        [_review("r1", 3.0, 10), _review("r2", 4.5, 11)],
        [_review("r1", 5.0, 2), _review("r3", 1.0, 12, answer="unknown")],
        [_review("r1", 1.0, 30), _review("r2", 2.0, 40)],
    ]
    out = _run_batches(
        spark, REVIEW_SCHEMA, batches,
        lambda s, o, c: start_clean_reviews(s, o, c, available_now=True),
    )
    got = {r.review_id: (r.review_score, r.src_line, r.review_answer_timestamp) for r in
           read_clean_reviews(spark, out).collect()}
    assert {k: v[:2] for k, v in got.items()} == {"r1": (5, 2), "r2": (4, 11), "r3": (1, 12)}
    assert got["r3"][2] is None


def test_missing_score_stops_the_review_stream(spark):
    batches = [[_review("r1", 3.0, 1), _review("r2", None, 2)]]
    with pytest.raises(Exception):
        _run_batches(
            spark, REVIEW_SCHEMA, batches,
            lambda s, o, c: start_clean_reviews(s, o, c, available_now=True),
        )


def _order(oid, purchase, approved="2018-01-01 09:05:00"):
    # Made-up order rows with clean and dirty time texts.
    return (oid, "c1", "delivered", purchase, approved, None, None, "2018-01-20 00:00:00")


def test_order_copies_are_removed_across_batches(spark):
    batches = [
        [_order("o1", "2018-01-01 08:00:00"), _order("o2", "not a date")],
        [_order("o1", "2018-01-01 08:00:00"), _order("o3", "2018-1-2 3:04:05")],
        [_order("o3", "2018-1-2 3:04:05", approved="2018-01-01 9:05:00"), _order("o4", None)],
    ]
    out = _run_batches(
        spark, ORDER_SCHEMA, batches,
        lambda s, o, c: start_clean_orders(s, o, c, available_now=True),
    )
    rows = spark.read.parquet(out).collect()
    assert sorted(r.order_id for r in rows) == ["o1", "o3", "o3"]
    assert {r.order_purchase_timestamp_clean for r in rows if r.order_id == "o3"} == {
        "2018-01-02 03:04:05"
    }


def test_running_audit_counts_copies_across_batches(spark):
    nan = float("nan")
    batches = [
        [("01000", 1.0, 2.0, "a", "SP"), ("01000", None, 2.0, "a", "SP")],
        [("01000", 1.0, 2.0, "a", "SP"), ("01000", nan, 2.0, "a", "SP")],
        [("02000", None, None, None, "RJ")],
    ]
    schema = layout_ddl("geolocation")
    out = _run_batches(
        spark, schema, batches,
        lambda s, o, c: start_geolocation_audit(s, o, c, available_now=True),
    )
    row = read_geolocation_audit(spark, out, 5).first()
    assert tuple(row) == (5, 5, 5, 2)
