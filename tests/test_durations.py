"""Delivery and answer durations against figures worked out by hand."""

from __future__ import annotations

from tablescrub.plans import jobs
from tablescrub.plans.tables import layout_ddl


def test_delivery_hours_per_status_and_month(spark, tmp_path):
    day = "2018-03-01 00:00:00"
    rows = [
        ("o1", "c", "delivered", "2018-01-01 00:00:00", None, "2018-01-01 02:00:00", "2018-01-01 10:00:00", day),
        ("o1", "c", "delivered", "2018-1-1 0:00:00", None, "2018-01-01 02:00:00", "2018-01-01 10:00:00", day),
        ("o2", "c", "delivered", "2018-01-31 23:00:00", None, "2018-02-01 03:00:00", "junk", day),
        ("o3", "c", "shipped", "2018-02-01 00:00:00", None, "2018-02-01 00:30:00", None, day),
        ("o4", "c", "shipped", None, None, "2018-02-01 00:30:00", None, day),
    ]
    spark.createDataFrame(rows, layout_ddl("shop_orders")).write.parquet(f"{tmp_path}/shop_orders.parquet")
    found = sorted(map(tuple, jobs.delivery_durations(spark, str(tmp_path)).collect()))
    assert found == [
        ("delivered", "2018-01", "to_carrier", 2, 3.0, 2.0, 2.5, 3.0, 3.5, 4.0),
        ("delivered", "2018-01", "to_customer", 1, 10.0, 10.0, 10.0, 10.0, 10.0, 10.0),
        ("shipped", "2018-02", "to_carrier", 1, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5),
    ]


def test_answer_hours_per_score(spark, tmp_path):
    start = "2018-01-01 00:00:00"
    rows = [
        ("r1", "o", 4.5, None, None, start, "2018-01-01 01:00:00", 1),
        ("r2", "o", 4.0, None, None, start, "2018-01-01 03:00:00", 2),
        ("r2", "o", 4.0, None, None, start, "2018-01-09 00:00:00", 3),
        ("r3", "o", 1.0, None, None, start, "unknown", 4),
        ("r4", "o", 2.0, None, None, start, "2018-1-2 0:00:00", 5),
    ]
    spark.createDataFrame(rows, layout_ddl("reviews")).write.parquet(f"{tmp_path}/reviews.parquet")
    found = sorted(map(tuple, jobs.review_answer_delay(spark, str(tmp_path)).collect()))
    assert found == [(2, 1, 24.0, None, 24.0, 24.0, 24.0, 24.0, 24.0), (4, 2, 2.0, 2**0.5, 1.0, 1.5, 2.0, 2.5, 3.0)]
