"""Delivery survival and nearest sellers: by hand, and against all distances."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tablescrub.plans import logistics, marketplace_sql

from .compare import assert_rows_equal, duck_rows, spark_rows
from .conftest import duck_views


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (logistics.delivery_survival, marketplace_sql.DELIVERY_SURVIVAL),
        (logistics.nearest_sellers, marketplace_sql.NEAREST_SELLERS),
    ],
)
@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_report_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    result = job(spark, path)
    names, expected = duck_rows(duck_views(path), sql)
    assert result.columns == names
    assert_rows_equal(spark_rows(result), expected)


def test_open_orders_count_until_the_end(spark):
    rows = [
        ("a", "2018-10-01 12:00:00", "2018-10-02 11:59:59"),  # day 0
        ("a", "2018-10-01 12:00:00", "2018-10-03 12:00:00"),  # day 2
        ("a", "2018-10-30 00:00:00", None),  # open for 1 day
        ("a", "2018-10-01 00:00:00", "2018-11-05 00:00:00"),  # open for 30 days
        ("a", "2018-10-05 00:00:00", "2018-10-04 00:00:00"),  # delivered before its purchase
        ("a", "2018-10-31 00:00:00", None),  # purchased too late
        (None, "2018-10-01 00:00:00", "2018-10-02 00:00:00"),
        ("b", "2018-10-01 00:00:00", None),
    ]
    orders = spark.createDataFrame(rows, "customer_state string, purchased string, delivered string")
    orders = orders.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("purchased", "delivered")})
    found = {tuple(r)[:4]: r.share_undelivered for r in logistics.undelivered_shares(orders).collect()}
    assert found == {("a", 0, 4, 1): 0.75, ("a", 2, 2, 1): 0.375, (None, 1, 1, 1): 0.0}


def kilometres(a, b):
    (lat, lng), (lat2, lng2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lng2 - lng) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("n_sellers", [0, 3, 60])
def test_nearest_equals_all_distances(spark, n_sellers):
    rng = random.Random(n_sellers)
    places = {f"z{k}": (rng.uniform(-33, 5), rng.uniform(-73, -35)) for k in range(20)}
    places |= {"pole": (90.0, 0.0), "date line": (0.0, 180.0), "far": (20.0, 130.0)}
    sellers = {f"s{k:02}": (rng.uniform(-24, -23), rng.uniform(-47, -46)) for k in range(n_sellers)}
    sellers |= {f"t{k}": places["z0"] for k in range(7) if n_sellers > 3}  # more than five at one point
    found = logistics.nearest(
        spark.createDataFrame([(z, *p) for z, p in places.items()], "customer_zip string, lat double, lng double"),
        spark.createDataFrame([(s, *p) for s, p in sellers.items()], "seller_id string, lat double, lng double"),
    ).collect()
    expected = {}
    for zip_code, point in places.items():
        ranked = sorted((kilometres(point, p), s) for s, p in sellers.items())[:5]
        expected |= {(zip_code, k): s for k, (_, s) in enumerate(ranked, 1)}
    assert {(r.customer_zip, r["rank"]): r.seller_id for r in found} == expected and len(found) == len(expected)
    assert all(math.isclose(r.distance_km, kilometres(places[r.customer_zip], sellers[r.seller_id]), abs_tol=1e-6) for r in found)
