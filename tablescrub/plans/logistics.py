"""Reports for planning deliveries: how long orders take in each state, and which sellers are near.

Each job takes ``(spark, source_dir)`` and builds on the tables of :mod:`.marketplace`.
"""

from __future__ import annotations

from math import pi, sin

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import output_path
from .marketplace import EARTH_RADIUS_KM, ZIP, order_table, zip_coordinates
from .output import write_table
from .tables import CUSTOMERS, ORDER_PURCHASE_TIME, SELLERS, load_table

#: The exports know nothing from this day on.
OBSERVED_UNTIL = "2018-10-31"
NEAREST = 5
#: Sellers are first looked for within this distance, then within three times as much, and so on.
FIRST_RADIUS_KM, WIDER = 20.0, 3


def undelivered_shares(orders: DataFrame, until: str = OBSERVED_UNTIL) -> DataFrame:
    """The share of ``orders`` still undelivered after each day, by ``customer_state`` (Kaplan-Meier estimate).

    ``orders`` has the columns ``customer_state``, ``purchased`` and
    ``delivered``. Those not delivered before ``until`` are known to last until
    then and count as open up to that day, not as delivered. Orders purchased
    later or delivered before their purchase are left out.
    """
    end = F.lit(until).cast("timestamp_ntz")
    known = orders.where((F.col("purchased") < end) & (F.col("delivered").isNull() | (F.col("delivered") >= F.col("purchased"))))
    finished = F.coalesce(F.col("delivered") < end, F.lit(False))
    day = F.timestamp_diff("DAY", F.col("purchased"), F.when(finished, F.col("delivered")).otherwise(end)).cast("int")
    # From here on there is a row per state and day, however many orders there are.
    days = known.groupBy("customer_state", day.alias("day")).agg(F.count("*").alias("n"), F.count_if(finished).alias("n_delivered"))
    by_state = Window.partitionBy("customer_state")
    days = days.withColumn("n_open", F.sum("n").over(by_state.orderBy(F.desc("day")))).where("n_delivered > 0")
    left = F.product(1 - F.col("n_delivered") / F.col("n_open")).over(by_state.orderBy("day"))
    return days.select("customer_state", "day", "n_open", "n_delivered", left.alias("share_undelivered"))


def delivery_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each state, the share of orders still undelivered after each day; open orders count as unfinished."""
    orders = order_table(spark, source_dir).where("order_status NOT IN ('canceled', 'unavailable')")
    return undelivered_shares(
        orders.select(
            "customer_state",
            F.col(ORDER_PURCHASE_TIME).alias("purchased"),
            F.col("order_delivered_customer_date").alias("delivered"),
        )
    )


def _cells(side: float) -> list[Column]:
    """A point's cell in a grid of cubes around the globe, whose radius is 1."""
    lat, lng = F.radians("lat"), F.radians("lng")
    place = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return [F.floor(x / side).cast("int") for x in place]


def nearest(places: DataFrame, sellers: DataFrame, n: int = NEAREST) -> DataFrame:
    """The ``n`` closest ``sellers`` (seller_id, lat, lng) of each of ``places`` (customer_zip, lat, lng).

    Within a radius, only points in neighbouring cells of a grid are compared.
    Places with fewer than ``n`` sellers there are tried again with a wider
    radius, at last with the whole globe. Equal distances go by ``seller_id``.
    """
    spark = places.sparkSession
    path = output_path(spark, "nearest-sellers")
    # No more than n sellers at one point can be among the closest.
    at_point = F.row_number().over(Window.partitionBy("lat", "lng").orderBy("seller_id"))
    sellers = write_table(sellers.withColumn("at_point", at_point).where(F.col("at_point") <= n).drop("at_point"), f"{path}/sellers")
    open_places, found, radius = write_table(places, f"{path}/places"), [], FIRST_RADIUS_KM
    closest = Window.partitionBy("customer_zip").orderBy("distance_km", "seller_id")
    while True:
        whole = radius >= pi * EARTH_RADIUS_KM
        side = 2.0 if whole else 2 * sin(radius / EARTH_RADIUS_KM / 2) * (1 + 1e-9)  # the chord of the radius
        here = _cells(side)
        around = open_places
        for axis, cell in zip("xyz", here):
            around = around.withColumn(axis, F.explode(F.array(cell - 1, cell, cell + 1)))
        offered = sellers.select(
            "seller_id", F.radians("lat").alias("lat_s"), F.radians("lng").alias("lng_s"), *[c.alias(a) for a, c in zip("xyz", here)]
        )
        lat, lng = F.radians("lat"), F.radians("lng")
        half = [F.pow(F.sin((a - F.col(b)) / 2), 2) for a, b in ((lat, "lat_s"), (lng, "lng_s"))]
        haversine = half[0] + F.cos("lat_s") * F.cos(lat) * half[1]
        distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
        pairs = around.join(offered, ["x", "y", "z"]).select("customer_zip", "seller_id", distance.alias("distance_km"))
        ranked = pairs.where(F.lit(whole) | (F.col("distance_km") <= radius)).withColumn("rank", F.row_number().over(closest))
        ranked = write_table(ranked.where(F.col("rank") <= n), f"{path}/{len(found)}")
        if whole:
            found.append(ranked)
            break
        full = ranked.where(F.col("rank") == n).select("customer_zip")
        found.append(ranked.join(full, "customer_zip", "left_semi"))
        open_places = open_places.join(full, "customer_zip", "left_anti")
        if open_places.isEmpty():
            break
        radius *= WIDER
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    return every.select("customer_zip", "rank", "seller_id", "distance_km")


def nearest_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five sellers closest to each customer postal prefix, by the prefixes' mean points."""
    points = write_table(zip_coordinates(spark, source_dir).where("n_points > 0"), output_path(spark, "zip_coordinates"))
    points = points.select(F.col(ZIP).alias("zip"), "lat", "lng")
    prefixes = load_table(spark, source_dir, CUSTOMERS).select(F.col("customer_zip_code_prefix").alias("zip")).distinct()
    sellers = load_table(spark, source_dir, SELLERS).groupBy("seller_id").agg(F.min("seller_zip_code_prefix").alias("zip"))
    return nearest(prefixes.join(points, "zip").withColumnRenamed("zip", "customer_zip"), sellers.join(points, "zip").drop("zip"))
