"""Cross-table consistency reports: dangling references and spelling variants.

These checks run before the cleaned tables are joined for analysis. They only
read keys and counts, so each is a few partial aggregates and joins against
small key tables; a key table is broadcast only after a bounded row count
shows it is small, and otherwise the join shuffles both sides (adaptive
execution then splits the partition of a hot key such as a best-selling
product).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.missing import col, comparable_of
from ..functions.text import place_key
from ..functions.timestamps import parses
from ..operators.lookup import BROADCAST_MAX_ROWS, lookup_fits_broadcast
from ..operators.rows import complete_rows
from .tables import CUSTOMERS, GEOLOCATION, ORDER_PURCHASE_TIME, SELLERS


def _flag_missing(
    df: DataFrame, keys: DataFrame, key: str, name: str, max_broadcast_rows: int
) -> DataFrame:
    """Add ``name``: true when ``df``'s ``key`` is not among ``keys`` (a ``NULL`` key counts as missing)."""
    marker = f"_has_{name}"
    present = keys.select(col(key)).distinct().withColumn(marker, F.lit(True))
    if lookup_fits_broadcast(present, max_broadcast_rows):
        present = F.broadcast(present)
    joined = df.join(present, on=key, how="left")
    return joined.withColumn(name, F.col(marker).isNull()).drop(marker)


def order_line_orphans(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Order lines whose order, product or seller is missing from the cleaned tables.

    The cleaned orders hold exactly the raw order ids with a parseable purchase
    time (deduplication removes copies, never ids); the cleaned products and
    sellers hold the ids of their complete rows. So only those key sets are
    built, without running the cleanings. One output row per order-line row
    with at least one dangling reference, with ``missing_order``,
    ``missing_product`` and ``missing_seller``.
    """
    order_keys = orders.where(parses(col(ORDER_PURCHASE_TIME))).select("order_id")
    product_keys = products.where(complete_rows(products)).select("product_id")
    seller_keys = sellers.where(complete_rows(sellers)).select("seller_id")
    out = _flag_missing(lines, order_keys, "order_id", "missing_order", max_broadcast_rows)
    out = _flag_missing(out, product_keys, "product_id", "missing_product", max_broadcast_rows)
    out = _flag_missing(out, seller_keys, "seller_id", "missing_seller", max_broadcast_rows)
    flags = ["missing_order", "missing_product", "missing_seller"]
    return out.where(F.col(flags[0]) | F.col(flags[1]) | F.col(flags[2])).select(
        *[col(c) for c in lines.columns], *flags
    )


# Where each table keeps its place names.
CITY_COLUMNS = {
    GEOLOCATION: ("geolocation_city", "geolocation_state"),
    CUSTOMERS: ("customer_city", "customer_state"),
    SELLERS: ("seller_city", "seller_state"),
}


def city_spelling_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Place names that fold to the same key within a state but are spelled differently.

    One row per table, state, folded city key and spelling, for keys with at
    least two spellings: ``n_rows`` counts the rows with that spelling and
    ``n_spellings`` the spellings of the key. Spellings are counted with a
    partial aggregate first; the window then runs over those few rows per key.
    """
    parts = []
    for name, (city, state) in CITY_COLUMNS.items():
        if name not in tables:
            continue
        df = tables[name].where(col(city).isNotNull())
        parts.append(
            df.select(
                F.lit(name).alias("table_name"),
                col(state).alias("state"),
                place_key(col(city)).alias("city_key"),
                col(city).alias("spelling"),
            )
        )
    names = parts[0]
    for p in parts[1:]:
        names = names.unionByName(p)
    counted = names.groupBy("table_name", "state", "city_key", "spelling").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    per_key = Window.partitionBy("table_name", "state", "city_key")
    with_n = counted.withColumn("n_spellings", F.count(F.lit(1)).over(per_key))
    return with_n.where(F.col("n_spellings") > 1)


def orders_per_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person (``customer_unique_id``): their customer ids and their cleaned orders.

    A person can order under several customer ids. The cleaned orders are the
    raw order ids with a parseable purchase time; each is counted once however
    many raw copies it has. The join of order keys to the customer mapping is
    an ordinary shuffled join on ``customer_id`` (one mapping row per id, so no
    key is hot); the counts per person are partial aggregates. Persons without
    a cleaned order get ``n_orders`` 0; orders whose customer id is unknown are
    not counted.
    """
    people = customers.select("customer_id", "customer_unique_id").where(
        F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull()
    ).distinct()
    order_keys = (
        orders.where(parses(col(ORDER_PURCHASE_TIME)))
        .select("order_id", "customer_id")
        .where(F.col("order_id").isNotNull())
        .distinct()
    )
    per_person_orders = (
        order_keys.join(people, on="customer_id")
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").alias("n_orders"))
    )
    per_person_ids = people.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n_customer_ids")
    )
    out = per_person_ids.join(per_person_orders, on="customer_unique_id", how="left")
    return out.select(
        "customer_unique_id",
        "n_customer_ids",
        F.coalesce(F.col("n_orders"), F.lit(0)).cast("long").alias("n_orders"),
    )


# Paid and billed amounts closer than this are taken as equal (half a cent).
AMOUNT_TOLERANCE = 0.005


def payment_reconciliation(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments do not add up to what their lines bill.

    Copies are removed first by each table's key (an order line is identified
    by ``order_id`` and ``order_item_id``, a payment by ``order_id`` and
    ``payment_sequential``). Billed is the sum of price plus freight (a
    missing freight counts as 0); paid is the sum of payment values. Both are
    summed per order with partial aggregates and the two small per-order
    tables meet in one full outer join, so an order with lines but no
    payments, or the reverse, is reported too. One row per order whose paid
    and billed amounts differ by more than half a cent.
    """
    freight = F.coalesce(comparable_of(lines, "freight_value"), F.lit(0.0))
    billed = (
        lines.dropDuplicates(["order_id", "order_item_id"])
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.col("price") + freight).alias("billed"),
        )
    )
    paid = (
        payments.dropDuplicates(["order_id", "payment_sequential"])
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n_payments"), F.sum("payment_value").alias("paid"))
    )
    both = billed.join(paid, on="order_id", how="full_outer").select(
        "order_id",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("billed", F.lit(0.0)).alias("billed"),
        F.coalesce("n_payments", F.lit(0)).cast("long").alias("n_payments"),
        F.coalesce("paid", F.lit(0.0)).alias("paid"),
    )
    both = both.withColumn("difference", F.col("paid") - F.col("billed"))
    return both.where(F.abs(F.col("difference")) > AMOUNT_TOLERANCE)
