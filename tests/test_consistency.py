"""Cross-table reports on small hand-made tables with odd rows."""

from __future__ import annotations

from tablescrub.plans.consistency import (
    city_spelling_variants,
    order_line_orphans,
    orders_per_person,
    payment_reconciliation,
)
from tablescrub.plans.tables import layout_ddl

NAN = float("nan")


def _line(oid, item, pid, sid, price, freight):
    # Made-up order lines.
    return (oid, item, pid, sid, "2018-01-05 00:00:00", price, freight)


def _order(oid, cid, purchase):
    # Made-up order headers.
    return (oid, cid, "delivered", purchase, None, None, None, "2018-01-20 00:00:00")


def test_orphans_flag_each_missing_reference(spark):
    lines = spark.createDataFrame(
        [_line("o1", 1, "p1", "s1", 10.0, 1.0), _line("o2", 1, "p2", "s9", 5.0, None),
         _line("o3", 1, "p1", "s1", 1.0, 0.0), _line(None, 1, "p1", "s1", 1.0, 0.0)],
        layout_ddl("order_lines"),
    )
    orders = spark.createDataFrame(
        [_order("o1", "c1", "2018-01-01 08:00:00"), _order("o2", "c1", "2018-01-01 08:00:00"),
         _order("o3", "c2", "not a date")],
        layout_ddl("shop_orders"),
    )
    products = spark.createDataFrame(
        [("p1", "x", 1, 1, 1, 1.0, 1.0, 1.0, 1.0), ("p2", "x", None, 1, 1, 1.0, 1.0, 1.0, 1.0)],
        layout_ddl("products"),
    )
    sellers = spark.createDataFrame([("s1", "01000", "a", "SP")], layout_ddl("sellers"))
    got = {(r.order_id, r.missing_order, r.missing_product, r.missing_seller)
           for r in order_line_orphans(lines, orders, products, sellers, max_broadcast_rows=0).collect()}
    assert got == {("o2", False, True, True), ("o3", True, False, False), (None, True, False, False)}


def test_reconciliation_removes_copies_and_reports_one_sided_orders(spark):
    lines = spark.createDataFrame(
        [_line("o1", 1, "p", "s", 10.0, 2.0), _line("o1", 1, "p", "s", 10.0, 2.0),
         _line("o1", 2, "p", "s", 5.0, NAN), _line("o2", 1, "p", "s", 3.0, 0.0)],
        layout_ddl("order_lines"),
    )
    payments = spark.createDataFrame(
        [("o1", 1, "boleto", 1, 17.0), ("o1", 1, "boleto", 1, 17.0), ("o2", 1, "voucher", 1, 2.0),
         ("o3", 1, "voucher", 1, 4.0)],
        layout_ddl("payments"),
    )
    got = {r.order_id: (r.n_lines, r.billed, r.n_payments, r.paid)
           for r in payment_reconciliation(lines, payments).collect()}
    assert set(got) == {"o2", "o3"}
    assert got["o2"] == (1, 3.0, 1, 2.0) and got["o3"] == (0, 0.0, 1, 4.0)


def test_orders_per_person_counts_each_order_once(spark):
    orders = spark.createDataFrame(
        [_order("o1", "c1", "2018-01-01 08:00:00"), _order("o1", "c1", "2018-01-01 08:00:00"),
         _order("o2", "c2", "2018-1-2 3:04:05"), _order("o3", "c2", None)],
        layout_ddl("shop_orders"),
    )
    customers = spark.createDataFrame(
        [("c1", "u1", "01000", "a", "SP"), ("c1", "u1", "01000", "a", "SP"),
         ("c2", "u1", "01000", "a", "SP"), ("c3", "u2", None, None, "RJ")],
        layout_ddl("customers"),
    )
    got = {r.customer_unique_id: (r.n_customer_ids, r.n_orders)
           for r in orders_per_person(orders, customers).collect()}
    assert got == {"u1": (2, 2), "u2": (1, 0)}


def test_city_variants_fold_accents_case_spaces_and_state_suffix(spark):
    # Made-up place names.
    sellers = spark.createDataFrame(
        [("s1", "01000", "São Paulo", "SP"), ("s2", "01000", "sao  paulo / sp", "SP"),
         ("s3", "01000", "sao paulo", "SP"), ("s4", "01000", "sao paulo", "RJ"), ("s5", "01000", None, "SP")],
        layout_ddl("sellers"),
    )
    rows = city_spelling_variants({"sellers": sellers}).collect()
    assert {(r.state, r.city_key, r.spelling, r.n_rows, r.n_spellings) for r in rows} == {
        ("SP", "sao paulo", "São Paulo", 1, 3),
        ("SP", "sao paulo", "sao  paulo / sp", 1, 3),
        ("SP", "sao paulo", "sao paulo", 1, 3),
    }
