"""Plan shape and invariance: no Python in the plans, filters in the scan, stable results."""

from __future__ import annotations

import pytest

from tablescrub.plans import jobs
from tablescrub.plans.tables import load_table

from .compare import assert_rows_equal, spark_rows

PLAN_JOBS = [
    "drop_nulls_any",
    "drop_nulls_subset",
    "duplicate_flag",
    "dedup_rows",
    "dedup_by_key",
    "head",
    "top_k",
    "describe_table",
    "describe_text_columns",
    "audit_geolocation",
    "timestamp_parse_failures",
    "translate_categories",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_in_plans(spark, tables_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_null_filter_reaches_the_scan(spark, tables_dir):
    plan = _plan(jobs.drop_nulls_subset(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(order_purchase_timestamp)]" in plan


def test_head_and_top_k_do_not_sort_everything(spark, tables_dir):
    assert "TakeOrderedAndProject" in _plan(jobs.head(spark, tables_dir))
    assert "TakeOrderedAndProject" in _plan(jobs.top_k(spark, tables_dir))


def test_profiles_read_only_needed_columns(spark, tables_dir):
    from tablescrub.operators import describe_column

    df = describe_column(load_table(spark, tables_dir, "order_lines"), "freight_value")
    plan = _plan(df)
    assert "ReadSchema: struct<freight_value:double>" in plan


INVARIANT_JOBS = ["clean_orders", "clean_reviews", "duplicate_flag", "describe_column", "audit_customers"]


@pytest.mark.parametrize("name", INVARIANT_JOBS)
def test_results_do_not_depend_on_time_zone_or_partitions(spark, odd_dir, name):
    baseline = spark_rows(getattr(jobs, name)(spark, odd_dir))
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        changed = spark_rows(getattr(jobs, name)(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert_rows_equal(changed, baseline, ordered=name == "clean_reviews")


@pytest.mark.parametrize("max_keys", [0, 1000])
def test_merge_keeps_first_row_per_key_and_is_idempotent(spark, max_keys):
    import tempfile

    from tablescrub.plans.upsert import merge_new_keys

    target = tempfile.mkdtemp(prefix="tablescrub-merge-") + "/target"
    first = spark.createDataFrame([("a", 1), ("b", 2), (None, 4)], "id string, pos long")
    second = spark.createDataFrame([("b", 9), ("c", 3), (None, 5)], "id string, pos long")
    merge_new_keys(spark, target, first, "id", max_keys)
    merge_new_keys(spark, target, second, "id", max_keys)
    again = merge_new_keys(spark, target, second, "id", max_keys)
    assert sorted(map(tuple, again.collect()), key=str) == [("a", 1), ("b", 2), ("c", 3), (None, 4)]


def test_schema_check_lists_every_unusable_column(spark, tables_dir):
    from pyspark.sql import functions as F

    from tablescrub.plans.reports import schema_check

    tables = {
        "shop_orders": load_table(spark, tables_dir, "shop_orders").drop("order_approved_at"),
        "reviews": load_table(spark, tables_dir, "reviews").withColumn(
            "review_score", F.col("review_score").cast("string")
        ),
        "order_lines": load_table(spark, tables_dir, "order_lines"),
    }
    with pytest.raises(ValueError) as failure:
        schema_check(spark, tables)
    message = str(failure.value)
    assert "shop_orders.order_approved_at" in message and "reviews.review_score" in message
    report = schema_check(spark, tables, fail=False)
    assert sorted(r.column_name for r in report.where("NOT ok").collect()) == [
        "order_approved_at", "review_score",
    ]
