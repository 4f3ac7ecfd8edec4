"""The marketplace exports the pipelines work on: names, key columns and loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GEOLOCATION = "geolocation"
CUSTOMERS = "customers"
ORDER_LINES = "order_lines"
PAYMENTS = "payments"
PRODUCTS = "products"
SELLERS = "sellers"
ORDERS = "shop_orders"
REVIEWS = "reviews"
CATEGORY_NAMES = "category_names"

# Tables only profiled, tables cleaned, and the order the full run takes them in.
AUDITED_TABLES = (GEOLOCATION, CUSTOMERS, ORDER_LINES, PAYMENTS)
CLEANED_TABLES = (PRODUCTS, SELLERS, ORDERS, REVIEWS)
RAW_TABLES = AUDITED_TABLES + CLEANED_TABLES

# The five order times, in table order.
ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
ORDER_PURCHASE_TIME = "order_purchase_timestamp"

REVIEW_TIME_COLUMNS = ("review_creation_date", "review_answer_timestamp")
REVIEW_COMMENT_COLUMNS = ("review_comment_title", "review_comment_message")
REVIEW_ID = "review_id"
REVIEW_SCORE = "review_score"
# Position of a review in its export file; file order is ascending.
REVIEW_FILE_ORDER = "src_line"

FREIGHT_VALUE = "freight_value"
SHIPPING_LIMIT_TIME = "shipping_limit_date"


def load_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the export ``name`` stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, source_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {n: load_table(spark, source_dir, n) for n in names}


# Column layouts of the exports, in file order: the Spark SQL type of each column.
EXPORT_LAYOUTS = {
    GEOLOCATION: (
        ("geolocation_zip_code_prefix", "string"),
        ("geolocation_lat", "double"),
        ("geolocation_lng", "double"),
        ("geolocation_city", "string"),
        ("geolocation_state", "string"),
    ),
    CUSTOMERS: (
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "string"),
        ("customer_city", "string"),
        ("customer_state", "string"),
    ),
    ORDERS: (
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        *[(c, "string") for c in ORDER_TIME_COLUMNS],
    ),
    ORDER_LINES: (
        ("order_id", "string"),
        ("order_item_id", "bigint"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("shipping_limit_date", "string"),
        ("price", "double"),
        ("freight_value", "double"),
    ),
    PAYMENTS: (
        ("order_id", "string"),
        ("payment_sequential", "bigint"),
        ("payment_type", "string"),
        ("payment_installments", "bigint"),
        ("payment_value", "double"),
    ),
    PRODUCTS: (
        ("product_id", "string"),
        ("product_category_name", "string"),
        ("product_name_length", "bigint"),
        ("product_description_length", "bigint"),
        ("product_photos_qty", "bigint"),
        ("product_weight_g", "double"),
        ("product_length_cm", "double"),
        ("product_height_cm", "double"),
        ("product_width_cm", "double"),
    ),
    SELLERS: (
        ("seller_id", "string"),
        ("seller_zip_code_prefix", "string"),
        ("seller_city", "string"),
        ("seller_state", "string"),
    ),
    REVIEWS: (
        ("review_id", "string"),
        ("order_id", "string"),
        ("review_score", "double"),
        ("review_comment_title", "string"),
        ("review_comment_message", "string"),
        ("review_creation_date", "string"),
        ("review_answer_timestamp", "string"),
        ("src_line", "bigint"),
    ),
    CATEGORY_NAMES: (
        ("product_category_name", "string"),
        ("product_category_name_english", "string"),
    ),
}


def layout_ddl(name: str) -> str:
    """The layout of export ``name`` as a Spark DDL schema string."""
    return ", ".join(f"`{c}` {t}" for c, t in EXPORT_LAYOUTS[name])
