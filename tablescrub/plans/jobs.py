"""Ready-to-run jobs over a folder of marketplace exports stored as Parquet.

Each job takes a session and the folder holding ``<table>.parquet`` files and
returns a DataFrame. Jobs whose purpose includes a written table or a side
report write it to a fresh folder under the session's checkpoint root
(``spark.checkpoint.dir``) and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import cast_int_column, score_check_counts
from ..functions.missing import col
from ..functions.timestamps import format_timestamp, parse_timestamp
from ..operators import columns as column_ops
from ..operators import describe as describe_ops
from ..operators import order as order_ops
from ..operators import profile as profile_ops
from ..operators import rows as row_ops
from ..operators.lookup import attach_lookup
from ..session import output_path
from . import cleaning, consistency, quality, reports, runs
from .output import write_table
from .tables import (
    CATEGORY_NAMES,
    CUSTOMERS,
    FREIGHT_VALUE,
    GEOLOCATION,
    ORDER_LINES,
    ORDER_TIME_COLUMNS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RAW_TABLES,
    REVIEW_COMMENT_COLUMNS,
    REVIEW_FILE_ORDER,
    REVIEW_ID,
    REVIEW_SCORE,
    REVIEW_TIME_COLUMNS,
    REVIEWS,
    SELLERS,
    load_table,
    load_tables,
)

# ---------------------------------------------------------------- row operators


def drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews without the two free-text comment columns."""
    return column_ops.drop_columns(load_table(spark, source_dir, REVIEWS), REVIEW_COMMENT_COLUMNS)


def drop_nulls_any(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with no missing cell in any column; copies stay."""
    return row_ops.drop_nulls(load_table(spark, source_dir, PRODUCTS))


def drop_nulls_subset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders whose purchase-time text is present (not parsed)."""
    orders = load_table(spark, source_dir, ORDERS)
    return row_ops.drop_nulls(orders, ["order_purchase_timestamp"])


def duplicate_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every geolocation row, flagged when it repeats an earlier equal row."""
    return row_ops.duplicate_flag(load_table(spark, source_dir, GEOLOCATION))


def dedup_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers with exact duplicate rows removed."""
    return row_ops.dedup_rows(load_table(spark, source_dir, SELLERS))


def dedup_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first review, in file order, of each review id."""
    reviews = load_table(spark, source_dir, REVIEWS)
    return row_ops.dedup_by_key(reviews, REVIEW_ID, order_by=REVIEW_FILE_ORDER)


def dedup_by_key_dropped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews that first-per-id deduplication discards, with the kept row's file position.

    Written as a side output next to the deduplicated reviews.
    """
    reviews = load_table(spark, source_dir, REVIEWS)
    dropped = row_ops.dedup_by_key_dropped(reviews, REVIEW_ID, order_by=REVIEW_FILE_ORDER)
    return write_table(dropped, output_path(spark, "dedup_by_key_dropped"))


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each geolocation row occurring more than once, with its number of copies."""
    return row_ops.duplicate_groups(load_table(spark, source_dir, GEOLOCATION))


def head(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five reviews in file order."""
    return order_ops.head(load_table(spark, source_dir, REVIEWS), REVIEW_FILE_ORDER, 5)


def sort_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """All reviews by score, highest first, ties in file order."""
    reviews = load_table(spark, source_dir, REVIEWS)
    return order_ops.sort_rows(reviews, REVIEW_SCORE, REVIEW_FILE_ORDER)


def select_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """The freight value column of the order lines, the input of the freight summary."""
    return profile_ops.select_column(load_table(spark, source_dir, ORDER_LINES), FREIGHT_VALUE)


# ------------------------------------------------------------------ conversions


def assign_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders with the five time columns replaced in place by their parsed timestamps."""
    orders = load_table(spark, source_dir, ORDERS)
    return column_ops.assign_columns(orders, ORDER_TIME_COLUMNS, parse_timestamp)



def parse_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews with both date texts parsed; the per-column parse failures are written as a report."""
    reviews = load_table(spark, source_dir, REVIEWS)
    failures = reports.time_parse_counts({REVIEWS: (reviews, REVIEW_TIME_COLUMNS)})
    write_table(failures, output_path(spark, "parse_timestamps_failures"))
    return cleaning.parse_time_columns(reviews, REVIEW_TIME_COLUMNS)


def format_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders plus zero-padded text copies of the five times."""
    orders = load_table(spark, source_dir, ORDERS)
    parsed = orders.select(
        *[col(n) for n in orders.columns],
        *[parse_timestamp(col(n)).alias(f"_ts_{i}") for i, n in enumerate(ORDER_TIME_COLUMNS)],
    )
    return parsed.select(
        *[col(n) for n in orders.columns],
        *[
            format_timestamp(F.col(f"_ts_{i}")).alias(f"{n}{cleaning.CLEAN_SUFFIX}")
            for i, n in enumerate(ORDER_TIME_COLUMNS)
        ],
    )


def cast_int_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews with the score cast to bigint; any missing or infinite score fails the job now."""
    return cast_int_column(load_table(spark, source_dir, REVIEWS), REVIEW_SCORE, validate=True)


def review_score_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: how many scores are missing, infinite or fractional, and whether the cast succeeds."""
    return score_check_counts(load_table(spark, source_dir, REVIEWS), REVIEW_SCORE)


def timestamp_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per parsed time column: missing values, values that fail to parse and values that parse."""
    tables = load_tables(spark, source_dir, (ORDERS, REVIEWS, ORDER_LINES))
    return reports.time_parse_counts(reports.default_time_columns(tables))


# ---------------------------------------------------------------------- profiles


def table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns of the geolocation table."""
    return profile_ops.table_shape(load_table(spark, source_dir, GEOLOCATION))


def column_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the raw orders with their types and non-null counts."""
    return profile_ops.column_info(load_table(spark, source_dir, ORDERS))


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of the raw orders, before parsing."""
    return profile_ops.null_counts(load_table(spark, source_dir, ORDERS))


def null_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing cells of the geolocation table."""
    return profile_ops.null_total(load_table(spark, source_dir, GEOLOCATION))


def null_mask(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customers table as booleans: is each cell missing?"""
    return profile_ops.null_mask(load_table(spark, source_dir, CUSTOMERS))


def duplicate_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus copies of repeated rows in the customers table."""
    return profile_ops.duplicate_count(load_table(spark, source_dir, CUSTOMERS))


def duplicate_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines that are first copies versus repeats."""
    return profile_ops.duplicate_histogram(load_table(spark, source_dir, ORDER_LINES))


def duplicate_count_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated surplus copies in the geolocation table, from a distinct-count sketch."""
    return profile_ops.duplicate_count_approx(load_table(spark, source_dir, GEOLOCATION))


def describe_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric summary, exact quartiles, of every numeric product column."""
    return describe_ops.describe_numeric(load_table(spark, source_dir, PRODUCTS))


def describe_table_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric summary of the geolocation coordinates with approximate quartiles."""
    return describe_ops.describe_numeric(load_table(spark, source_dir, GEOLOCATION), exact=False)


def describe_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric summary, exact quartiles, of the order-line freight value."""
    return describe_ops.describe_column(load_table(spark, source_dir, ORDER_LINES), FREIGHT_VALUE)


def describe_column_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric summary of the freight value with approximate quartiles."""
    lines = load_table(spark, source_dir, ORDER_LINES)
    return describe_ops.describe_column(lines, FREIGHT_VALUE, exact=False)


def describe_text_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, distinct values, most frequent value and its count per customers column."""
    return describe_ops.describe_text(load_table(spark, source_dir, CUSTOMERS))


def column_cardinality_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct values per geolocation column."""
    return describe_ops.distinct_counts_approx(load_table(spark, source_dir, GEOLOCATION))


def describe_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric summaries of every numeric column of the eight raw exports."""
    return reports.describe_tables(load_tables(spark, source_dir, RAW_TABLES))


def null_profile_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of the eight raw exports and the category lookup."""
    return reports.null_profile(load_tables(spark, source_dir, (*RAW_TABLES, CATEGORY_NAMES)))


def export_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required columns and types of the exports the cleaning reads; fails if one is unusable."""
    tables = load_tables(spark, source_dir, (ORDERS, REVIEWS, ORDER_LINES))
    return reports.schema_check(spark, tables)


def translate_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product with the English name of its category, if the lookup has one."""
    products = load_table(spark, source_dir, PRODUCTS)
    names = load_table(spark, source_dir, CATEGORY_NAMES)
    return attach_lookup(
        products, names, "product_category_name", ["product_category_name_english"]
    )


# ------------------------------------------------------------------------ audits


def audit_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per geolocation column: type, non-missing cells, table counts, coordinate summaries."""
    return quality.audit_geolocation(load_table(spark, source_dir, GEOLOCATION))


def audit_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customers column: type, non-null cells, table counts, distinct and most frequent values."""
    return quality.audit_customers(load_table(spark, source_dir, CUSTOMERS))


def audit_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order-line column: type, non-missing cells, first copies versus repeats, freight summary."""
    return quality.audit_order_items(load_table(spark, source_dir, ORDER_LINES))


def audit_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payments column: type, non-missing cells, first copies versus repeats."""
    return quality.audit_payments(load_table(spark, source_dir, PAYMENTS))


# ---------------------------------------------------------------------- cleaning


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete, unique products; stage counts and the table are written."""
    raw = load_table(spark, source_dir, PRODUCTS)
    return runs.run_complete_unique(raw, output_path(spark, "clean_products"), PRODUCTS).table


def clean_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete, unique sellers; stage counts and the table are written."""
    raw = load_table(spark, source_dir, SELLERS)
    return runs.run_complete_unique(raw, output_path(spark, "clean_sellers"), SELLERS).table


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated orders with parsed times and padded text copies, purchase time required.

    Written with duplicate counts before and after deduplication, null counts
    before parsing, and row counts per stage.
    """
    raw = load_table(spark, source_dir, ORDERS)
    return runs.run_orders(raw, output_path(spark, "clean_orders"), ORDERS).table


def clean_orders_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated orders dropped for a missing or unparseable purchase time, with the reason."""
    rejects = cleaning.order_rejects(load_table(spark, source_dir, ORDERS))
    return write_table(rejects, output_path(spark, "clean_orders_rejects"))


def orders_duplicates_after_parsing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders repeated in the cleaned table because a time was spelled two ways."""
    cleaned = cleaning.clean_orders(load_table(spark, source_dir, ORDERS)).table
    groups = row_ops.duplicate_groups(cleaned)
    return groups.select("order_id", "n_copies")


def clean_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """First review per id, dates parsed, score cast, comments dropped, in score order.

    Written with null counts after parsing and row counts per stage.
    """
    raw = load_table(spark, source_dir, REVIEWS)
    return runs.run_reviews(raw, output_path(spark, "clean_reviews"), REVIEWS).table


def top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-scored cleaned reviews, ties in file order."""
    cleaned = cleaning.clean_reviews(load_table(spark, source_dir, REVIEWS), sort=False).table
    return order_ops.top_k(cleaned, REVIEW_SCORE, REVIEW_FILE_ORDER, 5)


def review_score_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned reviews per integer score."""
    cleaned = cleaning.clean_reviews(load_table(spark, source_dir, REVIEWS), sort=False).table
    return cleaned.groupBy(REVIEW_SCORE).agg(F.count(F.lit(1)).alias("n_reviews"))


# ------------------------------------------------------------------- consistency


def order_lines_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose order, product or seller is missing from the cleaned tables."""
    t = load_tables(spark, source_dir, (ORDER_LINES, ORDERS, PRODUCTS, SELLERS))
    return consistency.order_line_orphans(t[ORDER_LINES], t[ORDERS], t[PRODUCTS], t[SELLERS])


def city_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """City spellings that differ only in accents, case, spacing or a state suffix."""
    return consistency.city_spelling_variants(
        load_tables(spark, source_dir, (GEOLOCATION, CUSTOMERS, SELLERS))
    )


def delivery_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact quartiles of hours to carrier and to customer, per order status and purchase month."""
    cleaned = cleaning.clean_orders(load_table(spark, source_dir, ORDERS)).table
    return reports.delivery_durations(cleaned)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments differ from the price plus freight of their lines."""
    t = load_tables(spark, source_dir, (ORDER_LINES, PAYMENTS))
    return consistency.payment_reconciliation(t[ORDER_LINES], t[PAYMENTS])


def orders_per_customer_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person: customer ids used and cleaned orders placed."""
    t = load_tables(spark, source_dir, (ORDERS, CUSTOMERS))
    return consistency.orders_per_person(t[ORDERS], t[CUSTOMERS])


def review_answer_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cleaned review score: count, mean, deviation, quartiles and range of the answer delay."""
    cleaned = cleaning.clean_reviews(load_table(spark, source_dir, REVIEWS), sort=False).table
    return reports.answer_delay_by_score(cleaned)


# ---------------------------------------------------------------------- full runs


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts per table and stage after auditing and cleaning all eight exports."""
    tables = load_tables(spark, source_dir, RAW_TABLES)
    return quality.run_quality(tables, output_path(spark, "quality_report")).stage_counts


def quality_report_six_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full run without orders and reviews."""
    names = (GEOLOCATION, CUSTOMERS, ORDER_LINES, PAYMENTS, PRODUCTS, SELLERS)
    tables = load_tables(spark, source_dir, names)
    return quality.run_quality(tables, output_path(spark, "quality_report_six_tables")).stage_counts
