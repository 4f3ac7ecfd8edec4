"""The full run: audit four exports, clean four, and report counts per table and stage.

The audits are per-column reports of tables that are only inspected
(geolocation, customers, order lines, payments). Products and sellers lose
incomplete and repeated rows; orders and reviews get their own cleaning. Every
report and cleaned table is written under one output folder, and the run
returns one row per table and stage: rows, columns, missing cells and
duplicate rows. The eight tables are independent plans; only their small count
rows are unioned.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .audits import (
    audit_with_numeric_summary,
    audit_with_text_summary,
    column_report,
    double_columns,
)
from .output import write_table
from .reports import union_all
from .runs import CleanRun, run_complete_unique, run_orders, run_reviews
from .tables import (
    CUSTOMERS,
    FREIGHT_VALUE,
    GEOLOCATION,
    ORDER_LINES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)


def audit_geolocation(df: DataFrame) -> DataFrame:
    """Column report with numeric summaries of the coordinate (double) columns."""
    return audit_with_numeric_summary(df, double_columns(df))


def audit_customers(df: DataFrame) -> DataFrame:
    """Column report with a text summary (distinct values, most frequent value) per column."""
    return audit_with_text_summary(df)


def audit_order_items(df: DataFrame) -> DataFrame:
    """Column report with first copies versus repeats, and the freight-value summary."""
    return audit_with_numeric_summary(df, [FREIGHT_VALUE], repeats_style=True)


def audit_payments(df: DataFrame) -> DataFrame:
    """Column report with first copies versus repeats."""
    return column_report(df, repeats_style=True)


AUDITS = {
    GEOLOCATION: audit_geolocation,
    CUSTOMERS: audit_customers,
    ORDER_LINES: audit_order_items,
    PAYMENTS: audit_payments,
}


@dataclass
class QualityRun:
    """What a full run produced: stage counts, audit reports and cleaned tables."""

    stage_counts: DataFrame
    audits: dict[str, DataFrame]
    cleaned: dict[str, CleanRun]


def raw_stage_from_audit(audit: DataFrame, table_name: str) -> DataFrame:
    """The raw-stage counts of an audited table, taken from its (small) written report.

    Every audit row repeats the table's row count and its duplicate count, and
    gives its column's non-missing count, so missing cells are the sum over
    columns of rows minus non-missing cells; no pass over the table is needed.
    """
    dup = "n_duplicate" if "n_duplicate" in audit.columns else "n_repeats"
    return audit.agg(
        F.lit(table_name).alias("table_name"),
        F.lit("raw").alias("stage"),
        F.max("n_rows").alias("n_rows"),
        F.count(F.lit(1)).cast("int").alias("n_columns"),
        F.sum(F.col("n_rows") - F.col("n_non_null")).cast("long").alias("n_null"),
        F.max(dup).alias("n_duplicate"),
    )


CLEANERS = {
    PRODUCTS: run_complete_unique,
    SELLERS: run_complete_unique,
    ORDERS: run_orders,
    REVIEWS: run_reviews,
}


def run_quality(
    tables: Mapping[str, DataFrame], out_dir: str, parallel: int | None = None
) -> QualityRun:
    """Audit and clean whichever of the eight exports ``tables`` holds, writing under ``out_dir``.

    The tables are independent, so their audits and cleanings are submitted as
    concurrent Spark jobs (``parallel`` at a time, all by default); Spark's
    scheduler shares the executors between them. Each task is wrapped so its
    JVM thread ends with the Python thread. Reviews are cleaned with the
    eager score check, so a bad score fails the whole run. The stage counts
    are assembled from the written audit reports and the cleaning runs' own
    counts, so no table is read again for them.
    """
    tasks = {}
    for name, audit in AUDITS.items():
        if name in tables:
            tasks[name] = partial(_audit_and_write, audit, tables[name], f"{out_dir}/audit_{name}")
    for name, run in CLEANERS.items():
        if name in tables:
            tasks[name] = partial(run, tables[name], f"{out_dir}/clean_{name}", name, count_duplicates=True)
    session = next(iter(tables.values())).sparkSession
    wrap = inheritable_thread_target(session)
    with ThreadPoolExecutor(max_workers=parallel or max(1, len(tasks))) as pool:
        futures = {name: pool.submit(wrap(task)) for name, task in tasks.items()}
        done = {name: f.result() for name, f in futures.items()}
    audits = {name: done[name] for name in AUDITS if name in done}
    cleaned = {name: done[name] for name in CLEANERS if name in done}
    parts = [raw_stage_from_audit(a, name) for name, a in audits.items()]
    parts += [run.stage_counts for run in cleaned.values()]
    counts = write_table(union_all(parts), f"{out_dir}/stage_counts")
    return QualityRun(stage_counts=counts, audits=audits, cleaned=cleaned)


def _audit_and_write(audit, df: DataFrame, path: str) -> DataFrame:
    return write_table(audit(df), path)
