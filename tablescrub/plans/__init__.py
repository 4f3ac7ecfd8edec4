"""Pipelines built from the operators: audits, cleanings, multi-table reports and ready jobs."""

from .cleaning import Cleaned, clean_complete_unique, clean_orders, clean_reviews, order_rejects
from .output import write_table
from .quality import QualityRun, run_quality

__all__ = [
    "Cleaned",
    "QualityRun",
    "clean_complete_unique",
    "clean_orders",
    "clean_reviews",
    "order_rejects",
    "run_quality",
    "write_table",
]
