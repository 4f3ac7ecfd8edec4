"""Streaming versions of the cleanings and the running audit, over arriving export files."""

from .cleaning import (
    read_clean_reviews,
    read_geolocation_audit,
    start_clean_orders,
    start_clean_reviews,
    start_geolocation_audit,
)

__all__ = [
    "read_clean_reviews",
    "read_geolocation_audit",
    "start_clean_orders",
    "start_clean_reviews",
    "start_geolocation_audit",
]
