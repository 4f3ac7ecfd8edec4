"""Column-level building blocks: missing values, time parsing, strict casts."""

from .casts import cast_int_column, cast_int_strict, require_castable, score_check_counts
from .missing import (
    check_columns,
    col,
    comparable,
    comparable_of,
    is_float,
    is_numeric,
    missing,
    missing_of,
    quote,
)
from .timestamps import TIME_SHAPE, format_timestamp, parse_timestamp, parses

__all__ = [
    "TIME_SHAPE",
    "cast_int_column",
    "cast_int_strict",
    "check_columns",
    "col",
    "comparable",
    "comparable_of",
    "format_timestamp",
    "is_float",
    "is_numeric",
    "missing",
    "missing_of",
    "parse_timestamp",
    "parses",
    "quote",
    "require_castable",
    "score_check_counts",
]
