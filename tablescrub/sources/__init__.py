"""Sources: delimited text exports read into typed tables."""

__all__ = [
]
