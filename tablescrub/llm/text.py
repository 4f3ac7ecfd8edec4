"""Texts in Arrow arrays: taking them a bounded amount at a time, and as raw bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that a task works on at once; a single longer text is taken whole.
BLOCK_BYTES = 1 << 20
#: The bytes at which ``bytes.split()`` separates words.
WHITE_SPACE = b" \t\n\r\x0b\x0c"
#: Lower-cases A-Z and turns every byte that can't be in a word into a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def raw(column: str | Column) -> Column:
    """A text column as its UTF-8 bytes, which tasks read without decoding."""
    return (F.col(column) if isinstance(column, str) else column).cast("binary")


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a text or binary array that hold about ``limit`` bytes each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters a-z and characters outside ASCII, after lower-casing A-Z."""
    return (text or b"").translate(WORD_BYTES).split()


def struct_array(columns: dict[str, pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
