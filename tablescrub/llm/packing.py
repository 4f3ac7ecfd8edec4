"""Packing documents into training sequences: bounded-space online best fit.

Each task reads its documents once and keeps a fixed number of windows open.
A document goes to the window it fills best. When it fits in none, the
fullest window is filled up with the document's beginning and emitted. What
is left in the open windows of all tasks is small; it is packed once more,
and its very last tokens go to sequences whose length is a power of two, so
that these need no padding either.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import output_path
from .text import blocks
from .tokens import WordTokenizer

TOKEN_BYTES = 4
PIECES = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, open boolean"
)
#: Sequences that one task may number.
SEQUENCES_PER_TASK = 1 << 32
#: Tokens of leftovers that one task packs.
LEFTOVERS_PER_TASK = 4 << 20


class Piece(NamedTuple):
    """A run of a document's token ids, which begins ``start`` ids after the document does."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * TOKEN_BYTES
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + length, ids=self.ids[at:])


class OpenWindows:
    """At most ``count`` unfinished sequences of up to ``size`` tokens.

    A gap of under ``smallest_cut`` tokens is left as padding instead of being
    filled with a fragment that short.
    """

    def __init__(self, size: int, count: int, smallest_cut: int):
        self.size, self.count, self.smallest_cut = size, count, smallest_cut
        self.gaps: list[tuple[int, int]] = []  # the free tokens of each window and its number, in that order
        self.pieces: dict[int, list[Piece]] = {}
        self.opened = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; gives the sequences this completes."""
        while piece.length >= self.size:
            whole, piece = piece.cut(self.size)
            yield [whole]
        while piece.length:
            at = bisect_left(self.gaps, (piece.length, -1))
            if at < len(self.gaps):
                gap, number = self.gaps.pop(at)
            elif len(self.gaps) < self.count:
                gap, number = self.size, self.opened
                self.opened += 1
                self.pieces[number] = []
            else:
                gap, number = self.gaps.pop(0)
                if gap >= self.smallest_cut:
                    filling, piece = piece.cut(gap)
                    self.pieces[number].append(filling)
                yield self.pieces.pop(number)
                continue
            self.pieces[number].append(piece)
            if gap == piece.length:
                yield self.pieces.pop(number)
            else:
                insort(self.gaps, (gap - piece.length, number))
            return

    def rest(self) -> list[list[Piece]]:
        return list(self.pieces.values())


def without_padding(pieces: Iterable[Piece], size: int) -> Iterator[list[Piece]]:
    """The pieces one after the other in full sequences, the last tokens in ever shorter powers of two."""
    waiting = list(pieces)[::-1]
    left = sum(p.length for p in waiting)
    while left:
        room = size if left >= size else 1 << (left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            piece = waiting.pop()
            if piece.length > room:
                piece, later = piece.cut(room)
                waiting.append(later)
            sequence.append(piece)
            room -= piece.length
        yield sequence


def _batches(sequences: Iterator[tuple[list[Piece], bool]], first_id: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [(n, pa.int64()) for n in ("doc_id", "start", "length")]
        + [("ids", pa.binary())]
        + [(n, pa.int64()) for n in ("doc_tokens", "sequence_id", "offset")]
        + [("open", pa.bool_())]
    )
    rows = []
    for number, (sequence, is_open) in enumerate(sequences):
        offset = 0
        for p in sequence:
            rows.append((p.doc_id, p.start, p.length, p.ids, p.doc_tokens, first_id + number, offset, is_open))
            offset += p.length
        if len(rows) >= 2000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    closing: int,
    size: int = 2048,
    windows: int = 32,
    smallest_cut: int = 32,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row for each piece of a document: its token ids and its place in a sequence.

    ``tokenizer`` is the content of a tokenizer file and ``closing`` the id
    that ends each document, so a null or empty text is packed as that one id.
    ``start`` counts the document's ids before the piece, ``offset`` those
    before it in its sequence; ``ids`` are little-endian unsigned 32-bit
    integers. Rows with the same or no ``doc_id`` are packed as documents of
    their own. The result is written to the shared folder and read back, so
    sequence numbers stay the same however often it is used.
    """
    spark = docs.sparkSession

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer.shared(tokenizer, closing)
        opened = OpenWindows(size, windows, smallest_cut)

        def sequences() -> Iterator[tuple[list[Piece], bool]]:
            for batch in batches:
                keys, done = batch.column(0).to_pylist(), 0
                for block in blocks(batch.column(1)):
                    for key, ids in zip(keys[done : done + len(block)], encoder.encode(block.to_pylist())):
                        for full in opened.add(Piece(key, 0, ids, len(ids) // TOKEN_BYTES)):
                            yield full, False
                    done += len(block)
            for unfinished in opened.rest():
                yield unfinished, True

        yield from _batches(sequences(), TaskContext.get().partitionId() * SEQUENCES_PER_TASK)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = OpenWindows(size, windows, smallest_cut)

        def sequences() -> Iterator[tuple[list[Piece], bool]]:
            for batch in batches:
                for row in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "start", "ids", "doc_tokens"))):
                    for full in opened.add(Piece(*row)):
                        yield full, False
            for last in without_padding((p for window in opened.rest() for p in window), size):
                yield last, False

        yield from _batches(sequences(), -(TaskContext.get().partitionId() + 1) * SEQUENCES_PER_TASK)

    path = output_path(spark, "packed-documents")
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    source.mapInArrow(pack, PIECES).write.option("compression", "zstd").parquet(f"{path}/first")
    packed = spark.read.schema(PIECES).parquet(f"{path}/first")
    leftovers = packed.where("open")
    tasks = 1 + (leftovers.agg(F.sum("length")).first()[0] or 0) // LEFTOVERS_PER_TASK
    dealt = leftovers.repartition(tasks, "sequence_id").sortWithinPartitions("sequence_id", "offset")
    dealt.mapInArrow(merge, PIECES).write.option("compression", "zstd").parquet(f"{path}/merged")
    merged = spark.read.schema(PIECES).parquet(f"{path}/merged")
    return packed.where("not open").unionByName(merged).drop("open")
