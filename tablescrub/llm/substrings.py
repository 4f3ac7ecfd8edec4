"""Removing passages that repeat across documents, by content-defined chunking.

A gear rolling hash over the bytes of a text marks places that depend only on
the few bytes before them; the next word after such a place starts a new
chunk. A passage is therefore cut into the same chunks wherever it stands,
and an insertion changes only the chunks next to it. Chunks are compared by
digest. Each chunk belongs to the first document that has it; other documents
lose it if it is part of a long enough run of such chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import output_path
from .text import WHITE_SPACE, blocks, free_name, raw, struct_array

#: A random number for each byte value, always the same ones.
GEAR = np.random.Generator(np.random.PCG64(2017)).integers(0, 1 << 16, 256, dtype=np.uint16)
#: A place is marked if its hash is below this, one place in 32.
MARKED_BELOW = (1 << 16) // 32
#: Where no word starts within so many bytes, as in scripts without spaces, chunks start at any character.
NEAR = 64
#: A longer word counts as one for every so many bytes.
LONG_WORD = 32
IS_SPACE = np.isin(np.arange(256), np.frombuffer(WHITE_SPACE, np.uint8))


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """Where chunks begin in the bytes of a text.

    Each chunk is one or more whole words and the space after them, or a part
    of a very long word.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    hashed = GEAR[data]
    for step in (1, 2, 4, 8):  # after these the hash covers 16 bytes, the older the further shifted
        hashed[step:] += hashed[:-step] << np.uint16(step)
    marked = np.flatnonzero(hashed < MARKED_BELOW)
    space = IS_SPACE[data]
    words = np.flatnonzero(~space[1:] & space[:-1]) + 1
    next_word = np.append(words, len(data))[np.searchsorted(words, marked, "right")]
    far = marked[next_word > marked + NEAR]
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data)) if len(far) else words
    starts = np.concatenate([[0], next_word[next_word <= marked + NEAR], characters[np.searchsorted(characters, far, "right")] if len(far) else far])
    return np.unique(starts[starts < len(data)])


def n_words(text: bytes) -> int:
    """The words of a text, with very long ones counted by their length."""
    words = text.split()
    return len(words) + sum(len(w) // LONG_WORD for w in words if len(w) > LONG_WORD)


def chunks(text: bytes) -> tuple[np.ndarray, list[int]]:
    """The starts of a text's chunks and their digests, white space at a chunk's end left out."""
    starts = chunk_starts(np.frombuffer(text, np.uint8))
    bounds = [*starts.tolist(), len(text)]
    return starts, [xxhash.xxh3_64_intdigest(text[a:b].rstrip()) - (1 << 63) for a, b in zip(bounds, bounds[1:])]


def cut_repeats(
    text: bytes, repeated: dict[int, int | None], min_words: int
) -> tuple[bytes, list[dict[str, int]], list[int]]:
    """The text without long runs of ``repeated`` chunks, where these were, in characters, and what they repeat.

    ``repeated`` has for the digest of each such chunk the first document with it, or None if that has no id.
    """
    starts, digests = chunks(text)
    marked = np.concatenate([[0], np.isin(digests, list(repeated)), [0]]).astype(np.int8)
    bounds, change = [*starts.tolist(), len(text)], np.flatnonzero(np.diff(marked))
    kept, removed, firsts, done = [], [], set(), 0
    for a, b in zip(change[::2].tolist(), change[1::2].tolist()):
        start, stop = bounds[a], bounds[b]
        if n_words(text[start:stop]) >= min_words:
            kept.append(text[done:start])
            at = len(text[:start].decode("utf-8", "replace"))
            removed.append({"start": at, "stop": at + len(text[start:stop].decode("utf-8", "replace"))})
            firsts.update(repeated[x] for x in digests[a:b] if repeated[x] is not None)
            done = stop
    return b"".join([*kept, text[done:]]), removed, sorted(firsts)


def remove_repeats(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_words: int = 25,
    removed: str = "removed",
    repeats_of: str = "repeats_of",
) -> DataFrame:
    """``docs`` without the passages that a document with a smaller id has already.

    Two columns are added, or replaced if ``docs`` has them: ``removed`` holds
    the places of the removed passages in the old text, in characters, and
    ``repeats_of`` the ids of the documents where their chunks stand first.
    Both are null for a document that loses nothing. ``min_words`` is the
    shortest run of whole chunks that goes. The ends of a passage share chunks
    with what stands around it, so a repeated passage of 50 words nearly
    always has a run of 25, while common phrases and headings stay. In scripts
    without spaces 32 bytes count as a word.

    Repetition within a document stays, and so does a null text. Ids are
    integers, and rows with the same one count as one document. Rows without
    an id come after all others; they are told apart by their text, and
    ``repeats_of`` is empty if a passage stands first in one of them.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, done = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(2)], 0
            for block in blocks(batch.column(2)):
                found = [set(chunks(t)[1]) if t else set() for t in block.to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([x for xs in found for x in xs], pa.int64()),
                        *(pa.array(np.repeat(k[done : done + len(block)], [len(xs) for xs in found])) for k in keys),
                    ],
                    names=["digest", "nameless", "doc"],
                )
                done += len(block)

    @F.arrow_udf("text string, removed array<struct<start: bigint, stop: bigint>>, repeats_of array<bigint>")
    def cut(texts: pa.Array, repeated: pa.Array, firsts: pa.Array) -> pa.Array:
        rows = [
            cut_repeats(t.as_py(), dict(zip(own.values.to_numpy().tolist(), first.as_py())), min_words) if t.is_valid else (None, None, None)
            for t, own, first in zip(texts, repeated, firsts)
        ]
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        return struct_array(
            {
                "text": pa.array([r[0] for r in rows], pa.binary()).cast(pa.string()),
                "removed": pa.array([r[1] or None for r in rows], pa.list_(span)),
                "repeats_of": pa.array([r[1] and r[2] for r in rows], pa.list_(pa.int64())),
            }
        )

    spark = docs.sparkSession
    path = output_path(spark, "chunks")
    nameless, doc, own, found = (free_name(docs, name) for name in ("nameless_key", "doc_key", "own_repeats", "cut_text"))
    keyed = docs.withColumns({nameless: F.col(doc_id).isNull(), doc: F.coalesce(F.col(doc_id).cast("bigint"), F.xxhash64(text))})
    keyed.select(F.col(nameless).alias("nameless"), F.col(doc).alias("doc"), raw(text).alias("text")).mapInArrow(
        digests, "digest bigint, nameless boolean, doc bigint"
    ).write.parquet(path)
    parts = spark.read.parquet(path)
    named, other = F.when(~F.col("nameless"), F.col("doc")), F.when(F.col("nameless"), F.col("doc"))
    shared = parts.groupBy("digest").agg(F.min(named).alias("first"), F.min(other).alias("nameless_first"), F.count("*").alias("n"))
    is_first = F.when(F.col("first").isNull(), F.col("doc") == F.col("nameless_first")).otherwise(
        ~F.col("nameless") & (F.col("doc") == F.col("first"))
    )
    repeats = (
        parts.join(shared.where("n > 1"), "digest")
        .where(~is_first)
        .groupBy(F.col("nameless").alias(nameless), F.col("doc").alias(doc))
        .agg(F.collect_list(F.struct("digest", "first")).alias(own))
    )
    old = F.when(F.col(own).isNotNull(), F.col(text))
    changed = keyed.join(repeats, [nameless, doc], "left").withColumn(
        found, cut.asNondeterministic()(raw(old), F.col(f"{own}.digest"), F.col(f"{own}.first"))
    )
    lost = F.col(f"{found}.removed").isNotNull()
    return changed.withColumns(
        {
            text: F.when(lost, F.col(f"{found}.text")).otherwise(F.col(text)),
            removed: F.col(f"{found}.removed"),
            repeats_of: F.col(f"{found}.repeats_of"),
        }
    ).drop(nameless, doc, own, found)
