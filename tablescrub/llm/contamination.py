"""Finding benchmark items in documents: a prefix-filtered join that is verified exactly.

A benchmark item is cut into windows of consecutive words. A document holds a
window only if it holds every shingle of it, so it is enough to look for the
window's rarest shingle, its prefix. Rarity is counted over all documents.
Documents and windows are joined by prefix. The prefix's place in the window
says where the window would have to start in the document; the words there are
compared with the window's.

However large the benchmark is, the documents are read three times: to count
shingles, to find prefixes, and to return them. Only bit tables of up to 32 MB
are broadcast. They tell which shingles the benchmark can't have, so few others
are ever shuffled; texts are not, unless the matches are too many to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import output_path
from .text import blocks, free_name, raw, words_of

SHINGLE = 3
#: Bits of a table of keys: 1024 for each key, but no more than 32 MB.
BITS_PER_KEY, MOST_BITS = 1024, 1 << 28
#: Spark builds bit maps of this many bits.
PART_BITS = 1 << 15
#: Shingles that a task gathers before it adds up equal ones.
GATHERED = 1 << 22
SPANS = "array<struct<start: bigint, stop: bigint>>"


def shingle_keys(rows: list[list[bytes]], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and key of every run of ``length`` words; unlike runs may share a key."""
    sizes = np.array([len(r) for r in rows], np.int64)
    ends = np.cumsum(sizes)
    words = np.fromiter((crc32(w) for r in rows for w in r), np.uint64, int(sizes.sum()))
    row = np.repeat(np.arange(len(rows)), sizes)
    at = np.flatnonzero(np.arange(len(words)) + length <= ends[row])
    keys = np.full(len(at), length, np.uint64)
    for j in range(length):
        keys = (keys ^ words[at + j]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return row[at], at - (ends - sizes)[row[at]], keys.view(np.int64)


def key_table(keys: DataFrame) -> dict:
    """Which keys there are, as bits that few other keys share; and the lengths of their shingles."""
    n_bits = PART_BITS
    while n_bits < min(MOST_BITS, BITS_PER_KEY * keys.count()):
        n_bits *= 2
    slot = F.col("key").bitwiseAND(F.lit(n_bits - 1))
    parts = keys.groupBy(F.shiftright(slot, 15).alias("part")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit(PART_BITS - 1))).alias("bits")
    )
    bits = np.zeros((n_bits // PART_BITS, PART_BITS // 8), np.uint8)
    for part in parts.toLocalIterator():
        bits[part["part"]] = np.frombuffer(part["bits"], np.uint8)
    return {"lengths": sorted(r[0] for r in keys.select("length").distinct().collect()), "bits": bits.ravel()}


def listed(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which of ``keys`` may be in a table of keys; all that are in it, and a few others."""
    slot = keys & (8 * len(bits) - 1)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def in_long_runs(row: np.ndarray, chosen: np.ndarray, least: int) -> np.ndarray:
    """Which of the ``chosen`` places stand in a run of at least ``least`` chosen ones of one row."""
    breaks = ~chosen
    breaks[1:] |= ~chosen[:-1] | (row[1:] != row[:-1])
    run = np.cumsum(breaks)
    return chosen & (np.bincount(run)[run] >= least)


def item_shingles(items: DataFrame, window: int) -> DataFrame:
    """Every shingle of ``items``, with the words of the window that starts there, if one does."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, digest, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = words_of(text)
                length = min(SHINGLE, window, len(words))
                if not words:
                    continue
                _, places, keys = shingle_keys([words], length)
                for k in range(0, len(keys), 10_000):
                    at = places[k : k + 10_000]
                    starts = [words[a : a + window] if not a or a + window <= len(words) else None for a in at.tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([item] * len(at)),
                            pa.array([digest] * len(at)),
                            pa.array(np.full(len(at), length, np.int32)),
                            pa.array(at),
                            pa.array(keys[k : k + 10_000]),
                            pa.array(starts, pa.list_(pa.binary())),
                        ],
                        names=["item", "digest", "length", "at", "key", "words"],
                    )

    return items.mapInArrow(cut, "item string, digest string, length int, at bigint, key bigint, words array<binary>")


def count_shingles(docs: DataFrame, known: dict) -> DataFrame:
    """How often each shingle that ``known`` lists occurs in all texts of ``docs`` (its only column)."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def total(gathered: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(gathered), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n.astype(np.int64))], names=["key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = [np.zeros(0, np.int64)]
        for batch in batches:
            for block in blocks(batch.column(0)):
                rows = [words_of(t) for t in block.to_pylist()]
                for length in shared.value["lengths"]:
                    keys = shingle_keys(rows, length)[2]
                    gathered.append(keys[listed(keys, shared.value["bits"])])
                if sum(map(len, gathered)) > GATHERED:
                    yield total(gathered)
                    gathered = [np.zeros(0, np.int64)]
        yield total(gathered)

    return docs.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def find_prefixes(docs: DataFrame, known: dict, prefixes: dict, window: int, shortest: int) -> DataFrame:
    """Where texts of ``docs`` (digest, text) have one of ``prefixes``, with the words around it.

    A window's other shingles are next to its prefix. Places go where too few
    neighbours are ``known`` for the shortest window, one of ``shortest`` words.
    ``around`` holds ``window - 1`` words before the place and ``window`` from
    it on; those beyond the text's ends are null.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known["bits"], prefixes))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_bits, wanted = shared.value
        for batch in batches:
            done = 0
            for block in blocks(batch.column(1)):
                digests = batch.column(0).slice(done, len(block))
                done += len(block)
                rows = [words_of(t) for t in block.to_pylist()]
                for length in wanted["lengths"]:
                    row, at, keys = shingle_keys(rows, length)
                    near = in_long_runs(row, listed(keys, known_bits), max(1, shortest - length + 1))
                    found = np.flatnonzero(near & listed(keys, wanted["bits"]))
                    for k in range(0, len(found), 10_000):
                        part = found[k : k + 10_000]
                        around = []
                        for r, a in zip(row[part].tolist(), at[part].tolist()):
                            before = rows[r][max(0, a - window + 1) : a]
                            after = rows[r][a : a + window]
                            around.append([None] * (window - 1 - len(before)) + before + after + [None] * (window - len(after)))
                        yield pa.RecordBatch.from_arrays(
                            [
                                digests.take(pa.array(row[part])),
                                pa.array(at[part]),
                                pa.array(keys[part]),
                                pa.array(around, pa.list_(pa.binary())),
                            ],
                            names=["digest", "at", "key", "around"],
                        )

    return docs.mapInArrow(find, "digest string, at bigint, key bigint, around array<binary>")


def count_words(texts: pa.Array) -> pa.Array:
    return pa.array([len(words_of(t)) for block in blocks(texts) for t in block.to_pylist()], pa.int64())


def merge_spans(spans: pa.Array) -> pa.Array:
    """Sorted spans with those that overlap or touch joined."""
    found = []
    for row in spans:
        starts, stops = (row.values.field(name).to_numpy(zero_copy_only=False) for name in ("start", "stop"))
        reach = np.maximum.accumulate(stops)
        first = np.append(True, starts[1:] > reach[:-1])
        found.append([{"start": a, "stop": b} for a, b in zip(starts[first].tolist(), reach[np.append(first[1:], True)].tolist())])
    return pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    window: int = 10,
    into: str = "overlap",
) -> DataFrame:
    """``docs`` with a column ``into``: which of their words repeat items of ``benchmark``.

    An item of fewer than ``window`` words has to occur as a whole. ``spans``
    are the runs of repeated words, counted from 0; ``n_hit`` is their total
    length; ``items`` are the ids, as text and in that order, of items that
    share a window with the document. Null texts have no words; an item
    without words is never found; a null ``item_id`` counts as an empty one.
    A column of ``docs`` named like ``into`` is replaced.
    """
    path = output_path(docs.sparkSession, "benchmark-overlap")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return df.sparkSession.read.parquet(f"{path}/{name}")

    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), raw(text).alias("text"))
    items = items.dropna().distinct().select("item", F.md5("text").alias("digest"), "text")
    shingles = stored(item_shingles(items, window), "shingles")
    known = key_table(shingles)
    counts = count_shingles(docs.select(raw(text).alias("text")), known)
    in_window = Window.partitionBy("item", "digest").orderBy("at").rowsBetween(0, window - min(SHINGLE, window))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "key")).over(in_window)
    windows = shingles.join(counts, "key", "left").withColumn("rarest", rarest).where("words is not null and rarest.n > 0")
    windows = stored(
        windows.select("item", "words", "length", "rarest.key", (F.col("rarest.at") - F.col("at")).alias("place")), "windows"
    )

    shortest = windows.agg(F.min(F.size("words"))).first()[0] or window
    texts = docs.select(F.md5(raw(text)).alias("digest"), raw(text).alias("text"))
    prefixes = find_prefixes(texts, known, key_table(windows), window, shortest)
    start = F.col("at") - F.col("place")
    there = F.slice("around", (F.lit(window) - F.col("place")).cast("int"), F.size("words"))
    span = F.struct(start.alias("start"), (start + F.size("words")).alias("stop"))
    # A window that many items have is compared once; its items are looked up once per text.
    found = prefixes.distinct().join(windows.select("key", "place", "words").distinct(), "key").where(there == F.col("words"))
    found = stored(found.select("digest", "words", span.alias("span")), "matches")
    holders = found.select("digest", "words").distinct().join(windows.select("words", "item").distinct(), "words")
    holders = holders.groupBy("digest").agg(F.sort_array(F.collect_set("item")).alias("items"))
    found = found.groupBy("digest").agg(F.sort_array(F.collect_set("span")).alias("spans")).join(holders, "digest")
    found = stored(found.withColumn("spans", F.arrow_udf(merge_spans, SPANS)("spans")), "found")

    # Equal texts have equal overlaps, so a text's digest stands for its documents.
    key, hit = free_name(docs, "text_digest"), free_name(docs, "text_overlap")
    n_words, n_hit = free_name(docs, "text_words"), F.aggregate(f"{hit}.spans", F.lit(0).cast("bigint"), lambda n, s: n + s.stop - s.start)
    overlap = F.struct(
        F.col(n_words).alias("n_words"),
        F.coalesce(n_hit, F.lit(0)).alias("n_hit"),
        F.coalesce(f"{hit}.spans", F.array().cast(SPANS)).alias("spans"),
        F.coalesce(f"{hit}.items", F.array().cast("array<string>")).alias("items"),
    )
    counted = docs.withColumns({key: F.md5(raw(text)), n_words: F.arrow_udf(count_words, "bigint")(raw(text))})
    joined = counted.join(found.select(F.col("digest").alias(key), F.struct("spans", "items").alias(hit)), key, "left")
    return joined.withColumn(into, overlap).select(*[c for c in docs.columns if c.lower() != into.lower()], into)
