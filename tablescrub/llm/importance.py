"""Choosing documents that resemble a target text collection, by importance resampling over hashed word n-grams.

Every run of one to three words falls into a bucket by its CRC-32. A bucket
that the target fills more than the corpus does has a high gain, and a
document weighs what its runs gain together. Random noise that depends only on
a document's id turns the weights into a sample without replacement.

Few words make up most of a text. For these, the head of the vocabulary, the
state of the CRC after the word is kept in a table, as are the states of the
most frequent pairs. The CRC of "a b" follows from those of "a" and " b" by a
table lookup per byte, so whole blocks of runs are hashed at once. Runs with a
word outside the head go through the CRC itself. Which words are in the head
changes only the speed, never a bucket.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, repeat
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import output_path
from .positions import with_positions
from .text import blocks, raw, struct_array, words_of

BUCKETS = 10_000
LONGEST_RUN = 3
#: A word or pair is in the head if it makes up one in so many of all words, so there can't be more of them.
HEAD_SHARE = 1 << 20
#: Pairs of the head lie in this many places; where two want the same one, the more frequent has it.
PAIR_PLACES = 1 << 18
#: Longer words aren't in the head.
LONGEST_WORD = 40
#: Words that are counted at once, and how often one has to come among them to be reported.
COUNTED_WORDS, LEAST_COUNT = 2_000_000, 3
CRC_POLYNOMIAL = 0xEDB88320


def shift_table(longest: int) -> np.ndarray:
    """``table[n, k, b]``: what byte ``b`` at place ``k`` of a CRC becomes when ``n`` more bytes follow."""
    of_byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        of_byte = (of_byte >> 1) ^ np.where(of_byte & 1, np.uint32(CRC_POLYNOMIAL), np.uint32(0))
    state = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    found = [state]
    for _ in range(longest):
        found.append(of_byte[found[-1] & 255] ^ (found[-1] >> 8))
    return np.array(found)


class Head(NamedTuple):
    """The CRC states of frequent words and pairs, as plain data that any worker can load.

    ``numbers`` gives each word's place in ``states`` (the CRC of the word),
    ``spaced`` (that of a space and the word) and ``sizes`` (the bytes of both);
    ``pair_keys`` and ``pair_states`` hold the frequent pairs.
    """

    numbers: dict[bytes, int]
    states: np.ndarray
    spaced: np.ndarray
    sizes: np.ndarray
    pair_keys: np.ndarray
    pair_states: np.ndarray
    shifts: np.ndarray


def pair_place(keys: np.ndarray) -> np.ndarray:
    return (keys * 0x9E3779B1 >> 16) % PAIR_PLACES


def make_head(words: list[bytes], pairs: list[bytes]) -> Head:
    """``words`` and ``pairs`` ("a b") by falling frequency."""
    numbers = {w: k for k, w in enumerate(words)}
    known = [p for p in reversed(pairs) if all(w in numbers for w in p.split())]
    keys = np.array([numbers[a] * len(words) + numbers[b] for a, b in map(bytes.split, known)], np.int64)
    pair_keys, pair_states = np.full(PAIR_PLACES, -1, np.int64), np.zeros(PAIR_PLACES, np.uint32)
    for key, place, pair in zip(keys.tolist(), pair_place(keys).tolist(), known):
        pair_keys[place], pair_states[place] = key, crc32(pair)
    states, spaced = (np.array([*(crc32(start + w) for w in words), 0], np.uint32) for start in (b"", b" "))
    sizes = np.array([*(len(w) + 1 for w in words), 0], np.int64)
    return Head(numbers, states, spaced, sizes, pair_keys, pair_states, shift_table(LONGEST_WORD + 1))


def frequent_runs(texts: list[list[bytes]]) -> Iterator[tuple[int, list[bytes], np.ndarray]]:
    """The words and the pairs that come up :data:`LEAST_COUNT` times in ``texts``, and how often they do."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, chain.from_iterable(chain((b"",), t) for t in texts)), np.int64)
    names, times = list(numbers), np.bincount(ids)
    often = np.flatnonzero(times >= LEAST_COUNT)
    often = often[often > 0]  # 0 parts the texts
    yield 1, [names[k] for k in often.tolist()], times[often]
    keys, times = np.unique((ids[:-1] * len(names) + ids[1:])[(ids[:-1] > 0) & (ids[1:] > 0)], return_counts=True)
    keys, times = keys[times >= LEAST_COUNT], times[times >= LEAST_COUNT]
    yield 2, [names[a] + b" " + names[b] for a, b in zip(*(x.tolist() for x in divmod(keys, len(names))))], times


def find_head(texts: DataFrame) -> Head:
    """The head of the vocabulary of all texts in the only column of ``texts``, which are bytes."""

    def report(held: list[list[bytes]]) -> Iterator[pa.RecordBatch]:
        total = pa.array([sum(map(len, held))])
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([b""], pa.binary()), total], names=["length", "run", "n"])
        for length, runs, times in frequent_runs(held):
            columns = [pa.array([length] * len(runs), pa.int32()), pa.array(runs, pa.binary()), pa.array(times, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["length", "run", "n"])

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[bytes]] = []
        for batch in batches:
            for block in blocks(batch.column(0)):
                held += map(words_of, block.to_pylist())
                if sum(map(len, held)) >= COUNTED_WORDS:
                    yield from report(held)
                    held = []
        if held:
            yield from report(held)

    spark, path = texts.sparkSession, output_path(texts.sparkSession, "frequent-runs")
    counted = texts.mapInArrow(count_runs, "length int, run binary, n bigint")
    counted.groupBy("length", "run").agg(F.sum("n").alias("n")).write.parquet(path)
    found = spark.read.parquet(path)
    n_words = found.where("length = 0").agg(F.sum("n")).first()[0] or 0
    least = F.lit(n_words / HEAD_SHARE)
    top = found.where((F.col("length") > 0) & (F.col("n") >= least)).select("length", "run", "n").toArrow().sort_by([("n", "descending"), ("run", "ascending")])
    lengths, runs = top["length"].to_pylist(), top["run"].to_pylist()
    words = [r for n, r in zip(lengths, runs) if n == 1 and len(r) <= LONGEST_WORD]
    return make_head(words, [r for n, r in zip(lengths, runs) if n == 2])


def run_buckets(texts: list[bytes | None], head: Head) -> tuple[list[np.ndarray], np.ndarray]:
    """The buckets of the runs of one, two and three words that start at each word, and the words of each text.

    Where a text has no such run any more, the bucket is :data:`BUCKETS`.
    """
    rows = [words_of(t) for t in texts]
    sizes = np.array([len(r) for r in rows], np.int64)
    words = list(chain.from_iterable(rows))
    n = len(words)
    numbers = np.fromiter(map(head.numbers.get, words, repeat(-1)), np.int64, n)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(n)  # words from here to the text's end
    states, in_head = head.states[numbers], numbers >= 0
    tail = np.flatnonzero(~in_head)
    states[tail] = [crc32(words[k]) for k in tail.tolist()]
    found = [(states % BUCKETS).astype(np.int32)]
    for length in range(2, LONGEST_RUN + 1):
        last = length - 1
        whole = left >= length
        in_head[: n - last] &= numbers[last:] >= 0
        at = np.flatnonzero(whole & in_head)
        longer = np.zeros(n, np.uint32)
        if length == 2:
            keys = numbers[at] * len(head.numbers) + numbers[at + 1]
            place = pair_place(keys)
            kept = head.pair_keys[place] == keys
            longer[at[kept]] = head.pair_states[place[kept]]
            at = at[~kept]
        before, word = states[at], numbers[at + last]
        shifts, size = head.shifts, head.sizes[word]
        state = head.spaced[word]
        for k in range(4):
            state = state ^ shifts[size, k, before >> np.uint32(8 * k) & np.uint32(255)]
        longer[at] = state
        tail = np.flatnonzero(whole & ~in_head)
        longer[tail] = [crc32(b" " + words[k + last], s) for k, s in zip(tail.tolist(), states[tail].tolist())]
        states = longer
        found.append(np.where(whole, states % BUCKETS, BUCKETS).astype(np.int32))
    return found, sizes


def bucket_totals(texts: DataFrame, head: Head) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    shared = texts.sparkSession.sparkContext.broadcast(tuple(head))

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = Head(*shared.value), np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                for found in run_buckets(block.to_pylist(), known)[0]:
                    total += np.bincount(found, minlength=BUCKETS + 1)
        seen = np.flatnonzero(total[:BUCKETS])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counted = texts.mapInArrow(count_buckets, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(BUCKETS, np.int64)
    totals[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    likelier = (target + 1.0) * (corpus.sum() + float(BUCKETS)) / ((corpus + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(likelier)).astype(np.int64)


def importance(docs: DataFrame, target: DataFrame, text: str = "text") -> Column:
    """A column for ``docs`` with the fields ``n_words``, ``n_features`` and ``weight``.

    Words are runs of digits, letters and characters outside ASCII, with A-Z
    as a-z. ``n_features`` counts the runs of up to three words, repeats
    included, and ``weight`` is the sum of their buckets' gains. A text without
    words, or null, has 0 of each.
    """
    corpus, wanted = (df.select(raw(text).alias("text")) for df in (docs, target))
    head = find_head(corpus)
    gains = np.append(bucket_gains(bucket_totals(corpus, head), bucket_totals(wanted, head)), 0)
    shared = docs.sparkSession.sparkContext.broadcast((tuple(head), gains))

    @F.arrow_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(texts: pa.Array) -> pa.Array:
        known, gain = Head(*shared.value[0]), shared.value[1]
        n_words, n_features, weights = ([np.zeros(0, np.int64)] for _ in range(3))
        for block in blocks(texts):
            found, sizes = run_buckets(block.to_pylist(), known)
            sums = np.append(0, np.cumsum(sum(gain[buckets] for buckets in found)))
            ends = np.cumsum(sizes)
            n_words.append(sizes)
            n_features.append(sum(np.maximum(sizes - k, 0) for k in range(LONGEST_RUN)))
            weights.append(sums[ends] - sums[ends - sizes])
        columns = {"n_words": n_words, "n_features": n_features, "weight": weights}
        return struct_array({name: pa.array(np.concatenate(parts)) for name, parts in columns.items()})

    return weigh.asNondeterministic()(raw(text))  # or each use of a field could run it again


def noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a draw from the Gumbel distribution that depends only on the id and the seed, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` for every row of ``docs``.

    Of the rows with at least ``min_words`` words, ``percent`` of a hundred,
    rounded down, are drawn: those with the highest scores, of equal ones those
    with the smaller id, null first. ``rank`` numbers them from 1 and is null
    for all others. Repeated rows count as often as they come.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), importance(docs, target, text).alias("found"))
    scored = found.select("doc_id", "found.*").withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    ranked = with_positions(scored, [F.col("n_words") < min_words, F.desc("score"), F.asc("doc_id")], "rank")
    drawn = ranked.where(F.col("n_words") >= min_words).count() * percent // 100
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
