"""Near-duplicate documents by SimHash, with candidates from pigeonring chains.

A fingerprint is split into eight segments on a ring. If two fingerprints
differ in at most three bits, then from some segment on every chain of
consecutive segments stays within its proportional part of the three: none in
the first two segments, one in the first five, two in the first seven. The
first five segments therefore agree but for one of the last three, which
gives each fingerprint 24 keys of 32 bits. Fingerprints that share a key are
candidates; they must pass the longer chains and then the full comparison.

Documents with the same fingerprint are one node from the start. Crowded keys
are dealt out over several groups that meet pairwise, and a group returns
only as many links as it has members, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import output_path
from .components import connected_components, smallest_linked
from .text import blocks, raw

SEGMENTS = 8
MAX_DISTANCE = 3
#: Fingerprints of one key that are compared with each other at once, at most twice as many.
GROUP_SIZE = 1024
LOWER_CASE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a text's word shingles: each bit is set if most shingles' XXH64 have it."""
    words = (text or b"").translate(LOWER_CASE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    first, last = ([0, *ends[:-shingle].tolist()], (ends[shingle - 1 :] - 1).tolist()) if len(words) > shingle else ([0], [len(joined)])
    hashes = b"".join([xxhash.xxh64_digest(joined[a:b], 42) for a, b in zip(first, last)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).view(np.uint64).reshape(-1, 8)
    sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)  # eight counters of a byte in each number
    counts = sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(first)).tobytes(), "big", signed=True)


def simhash(text: str | Column = "text", shingle: int = 3) -> Column:
    """The 64-bit fingerprint of each text as a bigint.

    A-Z count as a-z, and white space separates words. A text of fewer words
    than a shingle is one shingle; one without words, or null, gives 0.
    """

    @F.arrow_udf("bigint")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for block in blocks(texts) for t in block.to_pylist()], pa.int64())

    return compute.asNondeterministic()(raw(text))


def _keys(bits: Column) -> Column:
    """An array of the 24 keys of a fingerprint: which chain and gap, and the four segments of it."""
    found = []
    for start in range(SEGMENTS):
        turned = bits if not start else F.shiftleft(bits, 8 * start).bitwiseOR(F.shiftrightunsigned(bits, 64 - 8 * start))
        chain = F.shiftrightunsigned(turned, 24)
        for gap in range(3):
            kept = chain.bitwiseAND(F.lit(0xFFFFFFFFFF ^ (0xFF << 8 * gap)))
            found.append(kept.bitwiseOR(F.lit((3 * start + gap) << 40)))
    return F.array(*found)


def _links(group: np.ndarray, start: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is near each other in each group; ``group`` is sorted."""
    a, b = [], []
    at, step = np.arange(len(group) - 1), 1
    while len(at):
        at = at[at + step < len(group)]
        at = at[group[at] == group[at + step]]
        differing, near, turn = bits[at] ^ bits[at + step], at, start[at]
        differing = np.where(turn > 0, (differing << turn) | (differing >> ((64 - turn) & np.uint64(63))), differing)
        for length in range(5, SEGMENTS + 1):
            budget = length * MAX_DISTANCE // SEGMENTS
            passed = np.bitwise_count(differing >> np.uint64(64 - 8 * length)) <= budget
            near, differing = near[passed], differing[passed]
        a.append(near)
        b.append(near + step)
        if sum(map(len, a)) > 1_000_000:
            linked = smallest_linked(len(group), np.concatenate(a), np.concatenate(b))
            a, b = [np.flatnonzero(linked != np.arange(len(group)))], [linked[linked != np.arange(len(group))]]
        step += 1
    linked = smallest_linked(len(group), np.concatenate([np.zeros(0, int), *a]), np.concatenate([np.zeros(0, int), *b]))
    other = np.flatnonzero(linked != np.arange(len(group)))
    return other, linked[other]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with the same key and part; the last run waits for the next batch."""
    waiting: list[np.ndarray] = []

    def linked(columns: list[np.ndarray]) -> pa.RecordBatch:
        key, part, bits = columns
        group = np.cumsum(np.append(0, (key[1:] != key[:-1]) | (part[1:] != part[:-1])))
        one, other = _links(group, (key >> 40).astype(np.uint64) // np.uint64(3) * np.uint64(8), bits.view(np.uint64))
        return pa.RecordBatch.from_arrays([pa.array(bits[one]), pa.array(bits[other])], names=["a", "b"])

    for batch in batches:
        rows = [batch.column(k).to_numpy() for k in range(3)]
        rows = [np.concatenate(c) for c in zip(waiting, rows)] if waiting else rows
        if len(rows[0]):
            last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
            cut = last[-1] + 1 if len(last) else 0
            waiting = [c[cut:] for c in rows]
            if cut:
                yield linked([c[:cut] for c in rows])
    if waiting:
        yield linked(waiting)


def near_duplicate_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints of the column ``bits`` that connect all within three bits."""
    keyed = fingerprints.select("bits").distinct().select(F.explode(_keys(F.col("bits"))).alias("key"), "bits")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / GROUP_SIZE)
    own = F.pmod(F.xxhash64("bits"), parts)
    meets = F.when(parts == 1, F.array(F.lit(0).cast("bigint"))).otherwise(
        F.transform(
            F.filter(F.sequence(F.lit(0).cast("bigint"), parts - 1), lambda other: other != own),
            lambda other: F.least(own, other) * parts + F.greatest(own, other),
        )
    )
    dealt = keyed.join(shared, "key").select("key", F.explode(meets).alias("part"), "bits")
    dealt = dealt.repartition("key", "part").sortWithinPartitions("key", "part", "bits")
    return dealt.mapInArrow(_compare, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, carried: tuple[str, ...] = ()
) -> DataFrame:
    """``(doc_id, bits, component_id, component, *carried)``: each document's fingerprint and the smallest id it is linked to.

    Documents are linked if their fingerprints differ in at most three bits,
    directly or over others, themselves included. Texts without words share
    the fingerprint 0 and so are linked. A row without an id takes part in
    linking; a component of only such rows has no id. Repeated rows are
    returned as often as they come. ``component`` is a fingerprint that all
    linked documents and no others have in common, also where ids repeat.
    ``carried`` names further columns of ``docs`` to return, such as a key of
    its rows.
    """
    spark = docs.sparkSession
    path = output_path(spark, "simhash")
    docs.select(F.col(doc_id).alias("doc_id"), simhash(text, shingle).alias("bits"), *carried).write.parquet(path)
    found = spark.read.parquet(path)
    firsts = found.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_duplicate_links(firsts))
    members = firsts.join(groups, firsts["bits"] == groups["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return found.join(members.join(smallest, "component"), "bits").select(
        "doc_id", "bits", "component_id", "component", *carried
    )
