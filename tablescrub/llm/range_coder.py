"""A context-mixing range coder for token ids, which codes many blocks side by side.

An id is predicted three ways: as the one that last followed the two ids
before it, as the one that last followed the id before it, and by how frequent
it is in the whole segment. The first two get a part of the code range each,
the third shares out the rest. How large these parts are depends on whether
both agree and on how many of the last predictions were right: for each such
case the segment's own share of right predictions is taken. The range coder
then stores where in the range the id lies, so likely ids take few bits.

A segment stores its frequencies and shares once. Every block starts from these
and can be read alone. All blocks take their steps together: step t handles the
t-th id of every block in a few numpy operations. A writer knows all ids ahead,
so it does what it can for a group of steps at once.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

#: The range is split between the predictions in steps of 1 / 2**12, and the rest between ids in steps of 1 / 2**18.
PART_BITS, ID_BITS = 12, 18
#: Ids up to this are coded; larger vocabularies don't exist yet.
LARGEST_ID = (1 << 24) - 1
#: The most frequent ids that have a frequency of their own; others are coded as a rare id and their digits.
KNOWN_IDS, RARE_BITS = 1 << 16, 24
#: Slots for predictions after one and after two ids.
SLOTS = 128
#: Right predictions in a row that are told apart.
LONGEST_RUN = 3
#: Cases with shares of their own: each run of right predictions, with both predictions alike or not.
CASES = 2 * (LONGEST_RUN + 1)
FIRST_WORDS = 3
#: Steps that a writer prepares at once; their arrays fit the processor's cache.
GROUP = 16


class Frequencies:
    """The start and width of each id in the part that goes by frequency; the last place is for rare ids."""

    def __init__(self, widths: np.ndarray):
        self.widths = widths
        self.starts = np.cumsum(widths) - widths
        self.rare = len(widths) - 1

    @classmethod
    def of(cls, ids: np.ndarray) -> Frequencies:
        counts = np.append(np.bincount(ids), 0)
        if np.count_nonzero(counts) > KNOWN_IDS:
            counts[counts <= np.partition(counts, -KNOWN_IDS)[-KNOWN_IDS]] = 0
        known = counts > 0
        widths = known + counts * ((1 << ID_BITS) - known.sum() - 1) // max(1, counts.sum())
        widths[-1] = 1
        widths[widths.argmax()] += (1 << ID_BITS) - widths.sum()
        return cls(widths)

    def packed(self) -> bytes:
        known = np.flatnonzero(self.widths)
        return zlib.compress(np.stack([np.diff(known, prepend=0), self.widths[known]]).astype("<u4").tobytes())

    @classmethod
    def unpacked(cls, data: bytes) -> Frequencies:
        steps, known = np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1).astype(np.int64)
        widths = np.zeros(steps.sum() + 1, np.int64)
        widths[np.cumsum(steps)] = known
        return cls(widths)


class Shares:
    """The parts of the range for the id predicted by two ids, by one, and for the rest, in each case."""

    def __init__(self, predicted: np.ndarray):
        first, second = predicted.astype(np.int64)
        self.predicted, self.left = predicted, (1 << PART_BITS) - first - second
        self.first, self.both = first << ID_BITS, first + second << ID_BITS

    @classmethod
    def of(cls, counts: np.ndarray) -> Shares:
        """From how often neither, the first and the second prediction was right in each case."""
        right = counts[1:]
        return cls((right * ((1 << PART_BITS) - 3) // np.maximum(1, counts.sum(axis=0)) + (right > 0)).astype("<u2"))

    def packed(self) -> bytes:
        return self.predicted.tobytes()

    @classmethod
    def unpacked(cls, data: bytes) -> Shares:
        return cls(np.frombuffer(data, "<u2").reshape(2, CASES))


def slots(ids: np.ndarray, before: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``blocks``, given by their first slots, keep what followed ``ids``, and what followed these after ``before``."""
    mixed = ids * 40503
    return (mixed >> 5 & SLOTS - 1) + blocks, (mixed + before * 283521 >> 5 & SLOTS - 1) + blocks


def next_run(run: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.minimum(run + np.uint8(1), np.uint8(LONGEST_RUN)) * right


def cases(rows: np.ndarray) -> np.ndarray:
    """The case of each id, plus CASES if the first prediction was right, or twice that if only the second was.

    ``rows`` has the ids of a step in each row, after two rows of zeros.
    """
    steps, n = len(rows) - 2, rows.shape[1]
    found, run, blocks = np.empty((steps, n), np.uint8), np.zeros(n, np.uint8), np.arange(n) * SLOTS
    after_one, after_two = (np.full(n * SLOTS, -1, np.int32) for _ in range(2))
    for at in range(0, steps, GROUP):
        now = rows[at + 2 : at + 2 + GROUP].astype(np.int32)
        one, two, runs = np.empty_like(now), np.empty_like(now), np.empty(now.shape, np.uint8)
        by_one, by_two = slots(rows[at + 1 : at + 1 + len(now)], rows[at : at + len(now)], blocks)
        for k, ids in enumerate(now):
            after_one.take(by_one[k], out=one[k], mode="clip")
            after_two.take(by_two[k], out=two[k], mode="clip")
            after_one[by_one[k]] = ids
            after_two[by_two[k]] = ids
        first = two == now
        for k, right in enumerate(first):
            runs[k] = run
            run = next_run(run, right)
        second = (one == now) & ~first
        found[at : at + GROUP] = runs * np.uint8(2) + (one != two) + first * np.uint8(CASES) + second * np.uint8(2 * CASES)
    return found


class Writer:
    """The range coder's state for ``n`` blocks, which put out a word of 16 bits whenever their range gets small."""

    def __init__(self, n: int):
        self.low, self.range = np.zeros(n, np.int64), np.full(n, 1 << 48, np.int64)
        self.words: list[np.ndarray] = []
        self.blocks: list[np.ndarray] = []  # that put out these words

    def put(self, start: np.ndarray, width: np.ndarray | int, bits: np.ndarray | int) -> None:
        """Narrow the range to ``width`` parts from ``start`` on, of 2 to the power ``bits`` parts."""
        part = self.range >> bits
        self.low += part * start
        self.range = part * width
        small = (self.range < 1 << 32).nonzero()[0]
        while len(small):
            low, left = self.low.take(small), self.range.take(small) << 16
            self.words.append((low >> 32).astype(np.uint32))  # a carry is the 17th bit
            self.blocks.append(small.astype(np.uint32))
            self.low[small], self.range[small] = (low & 0xFFFFFFFF) << 16, left
            small = small[left < 1 << 32]

    def finish(self) -> list[bytes]:
        n = len(self.low)
        last = [(self.low >> shift) & mask for shift, mask in ((32, 0x1FFFF), (16, 0xFFFF), (0, 0xFFFF))]
        blocks = np.concatenate([*self.blocks, *[np.arange(n)] * len(last)]).astype(np.min_scalar_type(n))
        words = np.concatenate([*self.words, *last]).astype(np.uint32)[blocks.argsort(kind="stable")]
        ends = np.cumsum(np.bincount(blocks, minlength=n))
        while (carry := words >> 16).any():
            words &= 0xFFFF
            words[:-1] += carry[1:]  # a block's first word has none
        data = words.astype("<u2").tobytes()
        return [data[2 * a : 2 * b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


class Reader:
    """Reads what :class:`Writer` wrote."""

    def __init__(self, blocks: list[bytes]):
        sizes = np.array([len(b) // 2 for b in blocks])
        self.words = np.frombuffer(b"".join(blocks) + bytes(2), "<u2").astype(np.int64)
        self.next = np.cumsum(sizes) - sizes
        first = [self.words.take(self.next + k) for k in range(FIRST_WORDS)]
        self.ahead = (first[0] << 32) + (first[1] << 16) + first[2]
        self.range, self.next = np.full(len(blocks), 1 << 48, np.int64), self.next + FIRST_WORDS

    def place(self, bits: np.ndarray | int) -> np.ndarray:
        """In which of 2 to the power ``bits`` parts of the range the code lies."""
        self.part = self.range >> bits
        return (self.ahead / self.part).astype(np.int64)

    def take(self, start: np.ndarray, width: np.ndarray | int) -> None:
        self.ahead -= self.part * start
        self.range = self.part * width
        small = (self.range < 1 << 32).nonzero()[0]
        while len(small):
            at, left = self.next.take(small), self.range.take(small) << 16
            ahead = (self.ahead.take(small) << 16) + self.words.take(at, mode="clip")
            self.ahead[small] = ahead & (1 << 48) - 1  # changes damaged blocks only, which then come to an end too
            self.next[small], self.range[small] = at + 1, left
            small = small[left < 1 << 32]


@dataclass
class Coded:
    """Ids in blocks of ``block_ids`` (the last may have fewer), with a CRC-32 of each block's ids.

    ``frequencies`` are those of right predictions, then those of the ids.
    """

    n_ids: int
    block_ids: int
    frequencies: bytes
    checksums: list[int]
    blocks: list[bytes]


def encode(ids: np.ndarray, side_by_side: int = 2048) -> Coded:
    """Code ids in as many blocks as run well side by side, each of 256 to 8192 ids."""
    steps = int(np.clip(-(-len(ids) // side_by_side), 256, 8192))
    n = -(-len(ids) // steps)
    if not n:
        return Coded(0, steps, b"", [], [])
    if ids.max() > LARGEST_ID:
        raise ValueError(f"ids over {LARGEST_ID} can't be coded")
    known = Frequencies.of(ids)
    table = np.full(n * steps, ids[-1], np.int64)
    table[: len(ids)] = ids
    rows = np.concatenate([np.zeros((2, n), np.int64), table.reshape(n, steps).T])
    found, out = cases(rows), Writer(n)
    shares = Shares.of(np.bincount(found.ravel(), minlength=3 * CASES).reshape(3, CASES))
    none = np.zeros(CASES, np.int64)
    # an id lies at starts + its own start * scales, and is widths + its own width * scales wide
    starts = np.concatenate([shares.both, none, shares.first])
    widths = np.concatenate([none, shares.first, shares.both - shares.first])
    scales, any_rare = np.concatenate([shares.left, none, none]), (known.widths[ids] == 0).any()
    for at in range(0, steps, GROUP):
        now, case = rows[at + 2 : at + 2 + GROUP], found[at : at + GROUP].astype(np.int64)
        place, scale = np.where(known.widths[now] > 0, now, known.rare) if any_rare else now, scales.take(case)
        start = starts.take(case) + known.starts.take(place) * scale
        width = widths.take(case) + known.widths.take(place) * scale
        for k in range(len(now)):
            out.put(start[k], width[k], PART_BITS + ID_BITS)
            if any_rare and (rare := (place[k] == known.rare) & (case[k] < CASES)).any():
                out.put(now[k] * rare, 1, RARE_BITS * rare)
    checksums = [zlib.crc32(ids[k : k + steps].astype("<u4").tobytes()) for k in range(0, len(ids), steps)]
    return Coded(len(ids), steps, shares.packed() + known.packed(), checksums, out.finish())


def decode(coded: Coded) -> np.ndarray:
    """The ids again; an error if a block doesn't have its checksum."""
    n = len(coded.blocks)
    if not n:
        return np.zeros(0, np.uint32)
    shares = Shares.unpacked(coded.frequencies[: 4 * CASES])
    known = Frequencies.unpacked(coded.frequencies[4 * CASES :])
    id_at = np.repeat(np.arange(len(known.widths), dtype=np.int32), known.widths)
    table, data, blocks = np.zeros((coded.block_ids, n), np.uint32), Reader(coded.blocks), np.arange(n) * SLOTS
    after_one, after_two = (np.full(n * SLOTS, -1, np.int32) for _ in range(2))
    now, run = np.zeros(n, np.int64), np.zeros(n, np.uint8)
    by_one, by_two = slots(now, now, blocks)
    for step in range(coded.block_ids):
        one, two, before = after_one.take(by_one), after_two.take(by_two), now
        case = (run * np.uint8(2) + (one != two)).astype(np.int64)
        end, both, left = shares.first.take(case), shares.both.take(case), shares.left.take(case)
        at = data.place(PART_BITS + ID_BITS)
        first, predicted = at < end, at < both
        now = id_at.take(((at - both) / left).astype(np.int64), mode="clip").astype(np.int64)
        start, width = both + known.starts.take(now) * left, known.widths.take(now) * left
        by_first, by_second = first.nonzero()[0], (predicted > first).nonzero()[0]
        start[by_first], width[by_first] = 0, end[by_first]
        start[by_second], width[by_second] = end[by_second], both[by_second] - end[by_second]
        data.take(start, width)
        if (rare := (now == known.rare) > predicted).any():
            digits = data.place(RARE_BITS * rare)
            data.take(digits * rare, 1)
            np.copyto(now, digits, where=rare)
        now[by_first], now[by_second] = two[by_first], one[by_second]
        table[step] = now
        after_one[by_one] = after_two[by_two] = now.astype(np.int32)
        by_one, by_two = slots(now, before, blocks)
        run = next_run(run, first)
    ids = np.ascontiguousarray(table.T).ravel()[: coded.n_ids]
    for k, checksum in enumerate(coded.checksums):
        if zlib.crc32(ids[k * coded.block_ids : (k + 1) * coded.block_ids].astype("<u4").tobytes()) != checksum:
            raise ValueError(f"block {k} of token ids is damaged")
    return ids
