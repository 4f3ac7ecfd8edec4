"""Line-first quality rules for texts.

A text is judged in two steps. First each line is tested on its own: its
punctuation, whether it looks like navigation, whether it is boilerplate.
Lines that fail are removed. Then the document is rejected if that took too
much of its text. Boilerplate is what documents share though they have nothing
else in common, in whatever language: a line that follows many different lines.
A few English phrases are known beforehand. Beside the verdict come plain counts of words, symbols and
repetition, which a second set of limits uses.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import output_path
from .text import WHITE_SPACE, blocks, free_name, raw, struct_array

SYMBOLS = b"#*$%&|<>"
MARKS = SYMBOLS + b"!?=+{}[]\\^~_@"
#: Marks that end a sentence in scripts that don't use the full stop: Chinese, Devanagari, Arabic, Armenian, Ethiopic, Burmese, Khmer.
OTHER_ENDS = "。！？｡।॥؟۔։።፧။។"
#: Punctuation that ends a sentence; ASCII marks do before white space, a closing quote or bracket, or the line's end.
SENTENCE_END = re.compile(rb"[.!?](?:[\s\"')\]]|$)|" + "|".join(OTHER_ENDS).encode())
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
#: What stands between the entries of menus and link lists.
SEPARATORS = re.compile(rb"\s(?:[|>/]|\xc2\xbb|\xe2\x80\xba|\xe2\x80\xa2|\xc2\xb7)(?=\s|$)")
#: Phrases of notices that sites repeat on every page, lower case.
BOILERPLATE = re.compile(
    rb"all rights reserved|privacy policy|terms of (?:use|service)|cookie (?:policy|settings)|(?:use|accept) cookies"
    rb"|enable javascript|subscribe to our newsletter|sign up for our|click here|lorem ipsum|share (?:this|on) "
)

#: Up to so many shared lines are sent to every task; more are joined to the documents that have them.
SENT_LINES = 200_000


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the document's verdict."""

    #: A line of at least so many words needs punctuation that ends a sentence somewhere in it.
    words_without_sentence: int = 30
    #: Most symbols and marks a line may have for each of its words.
    marks_per_word: float = 1.0
    #: A line is navigation from so many separators on, if there is one for every four words.
    separators: int = 3
    #: Boilerplate phrases count in lines of up to so many words.
    boilerplate_words: int = 40
    #: A shared line is boilerplate if it has at least so many words, and follows so many different lines.
    shared_words: int = 3
    shared_after: int = 50
    #: The largest part of its text that a kept document may lose.
    lost_part: float = 0.5


def line_passes(line: bytes, rules: LineRules) -> bool:
    """Whether a line with at least one word is running text."""
    n_words = len(line.split())
    if len(line) - len(line.translate(None, MARKS)) > rules.marks_per_word * n_words:
        return False
    if n_words >= rules.words_without_sentence and not SENTENCE_END.search(line):
        return False
    n_separators = len(SEPARATORS.findall(line))
    if n_separators >= rules.separators and 4 * n_separators >= n_words:
        return False
    return n_words > rules.boilerplate_words or not BOILERPLATE.search(line.lower())


def repeated_words(words: list[bytes]) -> int:
    """Words covered by the three-word windows that occur at least twice among ``words``."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    if len(number) == len(words):
        return 0
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    windows = pairs[:-1] * np.int64(len(number)) + ids[2:]
    _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(count[which] > 1)
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[again + k] = True
    return int(covered.sum())


def line_key(line: bytes) -> int:
    """A signed 64-bit number for a line without the white space around it."""
    key = xxhash.xxh3_64_intdigest(line.strip())
    return key - (1 << 64) if key >> 63 else key


def shared_lines(docs: DataFrame, text: str, rules: LineRules) -> DataFrame:
    """The keys of lines that documents share without being copies of each other, in the column ``line``.

    Near copies share their lines too, but there a line mostly follows the
    same line. So at least half of a shared line's places have to differ in
    what comes before. A first line is told apart by the one after it.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                found: list[tuple[int, int]] = []
                for document in block.to_pylist():
                    lines = [line for line in (document or b"").split(b"\n") if line.strip()]
                    keys = [line_key(line) for line in lines]
                    for line, key, before in zip(lines, keys, [*keys[1:2], *keys] if keys[1:] else [0]):
                        if rules.shared_words <= len(line.split()) <= rules.boilerplate_words:
                            found.append((key, before))
                columns = zip(*found) if found else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["line", "before"])

    counted = docs.select(raw(text)).mapInArrow(places, "line bigint, before bigint").groupBy("line", "before").count()
    often = counted.groupBy("line").agg(F.count("*").alias("different"), F.sum("count").alias("places"))
    return often.where((F.col("different") >= rules.shared_after) & (2 * F.col("different") >= F.col("places"))).select("line")


def lines_of_texts(docs: DataFrame, text: str, lines: DataFrame) -> DataFrame:
    """For each distinct text with some of ``lines``, its digest ``of_text`` and the array ``shared`` of these lines."""

    @F.arrow_udf("array<bigint>")
    def keys(texts: pa.Array) -> pa.Array:
        found = [[line_key(x) for x in set((t or b"").split(b"\n"))] for block in blocks(texts) for t in block.to_pylist()]
        return pa.array(found, pa.list_(pa.int64()))

    held = docs.select(F.sha2(raw(text), 256).alias("of_text"), F.explode(keys(raw(text))).alias("line")).distinct()
    return held.join(lines, "line").groupBy("of_text").agg(F.collect_list("line").alias("shared"))


def judge(text: bytes, rules: LineRules, shared: set[int] | frozenset[int] = frozenset()) -> tuple[int, int, int, int, int, float, bytes]:
    """Words, their characters, symbols, repeated lines, repeated words, the part in failed lines, the text without these.

    ``shared`` are the keys of lines that count as boilerplate.
    """
    words = text.split()
    seen: set[bytes] = set()
    repeated, total, failed = 0, 0, 0
    left: list[bytes] = []
    for line in text.split(b"\n"):
        if line.strip():
            repeated += line in seen
            seen.add(line)
            total += len(line)
            if not line_passes(line, rules) or (shared and line_key(line) in shared):
                failed += len(line)
                continue
        left.append(line)
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE + CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        repeated,
        repeated_words(words),
        failed / total if total else 0.0,
        b"\n".join(left) if failed else text,
    )


def quality(text: str | Column, rules: LineRules, sent: list[int], joined: Column) -> Column:
    """A column with the counts and the verdict for each text.

    Words are what white space separates. ``n_dup_lines`` counts lines with a
    word that equal an earlier line; ``n_repeat_words`` counts the words in
    three-word windows found more than once. ``base_failed`` is true under 50
    words or if over half of the words are repeated; ``lost`` is the part of
    the text in lines that fail the line rules, and ``cleaned_text`` the text
    without these lines, all others unchanged. ``kept`` needs both to be in
    order. A null or empty text has no words and isn't kept; the counts are
    those of the whole text. ``sent`` are the keys of shared lines, and the
    column ``joined`` may hold an array with further ones for each text.
    """
    broadcast = SparkSession.active().sparkContext.broadcast(sent)

    @F.arrow_udf(
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, lost double, "
        "cleaned_text string"
    )
    def measure(texts: pa.Array, joined: pa.Array) -> pa.Array:
        everywhere, done = frozenset(broadcast.value), 0
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

        def judged(block: list[bytes | None], own: list[list[int] | None]) -> pa.StructArray:
            rows = (judge(t or b"", rules, everywhere.union(s) if s else everywhere) for t, s in zip(block, own))
            columns = list(zip(*rows)) or [[]] * 7
            found = {name: pa.array(values, pa.int64()) for name, values in zip(names, columns)}
            cleaned = pa.array([None if t is None else c for t, c in zip(block, columns[6])], pa.binary())
            return struct_array(found | {"lost": pa.array(columns[5], pa.float64()), "cleaned_text": cleaned.view(pa.string())})

        parts = [judged([], [])]
        for block in blocks(texts):
            parts.append(judged(block.to_pylist(), joined.slice(done, len(block)).to_pylist()))
            done += len(block)
        return pa.concat_arrays(parts)

    return measure.asNondeterministic()(raw(text), joined)  # or each use of a field could run it again


def with_quality(docs: DataFrame, text: str = "text", rules: LineRules = LineRules(), sent_lines: int = SENT_LINES) -> DataFrame:
    """``docs`` with the fields of :func:`quality`, ``base_failed`` and ``kept`` in a struct column ``quality``.

    The lines that documents share are counted over all of ``docs`` first. Up
    to ``sent_lines`` of them are sent to every task, which spares a shuffle
    of the texts; the result is the same either way.
    """
    spark = docs.sparkSession
    path = output_path(spark, "shared-lines")
    shared_lines(docs, text, rules).write.parquet(path)
    lines = spark.read.parquet(path)
    base_failed = (F.col("quality.n_words") < 50) | (
        100 * F.col("quality.n_repeat_words") > 50 * F.col("quality.n_words")
    )
    if lines.count() <= sent_lines:
        sent = [row.line for row in lines.collect()]
        judged = docs.withColumn("quality", quality(text, rules, sent, F.lit(None).cast("array<bigint>")))
    else:
        of_text, shared = free_name(docs, "of_text"), free_name(docs, "shared")
        held = lines_of_texts(docs, text, lines).toDF(of_text, shared)
        joined = docs.withColumn(of_text, F.sha2(raw(text), 256)).join(held, of_text, "left")
        judged = joined.withColumn("quality", quality(text, rules, [], F.col(shared))).drop(of_text, shared)
    return judged.withColumn(
        "quality",
        F.col("quality")
        .withField("base_failed", base_failed)
        .withField("kept", ~base_failed & (F.col("quality.lost") <= rules.lost_part)),
    )
