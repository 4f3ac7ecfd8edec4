"""Spot signatures against a plain version, and the likeness of changed texts."""

import re

from pyspark.sql import functions as F

from tablescrub.llm.spots import COMMON_WORDS, fingerprint_text, likeness, spot_signatures

from .conftest import prose


def plain_chains(text, chain=3):
    """For texts of letters, spaces and full stops in lower case."""
    common, gaps = set(COMMON_WORDS.split()), [[]]
    for word in re.findall("[a-z]+", text):
        if word in common:
            gaps.append([])
        else:
            gaps[-1].append(word)
    content, starts = [w for gap in gaps for w in gap], []
    for k, gap in enumerate(gaps):
        first = sum(map(len, gaps[:k]))
        starts += range(first, first + len(gap), 16 if sum(len(w) + 1 for w in gap) >= 128 else len(gap) or 1)
    return {" ".join(content[k : k + chain]) for k in starts}


def chatty(seed, n_words):
    """Invented words with common ones strewn in, more densely in some places."""
    words, common = prose(seed, n_words).lower().split(), COMMON_WORDS.split()
    return " ".join(f"{common[k % 50]} {w}" if k % 5 == 0 or k % 50 < 6 else w for k, w in enumerate(words))


def test_signatures_stand_for_the_chains_after_common_words(spark):
    texts = [chatty(k, 40 * k + 1) for k in range(8)] + [prose(9, 200).lower().replace("de ", "da "), "the of and", "the end", "one"]
    rows = spark.createDataFrame([(t, sorted(plain_chains(t))) for t in texts], "text string, chains array<string>")
    hashes = F.sort_array(F.transform("chains", lambda x: F.xxhash64(F.concat(F.lit(" "), x))))
    for row in rows.select("text", spot_signatures(F.col("text")).alias("found"), hashes.alias("expected")).collect():
        assert row.found == row.expected, row.text[:80]


def test_likeness_of_equal_changed_and_other_texts(spark):
    text, other = chatty(1, 300), chatty(2, 300)
    pairs = [
        ("equal", text, f" {text.upper()} !"),
        ("changed", text, f"{text[: len(text) * 2 // 3]} {other[: len(text) // 3]}"),
        ("other", text, other),
        ("short", text, text[:60]),
        ("none", None, "  ."),
        ("one empty", text, ""),
        ("no spaces", "漢字仮名交文" * 2, "漢字仮名交文漢字"),
    ]
    rows = spark.createDataFrame(pairs, "kind string, a string, b string").select("kind", *[spot_signatures(F.col(c)).alias(c) for c in "ab"])
    found = rows.withColumns({"near": likeness(F.col("a"), F.col("b")), "text": fingerprint_text(F.col("a"))}).collect()
    near = {r.kind: r.near for r in found}
    assert near["equal"] == near["none"] == 1 and 0.35 < near["changed"] < 0.65 and near["no spaces"] > 0
    assert near["other"] < 0.1 and near["short"] == near["one empty"] == 0
    for row in found:
        a, b = set(row.a), set(row.b)
        exact = len(a & b) / len(a | b) if a | b else 1
        assert row.near == (exact if exact >= 0.05 else 0)
        assert row.text == "".join(f"{x % (1 << 64):016x}" for x in row.a)
