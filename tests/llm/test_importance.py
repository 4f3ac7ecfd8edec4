"""Importance resampling against a plain version over every run of words."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tablescrub.llm import importance, jobs
from tablescrub.llm.importance import make_head, resample, run_buckets
from tablescrub.llm.positions import with_positions
from tablescrub.llm.text import words_of

from .conftest import prose

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_runs(text):
    words = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def plain_sample(docs, target, percent):
    """``docs`` are pairs of an id and a text; the result has a row for each, in their order."""
    found = [(k, *plain_runs(t)) for k, t in docs]
    corpus, wanted = (Counter(crc32(r.encode()) % 10_000 for runs in rows for r in runs) for rows in ([f[2] for f in found], [plain_runs(t)[1] for t in target]))
    s, t = sum(corpus.values()), sum(wanted.values())
    rows = []
    for doc_id, n_words, runs in found:
        buckets = [crc32(r.encode()) % 10_000 for r in runs]
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, n_words, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((k for k in range(len(rows)) if rows[k][1] >= 20), key=lambda k: (-rows[k][4], rows[k][0] is not None, rows[k][0]))
    rank = {k: n + 1 for n, k in enumerate(able[: percent * len(able) // 100])}
    return [(*row, rank.get(k)) for k, row in enumerate(rows)]


@pytest.mark.parametrize("head_share", [1 << 20, 100])
def test_sample_equals_plain_version(spark, docs, monkeypatch, head_share):
    monkeypatch.setattr(importance, "HEAD_SHARE", head_share)
    monkeypatch.setattr(importance, "COUNTED_WORDS", 300)
    target = [prose(2, 120)[:300], "Word by word", None, ""]
    found = resample(docs.withColumn("rank", F.lit("x")), spark.createDataFrame([(t,) for t in target], "text string"), percent=50)
    expected = plain_sample([(r.doc_id, r.text) for r in docs.collect()], target, 50)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_every_table_gives_the_crc_of_the_run():
    texts = [prose(k, 60).encode() for k in range(5)] + [b"a b a b a b", b"x", None]
    words = sorted({w for t in texts for w in words_of(t)})
    pairs = [b" ".join(p) for t in texts for p in zip(words_of(t), words_of(t)[1:])]
    plain = [sorted(crc32(r.encode()) % 10_000 for r in plain_runs((t or b"").decode())[1]) for t in texts]
    for head in (make_head(words, pairs), make_head(words, []), make_head(words[::3], pairs), make_head([], [])):
        for text, expected in zip(texts, plain):
            buckets = [b for found in run_buckets([text], head)[0] for b in found.tolist()]
            assert sorted(b for b in buckets if b < 10_000) == expected


def test_empty_tables(spark, docs, no_docs):
    assert resample(no_docs, docs).count() == 0
    rows = resample(docs, no_docs).collect()
    assert len(rows) == docs.count() and sum(r["rank"] is not None for r in rows) == sum(r.n_words >= 20 for r in rows) * 5 // 100


def test_positions_follow_the_order_over_many_tasks(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 100).alias("a"), F.lit("x").alias("row_at"), "id").repartition(9)
    found = with_positions(rows, [F.desc("a"), F.asc("id")]).orderBy("position").collect()
    assert [r.position for r in found] == list(range(1, 1001))
    assert [(r.a, r.id) for r in found] == sorted(((r.a, r.id) for r in found), key=lambda x: (-x[0], x[1]))


def test_job_over_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    target = [r.text for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect()]
    expected = [(r[0], *r[2:]) for r in plain_sample(docs, target, 5)]
    assert Counter(map(tuple, jobs.target_like_sample(spark, odd_dir).collect())) == Counter(expected)
