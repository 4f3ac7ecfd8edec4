"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and cut into overlapping runs of characters; each run
is hashed to a bucket. Training counts buckets per language over every
labelled row, each task adding up its own rows before anything is shuffled.
The resulting matrix of log probabilities has one row per bucket and one
column per language, so its size doesn't depend on the corpus; it is
broadcast, and tasks score a block of texts at a time by summing the matrix
rows of their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import blocks, struct_array

#: Given to texts without a letter, which have no language.
UNDETERMINED = "und"
#: Neighbouring n-grams say much the same, so a text's score counts its evidence as that of fewer than so many.
MOST_EVIDENCE = 4


@dataclass(frozen=True)
class LanguageModel:
    """``log_probs[bucket, language]``, with a last row of zeros for positions without an n-gram."""

    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray
    ngram: int


def ngram_buckets(texts: list[str], ngram: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the n-gram at every position, and the position where each text starts.

    A space is put on both sides of a text. Positions too close to its end to
    start an n-gram get the bucket number ``buckets``.
    """
    padded = [f" {t.lower()} " for t in texts]
    ends = np.cumsum([len(t) for t in padded])
    points = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    hashed = np.zeros(len(points), np.uint32)
    for k in range(ngram):
        hashed[: len(points) - k] += points[k:]
        hashed *= np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
    found = (hashed % np.uint32(buckets)).astype(np.int32)
    starts = np.concatenate([[0], ends[:-1]])
    for k in range(1, ngram):
        found[np.maximum(ends - k, starts)] = buckets
    return found, starts


def fit_language_model(
    docs: DataFrame, text: str = "text", language: str = "lang", ngram: int = 3, buckets: int = 1 << 15
) -> LanguageModel:
    """Learn from every row of ``docs`` whose text and language aren't null.

    What reaches the driver is one count per language and bucket. Without any
    such row the model knows no language and predicts ``und`` for every text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names, done = batch.column(1).to_pylist(), 0
            for block in blocks(batch.column(0)):
                found, starts = ngram_buckets(block.to_pylist(), ngram, buckets)
                own = np.array(names[done : done + len(block)])
                sizes = np.diff(np.append(starts, len(found)))
                for name in set(own):
                    here = np.bincount(found[np.repeat(own == name, sizes)], minlength=buckets + 1)
                    here[buckets] = (own == name).sum()  # the last place counts texts
                    counts[str(name)] = counts.get(str(name), 0) + here
                done += len(block)
        for name, mine in counts.items():
            kept = np.flatnonzero(mine)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(kept), pa.string()), pa.array(kept, pa.int32()), pa.array(mine[kept])],
                names=["language", "bucket", "n"],
            )

    labelled = docs.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    counted = labelled.mapInArrow(count, "language string, bucket int, n bigint")
    found = counted.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pydict()
    languages = sorted(set(found["language"]))
    totals = np.zeros((buckets + 1, len(languages)))
    column = {name: k for k, name in enumerate(languages)}
    totals[found["bucket"], [column[x] for x in found["language"]]] = found["n"]
    n_docs, smoothed = totals[buckets], totals[:buckets] + 0.5
    log_probs = np.zeros((buckets + 1, len(languages)), np.float32)
    log_probs[:buckets] = np.log(smoothed / smoothed.sum(axis=0, keepdims=True))
    return LanguageModel(languages, np.log(n_docs / max(n_docs.sum(), 1)), log_probs, ngram)


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A column with the fields ``lang_pred`` and ``score`` for the texts of ``docs``.

    ``score`` is the posterior probability of the predicted language, with the
    evidence weakened to that of under :data:`MOST_EVIDENCE` n-grams: it is near 1 for a text in one language, and lower for mixed and very short ones. A text
    that is null or has no letter gets ``und`` and 0; of languages that are
    equally likely, the first by name is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        known = LanguageModel(**shared.value)
        names, scores = [], []
        for block in blocks(texts):
            rows = [t or "" for t in block.to_pylist()]
            found, starts = ngram_buckets(rows, known.ngram, len(known.log_probs) - 1)
            if not known.languages:
                names += [UNDETERMINED] * len(rows)
                scores.append(np.zeros(len(rows)))
                continue
            sums = np.stack(
                [np.add.reduceat(known.log_probs[:, k][found], starts, dtype=np.float64) for k in range(len(known.languages))]
            ) + known.log_priors[:, None]
            best = sums.argmax(axis=0)
            lettered = np.array([any(map(str.isalpha, t)) for t in rows])
            names += [known.languages[k] if ok else UNDETERMINED for k, ok in zip(best, lettered)]
            sizes = np.diff(np.append(starts, len(found)))
            weak = (sums - known.log_priors[:, None]) * (MOST_EVIDENCE / (sizes + MOST_EVIDENCE)) + known.log_priors[:, None]
            scores.append(np.where(lettered, 1 / np.exp(weak - np.take_along_axis(weak, best[None], 0)).sum(axis=0), 0.0))
        return struct_array(
            {"lang_pred": pa.array(names, pa.string()), "score": pa.array(np.concatenate([np.zeros(0), *scores]))}
        )

    return predict.asNondeterministic()(F.col(text))  # or a filter on the result would run it again
