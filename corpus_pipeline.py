"""Raw documents to training sequences, one written table per stage.

``run(spark, source_dir)`` applies the stages to ``documents.parquet`` in a
folder that also holds the ``benchmark.parquet`` to keep out of training.
Each stage takes ``(spark, docs, source_dir)``. All but the last return the
columns of ``docs``; each result is written to the shared folder and read
back, so a stage that fails is repeated from its predecessor's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.llm.contamination import benchmark_overlap
from tablescrub.llm.language import UNDETERMINED, fit_language_model, predict_language
from tablescrub.llm.packing import pack_documents
from tablescrub.llm.simhash import near_duplicates
from tablescrub.llm.substrings import remove_repeats
from tablescrub.llm.text import free_name
from tablescrub.llm.tokens import tokenizer_definition
from tablescrub.session import output_path

#: The least posterior probability of a document's language.
LEAST_SCORE = 0.5
#: The token id that ends each document.
END_OF_DOCUMENT = 1


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language is clear; a missing ``lang`` is filled in.

    The model learns from the documents that have a ``lang``. Without any of
    them no language can be told, and all documents stay. Otherwise null texts
    and texts without a letter go.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    found = free_name(docs, "found_language")
    judged = docs.withColumn(found, predict_language(docs, model))
    kept = judged.where((F.col(found)["lang_pred"] != UNDETERMINED) & (F.col(found)["score"] >= LEAST_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", F.col(found)["lang_pred"])).drop(found)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id; rows without an id stay.

    Different texts with the same id all stay. If near copies share the
    smallest id, the one with the smallest fingerprint stays, and of those with
    equal fingerprints the one whose row has the smallest hash.
    """
    row, copy = free_name(docs, "row_hash"), free_name(docs, "row_copy")
    hashed = docs.withColumn(row, F.xxhash64(*docs.columns))
    found = near_duplicates(hashed, carried=(row,)).where("doc_id = component_id")
    firsts = found.groupBy("component").agg(F.min(F.struct("doc_id", "bits", row)).alias("first")).select("first.doc_id", f"first.{row}")
    kept = hashed.join(firsts, ["doc_id", row], "left_semi").groupBy("doc_id", row)
    one_each = kept.agg(F.first(F.struct(*docs.columns)).alias(copy)).select(f"{copy}.*")
    return one_each.unionByName(docs.where("doc_id is null"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those that consist of nothing else go."""
    removed, repeats_of = (free_name(docs, name) for name in ("removed", "repeats_of"))
    cut = remove_repeats(docs, removed=removed, repeats_of=repeats_of)
    kept = cut.where(F.col(removed).isNull() | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col(removed).isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return kept.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that share no run of words with a benchmark item."""
    found = free_name(docs, "benchmark_overlap")
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return benchmark_overlap(docs, benchmark, into=found).where(F.col(found)["n_hit"] == 0).drop(found)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' token ids in sequences of up to 2048."""
    return pack_documents(docs, tokenizer_definition(), END_OF_DOCUMENT)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``."""
    docs, path = spark.read.parquet(f"{source_dir}/documents.parquet"), output_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
