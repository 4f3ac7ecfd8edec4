"""Ready-to-run jobs over a folder of Parquet tables, each taking ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import output_path
from .contamination import benchmark_overlap
from .html_text import extract_text, fit_scores
from .importance import resample
from .language import fit_language_model, predict_language
from .packing import pack_documents
from .quality import with_quality
from .simhash import near_duplicates
from .substrings import remove_repeats
from .token_files import read_token_files, write_token_files
from .tokens import tokenizer_definition
from .url_rules import ListedRule, judge_urls
from .warc import read_archives, write_archives

#: The id put after each document's own.
END_OF_DOCUMENT = 1
#: Hosts and sections whose pages are taken or left without looking further.
LISTED_RULES = [
    ListedRule("org", "/", "allow"),
    ListedRule("example.org", "/es/", "block"),
    ListedRule("example.org", "/en/1", "block"),
    ListedRule("com", "/fr/", "allow"),
    ListedRule("com", "/de/", "block"),
]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out quarter of them."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict_language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of words, symbols and repetition for every document, whether it is worth keeping, and its cleaned text."""
    return with_quality(read_table(spark, source_dir, "documents").select("doc_id", "text")).select("doc_id", "quality.*")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, how many of its words repeat benchmark items, and a digest of these items' ids."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = benchmark_overlap(docs, read_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token ids in sequences of up to 2048, with a checksum for each piece."""
    docs = read_table(spark, source_dir, "documents")
    return pack_documents(docs, tokenizer_definition(), END_OF_DOCUMENT).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest id among the documents it is a near copy of."""
    found = near_duplicates(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has, and where these came from."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "text", F.col("removed").isNotNull().alias("repeats"), "repeats_of", "removed")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to web archives and read back, with equal pages stored once."""
    archives = write_archives(read_table(spark, source_dir, "pages"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked.

    A page is labelled by the document it shows, whose number ends its path;
    documents of low quality and toxic ones are bad.
    """
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    number = F.regexp_extract("url", r"://[^?#]*/(\d+)(?:\.html)?/?(?:[?#]|$)", 1).try_cast("bigint")
    labels = read_table(spark, source_dir, "labels").select(
        F.col("doc_id").alias("number"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    )
    labelled = pages.select("url", number.alias("number")).join(labels, "number").select("url", "bad")
    return judge_urls(pages, labelled, LISTED_RULES).select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page, without the markup and what surrounds it."""
    pages = read_table(spark, source_dir, "pages")
    found = pages.select("page_id", "url", extract_text("html", fit_scores(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents written as compressed token ids and read back, with a checksum for each."""
    path = output_path(spark, "token-files")
    write_token_files(read_table(spark, source_dir, "documents"), path, tokenizer_definition(), END_OF_DOCUMENT)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def target_like_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's resemblance to the benchmark texts, and a ranked draw of a twentieth of the longer ones."""
    found = resample(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("bigint").alias("rank"))
