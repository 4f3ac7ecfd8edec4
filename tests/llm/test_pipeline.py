"""The chained stages and the jobs over small tables."""

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablescrub.llm import jobs

from .conftest import prose


#: Columns of a user's own with names that the operators give to theirs.
CLASHING = ("overlap", "removed", "repeats_of", "bits", "row_hash", "component")


@pytest.fixture(scope="module")
def folder(docs, spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.withColumns({name: F.lit("kept") for name in CLASHING}).write.parquet(f"{path}/documents.parquet")
    items = [(1, " ".join(prose(2, 120).split()[30:55]))]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_drop_what_they_should_and_nothing_else(spark, docs, folder):
    found, ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        columns = found.columns
        stage(spark, found, folder).write.parquet(f"{folder}/{number}")
        found = spark.read.parquet(f"{folder}/{number}")
        assert found.columns == columns
        ids.append(sorted(r.doc_id for r in found.select("doc_id").collect() if r.doc_id is not None))
    assert ids[0] == sorted([0, *range(16), 19, 20, 21])
    assert ids[1] == [*range(12), 13, 14, 15, 19, 20, 21]  # the near copy differs in more than three bits
    assert ids[2] == ids[1]
    assert ids[3] == [k for k in ids[2] if k != 2]
    assert found.where("doc_id is null").count() == 1
    assert found.select(*CLASHING).distinct().collect() == [("kept",) * len(CLASHING)]
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {*ids[3], None}


def test_only_near_copies_go_where_ids_repeat(spark, folder):
    one, other, third = prose(200, 2000), prose(201, 2000), prose(202, 2000)
    near = f"{one} changed"
    rows = [(5, one), (5, near), (5, other), (5, other), (7, one), (3, third), (5, third)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    found = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    kept = sorted(map(tuple, found.collect()))
    assert kept in (sorted([(5, x), (5, other), (3, third)]) for x in (one, near))


def test_passages_go_from_documents_without_a_length(spark, docs, folder):
    found = corpus_pipeline.drop_repeated_passages(spark, docs.drop("n_chars"), folder)
    assert found.columns == ["doc_id", "text", "lang", "source"] and found.count() == docs.count() - 1


def test_stages_take_an_empty_table(spark, no_docs, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, folder).count() == 0


def test_held_out_languages_are_found(spark, tables_dir):
    found = jobs.document_languages(spark, tables_dir)
    known = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang")
    rows = found.join(known, "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    held_out = [r.lang == r.lang_pred for r in rows if r.held_out]
    assert sum(held_out) >= 0.98 * len(held_out) > 0


@pytest.mark.parametrize(
    "job",
    [
        jobs.document_quality,
        jobs.benchmark_contamination,
        jobs.packed_documents,
        jobs.near_duplicate_documents,
        jobs.deduplicated_passages,
        jobs.archived_pages,
        jobs.judged_urls,
        jobs.page_texts,
        jobs.tokenised_documents,
    ],
)
def test_jobs_return_every_row_of_odd_tables(spark, odd_dir, job):
    found = job(spark, odd_dir)
    table, key = ("pages", "page_id") if "page_id" in found.columns else ("documents", "doc_id")
    expected = spark.read.parquet(f"{odd_dir}/{table}.parquet").select(key).distinct()
    assert found.select(key).distinct().exceptAll(expected).count() == 0
    assert found.select(key).distinct().count() == expected.count()
