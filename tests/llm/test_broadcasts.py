"""What is broadcast loads on machines that don't have this library."""

import os
import pickle
import subprocess
import sys

import pyspark
from pyspark.sql import functions as F

from tablescrub.llm.contamination import benchmark_overlap
from tablescrub.llm.importance import importance
from tablescrub.llm.language import fit_language_model, predict_language
from tablescrub.llm.negatives import hard_negatives

LOAD = """
import pickle, sys
for name in sys.argv[1:]:
    with open(name, "rb") as file:
        pickle.load(file)
try:
    import tablescrub
except ModuleNotFoundError:
    print("loaded without the library")
"""


def test_broadcast_values_load_without_the_library(spark, docs, monkeypatch, tmp_path):
    files, broadcast = [], pyspark.SparkContext.broadcast

    def kept(self, value):
        files.append(str(tmp_path / str(len(files))))
        with open(files[-1], "wb") as file:
            pickle.dump(value, file, pickle.HIGHEST_PROTOCOL)
        return broadcast(self, value)

    monkeypatch.setattr(pyspark.SparkContext, "broadcast", kept)
    few = docs.limit(5)
    benchmark_overlap(few, docs.select(F.col("doc_id").alias("item_id"), "text").limit(2)).collect()
    few.select(importance(few, few)).collect()
    few.select(predict_language(few, fit_language_model(few))).collect()
    vectors = spark.createDataFrame([(1, 1, [1.0]), (2, 1, [1.0])], "vec_id bigint, label int, embedding array<float>")
    hard_negatives(vectors, F.lit(True)).collect()
    assert len(files) >= 7
    (tmp_path / "load.py").write_text(LOAD)
    known = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "load.py", *files], cwd=tmp_path, env=known, capture_output=True, text=True)
    assert done.stdout.strip().endswith("loaded without the library"), done.stderr[-2000:]
