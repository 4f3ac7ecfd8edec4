"""Keeping a cleaned table current across export batches by merging each batch into it.

The target is a Parquet folder. Merging a batch inserts the rows whose key the
target does not hold yet and leaves existing keys alone, so the target keeps
the first row seen per key, and merging the same batch twice changes nothing.
New rows are appended as new files, so existing files are never rewritten.

A batch is usually far smaller than the target. When the batch's keys fit a
checked bound they are broadcast, the target is scanned (not shuffled) to find
which of them it already holds, and only those few keys meet the batch in the
final anti-join. A larger batch falls back to a shuffled anti-join against the
target's keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.missing import col
from ..session import output_path
from .output import write_table

# Largest number of batch keys broadcast to the scan of the target.
BROADCAST_MAX_KEYS = 1_000_000


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _renamed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Only the keys of ``df``, under names of their own."""
    return df.select(*[col(k).alias(f"_key{i}") for i, k in enumerate(keys)])


def _same(keys: Sequence[str]) -> Column:
    """Whether a row has the keys of a :func:`_renamed` one."""
    return reduce(and_, [col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)])


def merge_new_keys(
    spark: SparkSession,
    target_path: str,
    batch: DataFrame,
    keys: Sequence[str] | str,
    max_broadcast_keys: int = BROADCAST_MAX_KEYS,
) -> DataFrame:
    """Insert the rows of ``batch`` whose key is not in the target yet; return the target.

    ``batch`` must already hold one row per key (a cleaned batch); it is
    written once, so its cleaning runs once. Missing keys equal each other.
    The first batch creates the target.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not _exists(spark, target_path):
        batch.write.mode("errorifexists").parquet(target_path)
        return spark.read.parquet(target_path)
    target = spark.read.parquet(target_path)
    batch = write_table(batch, output_path(spark, "merge_batch"))
    batch_keys = _renamed(batch, keys)
    if batch_keys.limit(max_broadcast_keys + 1).count() <= max_broadcast_keys:
        held = target.join(F.broadcast(batch_keys), _same(keys), "left_semi")
        unseen = batch.join(_renamed(held, keys).distinct(), _same(keys), "left_anti")
    else:
        unseen = batch.join(_renamed(target, keys), _same(keys), "left_anti")
    unseen.select(*target.columns).write.mode("append").parquet(target_path)
    return spark.read.parquet(target_path)
