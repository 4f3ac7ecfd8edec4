"""Token ids of a corpus in compressed files, in the order of the document ids.

The files are a Parquet table. Each row holds a run of whole documents: their
ids and numbers of tokens, and all their token ids coded in blocks that can
be read alone and carry a checksum (see :mod:`.range_coder`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .range_coder import Coded, decode, encode
from .text import blocks
from .tokens import WordTokenizer

#: Token ids of a row, unless a single document has more.
ROW_IDS = 2 << 20
ROW = pa.schema(
    [("part", pa.int64()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64()))]
    + [("n_ids", pa.int64()), ("block_ids", pa.int64()), ("frequencies", pa.binary()), ("checksums", pa.list_(pa.int64()))]
    + [("blocks", pa.list_(pa.binary()))]
)
ROW_DDL = (
    "part bigint, start bigint, doc_ids array<bigint>, doc_tokens array<bigint>, n_ids bigint, "
    "block_ids bigint, frequencies binary, checksums array<bigint>, blocks array<binary>"
)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, closing: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode all texts with the tokenizer file's content ``tokenizer``, end each with ``closing``, and write the ids.

    Documents are written by ascending id, those without one first, and equal
    ids by their text. A null or empty text has only the closing id.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = WordTokenizer.shared(tokenizer, closing), TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        held: list[bytes] = []

        def row() -> pa.RecordBatch:
            coded = encode(np.frombuffer(b"".join(held), "<u4"))
            sizes = [len(ids) // 4 for ids in held]
            values = (part, start, names, sizes, coded.n_ids, coded.block_ids, coded.frequencies, coded.checksums, coded.blocks)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, ROW)], schema=ROW)

        for batch in batches:
            ids, done = batch.column(0).to_pylist(), 0
            for block in blocks(batch.column(1)):
                names += ids[done : done + len(block)]
                held += encoder.encode(block.to_pylist())
                done += len(block)
                if (n := sum(map(len, held)) // 4) >= ROW_IDS:
                    yield row()
                    start, names, held = start + n, [], []
        if held:
            yield row()

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, ROW_DDL).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` for each document in the files.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers. A damaged block is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                coded = Coded(*(row[name] for name in ("n_ids", "block_ids", "frequencies", "checksums", "blocks")))
                data, ends = decode(coded).astype("<u4").tobytes(), np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["before"] + row["start"] + starts),
                        pa.array(row["doc_tokens"], pa.int64()),
                        pa.array([data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    files = spark.read.schema(ROW_DDL).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each task that wrote
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    return files.join(parts, "part").mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
