"""Web archives: writing pages as WARC records, and reading archives back in order.

Every record is a gzip member of its own, so a reader can start at any record
and needs only one of them in memory. Archives are written by the tasks that
hold the pages, to the shared folder and under names that no other attempt
uses; a table lists the finished ones.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import output_path

#: Equal payloads of fewer bytes are stored again, as a reference takes as much space.
SMALLEST_REVISIT = 100
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP = 31
READ_BYTES = 1 << 18


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, not yet compressed: a response, or a revisit of the page ``refers_to``."""
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": IDENTICAL_PAYLOAD}
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = answer.encode() + (payload if refers_to is None else b"")
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", file_bytes: int = 1 << 30) -> DataFrame:
    """Write ``pages (page_id, url, html)`` as archives; gives the table ``(path, records)`` of them.

    Of pages with equal payloads of at least 100 bytes, that with the smallest
    id is written in full and the others refer to it; copies of that id's row
    are written in full too. A null ``html`` is an
    empty payload. A page without an id is written in full only if no equal
    page has one. A new archive is begun after ``file_bytes`` of records.
    """
    path = output_path(pages.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _file_system(f"{path}/archives")
        store.create_dir(folder, recursive=True)
        context, finished = TaskContext.get(), []
        out, name, written, records = None, "", 0, 0

        def close() -> None:
            out.close()
            finished.append((f"{path}/archives/{name}", records))

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out and written >= file_bytes:
                    close()
                    out = None
                if out is None:
                    name = f"{context.partitionId():05}-{context.taskAttemptId()}-{len(finished)}.warc.gz"
                    out, written, records = store.open_output_stream(f"{folder}/{name}", compression=None), 0, 0
                packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                member = packer.compress(record(*row, date)) + packer.flush()
                out.write(member)
                written, records = written + len(member), records + 1
        if out:
            close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([f for f, _ in finished], pa.string()), pa.array([n for _, n in finished], pa.int64())],
            names=["path", "records"],
        )

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = rows.where(F.length("payload") >= SMALLEST_REVISIT)
    shared = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    named = rows.join(shared, "digest", "left").select(
        F.col("page_id").cast("bigint"), "url", "payload", "digest", refers_to.cast("bigint").alias("refers_to")
    )
    named.mapInArrow(write, "path string, records bigint").write.parquet(f"{path}/list")
    return pages.sparkSession.read.parquet(f"{path}/list")


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member of a stream, decompressed as it is read."""
    data = stream.read(READ_BYTES)
    while data:
        unpacker, parts = zlib.decompressobj(GZIP), []
        while not unpacker.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data if unpacker.eof else stream.read(READ_BYTES)
        yield b"".join(parts)
        data = data or stream.read(READ_BYTES)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def check_digest(data: bytes, stated: str, what: str) -> None:
    """An error if ``stated``, such as ``sha1:`` and base 32 or ``sha256:`` and hexadecimal digits, isn't that of ``data``.

    Digests by other algorithms than SHA-1, SHA-256, SHA-512 and MD5 aren't checked.
    """
    algorithm, _, value = stated.partition(":")
    algorithm = algorithm.strip().lower().replace("-", "")
    if algorithm not in ("sha1", "sha256", "sha512", "md5"):
        return
    digest = hashlib.new(algorithm, data)
    given = value.strip().rstrip("=").upper()
    if given not in (digest.hexdigest().upper(), base64.b32encode(digest.digest()).decode().rstrip("=")):
        raise ValueError(f"the {what} doesn't have its digest")


def parse_record(data: bytes) -> dict[str, object]:
    """The content of a record of any type; an error if its length or one of its digests is wrong.

    The payload is what follows the HTTP head, or the whole block where there
    is none. A record that was cut off on purpose (``WARC-Truncated``) is
    taken as it is.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    name, length = fields.get("warc-record-id"), fields.get("content-length", "")
    if not head.startswith(b"WARC/") or not length.isdecimal() or rest[int(length) :] != b"\r\n\r\n":
        raise ValueError(f"record {name} isn't as long as it says")
    block, kind = rest[: int(length)], fields.get("warc-type", "").lower()
    http = fields.get("content-type", "").lower().startswith("application/http") or block.startswith(b"HTTP/")
    answer, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
    stated, full = fields.get("warc-payload-digest"), kind != "revisit"
    if "warc-truncated" not in fields:
        if "warc-block-digest" in fields:
            check_digest(block, fields["warc-block-digest"], f"block of record {name}")
        if full and stated:
            check_digest(payload, stated, f"payload of record {name}")
    size = len(payload) if full else _fields(answer).get("content-length", "")
    known = re.fullmatch("sha-?256:([0-9a-f]{64})", (stated or "").lower())
    return {
        "record_id": name,
        "record_type": kind,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": int(size) if full or size.isdecimal() else None,
        "payload_digest": hashlib.sha256(payload).hexdigest() if full else known and known[1],
        "stated_digest": stated,
        "payload": payload if full else None,
    }


RECORD = pa.schema(
    [(name, pa.string()) for name in ("record_id", "record_type", "url", "date", "refers_to")]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("stated_digest", pa.string()), ("payload", pa.binary())]
)


def read_records(archives: DataFrame) -> DataFrame:
    """A row for each record of the archives in the column ``path``, each read from start to end by one task.

    Archives by any writer will do if each record is a gzip member of its own.
    All types of record are returned, so filter on ``record_type`` for pages:
    ``response``, ``revisit`` and ``resource``, not ``warcinfo``, ``request``
    or ``metadata``. Ids are text. ``payload_digest`` is the payload's SHA-256
    in hexadecimal digits, ``stated_digest`` what the record itself says, null
    if nothing. A revisit has no ``payload``; its size and SHA-256 are null
    unless the record states them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = _file_system(path)
                rows, held = [], 0
                with store.open_input_stream(name, compression=None) as stream:
                    for member in members(stream):
                        rows.append(parse_record(member))
                        held += len(member)
                        if held >= 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, RECORD)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    spark = archives.sparkSession
    tasks = max(1, min(archives.count(), 8 * spark.sparkContext.defaultParallelism))
    return archives.select("path").repartition(tasks, "path").mapInArrow(
        read,
        "record_id string, record_type string, url string, date string, refers_to string, "
        "payload_bytes bigint, payload_digest string, stated_digest string, payload binary",
    )


def read_archives(archives: DataFrame) -> DataFrame:
    """The pages in archives of :func:`write_archives`, with their own numbers as ids.

    ``payload_bytes`` and ``payload_digest`` describe the full payload;
    ``payload`` itself is null for a revisit.
    """
    page_id, refers_to = (F.regexp_extract(c, "^<urn:page:(.*)>$", 1).try_cast("bigint") for c in ("record_id", "refers_to"))
    return read_records(archives).select(
        page_id.alias("page_id"), "url", "record_type", refers_to.alias("refers_to"), "payload_bytes", "payload_digest", "payload"
    )
