"""Write web captures as WARC archives and read archives as a table of payload chunks.

A payload can be larger than a task's memory. The reader never holds one whole:
it gives a row per record and chunk number, each with the digest of the payload
up to there, so any run of chunks can be checked and the last one names the whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.session import new_work_dir, table_path

CHUNK_BYTES = 1 << 20
#: Payloads of this size on are stored once; later equal ones refer to the first.
MIN_REVISIT_BYTES = 0
#: Rows sent to Spark at once when chunks carry their data, and when they don't.
ROWS_WITH_DATA, ROWS_WITHOUT = 16, 4096

RECORD_ID = "<urn:capture:{}>"
CHUNK_SCHEMA = ("record_id string, record_type string, refers_to string, chunk_no long, is_last boolean,"
                "payload_bytes long, payload_digest string, data binary")
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record_parts(record_id: str, url: str, payload: memoryview, refers_to: str | None, date: str) -> Iterator[bytes]:
    """One WARC record in pieces: a response with its payload, or a revisit without."""
    digest = base32_sha1(hashlib.sha1(payload).digest())
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}",
              f"WARC-Record-ID: {RECORD_ID.format(record_id)}", f"WARC-Date: {date}",
              f"WARC-Target-URI: {_UNSAFE.sub(lambda c: f'%{ord(c[0]):02X}', url)}",
              f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if refers_to:
        fields += [f"WARC-Refers-To: {RECORD_ID.format(refers_to)}",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = memoryview(b"") if refers_to else payload
    yield "\r\n".join([*fields, f"Content-Length: {len(http) + len(body)}", "", ""]).encode() + http
    for at in range(0, len(body), CHUNK_BYTES):
        yield body[at:at + CHUNK_BYTES]
    yield b"\r\n\r\n"


def write_archives(captures: DataFrame, folder: str) -> DataFrame:
    """Write ``captures`` (id, url, payload, refers_to; texts but for the binary payload)
    and return the archives' paths.

    Every task writes one file of its own name, each record as its own gzip member.
    A repeated task writes another file; only the paths in the result count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pa.fs.FileSystem.from_uri(folder)
        path, date = f"{uuid.uuid4().hex}.warc.gz", datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        sink = None
        for batch in batches:
            for record_id, url, payload, refers_to in zip(*batch.columns):
                if sink is None:
                    files.create_dir(root, recursive=True)
                    sink = files.open_output_stream(f"{root}/{path}", compression=None)
                member = zlib.compressobj(3, wbits=31)
                data = memoryview(payload.as_buffer() or b"")
                for part in record_parts(record_id.as_py() or "", url.as_py() or "", data, refers_to.as_py(), date):
                    sink.write(member.compress(part))
                sink.write(member.flush())
        if sink is not None:
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"]})

    return captures.select("id", "url", "payload", "refers_to").mapInArrow(write, "path string")


def payload_chunks(stream, chunk_bytes: int, with_data: bool) -> Iterator[tuple]:
    """The chunks of every record of one uncompressed WARC stream, as in ``CHUNK_SCHEMA``."""

    def header() -> dict[str, str]:
        lines = iter(lambda: stream.readline().decode("utf-8", "replace").rstrip("\r\n"), "")
        return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}

    def bare(record_id: str | None) -> str | None:
        return record_id and (record_id.removeprefix("<urn:capture:").removesuffix(">") or None)

    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = header()
        left = int(fields["content-length"])
        about = bare(fields.get("warc-record-id")), fields["warc-type"], bare(fields.get("warc-refers-to"))
        http, size = {}, 0
        if fields.get("content-type", "").startswith("application/http"):
            before = stream.tell()
            stream.readline()
            http = header()
            left -= stream.tell() - before
        if about[1] == "revisit":
            yield *about, 0, True, int(http.get("content-length", 0)), fields["warc-payload-digest"].removeprefix("sha1:"), None
            stream.read(left)
            continue
        sha1, number = hashlib.sha1(), 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"record {about[0]} ends early")
            left, size = left - len(data), size + len(data)
            sha1.update(data)
            yield *about, number, not left, size, base32_sha1(sha1.digest()), data if with_data else None
            number += 1
            if not left:
                break


def read_archives(paths: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """Rows of payload chunks from the archives at ``paths.path``.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) cover the payload up to and
    with the row's chunk. A revisit has one row, with the size and digest of the
    payload that it refers to. An empty payload has one empty chunk.
    """
    columns = [part.split()[0] for part in CHUNK_SCHEMA.split(",")]
    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            files, name = pa.fs.FileSystem.from_uri(path)
            rows = []
            with files.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for row in payload_chunks(stream, chunk_bytes, with_data):
                    rows.append(row)
                    if len(rows) == (ROWS_WITH_DATA if with_data else ROWS_WITHOUT):
                        yield batch_of(rows)
                        rows = []
            if rows:
                yield batch_of(rows)

    return paths.repartition(max(1, paths.count())).mapInArrow(read, CHUNK_SCHEMA)


def archive_captures(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                     html_col: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write a record per page under ``folder`` and return the archives' paths.

    Of equal payloads of ``min_revisit_bytes`` or more, the page with the largest id
    is stored and the others refer to it. A null html is an empty payload; rows that
    repeat an id get a record each. Pages are joined to the winner of their payload's
    digest. The winners are saved first: adaptive execution then splits the join, and
    with it the archive, of a payload that many pages share.
    """
    rows = pages.select(F.col(id_col).alias("number"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    winners = new_work_dir(pages.sparkSession, "payload-winners")
    rows.groupBy("digest").agg(F.max("number").alias("first")).write.parquet(winners)
    first = pages.sparkSession.read.parquet(winners)
    refers = (F.col("first") != F.col("number")) & (F.length("payload") >= min_revisit_bytes)
    return write_archives(rows.join(first, "digest", "left").select(
        F.col("number").cast("string").alias("id"), F.col("url").cast("string").alias("url"), "payload",
        F.when(refers, F.col("first").cast("string")).alias("refers_to")), folder)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each record holds."""
    folder = new_work_dir(spark, "web-archive")
    archive_captures(spark.read.parquet(table_path(tables_dir, "pages")), f"{folder}/warc").write.parquet(
        f"{folder}/paths")
    chunks = read_archives(spark.read.parquet(f"{folder}/paths"), with_data=False)
    return chunks.where("is_last").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
