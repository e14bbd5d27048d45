"""Web archives written as WARC files and read back as a table of payload chunks.

Writing compresses payloads in slices, and reading never holds a whole record: each payload arrives as rows of a record identifier
and a chunk number, and every row carries the payload's length and SHA-1 digest so far.
The last chunk of a record therefore tells both for the whole payload.  A payload that
occurs again is stored once; its other records are ``revisit`` records that name the
response holding it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import work_dir

CHUNK_BYTES = 1 << 20
# Payloads below this size are always stored in full.
REVISIT_BYTES = 1000
# A task starts a new archive file beyond this many compressed bytes.
FILE_BYTES = 1 << 30
ID_PREFIX = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("record_id string, record_type string, refers_to string, target_uri string, chunk int, "
          "data binary, payload_bytes long, payload_digest string, last boolean")


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """The file system and path of a folder named by URI or plain path."""
    return FileSystem.from_uri(uri if "://" in uri else "file:" + os.path.abspath(uri.removeprefix("file:")))


def with_references(pages: DataFrame) -> DataFrame:
    """Adds ``digest`` and ``refers_to``: the largest ``page_id`` with the same payload, if another row's.

    A null payload is empty.  Rows that repeat the largest id are stored in full, too.
    """
    sized = pages.withColumn("payload", F.coalesce("payload", F.lit(""))).withColumn("digest", F.sha1("payload"))
    repeated = (sized.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
                .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    other = ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return (sized.join(repeated, "digest", "left")
            .withColumn("refers_to", F.when(F.col("first_id").isNotNull() & other, F.col("first_id")))
            .drop("first_id"))


def record(page_id, url: str | None, payload: memoryview, digest: str, refers_to, date: str) -> Iterator[bytes | memoryview]:
    """One WARC record in parts of bounded size; a revisit keeps the HTTP headers, with the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    stored = payload if refers_to is None else payload[:0]
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{ID_PREFIX}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(stored)}"]
    if url is not None:  # control characters and spaces can't stand in a header's address
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    yield "\r\n".join([*head, "", http]).encode("utf-8")
    for start in range(0, len(stored), CHUNK_BYTES):
        yield stored[start:start + CHUNK_BYTES]
    yield b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Writes ``page_id, url, payload`` rows as compressed WARC files and returns the table of files.

    Each attempt of a task writes files of its own, and only those of finished tasks are in
    the table ``<folder>/files``; an empty table of pages gives no file.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        out, path, n = None, "", 0

        def close() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, payload, digest, refers_to = (column[row] for column in batch.columns)
                if out is None:
                    path, n = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(path, compression=None)
                # Each record is a gzip member of its own, as readers of archives expect.
                member = zlib.compressobj(1, wbits=31)
                for part in record(page_id.as_py(), url.as_py(), memoryview(payload.as_buffer()), digest.as_py(),
                                   refers_to.as_py(), stamp):
                    out.write(member.compress(part))
                out.write(member.flush())
                n += 1
                if out.tell() > FILE_BYTES:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    rows = with_references(pages).select("page_id", "url", "payload", "digest", "refers_to")
    table = f"{folder}/files"
    rows.mapInArrow(write, "path string, records long").write.parquet(table)
    return pages.sparkSession.read.parquet(table)


def headers(stream: io.BufferedIOBase, most: int = -1) -> tuple[dict[str, str], int]:
    """Header fields by lower-case name up to the empty line, and the bytes read, at most ``most`` unless negative."""
    found, size = {}, 0
    while line := stream.readline(most - size if most >= 0 else -1):
        size += len(line)
        if not line.strip(b"\r\n"):
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found, size


def stated_sha1(head: dict[str, str]) -> str | None:
    """The payload's SHA-1 digest that a record states, in hex; null if it states none or of another kind."""
    kind, _, value = head.get("warc-payload-digest", "").partition(":")
    if kind.lower() != "sha1":
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def read_records(stream: io.BufferedIOBase, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The chunk rows of one archive; an empty payload has one empty chunk.

    All record types are read.  The payload of an HTTP message is what follows its headers,
    as it was sent; that of other records (``warcinfo``, ``resource``, ``metadata``) is the
    whole block.  A ``revisit`` has no data, and its length and digest are those that it
    states, or null.
    """
    while line := stream.readline():  # WARC/1.1
        if not line.strip(b"\r\n"):  # the empty lines after a record
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        head, _ = headers(stream)
        left, http = int(head["content-length"]), {}
        if head.get("content-type", "").lower().startswith("application/http"):
            http, size = headers(stream, left)
            left -= size
        common = (head["warc-record-id"].strip("<>"), head["warc-type"],
                  head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None, head.get("warc-target-uri"))
        revisit = head["warc-type"] == "revisit"
        if revisit:
            length = http.get("content-length", "")
            yield *common, 0, b"", int(length) if length.isdecimal() else None, stated_sha1(head), True
        digest, chunk, done = hashlib.sha1(), 0, 0
        while left or chunk == 0:
            data = stream.read(min(left, chunk_bytes))
            if len(data) < min(left, chunk_bytes):
                raise EOFError(f"{common[0]} ends after {done + len(data)} bytes")
            digest.update(data)
            left, done = left - len(data), done + len(data)
            if not revisit:
                yield *common, chunk, data, done, digest.hexdigest(), not left
            chunk += 1


def read_archives(files: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of the archives listed in ``files`` (column ``path``), one task per file."""
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("target_uri", pa.string()), ("chunk", pa.int32()), ("data", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            rows, size = [], 0
            with gzip.open(system.open_input_stream(path, compression=None)) as stream:
                for row in read_records(io.BufferedReader(stream, 1 << 16), chunk_bytes):
                    rows.append(row)
                    size += len(row[5]) + 500
                    if size > 4 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                                         schema=schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                                 schema=schema)

    return files.select("path").repartition(max(1, files.count()), "path").mapInArrow(read, CHUNKS)


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives all pages, reads the archives back and returns what each page's record says."""
    folder = work_dir(spark, "warc")
    pages = spark.read.parquet(os.path.join(base_dir, "pages.parquet"))
    files = write_archives(pages.select("page_id", "url", F.col("html").alias("payload")), folder)

    def page(column: str):
        return F.nullif(F.substring_index(column, ":", -1), F.lit("")).cast("long")

    return (read_archives(files, folder).where("last")
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    page("refers_to").alias("refers_to")))
