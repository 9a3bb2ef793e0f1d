"""Write web pages as WARC archives and read archives back, record by record.

Each record is a gzip member of its own, so a reader can stop and start between
records.  A page whose payload another page already has becomes a revisit
record: it names that page and the payload's digest, and keeps the HTTP
headers, but not the payload.

The reader takes an archive in order, in chunks: it inflates one member, takes
its headers, then exactly Content-Length bytes, and checks the digest, so memory
holds a chunk and one record.

Both run on the executors and reach archives through Arrow's file systems, so a
folder may be any shared path those open (file, hdfs, s3, gs).

Nulls and odd input: a null page is an empty payload and a null URL an empty
one; a page without an id keeps none, and its payload is never a revisit; several
rows with the first page's id and payload are all responses; an empty table gives
no archive.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 16
RECORDS = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
    "payload_bytes bigint, payload binary"
)
_PAGE = "<urn:page:{}>"


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def _record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member."""
    block = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    ).encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _PAGE.format(page_id),
        "WARC-Target-URI": "".join(url.split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        headers["WARC-Refers-To"] = _PAGE.format(refers_to)
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    headers["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress(head.encode() + block + b"\r\n\r\n") + deflate.flush()


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """`pages` (page_id, url, html) with the payload's `digest` and the page it `refers_to`.

    Of equal payloads of at least `min_bytes`, the one with the smallest
    page_id is the response.  Digests are compared without the pages, so a
    page that very many rows share moves as small rows only.
    """
    digests = pages.select(
        "page_id",
        F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256).alias("digest"),
        F.octet_length(F.coalesce("html", F.lit(""))).alias("n_bytes"),
    ).where(F.col("n_bytes") >= min_bytes)
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = (
        digests.join(first, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()
    )
    own = pages.select(
        "page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    return own.join(revisits, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write every page as a record below `folder` and return the `path` and `records` of each archive.

    The rows are made while the archives are written, so the result should be
    kept before it is read twice.  A task that runs again writes files of its
    own; only those of the attempt that succeeded are returned.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open_folder(folder)
        system.create_dir(root, recursive=True)
        task, number, out, written = TaskContext.get(), 0, None, 0
        name, records = "", 0

        def finished() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([records], pa.int64())], ["path", "records"])

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                if out is None:
                    name = f"{root}/part-{task.partitionId():05d}-{number:04d}-{task.taskAttemptId()}.warc.gz"
                    out, written, records, number = system.open_output_stream(name, compression=None), 0, 0, number + 1
                record = _record(*(value.as_py() for value in row))
                out.write(record)
                written, records = written + len(record), records + 1
                if written >= archive_bytes:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()

    return with_revisits(pages).mapInArrow(write, "path string, records bigint")


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member, inflated chunk by chunk."""
    rest = b""
    while rest := rest or stream.read(CHUNK):
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if not rest and not (rest := stream.read(CHUNK)):
                raise ValueError("archive ends inside a record")
            parts.append(inflate.decompress(rest))
            rest = inflate.unused_data
        yield b"".join(parts)


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = block.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}, body


def _page_id(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return None if number == "None" else int(number)


def read_records(stream: BinaryIO) -> Iterator[tuple]:
    """The records of one archive as tuples of `RECORDS`; fails on a wrong length or digest."""
    for member in _members(stream):
        headers, rest = _headers(member)
        length = int(headers["content-length"])
        if rest[length:] != b"\r\n\r\n":
            raise ValueError(f"{headers['warc-record-id']}: the record isn't {length} bytes long")
        http, payload = _headers(rest[:length])
        digest = headers["warc-payload-digest"].removeprefix("sha256:")
        revisit = headers["warc-type"] == "revisit"
        if not revisit and (hashlib.sha256(payload).hexdigest() != digest or len(payload) != int(http["content-length"])):
            raise ValueError(f"{headers['warc-record-id']}: the payload doesn't match its digest")
        yield (
            _page_id(headers["warc-record-id"]), headers["warc-target-uri"], headers["warc-type"],
            _page_id(headers["warc-refers-to"]) if revisit else None, digest, int(http["content-length"]),
            None if revisit else payload,
        )


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """All records (`RECORDS`) of the archives in `archives` (path), each archive read by one task."""
    names = [field.split()[0] for field in RECORDS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = _open_folder(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                with system.open_input_stream(path, compression=None) as stream:
                    for record in read_records(stream):
                        rows.append(record if payloads else (*record[:-1], None))
                        size += len(record[-1] or b"") if payloads else 100
                        if size > 4 << 20:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return archives.select("path").repartitionByRange(max(1, archives.count()), "path").mapInArrow(read, RECORDS)


def new_archive_folder(shared: str) -> str:
    """A folder name below `shared` that no other run uses."""
    return f"{shared.rstrip('/')}/warc-{uuid.uuid4().hex}"
