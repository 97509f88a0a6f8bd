"""Web archives: WARC files in Zstandard, one frame per record.

A file starts with a skippable frame that holds the dictionary its records are
compressed with.  The reader loads it, decodes one frame per record, and checks
versions, headers, lengths and digests.  Files are written and read through the
storage layer of pyarrow, so they can lie wherever all executors reach.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdim.session import run_folder, stored

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 32_768
#: Payload bytes from which a file's dictionary is trained, and after which a new file starts.
SAMPLE_BYTES, FILE_BYTES = 4_000_000, 1_000_000_000
CHUNK = 1 << 20

RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit of page ``refers_to``, which leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='!#$&()*+,/:;=?@[]~%', errors='surrogatepass')}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes, first: str) -> tuple[dict[str, str], bytes]:
    head, gap, rest = data.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not gap or not re.fullmatch(first, lines[0]) or not all(": " in x for x in lines[1:]):
        raise ValueError(f"not a valid record header: {lines[0][:80]!r}")
    return {k.lower(): v for k, v in (x.split(": ", 1) for x in lines[1:])}, rest


def decode_record(data: bytes) -> tuple:
    """The fields of :data:`RECORD`; raises ValueError if a header, length or digest is wrong."""
    head, rest = _headers(data, r"WARC/1\.[01]")
    length = int(head["content-length"])
    if head["warc-type"] not in ("response", "revisit") or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {head.get('warc-record-id')} has a wrong type or length")
    http, payload = _headers(rest[:length], r"HTTP/1\.[01] \d{3}.*")
    size, digest = int(http["content-length"]), head["warc-payload-digest"].removeprefix("sha1:")
    response = head["warc-type"] == "response"
    if (len(payload), payload_digest(payload)) != (size, digest) if response else payload:
        raise ValueError(f"record {head['warc-record-id']} has a wrong payload")
    page = lambda name: int(x) if (x := head[name].removeprefix("<urn:page:").removesuffix(">")) else None
    return (page("warc-record-id"), head.get("warc-target-uri"), payload if response else None, size, digest,
            head["warc-type"], None if response else page("warc-refers-to"))


def write_file(out: BinaryIO, records: list[bytes], more: Iterator[bytes]) -> int:
    """Write records, the first of which train the dictionary; returns their number."""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:CHUNK] for r in records]).as_bytes()
    except zstandard.ZstdError:  # too few or too uniform records: any text works as a dictionary
        trained = records[0][:DICTIONARY_BYTES]
    out.write(DICTIONARY_MAGIC.to_bytes(4, "little") + len(trained).to_bytes(4, "little") + trained)
    packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(trained))
    n = 0
    for group in (records, more):
        for record in group:
            out.write(packer.compress(record))
            n += 1
    return n


def read_file(source: BinaryIO) -> Iterator[tuple]:
    """Records of a file in order, one frame at a time."""
    head = source.read(8)
    if len(head) < 8 or int.from_bytes(head[:4], "little") != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    size = int.from_bytes(head[4:], "little")
    trained = source.read(size)
    if len(trained) < size:
        raise ValueError("the archive's dictionary is cut off")
    if trained[:4] == zstandard.FRAME_HEADER:
        trained = zstandard.ZstdDecompressor().decompressobj().decompress(trained)
    opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained))
    data = source.read(CHUNK)
    while data:
        frame, parts = opener.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive's last record is cut off")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else source.read(CHUNK)
        yield decode_record(b"".join(parts))
        data = data or source.read(CHUNK)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of (page_id, url, payload, refers_to); returns (path, records) of the files.

    Each task writes files of its own under new names, and only the files of
    tasks that succeeded are returned, so a repeated task does no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (encode_record(*(c[i].as_py() for c in batch.columns)) for batch in batches for i in range(batch.num_rows))
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(), folder)
        store.create_dir(root, recursive=True)

        def up_to(limit: int) -> Iterator[bytes]:
            while limit > 0 and (record := next(records, None)) is not None:
                limit -= len(record)
                yield record

        while sample := list(up_to(SAMPLE_BYTES)):
            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{root}/{name}") as out:
                n = write_file(out, sample, up_to(FILE_BYTES))
            yield pa.RecordBatch.from_pydict({"path": [os.path.join(folder, name)], "records": [n]})

    return stored(pages.select("page_id", "url", "payload", "refers_to").mapInArrow(write, "path string, records long"),
                  "warc_files")


def read_archives(files: DataFrame) -> DataFrame:
    """All records of the archives in column ``path``, as :data:`RECORD`."""
    names = [x.split()[0] for x in RECORD.split(", ")]
    kinds = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()])))

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.types)], schema=kinds)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for b in batches for p in b["path"]):
            store, at = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (
                fs.LocalFileSystem(), path)
            rows, size = [], 0
            with store.open_input_stream(at) as source:
                for record in read_file(source):
                    rows.append(record)
                    size += len(record[2] or b"") + 200
                    if size > SAMPLE_BYTES:
                        yield batch(rows)
                        rows, size = [], 0
            if rows:
                yield batch(rows)

    return files.select("path").repartition(files.sparkSession.sparkContext.defaultParallelism * 4).mapInArrow(read, RECORD)


def archive_pages(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Archive pages under ``folder``, each distinct payload once; returns (path, records) of the files.

    The page with the least id of those with equal payloads is a response and
    the others revisit it.  A null payload is empty.  Rows that repeat the id of
    a response are responses too; a page without an id revisits one that has
    an id.  An empty table gives no files.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    keyed = rows.withColumn("digest", F.sha2("payload", 256))
    first = keyed.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    other = ~F.col("page_id").eqNullSafe(F.col("first"))
    return write_archives(keyed.join(first, "digest", "left").select(
        "page_id", "url", "payload", F.when(other, F.col("first")).alias("refers_to")), folder)


def pages_archived(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page as read back from archives of all pages."""
    files = archive_pages(spark.read.parquet(f"{source_dir}/pages.parquet"), run_folder(spark, "archives"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
