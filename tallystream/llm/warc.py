"""Web archives: writing pages, making archives seekable, and reading records back.

``write_archives`` writes a page a record, each file as one gzip stream.  A record can't be read
from such a file without inflating all that comes before it.  ``normalised`` inflates each stream
once, from start to end, and rewrites every record as its own gzip member, with a sidecar index of
offsets beside the archive.  ``read_records`` reads records by those offsets, so the work can
be split anywhere.

Archives follow WARC 1.1.  Of pages with equal content, the one with the smallest id is written as
a ``response`` and the others as ``revisit`` records that refer to it.

Files are opened with pyarrow's file systems, so an archive folder may be on a disk that all executors share or in
an object store.  Each task attempt writes a file of its own; only the files
named in the returned table belong to the archive, and what a lost executor left is
ignored.

Defined cases: a null page counts as empty, and a null address is left out of the record.  A page without an id
is always a ``response``.  Rows that share id and content are written alike.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.staging import corpus_table, staged, utf8
from tallystream.sources.store import new_run_dir

GZIP = 31
LEVEL = 6
CHUNK = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  A revisit keeps the page's HTTP header and leaves out its content."""
    revisit = refers_to is not None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~-._"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": record_id(refers_to) if revisit else None,
        "X-Page-ID": page_id,
        "X-Page-URL": None if url is None else json.dumps(url),
        "X-Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html), a file a task, and return the files as rows (path, records)."""
    key = F.sha1(utf8("html"))
    digests = staged(pages.select("page_id", key.alias("digest")), "page_digests")
    first = staged(
        digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1"),
        "repeated_pages",
    )
    again = staged(
        digests.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct(),
        "revisited_pages",
    )
    records = (
        pages.withColumn("digest", key)
        .join(again, ["page_id", "digest"], "left")
        .select("page_id", "url", utf8("html").alias("payload"), "refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, count, packer = "", None, 0, zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "refers_to"))):
                if out is None:
                    path = f"{folder}/pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
                    out = created(path)
                out.write(packer.compress(page_record(*row, date)))
                count += 1
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return staged(records.mapInArrow(write, "path string, records long"), "archives")


def created(path: str):
    """A new file for writing, and its folder if need be."""
    files, at = FileSystem.from_uri(path)
    files.create_dir(at.rpartition("/")[0], recursive=True)
    return files.open_output_stream(at, compression=None)


def inflated(stream) -> Iterator[bytes]:
    """The content of a gzip file of one or many members, in chunks."""
    unpack = zlib.decompressobj(GZIP)
    while data := stream.read(CHUNK):
        while data:
            yield unpack.decompress(data, CHUNK)
            data = unpack.unconsumed_tail
            if unpack.eof:
                data, unpack = unpack.unused_data, zlib.decompressobj(GZIP)
    yield unpack.flush()


def split_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the whole bytes of each WARC record."""
    held = bytearray()
    for chunk in chunks:
        held += chunk
        while (cut := held.find(b"\r\n\r\n")) >= 0:
            fields = header_fields(held[:cut])
            end = cut + 4 + int(fields["content-length"]) + 4
            if len(held) < end:
                break
            yield fields, bytes(held[:end])
            del held[:end]
    if held.strip():
        raise ValueError("the archive ends within a record")


def header_fields(head: bytes) -> dict[str, str]:
    lines = bytes(head).decode().split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def normalised(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (``path``) with a gzip member a record; return the offset index.

    The index has a row per record: archive path, offset, length and record id.  It is also written
    beside each archive, as tab-separated text named ``<archive>.idx``.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in (p for batch in batches for p in batch["path"].to_pylist()):
            target = f"{folder}/{uuid.uuid4().hex}-{source.rpartition('/')[2]}"
            files, at = FileSystem.from_uri(source)
            entries, offset = [], 0
            with files.open_input_stream(at, compression=None) as stream, created(target) as out:
                for fields, record in split_records(inflated(stream)):
                    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
                    member = packer.compress(record) + packer.flush()
                    out.write(member)
                    entries.append((target, offset, len(member), fields["warc-record-id"]))
                    offset += len(member)
            with created(f"{target}.idx") as index:
                index.write("".join(f"{offset}\t{length}\t{name}\n" for _, offset, length, name in entries).encode())
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*entries)], ["path", "offset", "length", "record_id"])

    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return staged(spread.mapInArrow(rewrite, "path string, offset long, length long, record_id string"), "archive_index")


def read_records(index: DataFrame) -> DataFrame:
    """The page records that index rows point to; ``payload`` is null for a revisit."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stream = "", None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for name, offset, length in zip(*(batch.slice(at, 500)[c].to_pylist() for c in ("path", "offset", "length"))):
                    if name != path:
                        files, inside = FileSystem.from_uri(name)
                        path, stream = name, files.open_input_file(inside)
                    rows.append(page_of(zlib.decompress(stream.read_at(length, offset), GZIP)))
                yield pa.RecordBatch.from_pylist(rows, PAGE)

    return index.select("path", "offset", "length").mapInArrow(read, f"{FIELDS}, payload binary")


PAGE = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def page_of(record: bytes) -> dict:
    """A record's page.  Content that doesn't match its digest fails the job."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = header_fields(head)
    http, _, payload = block[:-4].partition(b"\r\n\r\n") if fields["warc-type"] == "response" else (block, b"", b"")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    whole = fields["warc-type"] == "response"
    if whole and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"{fields['warc-record-id']}: the content doesn't match its digest")
    return {
        "page_id": int(fields["x-page-id"]) if "x-page-id" in fields else None,
        "url": json.loads(fields["x-page-url"]) if "x-page-url" in fields else None,
        "record_type": fields["warc-type"],
        "refers_to": int(fields["x-refers-to-page-id"]) if "x-refers-to-page-id" in fields else None,
        "payload_digest": digest,
        "payload_bytes": int(header_fields(http)["content-length"]),
        "payload": payload if whole else None,
    }


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it reads back from seekable archives."""
    folder = new_run_dir(spark, "warc")
    archives = write_archives(corpus_table(spark, tables_dir, "pages", "page_id", "url", "html"), f"{folder}/streams")
    return read_records(normalised(archives, f"{folder}/records")).drop("url", "payload")
