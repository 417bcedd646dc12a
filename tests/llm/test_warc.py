"""Web archives: pages read back exactly, from archives that other tools can read too."""

import base64
import gzip
import hashlib

from tallystream.llm import warc
from tallystream.llm.warc import normalised, read_records, split_records, write_archives

# Made-up pages; three share their content.
PAGES = [
    (1, "http://a.example/ü?q=1", "<p>one</p>\r\n\r\nWARC/1.1"),
    (2, None, None),
    (3, "http://b.example/\r\nX: y", "<p>one</p>\r\n\r\nWARC/1.1"),
    (4, "http://c.example", ""),
    (5, "http://d.example", "<p>é漢</p>" * 200_000),
    (6, "http://e.example", "<p>one</p>\r\n\r\nWARC/1.1"),
    (6, "http://e.example", "<p>one</p>\r\n\r\nWARC/1.1"),
    (None, "http://f.example", "<p>no id</p>"),
]


def test_pages_read_back(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    archives = write_archives(pages, f"{tmp_path}/streams")
    index = normalised(archives, f"{tmp_path}/records")
    rows = read_records(index).collect()
    assert len(rows) == len(PAGES)
    texts = {p[0]: (p[1], (p[2] or "").encode()) for p in PAGES}
    for r in rows:
        url, payload = texts[r.page_id]
        assert r.url == url and r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload == (payload if r.record_type == "response" else None)
    assert sorted((r.page_id, r.refers_to) for r in rows if r.record_type == "revisit") == [(3, 1), (4, 2), (6, 1), (6, 1)]


def test_members_offsets_and_sidecar(spark, tmp_path):
    pages = spark.createDataFrame([(*p,) for p in PAGES], "page_id long, url string, html string").coalesce(1)
    for row in normalised(write_archives(pages, f"{tmp_path}/streams"), f"{tmp_path}/records").collect():
        with open(row.path, "rb") as file:
            file.seek(row.offset)
            (fields, record), = split_records(iter([gzip.decompress(file.read(row.length))]))
            assert fields["warc-record-id"] == row.record_id and record.startswith(b"WARC/1.1\r\n")
        with open(f"{row.path}.idx") as sidecar:
            assert f"{row.offset}\t{row.length}\t{row.record_id}\n" in sidecar.readlines()


def test_streams_of_many_members_and_small_chunks(monkeypatch, tmp_path):
    records = [warc.page_record(i, "u", b"x" * i, None, "2026-01-01T00:00:00Z") for i in range(50)]
    path = tmp_path / "many.warc.gz"
    path.write_bytes(gzip.compress(b"".join(records[:20])) + b"".join(map(gzip.compress, records[20:])))
    monkeypatch.setattr(warc, "CHUNK", 7)
    with path.open("rb") as stream:
        assert [record for _, record in split_records(warc.inflated(stream))] == records


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_records(normalised(write_archives(pages, f"{tmp_path}/a"), f"{tmp_path}/b")).count() == 0
