import gzip
import hashlib
import shutil
import zlib

import pytest
from pyspark.sql import functions as F

from lobbyledger.llm import queries
from lobbyledger.llm.archive import ContentArchive
from lobbyledger.llm.warc import read_warc_files, write_warc_files
from tests.llm.corpora import sort_rows, prose, save_tables
from tests.rows import published

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE = f"<p>{prose(1, 400)}"
BORDER = "é" * 500
SMALL = "x" * 999
# Synthetic page content that mimics the start of another WARC record.
FORGED_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)
ROWS = [
    *[(page_id, "http://a.example/", LARGE) for page_id in (3, 9, 9, 5, 5, None)],
    (10, None, BORDER),
    (11, "", BORDER),
    (12, "http://b.example/x y\r\nWARC-Type: revisit", SMALL),
    (13, "http://c.example/é", SMALL),
    (14, None, None),
    (15, None, ""),
    (16, None, FORGED_WARC_RECORD),
    (17, None, prose(2, 300_000)),
    (None, None, None),
]


def record(warc_type, block, *headers):
    lines = [
        b"WARC/1.0",
        b"warc-type:  " + warc_type,
        *headers,
        b"content-length: %d" % len(block),
    ]
    return b"\r\n".join([*lines, b"", block, b"", b""])


def test_pages_round_trip_with_revisit_records(spark, tmp_path, out_dir):
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        max_id = max(
            (i for i, _, other in ROWS if other == html and i is not None), default=None
        )
        type_and_ref = (
            ("revisit", max_id)
            if len(payload) >= 1000 and page_id != max_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    pages_df = spark.createDataFrame(ROWS, PAGES_SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS payload"
    )
    input_dir = save_tables(tmp_path, pages=pages_df)
    for _ in range(2):
        actual = queries.archived_pages(spark, input_dir, out_dir).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    urls = {row.page_id: row.url for row in actual}
    assert urls[10] == urls[11] == "about:blank"
    assert urls[12] == "http://b.example/x%20y%0D%0AWARC-Type:%20revisit"

    assert ContentArchive(spark, out_dir).payloads.count() == 6
    contents = [
        gzip.decompress(f.read_bytes())
        for f in published(out_dir)["warc"].glob("part*")
    ]
    assert sum(content.count(LARGE.encode() + b"\r\n\r\n") for content in contents) == 2
    assert all(content.startswith(b"WARC/1.1\r\n") for content in contents if content)


def test_external_records_round_trip_byte_for_byte(spark, tmp_path, spread_out):
    content_type = b"Content-Type: application/http;msgtype=response"
    payload = bytes(range(256)) * 9
    records = [
        record(b"warcinfo", b"software: made up\r\n"),
        record(
            b"response", b"HTTP/1.0 200 OK\nX-Odd: \xff\n\n" + payload, content_type
        ),
        *[record(b"response", b"HTTP/1.1 404 Gone\r\n\r\n" + payload, content_type)]
        * 2,
        record(b"request", b"GET / HTTP/1.1\r\n", content_type),
        record(b"resource", payload),
        record(b"metadata", b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(records[:3]))
    (tmp_path / "in/members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[3:]))
    )
    archive = ContentArchive(spark, f"{tmp_path}/archive")
    archive.store_records(read_warc_files(spark, f"{tmp_path}/in"))
    assert archive.payloads.where(F.col("payload") == payload).count() == 1

    write_warc_files(archive.records(), f"{tmp_path}/out", records_per_file=1)
    written = [
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").glob("part*")
    ]
    assert sorted(filter(None, written)) == sorted(records)


@pytest.mark.parametrize("damage", ["concat(payload, X'00')", "CAST(NULL AS binary)"])
def test_raises_on_corrupt_payload(spark, tmp_path, damage):
    valid, corrupt = (
        ContentArchive(spark, f"{tmp_path}/{name}") for name in ("sound", "damaged")
    )
    valid.store_pages(spark.createDataFrame([(1, None, "<p>")], PAGES_SCHEMA))
    shutil.copytree(f"{valid.path}/heads", f"{corrupt.path}/heads")
    corrupt_payloads_df = valid.payloads.withColumn("payload", F.expr(damage))
    corrupt_payloads_df.write.parquet(f"{corrupt.path}/payloads")
    with pytest.raises(Exception, match="Missing or damaged payload"):
        corrupt.records().collect()


def test_raises_on_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(record(b"resource", b"0123456789")[:-8])
    with pytest.raises(Exception, match="cut.warc has a record that is not as long"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    records = [record(b"resource", b"x" * size) for size in (0, 5, 1 << 24, 70_000)]
    records_df = spark.createDataFrame(
        [(raw[:-4], b"") for raw in records], ["head", "payload"]
    )
    write_warc_files(records_df.coalesce(1), f"{tmp_path}/out")
    (file,) = (tmp_path / "out").glob("part-*.warc.gz")
    remaining, members = file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == records


def test_deduplicates_payloads_across_crawls(spark, out_dir):
    archive = ContentArchive(spark, out_dir)
    for crawl in (
        [],
        [(1, None, LARGE), (2, None, "a")],
        [(3, None, LARGE), (4, None, "b")],
    ):
        archive.store_pages(spark.createDataFrame(crawl, PAGES_SCHEMA))
    assert archive.payloads.count() == 3
    payloads = [row.payload.decode() for row in archive.records().collect()]
    assert sorted(payloads) == [LARGE, LARGE, "a", "b"]


@pytest.mark.parametrize("ending", [b"", bytes(8)], ids=["cut off", "wrong checksum"])
def test_corrupt_gzip_error_includes_file_name(spark, tmp_path, ending):
    # Simulate corruption by dropping or zeroing the second member's gzip trailer.
    member = gzip.compress(record(b"resource", b"0123456789"))
    (tmp_path / "bad.warc.gz").write_bytes(member + member[:-8] + ending)
    with pytest.raises(Exception, match="bad.warc.gz cannot be inflated"):
        read_warc_files(spark, str(tmp_path)).collect()
