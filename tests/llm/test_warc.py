"""Archives written from pages and read back, and archives of another writer."""

import gzip
import hashlib

import pytest

from episcope.llm.warc import archive_pages, archived_pages, register


def test_pages_come_back(spark, scratch):
    long, short = "é" * 600, "s" * 999
    rows = [(1, "http://a/1", long), (7, "http://a/\r\n7", long), (3, None, long), (4, "u", short), (5, "u", short),
            (6, "u", None), (8, "u", ""), (9, "u", "x" * 300_000 + "\r\n\r\n"), (None, "u", "no id")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    archive_pages(pages.repartition(3), f"file://{scratch}/pages")
    got = {r.page_id: tuple(r)[1:] for r in archived_pages(spark, f"file://{scratch}/pages").collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        data = (html or "").encode()
        revisit = page in (1, 3)
        assert got[page] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 7 if revisit else None)
    # A second write adds to the first one.
    archive_pages(pages.filter("page_id = 4").selectExpr("page_id + 100 AS page_id", "url", "html"), f"file://{scratch}/pages")
    assert {r.page_id for r in archived_pages(spark, f"file://{scratch}/pages").collect()} == {*got, 104}
    archive_pages(pages.limit(0), f"file://{scratch}/none")
    assert archived_pages(spark, f"file://{scratch}/none").count() == 0


@pytest.mark.parametrize("name, pack", [("other.warc.gz", gzip.compress), ("other.warc", bytes)])
def test_reads_other_archives_and_pushes_filters(spark, scratch, name, pack):
    def record(kind, body):
        return pack(f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n")

    with open(f"{scratch}/{name}", "wb") as f:
        f.write(record("warcinfo", b"made for this test") + record("resource", b"z" * 200_000) + record("metadata", b"m"))
    register(spark)
    rows = spark.read.format("warc").load(f"file://{scratch}")
    assert [(r.record_type, r.payload_length) for r in rows.collect()] == [("warcinfo", 18), ("resource", 200_000), ("metadata", 1)]
    one = rows.filter("record_type = 'metadata'")
    assert [bytes(r.payload) for r in one.collect()] == [b"m"]


def test_length_of_responses_that_state_none(spark, scratch):
    body = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + b"z" * 200_000 + b"\r\n\r\n!"  # made up for this test
    head = f"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: {len(body)}\r\n\r\n"
    with open(f"{scratch}/other.warc.gz", "wb") as f:
        f.write(gzip.compress(head.encode() + body + b"\r\n\r\n") * 2)
    register(spark)
    for payload in ("true", "false"):
        rows = spark.read.format("warc").option("payload", payload).load(f"file://{scratch}").collect()
        assert [r.payload_length for r in rows] == [200_005] * 2
