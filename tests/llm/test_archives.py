import hashlib
import os
import tempfile
from collections import Counter

from reelforge.llm import archives

PAGES = "page_id long, url string, html string, digest string"


def test_round_trip_over_segments_and_revisits(spark):
    long = "<p>é漢😀\r\n\r\nWARC/1.1\r\n" * 60
    rows = [(5, "http://a.example", long, "x"), (2, "http://b.example/ü", long, None), (9, None, long + "!", "x"), (3, "u", "short", None), (4, "u", "short", None),
            (6, "u", None, None), (7, "u", "", None), (None, "u", long, None), (3, "u", "short", None)]
    path = os.path.join(tempfile.mkdtemp(prefix="reelforge-test-"), "archives")
    archives.write_archives(spark.createDataFrame(rows, PAGES), path, segment_bytes=500)
    found = archives.read_archives(spark, path).collect()
    assert len(found) == len({r["record_id"] for r in found}) == len(rows)
    assert all(r["complete"] for r in found)
    by_page = {r["page_id"]: r for r in found}
    assert by_page["2"]["payload"].decode() == long and by_page["9"]["payload"].decode() == long + "!"
    assert by_page["5"]["type"] == by_page[None]["type"] == "revisit" and by_page["5"]["payload_digest"] == by_page["2"]["payload_digest"]
    assert {by_page[i]["type"] for i in "234679"} == {"response"}
    assert by_page["6"]["payload"] == by_page["7"]["payload"] == b""


def test_every_row_comes_back(spark):
    pages = [(5, "a" * 200), (2, "a" * 200), (2, "a" * 200), (None, "a" * 200), (None, "b" * 300), (None, "b" * 300), (7, "é" * 50), (8, "é" * 50),
             (9, "short"), (9, "short"), (1, None), (3, ""), (4, "漢" * 300_000)]
    folder = tempfile.mkdtemp(prefix="reelforge-test-")
    spark.createDataFrame(pages, "page_id long, html string").selectExpr("*", "'u' AS url", "1 AS own_digest").write.parquet(os.path.join(folder, "pages.parquet"))
    expected = []
    for page, html in pages:
        payload = (html or "").encode()
        ids = [i for i, other in pages if (other or "") == (html or "") and i is not None]
        revisits = len(payload) >= 100 and bool(ids) and page != min(ids)
        expected.append((page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisits else "response", min(ids) if revisits else None))
    assert Counter(map(tuple, archives.archived_pages(spark, folder).collect())) == Counter(expected)


def test_missing_segments_are_reported(spark):
    folder = tempfile.mkdtemp(prefix="reelforge-test-")
    page = {"url": "u", "digest": "d", "record_id": "<urn:page-record:1>", "page_id": "1", "html": "text " * 300}
    parts = list(archives.page_records(page, 400))
    assert len(parts) > 3
    with open(os.path.join(folder, "a.warc"), "w", newline="") as file:  # deliberately incomplete
        file.write(archives.END.join([parts[0], *parts[2:], ""]))
    row = archives.read_archives(spark, folder).first()
    assert not row["complete"] and row["payload"] is None


def test_body_that_is_not_framed_stays():
    for body in (b"plain text", b"", b"12\r\n", b"face\r\nno chunk", b"<p>a</p>\r\n"):
        assert archives.unchunked(archives.chunked(body, 4)) == body
    assert archives.unchunked(b"<p>plain</p>\r\nmore") == b"<p>plain</p>\r\nmore"
    assert archives.unchunked(b"plain") == b"plain"


def test_no_pages(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="reelforge-test-"), "archives")
    archives.write_archives(spark.createDataFrame([], PAGES), path)
    assert archives.read_archives(spark, path).collect() == []
