"""Archives round trip through the index."""

from __future__ import annotations

import base64
import hashlib

from tests.llm.rows import prose
from vitrine.llm import warc
from vitrine.llm.warc import archive_and_read, url_key

SCHEMA = "page_id long, url string, html string, key string"


def test_every_page_is_read_back(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK", 7)
    html = [prose(i % 60, 50) for i in range(90)] + [None, "", "\r\n\r\nWARC/1.1\r\n", "é" * 50_000]
    url = [f"https://site{i % 5}.example.com/p/{i // 30}" for i in range(90)] + [None, "", "no url\n", "http://a.b:80?q#f"]
    rows = list(zip(range(len(html)), url, html, ["k"] * len(html)))
    pages = spark.createDataFrame(rows, SCHEMA).repartition(5)
    last = {h or "": i for i, h in enumerate(html)}
    found = {r["page_id"]: r for r in archive_and_read(pages).collect()}
    assert len(found) == len(rows)
    for i, h in enumerate(html):
        data, r, owner = (h or "").encode(), found[i], last[h or ""]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if owner == i else ("revisit", owner))
        assert r["payload"] == (data if owner == i else None)


def test_odd_pages(spark):
    rows = [(1, "http://a.b/", "x", ""), (1, "http://a.b/", "x", ""), (None, "http://a.b/", "y", "")]
    assert [r["page_id"] for r in archive_and_read(spark.createDataFrame(rows, SCHEMA)).collect()] == [1, 1]
    assert archive_and_read(spark.createDataFrame([], SCHEMA)).count() == 0


def test_url_keys_reverse_the_host():
    assert url_key("HTTPS://user@Www.Example.com:8080/A?b") == "com,example,www:8080)/A?b"
    assert [url_key(u) for u in (None, "mailto:x", "http://a.b")] == ["", "mailto:x", "b,a)/"]
