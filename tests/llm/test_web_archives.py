"""Pages written to archives and read back. The pages are made up for the test."""

from __future__ import annotations

import base64
import hashlib
import os

import pytest

from starload.llm.web_archives import follow_revisits, read_records, write_archives

SCHEMA = "page_id long, url string, html string, payload string, refers_to long"
INNER = "before\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc"
PAGES = [(5, "http://a.example/", "<p>é</p>"), (3, "http://b.example/x y", "<p>é</p>"), (3, "http://b.example/x y", "<p>é</p>"),
         (9, None, "<p>é</p>"), (1, "http://c.example/", None), (2, "http://d.example/\r\nWARC-Type: x", ""),
         (4, "http://e.example/", INNER), (6, "http://f.example/", INNER + "\r\n\r\n"), (7, "u", "\r\n\r\n"),
         (8, "http://g.example/", "x" * 3_000_000), (None, "http://h.example/", "no key")]


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_round_trip(spark, scratch, least_bytes):
    pages = spark.createDataFrame([(*p, "clash", 1) for p in PAGES], SCHEMA)
    write_archives(pages.repartition(2), f"{scratch}/a", least_bytes=least_bytes)
    records = read_records(spark, f"{scratch}/a")
    assert records.filter("record_type = 'revisit' and octet_length(payload) > 0").count() == 0
    found = {r["record_id"]: r for r in follow_revisits(records, "payload").collect()}
    texts = {k: (html or "").encode() for k, _, html in PAGES if k is not None}
    assert len(found) == len(texts) == records.count()
    for key, text in texts.items():
        row, first = found[f"<urn:page:{key}>"], min(k for k, t in texts.items() if t == text)
        revisit = first != key and len(text) >= least_bytes
        assert bytes(row["payload"]) == text
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(text).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (
            ("revisit", f"<urn:page:{first}>") if revisit else ("response", None))
    assert found["<urn:page:3>"]["address"] == "http://b.example/x%20y"


def test_archive_without_pages(spark, scratch):
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/a")
    assert read_records(spark, f"{scratch}/a").count() == 0


def test_a_record_cut_short_is_an_error(spark, scratch):
    os.makedirs(f"{scratch}/a")
    with open(f"{scratch}/a/x.warc", "wb") as out:
        out.write(b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 99\r\n\r\nHTTP/1.1 200 OK\r\n\r\nabc")
    with pytest.raises(Exception, match="lacks"):
        read_records(spark, f"{scratch}/a").collect()
