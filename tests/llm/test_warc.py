"""Archives must give back every page exactly, whatever the pages contain."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cardsettle.llm import warc

SCHEMA = "page_id long, url string, html string, record string"
# Made up for the test: a payload that holds what looks like a whole record.
FALSE_RECORD = "<p>WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
LONG = "Zoë 漢字 " * 400


def _pages():
    return [
        (1, "http://a.example/", "short", "x"),
        (2, "http://b.example/", "short", "x"),
        (3, None, FALSE_RECORD, "x"),
        (4, "http://c.example/\r\nContent-Length: 9", LONG, "x"),
        (5, "http://d.example/", LONG, None),
        (6, "http://e.example/", LONG, "x"),
        (7, "http://f.example/", None, "x"),
        (8, "http://g.example/", "ends with WARC/1.0\r\n", "x"),
        (9, "http://h.example/", "WARC/1.0\r\n" * 300, "x"),
        (9, "http://h.example/", "WARC/1.0\r\n" * 300, "x"),
        (10, "http://i.example/", "\r\n\r\n", "x"),
        (11, "http://j.example/", "a" * 999, "x"),
        (12, "http://j.example/", "a" * 999, "x"),
        (None, None, "no id", None),
    ]


@pytest.mark.parametrize("compression,block", [("gzip", "128m"), ("none", "128m"), ("none", "700b")])
def test_pages_survive_the_round_trip(spark, scratch, compression, block):
    pages = _pages()
    path = f"{scratch}/archives"
    warc.write_archives(spark.createDataFrame(pages, SCHEMA).coalesce(2), path, compression=compression)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        spark.conf.set("spark.sql.files.openCostInBytes", "1b")
        rows = warc.read_archives(spark, path).withColumn("page_id", warc.page_number("record_id")).withColumn(
            "original", warc.page_number("refers_to")
        ).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    order = lambda row: (row[0] is None, row[0] or 0)
    got = sorted(((r.page_id, r.record_type, r.original, bytes(r.payload), r.payload_digest, r.payload_length) for r in rows), key=order)
    expected = []
    for page_id, _, html, _ in pages:
        data = (html or "").encode()
        revisit = page_id in (4, 5)
        expected.append((
            page_id, "revisit" if revisit else "response", 6 if revisit else None, b"" if revisit else data,
            "sha1:" + hashlib.sha1(data).hexdigest(), len(data),
        ))
    assert got == sorted(expected, key=order)


def test_no_pages_give_no_records(spark, scratch):
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/archives")
    assert warc.read_archives(spark, f"{scratch}/archives").count() == 0


def test_a_damaged_archive_fails(spark, scratch):
    text = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 50\r\n\r\ntoo short"
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.option("lineSep", "\r\n\r\n").text(f"{scratch}/damaged")
    with pytest.raises(Exception, match="damaged"):
        warc.read_archives(spark, f"{scratch}/damaged").select(F.count("*")).collect()
