"""WARC archives: a round trip against hashes computed here, and revisits of earlier archives."""

import base64
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from copperline.llm import warc

LONG = "<p>long</p>" * 40_000
PAGES = [
    (5, "http://a.example/x y", "<p>same</p>"), (3, "http://b.example/", "<p>same</p>"), (9, None, "<p>same</p>"),
    (1, "http://c.example/é\r\nWARC-Type: warcinfo", None), (2, "", ""), (7, "u", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (8, "u", LONG), (11, "u", LONG), (12, "u", "Größe 日本"), (None, "u", "no number"),
]
NAMES = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def _written(spark, least_bytes=0):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("place", F.lit(1))
    index = warc.rewrite_archives(warc.resolve_revisits(warc.write_pages(pages.repartition(3)), least_bytes))
    return index, warc.read_archives(index.select("archive").distinct())


def _expected(least_bytes=0):
    rows, seen = [], {}
    for page, _, html in sorted(p for p in PAGES if p[0] is not None):
        data = (html or "").encode()
        first = seen.setdefault(data, page) if len(data) >= least_bytes else page
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        rows.append((page, len(data), digest, *(("response", None) if first == page else ("revisit", first))))
    return rows


@pytest.mark.parametrize("least_bytes", [0, 12])
def test_round_trip(spark, least_bytes):
    _, records = _written(spark, least_bytes)
    assert sorted(tuple(r) for r in records.select(NAMES).collect()) == _expected(least_bytes)


def test_revisits_in_given_archives_are_kept(spark):
    index, _ = _written(spark)
    again = warc.rewrite_archives(warc.resolve_revisits(index))
    records = warc.read_archives(again.select("archive").distinct()).select(NAMES)
    assert sorted(tuple(r) for r in records.collect()) == _expected()
    assert again.agg(F.sum("size")).first()[0] < 20_000  # the long payload is there once


def test_empty_table(spark):
    nothing = spark.createDataFrame([], "page_id long, url string, html string")
    index = warc.rewrite_archives(warc.resolve_revisits(warc.write_pages(nothing)))
    assert warc.read_archives(index.select("archive").distinct()).count() == 0


def test_damage_is_noticed():
    row = {"page_id": 1, "url": "u", "record_type": "response", "payload_bytes": 3, "refers_to": None}
    record = warc.page_record(row | {"payload_digest": warc.payload_digest(b"abc")}, b"abd", "2025-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="damaged"):
        warc.parse_record(next(warc.records(io.BytesIO(record))))
    with pytest.raises(ValueError, match="ends within"):
        list(warc.records(io.BytesIO(record[:-9])))
