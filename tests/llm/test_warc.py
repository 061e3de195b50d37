"""Archives written and read back, and their layout as plain gzip members."""

from __future__ import annotations

import gzip
import hashlib
import random

from tablescope.llm import warc
from tablescope.llm.files import read_whole
from tablescope.workspace import work_path

LONG = "<p>" + "é" * 600


def some_pages(spark):
    rows = [
        (1, "http://a.example/x y\r\nz", LONG), (9, "http://b.example/", LONG), (5, None, LONG), (2, "u", "short"), (3, "u", "short"),
        (4, "u", None), (6, "u", ""), (7, "u", LONG + "!"), (8, "u", "a\r\n\r\nb" * 400), (None, "u", LONG), (9, "http://b.example/", LONG),
    ]
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, page string").repartition(3), rows


def test_records_come_back_whole(spark):
    pages, rows = some_pages(spark)
    index = warc.write_archives(pages, work_path(spark, "test-archives"))
    found = warc.read_archives(index).collect()
    assert len(found) == len(rows) == index.count()
    payloads = {page: (html or "").encode() for page, _, html in rows}
    for r in found:
        data = payloads[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = r.page_id in (1, 5)
        assert (r.record_type, r.refers_to) == (("revisit", 9) if revisit else ("response", None))
        assert r.payload == (None if revisit else data)


def test_repeated_ids_with_different_pages(spark):
    rng = random.Random(6)
    payloads = [letter * rng.choice([900, 1_500, 2_000]) for letter in "abcdefgh"]
    rows = [(rng.choice([None, 1, 2, 3, 4, 5]), "u", rng.choice(payloads)) for _ in range(200)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5), work_path(spark, "test-archives"))
    largest = {html: max((p for p, _, h in rows if h == html and p is not None), default=None) for _, _, html in rows}
    want = []
    for page, _, html in rows:
        revisit = page is not None and len(html) >= 1_000 and page != largest[html]
        want.append((page, hashlib.sha1(html.encode()).hexdigest(), *(("revisit", largest[html], None) if revisit else ("response", None, html.encode()))))
    found = [(r.page_id, r.payload_digest, r.record_type, r.refers_to, r.payload) for r in warc.read_archives(index).collect()]
    assert sorted(map(str, found)) == sorted(map(str, want))
    heads = [gzip.decompress(warc.read_range(r.file, r.offset, r.length)).decode().split("\r\n") for r in index.collect()]
    ids, named = ([line.split(": ")[1] for head in heads for line in head if line.startswith(name)] for name in ("WARC-Record-ID", "WARC-Refers-To"))
    assert len(set(ids)) == len(rows) and set(named) <= set(ids)


def test_a_selection_is_read_by_its_byte_ranges(spark):
    pages, _ = some_pages(spark)
    index = warc.write_archives(pages, work_path(spark, "test-archives"))
    found = warc.read_archives(index.where("page_id in (2, 8)")).collect()
    assert sorted((r.page_id, r.payload) for r in found) == [(2, b"short"), (8, b"a\r\n\r\nb" * 400)]


def test_files_are_concatenated_gzip_members_of_warc_records(spark):
    pages, _ = some_pages(spark)
    index = warc.write_archives(pages, work_path(spark, "test-archives")).collect()
    for path in {r.file for r in index}:
        data = read_whole(path)
        assert sum(r.length for r in index if r.file == path) == len(data)
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: re")


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, work_path(spark, "test-archives"))).count() == 0
