import base64
import hashlib
import tempfile

import pytest

from vendalytics.llm.warc import read_archives, write_archives

PAGES = "page_id long, url string, html string, digest string"


def round_trip(spark, pages, **options):
    folder = tempfile.mkdtemp() + "/archives"
    write_archives(spark.createDataFrame(pages, PAGES).coalesce(1), folder, **options)
    return {tuple(r) for r in read_archives(spark, folder).collect()}


def expected(page_id, html, refers_to=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return page_id, len(payload), digest, "revisit" if refers_to is not None else "response", refers_to


def record(payload, tail):
    """A complete record as text, made up for the test to stand inside a payload."""
    return f"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: {len(payload)}\r\n\r\n{payload}{tail}"


@pytest.mark.parametrize("block", ["128m", "300"])
def test_magic_inside_payloads_is_no_record(spark, block):
    html = {
        1: "<p>plain</p>",
        2: "before " + record("inner", "\r\n\r\n") + " after",
        3: record("at the very end", ""),
        4: "WARC/1.0\r\n" * 40,
        5: record("x" * 5000, "\r\n\r\n")[:700],
        6: "é" * 300,
        7: "",
        8: None,
        9: "WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Length: x\r\nContent-Length: 0\r\n\r\n",
        10: "a WARC/1.0\r\nContent-Length: 99999999999999999999\r\n\r\nb",
    }
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        found = round_trip(spark, [(i, "http://a\r\nb", h, "x") for i, h in html.items()])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == {expected(i, h, 7 if i == 8 else None) for i, h in html.items()}


def test_equal_payloads_are_revisits_of_the_smallest_id(spark):
    pages = [(3, "u", "same", None), (1, None, "same", None), (2, "u", "same", None), (4, "u", "ab", None), (5, "u", "ab", None)]
    assert round_trip(spark, pages, least_bytes=3) == {
        expected(1, "same"), expected(2, "same", 1), expected(3, "same", 1), expected(4, "ab"), expected(5, "ab")}


def test_null_ids_and_no_rows(spark):
    assert round_trip(spark, [(None, "u", "a", None), (1, "u", "a", None)]) == {expected(None, "a"), expected(1, "a")}
    assert round_trip(spark, []) == set()
