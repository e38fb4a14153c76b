"""Recorded HTTP traffic. The exchanges are made up for the tests."""

from __future__ import annotations

import os

from compare import assert_same, duck

from crawlframe.functions.charsets import charset_of
from crawlframe.operators.exchanges import misresolved_links, responses
from crawlframe.plans import exchanges as XJ
from crawlframe.sources.tables import SCHEMAS


def test_redirect_targets_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(XJ.redirect_targets_job(spark, folder), duck(folder), XJ.REDIRECT_TARGETS_SQL)


def test_charsets():
    assert [charset_of(x) for x in (None, "text/html", "text/html; Charset=\"Latin-1\"", "a; charset=no-such", "a; charset=hex")] == [
        "utf-8", "utf-8", "Latin-1", "utf-8", "utf-8",
    ]


def test_responses_follow_redirects_and_decode(spark):
    rows = [
        (1, 1, 0, "http://a.test/", 301, "/b", None, None, None, None, 0.5),
        (2, 1, 1, "http://a.test/b", 200, None, "text/html; charset=latin-1", "é".encode("latin-1"), None, None, 0.25),
        (3, 2, 0, "http://a.test/c", 200, None, None, b"\xff", None, None, 1.0),
        (4, 3, 0, "http://a.test/d", 0, None, None, None, "timed out", None, 1.0),
        (5, 4, 0, "http://a.test/e", 302, "ftp://a.test/", None, b"x", None, None, 1.0),
        (6, 5, 0, "http://a.test/f", 404, None, None, None, None, None, 1.0),
    ]
    got = {r.fetch_id: r for r in responses(spark.createDataFrame(rows, SCHEMAS["http_exchanges"])).collect()}
    assert (got[1].url, got[1].status, got[1].body, got[1].duration, got[1].error) == ("http://a.test/", 200, "é", 0.75, None)
    assert all(got[i].status == 0 and got[i].body == "" and got[i].error for i in (2, 3, 4)) and got[3].error == "timed out"
    assert (got[5].status, got[5].body, got[5].error) == (404, "", None)


def test_imported_pages_cover_every_fetch(spark, sf0001):
    pages = XJ.import_http_exchanges_job(spark, sf0001)
    fetches = spark.read.parquet(os.path.join(sf0001, "http_exchanges.parquet")).select("fetch_id").distinct()
    assert pages.count() == fetches.count() and pages.where("status = 0 and error is null").isEmpty()


def test_links_are_resolved_against_both_urls(spark, sf0001):
    body = b'<a href="x">1</a><a href="/y">2</a><a href="http://c.test/">3</a><a href="mailto:a">4</a><a href="x">5</a>'
    rows = [
        (1, 1, 0, "http://a.test/p/", 301, "http://b.test/q/", None, None, None, None, 0.5),
        (2, 1, 1, "http://b.test/q/", 200, None, None, body, None, None, 0.25),
        (3, 2, 0, "http://a.test/p/", 200, None, None, body, None, None, 0.25),
    ]
    got = misresolved_links(spark.createDataFrame(rows, SCHEMAS["http_exchanges"])).orderBy("pos").collect()
    assert [tuple(r) for r in got] == [
        (1, 0, "x", "http://a.test/p/x", "http://b.test/q/x"), (1, 1, "/y", "http://a.test/y", "http://b.test/y"),
        (1, 4, "x", "http://a.test/p/x", "http://b.test/q/x"),
    ]
    assert XJ.misresolved_links_job(spark, sf0001).count() >= 0
