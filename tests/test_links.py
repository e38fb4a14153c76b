"""Anchor extraction, link resolution and URL keys on hand-written cases."""

from __future__ import annotations

import duckdb
import pytest

from crawlframe.functions import html
from crawlframe.functions import urls as U
from crawlframe.operators import links as L

BASE = "https://a.test/d/e/p.html?x=1#f"

# (href, expected link or None when dropped) on page BASE.
LINK_CASES = [
    ("q", "https://a.test/d/e/q"),
    ("../../../q", "https://a.test/q"),
    ("//b.test/q", "https://b.test/q"),
    ("?y=2", "https://a.test/d/e/p.html?y=2"),
    ("q#z", "https://a.test/d/e/q"),
    ("", "https://a.test/d/e/p.html?x=1"),
    (" #z", "https://a.test/d/e/p.html?x=1"),
    ("#z", None),
    ("mailto:a@b.test", None),
    ("javascript:x", None),
    ("JavaScript:x", None),
    ("ftp://b.test/", None),
    ("HTTPS://B.test/Q", "https://B.test/Q"),
    ("HTTP://B.test/Q", "HTTP://B.test/Q"),
    ("https://b.test/a/../c", "https://b.test/a/../c"),
    ("http:q", "http:q"),
    ("/a b", "https://a.test/a b"),
    ("/a\nb", "https://a.test/ab"),
]

# (url, host, pool_host, path)
KEY_CASES = [
    ("https://u:p@A.test:8443/p;v=1?k=2#f", "u:p@A.test:8443", "u:p@A.test:8443", "/p?k=2"),
    ("https://a.test", "a.test", "a.test", "/"),
    ("https://a.test/a;x/b;y", "a.test", "a.test", "/a;x/b"),
    ("https://a.test/p?", "a.test", "a.test", "/p"),
    ("https://a_b.test/é%%%", "a_b.test", "a_b.test", "/é%%%"),
    ("http:q", "unknown", "", "q"),
    ("", "unknown", "", "/"),
]


@pytest.mark.parametrize("href,expected", LINK_CASES)
def test_resolve_href(href, expected):
    assert html.resolve_href(href, BASE) == expected


def test_bad_href_ends_the_page():
    body = '<a href="/one"></a><a href="http://[bad"></a><a href="/three"></a>'
    assert html.page_link_list(body, BASE) == ["https://a.test/one"]


def test_bad_href_can_be_skipped(spark):
    body = '<a href="/one"></a><a href="http://[bad"></a><a href="/three"></a>'
    assert html.page_link_list(body, BASE, "skip") == ["https://a.test/one", "https://a.test/three"]
    pages = spark.createDataFrame([(1, BASE, 200, None, body)], "snap_id long, url string, status int, error string, "
                                                                "body string")
    got = [(r.pos, r.dst_url) for r in L.resolve_links(pages, on_error="skip").orderBy("pos").collect()]
    assert got == [(0, "https://a.test/one"), (2, "https://a.test/three")]
    assert L.page_links(pages, on_error="skip").first().links == ["https://a.test/one", "https://a.test/three"]
    assert L.page_links(pages).first().links == ["https://a.test/one"]


def test_anchor_forms():
    # Made-up page mixing the tag forms a tolerant tokenizer must handle.
    body = (
        '<A HREF=/u>x</A><a title=">" href="/gt"/><a href="/a?b=1&amp;c=2">'
        "<!-- <a href='/comment'> --><script>var s='<a href=\"/script\">';</script>"
        "<style>a{}</style><link href='/link'><img href='/img'><area href='/area'><base href='/base'>"
        "<a href='/first' href='/second'><a href>"
    )
    assert html.anchor_hrefs(body) == ["/u", "/gt", "/a?b=1&c=2", "/second", ""]
    assert html.anchor_hrefs(None) == []
    assert html.anchor_hrefs("") == []


def test_operators_keep_positions(spark):
    # Made-up snapshots: one page with every link case, one empty body.
    body = "".join(f'<a href="{h.replace(chr(10), "&#10;")}">x</a>' for h, _ in LINK_CASES)
    pages = spark.createDataFrame(
        [(1, BASE, 200, None, body), (2, BASE, 200, None, None), (3, BASE, 204, None, body), (4, BASE, 200, "", body)],
        "snap_id long, url string, status int, error string, body string",
    )
    hrefs = L.extract_hrefs(pages).where("snap_id = 1").orderBy("pos").collect()
    assert [r.href for r in hrefs] == [h for h, _ in LINK_CASES]
    assert L.extract_hrefs(pages).where("snap_id = 2").count() == 0
    resolved = L.resolve_links(pages).where("snap_id = 1").orderBy("pos").collect()
    expected = [(i, e) for i, (_, e) in enumerate(LINK_CASES) if e is not None]
    assert [(r.pos, r.dst_url) for r in resolved] == expected
    got = {r.snap_id: (r.links, r.link_count) for r in L.page_links(pages.drop("duration")).collect()}
    assert got[1] == ([e for _, e in expected], len(expected))
    assert got[2] == ([], 0)
    assert got[3] == ([], 0)  # a 204 is a success without links
    assert got[4] == ([], 0)  # an empty-string error still gates links


def test_url_keys_spark_and_sql_agree(spark):
    df = spark.createDataFrame([(u,) for u, *_ in KEY_CASES], "url string")
    got = {r.url: (r.host, r.pool_host, r.path) for r in U.with_url_keys(df).collect()}
    for url, host, pool_host, path in KEY_CASES:
        assert got[url] == (host, pool_host, path), url
    con = duckdb.connect()
    con.execute("CREATE TABLE t(url VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [(u,) for u, *_ in KEY_CASES])
    rows = con.execute(
        f"SELECT url, {U.sql_host('url')}, {U.sql_pool_host('url')}, {U.sql_path_key('url')} FROM t"
    ).fetchall()
    for url, host, pool_host, path in rows:
        assert got[url] == (host, pool_host, path), url


def test_dns_name(spark):
    df = spark.createDataFrame([("u:p@A.test:8443",), ("b.test",), ("c.test:80",)], "host string")
    assert [r.n for r in df.select(U.dns_name("host").alias("n")).collect()] == ["A.test", "b.test", "c.test"]
    con = duckdb.connect()
    got = con.execute(f"SELECT {U.sql_dns_name(repr('u:p@A.test:8443'))}").fetchone()[0]
    assert got == "A.test"


def test_broken_links_match_a_plain_count(spark, sf0001):
    from collections import Counter

    from crawlframe.operators.store import parsed_store
    from crawlframe.plans.links import broken_links_job
    from crawlframe.sources.tables import read_table

    pages = {r.url: r for r in parsed_store(read_table(spark, sf0001, "page_snapshots")).collect()}
    links = Counter((p.url, dst) for p in pages.values() for dst in p.links or ())
    bad = {u for u, p in pages.items() if p.error is not None or not 200 <= p.status <= 299}
    expected = {(s, d, n, pages[d].status, pages[d].error) for (s, d), n in links.items() if d in bad}
    assert expected and {tuple(r) for r in broken_links_job(spark, sf0001).collect()} == expected


def test_a_batch_of_pages_is_never_held_as_python_objects():
    import tracemalloc

    import pyarrow as pa

    from crawlframe.functions import html

    links = "".join(f'<a href="/page/{i}">{i}</a>' for i in range(20))
    bodies, urls = pa.array([links, None] * 2_000), pa.array(["https://a.test/"] * 4_000)
    tracemalloc.start()
    found = html.page_links_udf.func(bodies, urls)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[3998].as_py() == [f"https://a.test/page/{i}" for i in range(20)] and found[3999].as_py() == []
    assert len(found) == 4_000 and peak < 1_500_000
