"""The HTTP fetch job with an in-process transport: one row per URL,
failures as rows, and per-host limits kept."""

from __future__ import annotations

import socket
import sys
import time

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

from crawlframe.operators import fetch
from crawlframe.operators.fetch import PooledTransport, fetch_urls, last_starts

# Python workers cannot import this test module, so its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def slow_transport(url: str, timeout: float):
    """Made-up responses: a short wait, then a status chosen by the path."""
    time.sleep(0.05)
    if url.endswith("/boom"):
        raise ConnectionError("connection reset")
    if url.endswith("/gone"):
        return 404, "not here"
    return 200, f'<a href="{url}/next">n</a>'


def test_limits_and_failures(spark):
    urls = [(f"https://a.test/{i}", "a.test") for i in range(12)] + [
        (f"https://b.test/{i}", "b.test") for i in range(6)
    ] + [("https://c.test/boom", "c.test"), ("https://c.test/gone", "c.test")]
    df = spark.createDataFrame(urls, "url string, host string")
    got = fetch_urls(df, slow_transport, timeout=1.0, max_per_host=2, delay=0.1, partitions=3).collect()
    assert sorted(r.url for r in got) == sorted(u for u, _ in urls)
    by_url = {r.url: r for r in got}
    assert (by_url["https://c.test/boom"].status, by_url["https://c.test/boom"].body) == (0, "")
    assert by_url["https://c.test/boom"].error == "connection reset"
    assert (by_url["https://c.test/gone"].status, by_url["https://c.test/gone"].error) == (404, None)
    for host in ("a.test", "b.test"):
        rows = sorted((r for r in got if r.host == host), key=lambda r: r.started_at)
        starts = [r.started_at.timestamp() for r in rows]
        assert all(b - a >= 0.1 - 1e-3 for a, b in zip(starts, starts[1:]))
        spans = [(r.started_at.timestamp(), r.started_at.timestamp() + r.duration) for r in rows]
        for s, _ in spans:
            assert sum(1 for a, b in spans if a <= s < b) <= 2


def test_responses_leave_before_the_last_request():
    """One host with 10,000 made-up pages: never many bodies or URLs at once."""
    read, fetched = [], []

    def batches():
        for k in range(100):
            read.append(k)
            yield pa.RecordBatch.from_pydict({"url": [f"u{k}-{i}" for i in range(100)], "host": ["a.test"] * 100, "tags": [[k]] * 100})

    def transport(url, timeout):
        fetched.append(url)
        return 200, url

    frames = fetch._fetch_partition(transport, 1.0, 4, 0.0, batches())
    first = next(frames)
    assert first.num_rows <= fetch.FRAME_ROWS + fetch.THREADS_PER_TASK
    assert len(fetched) <= fetch.FRAME_ROWS + 2 * fetch.THREADS_PER_TASK
    assert len(read) <= fetch.WAITING_ROWS / 100 + 2
    rows = first.to_pylist() + [r for frame in frames for r in frame.to_pylist()]
    assert len(rows) == len({r["url"] for r in rows}) == 10_000
    assert all(r["body"] == r["url"] and r["url"].startswith(f"u{r['tags'][0]}-") for r in rows)


def test_names_that_do_not_resolve_cost_no_delay():
    """Made-up hosts: one without an address, and one that refuses requests."""
    def transport(url, timeout):
        if url.startswith("https://nowhere"):
            raise socket.gaierror("name not known")
        raise ConnectionRefusedError("refused")

    def seconds(host, n):
        begin = time.monotonic()
        batch = pa.RecordBatch.from_pydict({"url": [f"https://{host}/{i}" for i in range(n)], "host": [host] * n})
        rows = [r for frame in fetch._fetch_partition(transport, 1.0, 4, 0.2, iter([batch])) for r in frame.to_pylist()]
        assert sorted(r["url"] for r in rows) == sorted(f"https://{host}/{i}" for i in range(n))
        assert all(r["status"] == 0 and r["error"] for r in rows)
        return time.monotonic() - begin

    assert seconds("nowhere.test", 200) < 10
    assert seconds("closed.test", 4) >= 0.6 - 1e-3


def test_next_round_waits_for_the_delay(spark):
    df = spark.createDataFrame([("https://a.test/1", "a.test")], "url string, host string")
    first = fetch_urls(df, slow_transport, delay=1.0, partitions=1).cache()
    nb = last_starts(first, 1.0)
    second = fetch_urls(
        spark.createDataFrame([("https://a.test/2", "a.test")], "url string, host string").join(nb, "host"),
        slow_transport, delay=1.0, partitions=1,
    )
    gap = second.select(F.unix_micros("started_at").alias("s")).first().s - first.select(
        F.unix_micros("started_at").alias("s")).first().s
    assert gap >= 1_000_000 - 1_000


# A made-up web of six pages on two hosts, with a cycle, a missing page and a
# server error.
FAKE_WEB = {
    "https://a.test/": (200, '<a href="/1">1</a><a href="https://b.test/x">x</a><a href="/missing">m</a>'),
    "https://a.test/1": (200, '<a href="/2">2</a><a href="/">home</a>'),
    "https://a.test/2": (500, '<a href="/3">never followed</a>'),
    "https://b.test/x": (200, '<a href="/y">y</a><a href="https://a.test/1">back</a>'),
    "https://b.test/y": (200, ""),
}


def fake_web(url: str, timeout: float):
    """Serves FAKE_WEB; unknown pages are 404."""
    return FAKE_WEB.get(url, (404, "not found"))


class FakeResponse:
    def __init__(self, status, body, location=None, will_close=False):
        self.status, self._body, self._location, self.will_close = status, body, location, will_close

    def read(self):
        return self._body

    def getheader(self, name):
        return self._location if name == "Location" else None


class FakeConnection:
    """A made-up server per authority: paths map to responses."""

    opened: list = []
    routes = {
        ("https", "a.test"): {"/": (301, b"", "/home"), "/home": (200, "café".encode(), None), "/x": (404, b"no", None)},
        ("http", "c.test"): {"/caf%C3%A9%20a?q=%20b&c=%41": (200, b"found", None)},
        ("http", "b.test"): {"/": (302, b"", "https://a.test/home"), "/bad": (200, b"\xff\xfe", None)},
    }

    def __init__(self, scheme, authority, timeout):
        self.key = (scheme, authority)
        self.sock = None
        FakeConnection.opened.append(self.key)
        self.pending = None

    def request(self, method, target, headers=None):
        if self.key not in self.routes:
            raise OSError("name does not resolve")
        self.pending = self.routes[self.key].get(target, (404, b"", None))

    def getresponse(self):
        status, body, location = self.pending
        return FakeResponse(status, body, location)

    def close(self):
        pass


class UnknownNames(FakeConnection):
    """A made-up server that redirects to a name without an address."""

    routes = {("https", "a.test"): {"/away": (302, b"", "https://nowhere.test/")}}

    def request(self, method, target, headers=None):
        if self.key not in self.routes:
            raise socket.gaierror("name not known")
        super().request(method, target, headers)


def test_a_redirect_to_an_unknown_name_counts_as_a_visit():
    transport = PooledTransport(connect=UnknownNames)
    for url, visited in ("https://a.test/away", True), ("https://nowhere.test/", False):
        (status, _, _, error, _), found = fetch._request(transport, url, 1.0, time.time())
        assert (status, error, found) == (0, "name not known", visited)


def test_pooled_transport_reuses_connections_and_follows_redirects():
    FakeConnection.opened = []
    t = PooledTransport(connect=FakeConnection)
    assert t("https://a.test/", 5.0) == (200, "café")
    assert t("https://a.test/x", 5.0) == (404, "no")
    assert t("http://b.test/", 5.0) == (200, "café")
    assert FakeConnection.opened == [("https", "a.test"), ("http", "b.test")]
    assert t("http://c.test/café a?q= b&c=%41", 5.0) == (200, "found")
    for bad in ("http://b.test/bad", "https://nowhere.test/", "ftp://a.test/"):
        try:
            t(bad, 5.0)
        except (ValueError, OSError):
            continue
        raise AssertionError(f"{bad} should fail")


def test_pooled_transport_in_a_fetch_job(spark):
    df = spark.createDataFrame([("https://a.test/", "a.test"), ("https://a.test/x", "a.test"),
                                ("https://c.test/", "c.test")], "url string, host string")
    got = {r.url: (r.status, r.error is None) for r in
           fetch_urls(df, PooledTransport(connect=FakeConnection), delay=0.0, partitions=2).collect()}
    assert got == {"https://a.test/": (200, True), "https://a.test/x": (404, True), "https://c.test/": (0, False)}


def test_host_state_covers_skipped_rounds_and_restarts(spark, tmp_path):
    from crawlframe.plans.live import LiveFetcher

    def frontier(*hosts):
        return spark.createDataFrame([(f"https://{h}/", h) for h in hosts], "url string, host string")

    def fetcher():
        return LiveFetcher(spark, str(tmp_path / "fetch"), PooledTransport(connect=FakeConnection), delay=30.0)

    first = fetcher()
    first(frontier("a.test"))
    first(frontier("b.test"))
    again = fetcher()
    assert again.calls == 2
    assert {r.host for r in spark.read.parquet(again.state).collect()} == {"a.test", "b.test"}
