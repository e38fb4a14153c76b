"""Fetching URLs over HTTP as a distributed job.

Rows are hash-partitioned by host, so every request to one host is made by
one task, which is what lets that task keep the host's limits without any
shared counter: at most `max_per_host` requests in flight and starts at least
`delay` seconds apart (a gap equal to the delay is allowed). A request whose host
name doesn't resolve reaches no server, so the next one needn't wait. A task runs a
small pool of threads over its hosts, so slow hosts overlap. It reads URLs as
it has room for them and hands on responses as they come, so its memory does
not grow with the number or size of a host's pages. Each URL gives
exactly one response row; any exception (DNS failure, refused connection,
timeout, undecodable body) becomes status 0, an empty body and the error text,
and HTTP 4xx/5xx are ordinary responses with a null error. Redirects are
followed, but links still resolve against the requested URL.

Fetching is a side effect: a retried or speculative task repeats its
requests. Callers write the responses out at once (the crawl does) so that
later stages never recompute them, and should keep speculation off.

The transport is any callable `(url, timeout) -> (status, body)`.
`PooledTransport` keeps connections open per host within a task (keep-alive),
`urllib_transport` opens one per request, and tests pass in-process fakes.
"""

from __future__ import annotations

import functools
import http.client
import socket
import string
import threading
import time
import urllib.error
import urllib.request
from collections import Counter, deque
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from itertools import islice
from urllib.parse import quote, urljoin, urlsplit, urlunsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe.functions.charsets import charset_of
from crawlframe.session import ship_package

Transport = Callable[[str, float], tuple[int, str]]

RESPONSE_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("error", T.StringType()),
    T.StructField("started_us", T.LongType()),
]
_RESPONSE_ARROW = [
    pa.field("status", pa.int32()), pa.field("body", pa.string()), pa.field("duration", pa.float64()),
    pa.field("error", pa.string()), pa.field("started_us", pa.int64()),
]
# Client identification sent with every request.
USER_AGENT = "crawlframe/0.1"
# Threads per task; each host still keeps its own in-flight cap.
THREADS_PER_TASK = 16
# Most URLs that a task holds back for their hosts.
WAITING_ROWS = 2_000
# Responses leave a task in frames of about this many rows or characters.
FRAME_ROWS = 100
FRAME_CHARS = 16_000_000


def urllib_transport(url: str, timeout: float) -> tuple[int, str]:
    """GET `url` with the standard library; the body is decoded as UTF-8
    (strictly, so an undecodable body is an error). HTTP error statuses are
    returned as responses."""
    req = urllib.request.Request(url, headers={"User-Agent": USER_AGENT})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return int(resp.status), resp.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        body = e.read() if e.fp is not None else b""
        return int(e.code), body.decode("utf-8")


# Statuses whose Location header is followed.
REDIRECT_STATUSES = (301, 302, 303, 307, 308)


def _http_connection(scheme: str, authority: str, timeout: float):
    if scheme == "https":
        return http.client.HTTPSConnection(authority, timeout=timeout)
    return http.client.HTTPConnection(authority, timeout=timeout)


class PooledTransport:
    """GET over connections kept open per (scheme, authority) and thread.

    A fetch task gets its own copy of the transport, so each task holds at
    most one open connection per host and thread, and requests to one host
    reuse it (keep-alive). Redirects are followed up to `max_redirects`
    within the one `timeout` for the whole request; the body is decoded
    strictly, by its declared charset or as UTF-8. A kept-alive connection the server has closed is
    replaced once. `connect` makes connections (scheme, authority, timeout)
    and can be swapped for tests.
    """

    def __init__(self, max_redirects: int = 10, connect=_http_connection):
        self.max_redirects = max_redirects
        self.connect = connect
        self._local = threading.local()

    def __getstate__(self):
        return {"max_redirects": self.max_redirects, "connect": self.connect}

    def __setstate__(self, state):
        self.max_redirects = state["max_redirects"]
        self.connect = state["connect"]
        self._local = threading.local()

    def _pool(self) -> dict:
        if not hasattr(self._local, "conns"):
            self._local.conns = {}
        return self._local.conns

    def _get(self, scheme: str, authority: str, target: str, timeout: float):
        pool = self._pool()
        key = (scheme, authority)
        for fresh in (False, True):
            conn = pool.get(key)
            if conn is None or fresh:
                if conn is not None:
                    conn.close()
                conn = pool[key] = self.connect(scheme, authority, timeout)
                fresh = True
            conn.timeout = timeout
            if getattr(conn, "sock", None) is not None:
                conn.sock.settimeout(timeout)
            try:
                conn.request("GET", target, headers={"User-Agent": USER_AGENT})
                resp = conn.getresponse()
                body = resp.read()
            except (http.client.RemoteDisconnected, BrokenPipeError, ConnectionResetError):
                pool.pop(key, None).close()
                if fresh:
                    raise
                continue
            except Exception:
                pool.pop(key, None).close()
                raise
            if resp.will_close:
                pool.pop(key, None).close()
            return resp, body
        raise ConnectionError(f"could not reach {authority}")

    def __call__(self, url: str, timeout: float) -> tuple[int, str]:
        deadline = time.monotonic() + timeout
        for hop in range(self.max_redirects + 1):
            parts = urlsplit(url)
            scheme = parts.scheme.lower()
            if scheme not in ("http", "https") or not parts.netloc:
                raise ValueError(f"cannot fetch {url!r}")
            left = deadline - time.monotonic()
            if left <= 0:
                raise TimeoutError(f"no response within {timeout} s")
            # Blanks and letters outside ASCII are escaped for the request only.
            target = quote(urlunsplit(("", "", parts.path or "/", parts.query, "")), safe=string.punctuation)
            try:
                resp, body = self._get(scheme, parts.netloc, target, left)
            except socket.gaierror as e:
                # Behind a redirect, the host that was asked first did answer.
                if hop:
                    raise ConnectionError(str(e)) from e
                raise
            location = resp.getheader("Location")
            if resp.status in REDIRECT_STATUSES and location:
                url = urljoin(url, location)
                continue
            return int(resp.status), body.decode(charset_of(resp.getheader("Content-Type")))
        raise ConnectionError(f"more than {self.max_redirects} redirects")


def _request(transport: Transport, url: str, timeout: float, start: float) -> tuple[tuple, bool]:
    """The response fields of one GET that begins at `start`, and whether its
    host has an address."""
    found = True
    try:
        status, body = transport(url, timeout)
        status, error = int(status), None
    except Exception as e:  # every failure is a response row
        status, body, error = 0, "", str(e)
        found = not isinstance(e, socket.gaierror)
    return (status, body, time.time() - start, error, int(start * 1_000_000)), found


def _with_responses(done: list[tuple[pa.RecordBatch, tuple]]) -> Iterator[pa.RecordBatch]:
    """The fetched rows, each with its response fields."""
    rows = pa.Table.from_batches([row for row, _ in done])
    for field, values in zip(_RESPONSE_ARROW, zip(*(response for _, response in done))):
        rows = rows.append_column(field, pa.array(values, field.type))
    yield from rows.drop_columns([c for c in ("not_before_us",) if c in rows.column_names]).combine_chunks().to_batches()


def _fetch_partition(
    transport: Transport, timeout: float, max_per_host: int, delay: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))
    waiting: dict[str | None, deque[pa.RecordBatch]] = {}
    next_start: dict[str | None, float] = {}
    active: Counter = Counter()
    # With the host's earliest start before the request and after it.
    running: dict[Future, tuple[str | None, pa.RecordBatch, float, float]] = {}
    done: list[tuple[pa.RecordBatch, tuple]] = []
    n_waiting = chars = 0
    with ThreadPoolExecutor(THREADS_PER_TASK) as pool:
        while True:
            for row in islice(rows, WAITING_ROWS - n_waiting):
                host = row.column("host")[0].as_py()
                waiting.setdefault(host, deque()).append(row)
                n_waiting += 1
                if "not_before_us" in row.schema.names:
                    next_start[host] = max(next_start.get(host, 0.0), (row.column("not_before_us")[0].as_py() or 0) / 1e6)
            if not n_waiting and not running:
                break
            pause, started = None, False
            for host in list(waiting):
                if len(running) == THREADS_PER_TASK:
                    break
                now = time.time()
                if active[host] >= max_per_host:
                    continue
                if now < next_start.get(host, 0.0):
                    pause = min(timeout if pause is None else pause, next_start[host] - now)
                    continue
                row = waiting[host].popleft()
                if not waiting[host]:
                    del waiting[host]
                n_waiting -= 1
                active[host] += 1
                before, next_start[host] = next_start.get(host, 0.0), now + delay
                started = True
                running[pool.submit(_request, transport, row.column("url")[0].as_py(), timeout, now)] = host, row, before, now + delay
            if not running:
                time.sleep(pause or 0.0)
                continue
            if len(running) == THREADS_PER_TASK:
                pause = None
            elif started:
                pause = 0.0
            for future in wait(running, pause, FIRST_COMPLETED).done:
                host, row, before, after = running.pop(future)
                active[host] -= 1
                response, found = future.result()
                if not found and next_start[host] == after:
                    next_start[host] = before
                done.append((row, response))
                chars += len(done[-1][1][1])
            if len(done) >= FRAME_ROWS or chars >= FRAME_CHARS:
                yield from _with_responses(done)
                done, chars = [], 0
    if done:
        yield from _with_responses(done)


def fetch_urls(
    urls: DataFrame,
    transport: Transport = urllib_transport,
    timeout: float = 10.0,
    max_per_host: int = 10,
    delay: float = 0.5,
    partitions: int | None = None,
) -> DataFrame:
    """One response row per row of `urls` (which needs `url` and `host`;
    other columns pass through). An optional `not_before` timestamp column
    holds each host's earliest allowed start, e.g. the last start of an
    earlier round plus the delay.

    Adds status, body, duration (seconds), error and started_at. Hosts are
    spread over `partitions` tasks (default: the shuffle partition count)."""
    spark = urls.sparkSession
    ship_package(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    passthrough = [f for f in urls.schema.fields if f.name != "not_before"]
    schema = T.StructType(passthrough + RESPONSE_FIELDS)
    if "not_before" in urls.columns:
        urls = urls.withColumn("not_before_us", F.unix_micros("not_before")).drop("not_before")
    # Mixed order: the URLs that a task holds at a time are of many hosts.
    ordered = urls.repartition(n, "host").sortWithinPartitions(F.xxhash64("url"))
    fn = functools.partial(_fetch_partition, transport, float(timeout), max(1, int(max_per_host)), float(delay))
    fetched = ordered.mapInArrow(fn, schema)
    return fetched.withColumn("started_at", F.timestamp_micros("started_us")).drop("started_us")


def last_starts(responses: DataFrame, delay: float) -> DataFrame:
    """(host, not_before): the earliest polite start of each host's next
    request after `responses`, for the next round's `fetch_urls`."""
    return responses.groupBy("host").agg(
        F.timestamp_micros(F.max(F.unix_micros("started_at")) + F.lit(int(round(delay * 1_000_000)))).alias("not_before")
    )
