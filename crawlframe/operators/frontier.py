"""The crawl frontier as tables: start lists, exact deduplication, the seen
set, per-host FIFO queues, politeness-aware fetch lists and the page budget.

URLs are compared as raw strings: case, trailing slash, scheme, query order
and fragments all distinguish them. A URL is seen when it is enqueued, so a
failed fetch is never retried.

Per-host positions and paced start times use the helpers of
`crawlframe.functions.ordering`, so the busiest host is never one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.functions.ordering import first_rows, row_index, running_max, running_sum, with_pieces
from crawlframe.functions.urls import url_host
from crawlframe.session import materialize

# Defaults of the politeness policy.
DEFAULT_MAX_PER_HOST = 10
DEFAULT_DELAY_S = 0.5


def _first_by(df: DataFrame, key: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """One row per `key`: the `keep` columns of the row with the smallest
    `order` tuple. A partial aggregate, so repeated keys combine map-side."""
    picked = df.groupBy(*key).agg(F.min(F.struct(*order, *[c for c in keep if c not in order])).alias("__m"))
    cols = order + [c for c in keep if c not in order]
    return picked.select(*key, *[F.col("__m")[c].alias(c) for c in cols])


def start_frontier(starts: DataFrame) -> DataFrame:
    """Depth-0 frontier of every run's start list: one row per (run_id, url),
    the lowest pos winning, with host, depth 0 and ord [pos]."""
    first = _first_by(starts, ["run_id", "url"], ["pos", "start_id"], [])
    return first.select(
        "run_id", "url", "start_id", "pos", url_host("url").alias("host"), F.lit(0).alias("depth"),
        F.array(F.col("pos")).alias("ord"),
    )


def feed_frontier(feed: DataFrame) -> DataFrame:
    """One row per distinct feed url: the occurrence with the smallest
    feed_seq, with whichever feed columns `feed` carries (select only the
    needed ones first: the kept row crosses the shuffle whole)."""
    keep = [c for c in ("src_url", "host", "depth", "discovered_at") if c in feed.columns]
    return _first_by(feed, ["url"], ["feed_seq"], keep)


def dedup_urls(candidates: DataFrame, seen: DataFrame, order: str = "feed_seq") -> tuple[DataFrame, DataFrame]:
    """(new, grown_seen): the first candidate row of each url not in `seen`,
    and `seen` plus those urls. Applying it again with the grown set gives
    nothing."""
    keep = [c for c in candidates.columns if c not in ("url", order)]
    first = _first_by(candidates, ["url"], [order], keep)
    new = first.join(seen.select("url"), "url", "left_anti")
    grown = seen.select("url").unionByName(new.select("url"))
    return new, grown


def seen_summary(batch: DataFrame) -> DataFrame:
    """Seen-set rows of one feed batch: url, first_seq, first_at, times."""
    agg = batch.groupBy("url").agg(
        F.min(F.struct("feed_seq", "discovered_at")).alias("__m"), F.count(F.lit(1)).alias("times")
    )
    return agg.select("url", F.col("__m.feed_seq").alias("first_seq"), F.col("__m.discovered_at").alias("first_at"), "times")


def merge_seen(summaries: DataFrame) -> DataFrame:
    """One row per url of the summaries of several batches: the smallest
    first_seq (with its first_at) wins, times add up."""
    agg = summaries.groupBy("url").agg(F.min(F.struct("first_seq", "first_at")).alias("__m"), F.sum("times").alias("times"))
    return agg.select("url", F.col("__m.first_seq").alias("first_seq"), F.col("__m.first_at").alias("first_at"),
                      F.col("times").cast("long"))


def host_queues(frontier: DataFrame) -> DataFrame:
    """1-based FIFO position of each frontier url in its host's queue (by
    feed_seq) and the host's backlog."""
    ranked = row_index(frontier.select("url", "host", "feed_seq"), ["host"], ["feed_seq"], out="queue_pos")
    backlog = frontier.groupBy("host").agg(F.count(F.lit(1)).alias("backlog"))
    return ranked.join(backlog, "host").select(
        "url", "host", "feed_seq", (F.col("queue_pos") + 1).alias("queue_pos"), "backlog"
    )


def _as_of(as_of: dt.datetime | str | None) -> Column:
    if as_of is None:
        as_of = "2026-03-09T00:00:00Z"
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of.replace("Z", "+00:00")))
    return F.lit(as_of)


def next_batch(
    frontier: DataFrame,
    host_state: DataFrame,
    max_per_host: int = DEFAULT_MAX_PER_HOST,
    delay: float = DEFAULT_DELAY_S,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """The oldest frontier urls of each eligible host, up to its free slots.

    A host is eligible when active < max_per_host and its last dispatch is
    at least `delay` before `as_of` (or it has none). The literal limit on
    the row number lets Spark keep at most `max_per_host` rows per host on
    each mapper before the shuffle, so a hot host costs no more than others.
    """
    w = Window.partitionBy("host").orderBy("feed_seq")
    heads = (
        frontier.select("host", "url", "feed_seq")
        .withColumn("queue_pos", F.row_number().over(w))
        .where(F.col("queue_pos") <= F.lit(int(max_per_host)))
    )
    state = host_state.select("host", "active", "last_access")
    j = heads.join(state, "host", "left").withColumn("active", F.coalesce("active", F.lit(0)))
    delay_us = int(round(delay * 1_000_000))
    due = F.col("last_access").isNull() | (
        (F.unix_micros(_as_of(as_of)) - F.unix_micros(F.col("last_access"))) >= F.lit(delay_us)
    )
    ok = (F.col("active") < F.lit(int(max_per_host))) & due & (F.col("queue_pos") <= F.lit(int(max_per_host)) - F.col("active"))
    return j.where(ok).select("host", "url", F.col("queue_pos").cast("long"), "last_access")


def fetch_schedule(batch: DataFrame, delay: float = DEFAULT_DELAY_S, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Adds not_before to `next_batch` rows: the host's first url starts at
    max(as_of, last_access + delay), each later one `delay` after the one
    before. Per host this is at most max_per_host rows."""
    delay_us = int(round(delay * 1_000_000))
    first_us = F.greatest(
        F.unix_micros(_as_of(as_of)), F.unix_micros(F.col("last_access")) + F.lit(delay_us)
    )
    first_us = F.coalesce(first_us, F.unix_micros(_as_of(as_of)))
    start = first_us + (F.col("queue_pos") - 1) * F.lit(delay_us)
    return batch.select("host", "url", "queue_pos", F.timestamp_micros(start).alias("not_before"))


def updated_host_state(host_state: DataFrame, schedule: DataFrame) -> DataFrame:
    """Host state after dispatching `schedule`: more requests in flight, last
    access at the latest scheduled start."""
    sent = schedule.groupBy("host").agg(F.count(F.lit(1)).alias("__n"), F.max("not_before").alias("__last"))
    j = host_state.select("host", "active", "last_access").join(sent, "host", "full")
    return j.select(
        "host",
        (F.coalesce("active", F.lit(0)) + F.coalesce("__n", F.lit(0))).cast("int").alias("active"),
        F.coalesce("__last", "last_access").alias("last_access"),
    )


def pace_by_host(frontier: DataFrame, host_state: DataFrame | None = None, delay: float = DEFAULT_DELAY_S) -> DataFrame:
    """Earliest polite start of every frontier url.

    Per host, in (discovered_at, feed_seq) order with arrival a[i]:
    t[0] = max(a[0], last_access + d), t[i] = max(a[i], t[i-1] + d). The
    closed form t[i] = i*d + max over j <= i of (a'[j] - j*d) is a running
    count and a running max, both split into pieces of at most an hour
    (finer for hosts with bursts, see `with_pieces`).
    """
    d_us = int(round(delay * 1_000_000))
    rows = frontier.select("url", "host", "feed_seq", "discovered_at").withColumns(
        {"__a": F.unix_micros("discovered_at"), "__one": F.lit(1)}
    )
    rows = with_pieces(materialize(rows), ["host"], "__a")
    order = [F.col("__a"), F.col("feed_seq")]
    rows = running_sum(rows, ["host"], order, "__piece", "__one", "__i").withColumn("__i", F.col("__i") - 1)
    if host_state is not None:
        last = host_state.select("host", (F.unix_micros("last_access") + F.lit(d_us)).alias("__earliest"))
        rows = rows.join(last, "host", "left")
        first_a = F.when((F.col("__i") == 0) & F.col("__earliest").isNotNull(), F.greatest("__a", "__earliest")).otherwise(F.col("__a"))
    else:
        first_a = F.col("__a")
    rows = rows.withColumn("__v", first_a - F.col("__i") * F.lit(d_us))
    rows = running_max(rows, ["host"], order, "__piece", "__v", "__m")
    return rows.select(
        "url", "host", "discovered_at", F.timestamp_micros(F.col("__i") * F.lit(d_us) + F.col("__m")).alias("not_before")
    )


def limit_pages(frontier: DataFrame, max_pages: int, already: int = 0) -> DataFrame:
    """The first max(0, max_pages - already) rows by (depth, feed_seq): a
    top-k for modest budgets, a range-ranked cut for large ones (see
    `first_rows`), so no task gathers more than a bounded number of rows."""
    k = max(0, int(max_pages) - int(already))
    return first_rows(frontier.select("url", "depth", "feed_seq"), ["depth", "feed_seq"], k)


def unfetched_discoveries(feed: DataFrame, log: DataFrame) -> DataFrame:
    """Feed urls no logged attempt of any run fetched, with first discovery."""
    agg = feed.groupBy("url").agg(
        F.min(F.struct("feed_seq", "discovered_at", "host")).alias("__m"), F.count(F.lit(1)).alias("times")
    )
    fetched = log.select("url").distinct()
    missing = agg.join(fetched, "url", "left_anti")
    return missing.select(
        "url", F.col("__m.host").alias("host"), F.col("__m.feed_seq").alias("first_seq"),
        F.col("__m.discovered_at").alias("first_at"), "times",
    )


def distinct_urls_approx(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and HyperLogLog++ distinct url count per host (relative standard
    deviation `rsd`; near exact for small hosts)."""
    return feed.groupBy("host").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("url", rsd).alias("distinct_urls")
    )
