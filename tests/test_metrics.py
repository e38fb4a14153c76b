"""Metric operators on a log built from the events table, whose totals are
known, and on the response cases of the classification rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crawlframe.operators import metrics as M

BASE_US = 1_704_067_200_000_000


def events_log(spark, table_dir):
    """A fetch log made from `events`: one attempt per event, 25 ms apart,
    durations from `value`, statuses and errors from the event type."""
    ev = spark.read.parquet(f"{table_dir}/events.parquet")
    i = F.col("event_id")
    started = F.lit(BASE_US) + i * 25_000
    dur_us = F.round(F.col("value") * 100).cast("long") * 250
    status = (F.when(F.col("event_type") == "error", 0).when(F.col("event_type") == "signup", 204)
              .when(F.col("event_type") == "purchase", 404).otherwise(200))
    error = F.when(F.col("event_type") == "error", F.when(i % 2 == 0, F.lit("")).otherwise(F.lit("reset")))
    host = F.concat(F.lit("h"), (F.col("user_id") % 20).cast("string"), F.lit(".test"))
    return ev.select(
        i.alias("attempt_id"), F.lit(1).cast("long").alias("run_id"), host.alias("host"),
        F.concat(F.lit("https://"), host, F.lit("/"), i.cast("string")).alias("url"),
        F.timestamp_micros(started - (i % 100) * 10_000).alias("enqueued_at"),
        F.timestamp_micros(started).alias("started_at"),
        F.timestamp_micros(started + dur_us).alias("finished_at"),
        (dur_us / 1e6).alias("duration"), status.cast("int").alias("status"), error.alias("error"),
        F.lit(0).alias("link_count"), F.lit("real").alias("mode"),
        F.when(F.col("user_id") % 2 == 0, "on").otherwise("off").alias("dns_cache"), F.lit("20").alias("workers"),
    )


@pytest.fixture(scope="module")
def log(spark, sf001):
    return events_log(spark, sf001).cache()


def test_counters(log):
    total = M.fetch_counters(log).agg(F.sum("pages"), F.sum("successes"), F.sum("failures")).first()
    assert tuple(total) == (10_000, 6_005, 3_995)
    assert log.where("error = ''").count() == 1_010


def test_histogram(log):
    h = M.duration_histogram(log).groupBy("le").agg(F.sum("cumulative").alias("c")).orderBy("le").collect()
    assert [r.c for r in h] == [70, 180, 390, 773, 1816, 3261, 5523, 8684, 9828, 9999, 10000]


def test_histogram_laws(spark, sf001):
    from crawlframe.plans.metrics import duration_histogram_job

    rows = duration_histogram_job(spark, sf001).collect()
    by_labels = {}
    for r in rows:
        by_labels.setdefault((r.mode, r.dns_cache, r.workers), []).append(r)
    for rs in by_labels.values():
        rs.sort(key=lambda r: r.le)
        counts = [r.cumulative for r in rs]
        assert counts == sorted(counts)
        assert rs[-1].le == float("inf") and rs[-1].cumulative == rs[-1]["count"]


def test_peaks(log):
    assert M.active_requests(log).agg(F.max("peak")).first()[0] == 65
    assert M.queue_size(log).agg(F.max("peak")).first()[0] == 40


def test_peaks_match_a_sweep(log):
    rows = log.select(F.unix_micros("started_at").alias("s"), "duration").collect()
    events = []
    for r in rows:
        e = r.s + round(r.duration * 1_000_000)
        if e > r.s:
            events += [(r.s, 1), (e, -1)]
    level, best, by_ts = 0, 0, {}
    for ts, d in events:
        by_ts[ts] = by_ts.get(ts, 0) + d
    for ts in sorted(by_ts):
        level += by_ts[ts]
        best = max(best, level)
    assert M.active_requests(log).agg(F.max("peak")).first()[0] == best


def test_classification_cases(spark):
    # Made-up attempts, one per response case.
    cases = spark.createDataFrame(
        [(1, 200, None), (2, 204, None), (3, 404, None), (4, 0, "reset"), (5, 0, "")],
        "attempt_id long, status int, error string",
    )
    got = {r.attempt_id: (r.success, r.extracts_links, r.logged_error) for r in M.classify_fetch(cases).collect()}
    assert got == {1: (True, True, False), 2: (True, False, False), 3: (False, False, False),
                   4: (False, False, True), 5: (False, False, False)}


def test_log_line_format(spark):
    # Made-up attempts covering each line form and two-decimal rounding.
    rows = spark.createDataFrame(
        [(1, 1, "https://a.test/x", 200, None, 0.25, 7, 1), (2, 1, "https://a.test/é", 0, "", 0.125, 0, 2),
         (3, 1, "https://a.test/y", 0, "reset", 10.0, 0, 3), (4, 1, "https://a.test/z", 404, None, 0.145, 0, 4)],
        "attempt_id long, run_id long, url string, status int, error string, duration double, link_count int, f long",
    ).withColumn("finished_at", F.timestamp_seconds("f"))
    lines = [r.line for r in M.crawl_log_lines(rows).orderBy("seq").collect()]
    assert lines == ["[1] 200 https://a.test/x (0.25s, 7 links)", "[2] 0 https://a.test/é (0.12s, 0 links)",
                     "[3] ERROR https://a.test/y: reset", "[4] 404 https://a.test/z (0.14s, 0 links)"]


def test_attempt_table_ingest_is_idempotent(spark, sf0001, tmp_path):
    from crawlframe.sources.attempts import AttemptTable
    from crawlframe.sources.tables import table_path

    raw = spark.read.parquet(table_path(sf0001, "fetch_log"))
    table = AttemptTable(spark, str(tmp_path / "attempts"))
    assert table.ingest([table_path(sf0001, "fetch_log")]) == 1
    first = table.read().select("attempt_id", "dup_copies").collect()
    assert table.ingest([table_path(sf0001, "fetch_log")]) == 0
    assert sorted(table.read().select("attempt_id", "dup_copies").collect()) == sorted(first)
    assert sum(r.dup_copies + 1 for r in first) == raw.count()
    extra = tmp_path / "again"
    raw.limit(5).write.parquet(str(extra))
    table.ingest([str(extra)])
    assert sum(r.dup_copies + 1 for r in table.read().collect()) == raw.count() + 5


def test_percentiles_are_within_one_percent_of_rank(spark, data_root):
    import os

    from crawlframe.plans.metrics import duration_percentiles_approx_job

    sf = os.path.join(data_root, "sf0.1")
    att = M.attempts(spark.read.parquet(os.path.join(sf, "fetch_log.parquet")))
    durations = {}
    for r in att.select("mode", "dns_cache", "workers", "duration").collect():
        durations.setdefault((r.mode, r.dns_cache, r.workers), []).append(r.duration)
    for r in duration_percentiles_approx_job(spark, sf).collect():
        values = sorted(durations[(r.mode, r.dns_cache, r.workers)])
        n = len(values)
        assert r["count"] == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in values if x < v)
            upto = sum(1 for x in values if x <= v)
            # Some rank held by v lies within 1% of count of the exact rank.
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n


def test_distinct_url_estimates(spark, data_root):
    import os

    from crawlframe.plans.frontier import distinct_urls_approx_job

    sf = os.path.join(data_root, "sf0.1")
    feed = spark.read.parquet(os.path.join(sf, "url_feed.parquet"))
    exact = {r.host: (r.rows, r.n) for r in feed.groupBy("host").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("url").alias("n")).collect()}
    for r in distinct_urls_approx_job(spark, sf).collect():
        rows, n = exact[r.host]
        assert r.rows == rows
        assert abs(r.distinct_urls - n) <= max(0.05 * n, 1)
