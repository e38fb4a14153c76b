"""Reports from stored summaries against exact recomputations, with the log
added in several batches, repeated and late lines included."""

from __future__ import annotations

import bisect
import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from crawlframe.operators.summaries import LatencySummaries, UrlSummaries
from crawlframe.plans import metrics
from crawlframe.sources.tables import SCHEMAS, read_table

HOUR = dt.timedelta(hours=1)


def assert_percentiles(row, durations):
    """Ranks within 1% of the covered attempts, or one place."""
    durations = sorted(durations)
    n = len(durations)
    assert row["count"] == n
    assert row.p50 <= row.p90 <= row.p99
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        low, high = bisect.bisect_left(durations, value) + 1, bisect.bisect_right(durations, value)
        assert low <= high, "not a duration of the span"
        slack = max(1, 0.01 * n)
        assert low - slack <= q * n <= high + slack


def durations_by_hour(log):
    found = defaultdict(dict)
    for r in log.select("attempt_id", "mode", "dns_cache", "workers", "finished_at", "duration").collect():
        hour = r.finished_at.replace(minute=0, second=0, microsecond=0)
        found[(r.mode, r.dns_cache, r.workers), hour][r.attempt_id] = r.duration
    return found


def assert_rolling(rows, log):
    want = durations_by_hour(log)
    assert {((r.mode, r.dns_cache, r.workers), r.hour) for r in rows} == set(want)
    assert len(rows) == len(want)
    for r in rows:
        labels = (r.mode, r.dns_cache, r.workers)
        assert_percentiles(r, [d for h in range(24) for d in want.get((labels, r.hour - h * HOUR), {}).values()])


def test_rolling_latency_job(spark, sf001):
    assert_rolling(metrics.rolling_latency_job(spark, sf001).collect(), read_table(spark, sf001, "fetch_log"))


def test_latency_in_batches_counts_attempts_once(spark, sf0001, tmp_path):
    log = read_table(spark, sf0001, "fetch_log")
    summaries = LatencySummaries(spark, str(tmp_path))
    summaries.add("a", log.where("attempt_id % 3 != 0"))
    summaries.add("b", log.where("attempt_id % 2 = 0"))
    summaries.add("b", log)
    summaries.add("c", log)
    assert_rolling(summaries.rolling().collect(), log)
    start, end = dt.datetime(2026, 3, 3, 5), dt.datetime(2026, 3, 5, 7)
    want = defaultdict(list)
    for (labels, hour), durations in durations_by_hour(log).items():
        if start <= hour < end:
            want[labels] += durations.values()
    rows = summaries.between(F.lit(start), F.lit(end)).collect()
    assert {(r.mode, r.dns_cache, r.workers) for r in rows} == set(want)
    for r in rows:
        assert_percentiles(r, want[r.mode, r.dns_cache, r.workers])


def test_latency_of_odd_lines(spark, tmp_path):
    at = dt.datetime(2026, 3, 2, 10, 59)
    rows = [(1, at, None), (2, at, float("nan")), (3, at + HOUR, 2.5), (3, at + HOUR, 2.5), (4, None, 1.0)]
    lines = spark.createDataFrame(rows, "attempt_id long, finished_at timestamp, duration double")
    lines = lines.select("*", *[F.lit(None).cast("string").alias(c) for c in ("mode", "dns_cache", "workers")])
    summaries = LatencySummaries(spark, str(tmp_path))
    with pytest.raises(ValueError):
        summaries.rolling()
    summaries.add("none", lines.limit(0))
    assert summaries.rolling().count() == 0
    summaries.add("some", lines)
    got = sorted((r.hour.hour, r["count"], r.p50, r.p99) for r in summaries.rolling().collect())
    assert [g[:2] for g in got] == [(10, 2), (11, 3)]
    assert got[0][2:] == (None, None) and got[1][2:] == (2.5, 2.5)


def test_run_url_overlap_job(spark, sf001):
    urls = defaultdict(set)
    for r in read_table(spark, sf001, "fetch_log").select("run_id", "url").distinct().collect():
        urls[r.run_id].add(r.url)
    got = {(r.run_a, r.run_b): (r.both, r.only_a, r.only_b) for r in metrics.run_url_overlap_job(spark, sf001).collect()}
    assert set(got) == set(combinations(sorted(urls), 2))
    for (a, b), found in got.items():
        assert found == (len(urls[a] & urls[b]), len(urls[a] - urls[b]), len(urls[b] - urls[a]))


def test_overlap_of_large_runs_in_batches(spark, tmp_path):
    """Run 1 has URLs 0 to 199,999, run 2 every third of 0 to 299,999, run 3
    only an empty URL and run 4 one other."""
    ids = spark.range(300_000).select(F.col("id"), F.col("id").cast("string").alias("url"))
    lines = ids.where("id < 200000").select(F.lit(1).alias("run_id"), "url", "id")
    lines = lines.unionByName(ids.where("id % 3 = 0").select(F.lit(2).alias("run_id"), "url", "id"))
    lines = lines.withColumn("run_id", F.col("run_id").cast("long"))
    summaries = UrlSummaries(spark, str(tmp_path))
    summaries.add("a", lines.where("id % 2 = 0"))
    summaries.add("b", lines.where("id % 5 != 0 or id % 2 = 1"))
    summaries.add("c", spark.createDataFrame([(3, ""), (3, ""), (3, None), (4, "x")], "run_id long, url string"))
    got = {(r.run_a, r.run_b): (r.both, r.only_a, r.only_b) for r in summaries.overlaps().collect()}
    union = 200_000 + 33_333
    for found, exact in zip(got[1, 2], (66_667, 133_333, 33_333)):
        assert abs(found - exact) <= 0.03 * union
    for found, exact in zip(got[1, 3], (0, 200_000, 1)):
        assert abs(found - exact) <= 0.03 * 200_001
    assert got[3, 4] == (0, 1, 1)
    assert len(got) == 6


def test_empty_log(spark, tmp_path):
    nothing = spark.createDataFrame([], SCHEMAS["fetch_log"])
    summaries = UrlSummaries(spark, str(tmp_path))
    summaries.add("a", nothing)
    assert summaries.overlaps().count() == 0
