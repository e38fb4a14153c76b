"""Streams equal their batch forms over several micro-batches and after a
restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from crawlframe.operators import frontier as FR
from crawlframe.operators import pool as P
from crawlframe.operators.metrics import attempts, window_counters
from crawlframe.sources.tables import read_table
from crawlframe.streaming import fetch_log as FL
from crawlframe.streaming import first_seen as FS
from crawlframe.streaming.pacing import pace_writer, paced
from crawlframe.streaming.runner import BATCH_COLUMN, read_sink, run_available, table_stream


def split_into_files(df, order, parts, folder):
    """Writes `df` as `parts` files by ranges of `order`, oldest first, so a
    file stream meets them in order."""
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    step = (hi - lo) // parts + 1
    paths = []
    for k in range(parts):
        path = f"{folder}/part={k:03d}"
        df.where((F.col(order) >= lo + k * step) & (F.col(order) < lo + (k + 1) * step)).coalesce(1).write.parquet(path)
        paths.append(path)
        time.sleep(0.05)
    return paths


@pytest.fixture(scope="module")
def feed_files(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed"))
    feed = read_table(spark, sf001, "url_feed")
    split_into_files(feed, "feed_seq", 4, folder)
    return feed, folder


def test_dedup_and_pool_streams_equal_batch(spark, feed_files, tmp_path):
    feed, folder = feed_files
    stream = table_stream(spark, folder, "url_feed", max_files_per_trigger=1)
    run_available(spark, FS.dedup_urls_writer(stream, f"{tmp_path}/dedup"), f"{tmp_path}/ck1")
    got = read_sink(spark, f"{tmp_path}/dedup")
    assert got.select(BATCH_COLUMN).distinct().count() > 1
    want = FR.feed_frontier(feed).select(*FS.DEDUP_COLUMNS)
    assert sorted(got.select(*FS.DEDUP_COLUMNS).collect()) == sorted(want.collect())
    run_available(spark, FS.url_pool_writer(stream, f"{tmp_path}/pool"), f"{tmp_path}/ck2")
    pool = read_sink(spark, f"{tmp_path}/pool").select("pool_host", "path", "first_seq")
    assert sorted(pool.collect()) == sorted(P.build_url_pool(feed).select("pool_host", "path", "first_seq").collect())


def test_dedup_restart_does_not_repeat(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "url_feed")
    src = str(tmp_path / "src")
    lo, hi = feed.agg(F.min("feed_seq"), F.max("feed_seq")).first()
    mid = (lo + hi) // 2
    feed.where(F.col("feed_seq") <= mid).coalesce(1).write.parquet(f"{src}/part=a")
    stream = table_stream(spark, src, "url_feed")
    run_available(spark, FS.dedup_urls_writer(stream, f"{tmp_path}/sink"), f"{tmp_path}/ck")
    time.sleep(0.05)
    feed.where(F.col("feed_seq") > mid).coalesce(1).write.parquet(f"{src}/part=b")
    stream = table_stream(spark, src, "url_feed")
    run_available(spark, FS.dedup_urls_writer(stream, f"{tmp_path}/sink"), f"{tmp_path}/ck")
    got = read_sink(spark, f"{tmp_path}/sink")
    assert got.count() == got.select("url").distinct().count() == feed.select("url").distinct().count()
    want = FR.feed_frontier(feed).select("url", "feed_seq")
    assert sorted(got.select("url", "feed_seq").collect()) == sorted(want.collect())


def test_pacing_stream_equals_batch(spark, feed_files, tmp_path):
    feed, folder = feed_files
    frontier = FR.feed_frontier(feed).select(*FS.DEDUP_COLUMNS)
    # First-seen urls arriving in feed_seq order, one file per micro-batch.
    src = str(tmp_path / "new")
    lo, hi = frontier.agg(F.min("feed_seq"), F.max("feed_seq")).first()
    step = (hi - lo) // 5 + 1
    for k in range(5):
        part = frontier.where((F.col("feed_seq") >= lo + k * step) & (F.col("feed_seq") < lo + (k + 1) * step))
        part.withColumn(BATCH_COLUMN, F.lit(k).cast("long")).coalesce(1).write.parquet(f"{src}/part={k}")
        time.sleep(0.05)
    new = spark.readStream.schema(f"{FS.DEDUP_SCHEMA}, {BATCH_COLUMN} bigint").option("maxFilesPerTrigger", 1) \
        .parquet(src)
    run_available(spark, pace_writer(new, f"{tmp_path}/paced", f"{tmp_path}/hosts", 0.5), f"{tmp_path}/ck")
    got = {r.url: r.not_before for r in read_sink(spark, f"{tmp_path}/paced").collect()}
    rows = frontier.select("url", "host", "feed_seq", F.unix_micros("discovered_at").alias("a")).collect()
    assert len(got) == len(rows)
    by_host = {}
    for r in rows:
        by_host.setdefault(r.host, []).append(r)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    for rs in by_host.values():
        prev = None
        for r in sorted(rs, key=lambda r: r.feed_seq):
            t = r.a if prev is None else max(r.a, prev + 500_000)
            assert (got[r.url].replace(tzinfo=dt.timezone.utc) - epoch) // dt.timedelta(microseconds=1) == t
            prev = t


def test_fetch_metric_streams_equal_batch(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "fetch_log")
    folder = str(tmp_path / "log")
    split_into_files(log, "attempt_id", 3, folder)
    stream = table_stream(spark, folder, "fetch_log", max_files_per_trigger=1)
    run_available(spark, FL.window_counters_writer(stream, f"{tmp_path}/win"), f"{tmp_path}/ck1")
    got = FL.current_windows(read_sink(spark, f"{tmp_path}/win"))
    want = window_counters(attempts(log)).select(*got.columns)
    assert sorted(got.collect()) == sorted(want.collect())
    run_available(spark, FL.log_lines_writer(stream, f"{tmp_path}/lines"), f"{tmp_path}/ck2")
    lines = spark.read.parquet(f"{tmp_path}/lines")
    assert lines.count() == lines.select("attempt_id").distinct().count() == log.select("attempt_id").distinct().count()


def test_pacing_restart_continues_from_state(spark, feed_files, tmp_path):
    feed, folder = feed_files
    frontier = FR.feed_frontier(feed).select(*FS.DEDUP_COLUMNS)
    lo, hi = frontier.agg(F.min("feed_seq"), F.max("feed_seq")).first()
    mid = (lo + hi) // 2
    src = str(tmp_path / "new")
    schema = f"{FS.DEDUP_SCHEMA}, {BATCH_COLUMN} bigint"

    def run(where, k):
        frontier.where(where).withColumn(BATCH_COLUMN, F.lit(k).cast("long")).coalesce(1).write.parquet(
            f"{src}/part={k}")
        new = spark.readStream.schema(schema).parquet(src)
        run_available(spark, pace_writer(new, f"{tmp_path}/out", f"{tmp_path}/hosts", 0.5), f"{tmp_path}/ck")

    run(F.col("feed_seq") <= mid, 0)
    run(F.col("feed_seq") > mid, 1)
    got = read_sink(spark, f"{tmp_path}/out")
    assert got.count() == got.select("url").distinct().count() == frontier.count()
    by_feed = {r.url: r.not_before for r in got.collect()}
    rows = frontier.select("url", "host", "feed_seq", F.unix_micros("discovered_at").alias("a")).collect()
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    last = {}
    for r in sorted(rows, key=lambda r: r.feed_seq):
        t = r.a if r.host not in last else max(r.a, last[r.host] + 500_000)
        last[r.host] = t
        assert (by_feed[r.url].replace(tzinfo=dt.timezone.utc) - epoch) // dt.timedelta(microseconds=1) == t


def test_one_host_spans_several_ranges(spark):
    start = dt.datetime(2026, 3, 2)
    seconds = [0, 0, 9, 1, 2, 3, 30, 30, 31, 5, 5, 60]
    rows = [(f"u{i}", i, h, start + dt.timedelta(seconds=s), i // 7) for i, s in enumerate(seconds) for h in ("hot", None)]
    new = spark.createDataFrame(rows, f"url string, feed_seq long, host string, discovered_at timestamp, {BATCH_COLUMN} long")
    last = spark.createDataFrame([("hot", start + dt.timedelta(seconds=4))], "host string, not_before timestamp")
    got = paced(new, last, 2.0, range_rows=3).collect()
    assert len(got) == len(rows)
    for host, t in (("hot", 4), (None, -9)):
        want = []
        for s in seconds:
            t = max(s, t + 2)
            want.append(start + dt.timedelta(seconds=t))
        assert [r.not_before for r in sorted((r for r in got if r.host == host), key=lambda r: int(r.url[1:]))] == want


def test_metric_log_and_pool_streams_restart(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "fetch_log")
    feed = read_table(spark, sf001, "url_feed")
    src_log, src_feed = str(tmp_path / "log"), str(tmp_path / "feed")
    lo, hi = log.agg(F.min("attempt_id"), F.max("attempt_id")).first()
    flo, fhi = feed.agg(F.min("feed_seq"), F.max("feed_seq")).first()

    def run_all():
        logs = table_stream(spark, src_log, "fetch_log")
        run_available(spark, FL.window_counters_writer(logs, f"{tmp_path}/win"), f"{tmp_path}/ck_win")
        run_available(spark, FL.log_lines_writer(table_stream(spark, src_log, "fetch_log"), f"{tmp_path}/lines"),
                      f"{tmp_path}/ck_lines")
        run_available(spark, FS.url_pool_writer(table_stream(spark, src_feed, "url_feed"), f"{tmp_path}/pool"),
                      f"{tmp_path}/ck_pool")

    log.where(F.col("attempt_id") <= (lo + hi) // 2).coalesce(1).write.parquet(f"{src_log}/part=a")
    feed.where(F.col("feed_seq") <= (flo + fhi) // 2).coalesce(1).write.parquet(f"{src_feed}/part=a")
    run_all()
    time.sleep(0.05)
    log.where(F.col("attempt_id") > (lo + hi) // 2).coalesce(1).write.parquet(f"{src_log}/part=b")
    feed.where(F.col("feed_seq") > (flo + fhi) // 2).coalesce(1).write.parquet(f"{src_feed}/part=b")
    run_all()
    got = FL.current_windows(read_sink(spark, f"{tmp_path}/win"))
    want = window_counters(attempts(log)).select(*got.columns)
    assert sorted(got.collect()) == sorted(want.collect())
    lines = spark.read.parquet(f"{tmp_path}/lines")
    assert lines.count() == lines.select("attempt_id").distinct().count() == log.select("attempt_id").distinct().count()
    pool = read_sink(spark, f"{tmp_path}/pool").select("pool_host", "path", "first_seq")
    assert sorted(pool.collect()) == sorted(P.build_url_pool(feed).select("pool_host", "path", "first_seq").collect())
