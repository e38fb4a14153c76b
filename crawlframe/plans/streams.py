"""Stream jobs over the discovery feed and the fetch log.

Each job streams one crawl table from its folder into a sink under a new
work folder, with its checkpoint beside it, runs until the source has no
more data, and returns the sink read back as a table. Run again on the same
work folder, a job continues from its checkpoint. The SQL constants state
the final result of each stream in DuckDB over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.urls import sql_path_key, sql_pool_host
from crawlframe.plans.metrics import STREAM_CRAWL_LOG_SQL, WINDOW_COUNTERS_SQL
from crawlframe.session import new_work_dir
from crawlframe.sources.tables import table_path
from crawlframe.sources.versioned import is_dir
from crawlframe.streaming import fetch_log as FL
from crawlframe.streaming import first_seen as FS
from crawlframe.streaming.pacing import PACED_SCHEMA, pace_writer
from crawlframe.streaming.runner import BATCH_COLUMN, read_sink, run_available, table_stream

# STREAM_CRAWL_LOG_SQL, imported above, states the console line of every
# distinct attempt, as the streamed log must end up.
__all__ = ["STREAM_CRAWL_LOG_SQL", "STREAM_DEDUP_URLS_SQL", "STREAM_FETCH_METRICS_SQL", "STREAM_PACE_BY_HOST_SQL",
           "STREAM_URL_POOL_SQL"]

# Politeness delay of the pacing stream, in seconds.
PACE_DELAY_S = 0.5

# SQL of the result: the first row of every url of the feed.
STREAM_DEDUP_URLS_SQL = """
SELECT url, feed_seq, host, depth, discovered_at
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY feed_seq) AS rn FROM url_feed)
WHERE rn = 1
"""

# SQL of the result: pool keys of discovered links with their first feed_seq.
STREAM_URL_POOL_SQL = f"""
SELECT {sql_pool_host("url")} AS pool_host, {sql_path_key("url")} AS path, min(feed_seq) AS first_seq
FROM url_feed WHERE depth > 0 GROUP BY ALL
"""

# SQL of the result: per-window counters of the fetch log stream.
STREAM_FETCH_METRICS_SQL = WINDOW_COUNTERS_SQL

# SQL of the result: paced starts of first-seen urls, queued per host by feed_seq.
STREAM_PACE_BY_HOST_SQL = """
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY feed_seq) AS rn FROM url_feed) WHERE rn = 1
),
o AS (
  SELECT url, host, feed_seq, epoch_us(discovered_at) AS a,
         row_number() OVER (PARTITION BY host ORDER BY feed_seq) - 1 AS i
  FROM first
)
SELECT url, host,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(
         i * 500000 + max(a - i * 500000) OVER (PARTITION BY host ORDER BY feed_seq
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS not_before
FROM o
"""


def source_stream(spark: SparkSession, table_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table `name` of `table_dir`: its folder of files, or its single
    file picked out of the folder."""
    path = table_path(table_dir, name)
    if is_dir(spark, path):
        return table_stream(spark, path, name, max_files_per_trigger)
    return table_stream(spark, table_dir, name, max_files_per_trigger, glob=f"{name}.parquet")


def dedup_new_urls(spark: SparkSession, table_dir: str, work: str) -> str:
    """Runs the dedup stream of the feed into `work`/new_urls; returns the sink."""
    sink = f"{work}/new_urls"
    run_available(spark, FS.dedup_urls_writer(source_stream(spark, table_dir, "url_feed"), sink), f"{work}/checkpoints/new_urls")
    return sink


def stream_dedup_urls_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each feed url once, as the stream first delivered it."""
    work = new_work_dir(spark, "stream-dedup")
    sink = dedup_new_urls(spark, table_dir, work)
    return read_sink(spark, sink, FS.DEDUP_SCHEMA).select(*FS.DEDUP_COLUMNS)


def stream_pace_by_host_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Earliest polite start of each newly seen url, paced per host across
    micro-batches; reads the dedup stream's sink as its own stream."""
    work = new_work_dir(spark, "stream-pace")
    new_sink = dedup_new_urls(spark, table_dir, work)
    new_urls = spark.readStream.schema(f"{FS.DEDUP_SCHEMA}, {BATCH_COLUMN} bigint").parquet(new_sink)
    sink = f"{work}/paced"
    run_available(spark, pace_writer(new_urls, sink, f"{work}/hosts", PACE_DELAY_S), f"{work}/checkpoints/paced")
    return read_sink(spark, sink, PACED_SCHEMA).select("url", "host", "not_before")


def stream_fetch_metrics_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counters per 15-second window and label set over the fetch log stream."""
    work = new_work_dir(spark, "stream-metrics")
    sink = f"{work}/windows"
    run_available(spark, FL.window_counters_writer(source_stream(spark, table_dir, "fetch_log"), sink), f"{work}/checkpoints/windows")
    return FL.current_windows(read_sink(spark, sink))


def stream_crawl_log_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Console lines of the fetch log, one per distinct attempt."""
    work = new_work_dir(spark, "stream-log")
    sink = f"{work}/lines"
    run_available(spark, FL.log_lines_writer(source_stream(spark, table_dir, "fetch_log"), sink), f"{work}/checkpoints/lines")
    return spark.read.parquet(sink).select("attempt_id", "run_id", "line")


def stream_url_pool_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pool keys grown from the discovery feed stream."""
    work = new_work_dir(spark, "stream-pool")
    sink = f"{work}/pool"
    run_available(spark, FS.url_pool_writer(source_stream(spark, table_dir, "url_feed"), sink), f"{work}/checkpoints/pool")
    return read_sink(spark, sink, FS.POOL_SCHEMA).select("pool_host", "path", F.col("first_seq"))
