"""Frontier jobs over the discovery feed, the start lists and host state.

Each job takes a session and the folder of the crawl tables; defaults are the
policy defaults (10 requests in flight per host, 0.5 s between starts, state
as of 2026-03-09T00:00:00Z). The SQL constants state the same results in
DuckDB over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.urls import sql_host, sql_path_key, sql_pool_host
from crawlframe.operators import frontier as FR
from crawlframe.operators import pool as P
from crawlframe.session import new_work_dir
from crawlframe.sources.tables import read_table

AS_OF = "2026-03-09T00:00:00Z"
_AS_OF_US = "epoch_us(TIMESTAMPTZ '2026-03-09 00:00:00+00')"
_TS = "(TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds({}))"
_FIRST = """first AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY feed_seq) AS rn FROM url_feed)
  WHERE rn = 1
)"""

# SQL of the result: depth-0 frontier rows of every run's start list.
START_FRONTIER_SQL = f"""
SELECT run_id, url, start_id, pos, {sql_host("url")} AS host, 0 AS depth, [pos] AS ord
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, url ORDER BY pos, start_id) AS rn FROM start_urls)
WHERE rn = 1
"""

# SQL of the result: first occurrence of each URL not among the start URLs.
DEDUP_URLS_SQL = f"""
WITH {_FIRST}
SELECT url, feed_seq, src_url, depth FROM first
WHERE url NOT IN (SELECT url FROM url_feed WHERE depth = 0)
"""

# SQL of the result: the seen set after all feed batches.
MERGE_SEEN_SET_SQL = f"""
WITH {_FIRST}, n AS (SELECT url, count(*) AS times FROM url_feed GROUP BY url)
SELECT url, feed_seq AS first_seq, discovered_at AS first_at, times FROM first JOIN n USING (url)
"""

# SQL of the result: FIFO position and backlog of every frontier URL.
HOST_QUEUES_SQL = f"""
WITH {_FIRST}
SELECT url, host, feed_seq, row_number() OVER (PARTITION BY host ORDER BY feed_seq) AS queue_pos,
       count(*) OVER (PARTITION BY host) AS backlog
FROM first
"""

_BATCH = f"""
q AS (SELECT url, host, feed_seq, row_number() OVER (PARTITION BY host ORDER BY feed_seq) AS queue_pos FROM first),
b AS (
  SELECT q.host, q.url, q.queue_pos, s.last_access
  FROM q LEFT JOIN host_state s ON q.host = s.host
  WHERE coalesce(s.active, 0) < 10
    AND (s.last_access IS NULL OR {_AS_OF_US} - epoch_us(s.last_access) >= 500000)
    AND q.queue_pos <= 10 - coalesce(s.active, 0)
)"""

# SQL of the result: fetch list of eligible hosts up to their free slots.
NEXT_BATCH_SQL = f"WITH {_FIRST}, {_BATCH} SELECT host, url, queue_pos FROM b"

# SQL of the result: the fetch list with paced start times.
FETCH_SCHEDULE_SQL = f"""
WITH {_FIRST}, {_BATCH}
SELECT host, url, queue_pos,
       {_TS.format(f"greatest({_AS_OF_US}, coalesce(epoch_us(last_access) + 500000, {_AS_OF_US})) + (queue_pos - 1) * 500000")} AS not_before
FROM b
"""

# SQL of the result: earliest polite start of every frontier URL.
PACE_BY_HOST_SQL = f"""
WITH {_FIRST},
o AS (
  SELECT f.url, f.host, f.feed_seq, f.discovered_at, epoch_us(f.discovered_at) AS a,
         epoch_us(s.last_access) + 500000 AS earliest,
         row_number() OVER (PARTITION BY f.host ORDER BY f.discovered_at, f.feed_seq) - 1 AS i
  FROM first f LEFT JOIN host_state s ON f.host = s.host
),
v AS (
  SELECT *, (CASE WHEN i = 0 AND earliest IS NOT NULL THEN greatest(a, earliest) ELSE a END) - i * 500000 AS v FROM o
)
SELECT url, host, discovered_at,
       {_TS.format("i * 500000 + max(v) OVER (PARTITION BY host ORDER BY discovered_at, feed_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")} AS not_before
FROM v
"""

# SQL of the result: the page budget of the smallest run budget, breadth first.
LIMIT_PAGES_SQL = f"""
WITH {_FIRST}
SELECT url, depth, feed_seq FROM first
ORDER BY depth, feed_seq LIMIT (SELECT min(max_pages) FROM crawl_runs)
"""

# SQL of the result: feed URLs that no attempt fetched.
UNFETCHED_DISCOVERIES_SQL = f"""
WITH {_FIRST}, n AS (SELECT url, count(*) AS times FROM url_feed GROUP BY url)
SELECT url, host, feed_seq AS first_seq, discovered_at AS first_at, times
FROM first JOIN n USING (url)
WHERE url NOT IN (SELECT DISTINCT url FROM fetch_log)
"""

# SQL of the result: pool keys of every discovered feed URL.
BUILD_URL_POOL_SQL = f"""
WITH k AS (
  SELECT {sql_pool_host("url")} AS pool_host, {sql_path_key("url")} AS path, min(feed_seq) AS first_seq
  FROM url_feed WHERE depth > 0 GROUP BY ALL
)
SELECT pool_host, CAST(row_number() OVER (PARTITION BY pool_host ORDER BY first_seq) - 1 AS INTEGER) AS pos,
       path, first_seq
FROM k
"""


def _feed(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "url_feed")


def start_frontier_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Depth-0 frontier rows of every run's start list."""
    return FR.start_frontier(read_table(spark, table_dir, "start_urls"))


def dedup_urls_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """First occurrence of each discovered URL not among the start URLs; the
    new URLs and the grown seen set are written under a new work folder."""
    feed = _feed(spark, table_dir)
    seen = feed.where(F.col("depth") == 0).select("url").distinct()
    new, grown = FR.dedup_urls(feed.select("url", "feed_seq", "src_url", "depth"), seen)
    work = new_work_dir(spark, "dedup")
    new.select("url", "feed_seq", "src_url", "depth").write.parquet(f"{work}/new")
    spark.read.parquet(f"{work}/new").select("url").unionByName(seen).write.parquet(f"{work}/seen")
    return spark.read.parquet(f"{work}/new")


def host_queues_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """FIFO position and backlog of every frontier URL in its host queue."""
    return FR.host_queues(FR.feed_frontier(_feed(spark, table_dir).select("url", "feed_seq", "host")))


def next_batch_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Next fetch list under the default politeness policy."""
    frontier = FR.feed_frontier(_feed(spark, table_dir).select("url", "feed_seq", "host"))
    batch = FR.next_batch(frontier, read_table(spark, table_dir, "host_state"), as_of=AS_OF)
    return batch.select("host", "url", "queue_pos")


def fetch_schedule_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Next fetch list with paced earliest start times, written partitioned
    by host, and the host state after dispatching it."""
    state = read_table(spark, table_dir, "host_state")
    frontier = FR.feed_frontier(_feed(spark, table_dir).select("url", "feed_seq", "host"))
    batch = FR.next_batch(frontier, state, as_of=AS_OF)
    work = new_work_dir(spark, "schedule")
    FR.fetch_schedule(batch, as_of=AS_OF).write.partitionBy("host").parquet(f"{work}/fetch_list")
    schedule = spark.read.schema("url string, queue_pos long, not_before timestamp, host string").parquet(
        f"{work}/fetch_list"
    ).select("host", "url", "queue_pos", "not_before")
    FR.updated_host_state(state, schedule).write.parquet(f"{work}/host_state")
    return schedule


def pace_by_host_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Earliest polite start of every frontier URL given host state."""
    frontier = FR.feed_frontier(_feed(spark, table_dir).select("url", "feed_seq", "host", "discovered_at"))
    return FR.pace_by_host(frontier, read_table(spark, table_dir, "host_state"))


def limit_pages_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The frontier cut to the smallest run budget, breadth first."""
    budget = read_table(spark, table_dir, "crawl_runs").agg(F.min("max_pages")).first()[0]
    return FR.limit_pages(FR.feed_frontier(_feed(spark, table_dir).select("url", "feed_seq", "depth")), budget)


def unfetched_discoveries_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Discovered URLs that no logged attempt fetched."""
    return FR.unfetched_discoveries(_feed(spark, table_dir), read_table(spark, table_dir, "fetch_log"))


def distinct_urls_approx_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate distinct URLs per feed host."""
    return FR.distinct_urls_approx(_feed(spark, table_dir))


def merge_seen_set_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The seen set after merging the feed in four feed_seq batches; a
    rerun on the same input finds its batches applied and changes nothing."""
    from crawlframe.session import output_dir
    from crawlframe.sources.seen_set import SeenSet
    from crawlframe.sources.tables import table_path

    feed = _feed(spark, table_dir)
    lo, hi = feed.agg(F.min("feed_seq"), F.max("feed_seq")).first()
    seen = SeenSet.create(spark, output_dir(spark, "seen-set", table_path(table_dir, "url_feed")))
    if lo is not None:
        step = (hi - lo) // 4 + 1
        for k in range(4):
            a, b = lo + k * step, lo + (k + 1) * step
            seen.merge(feed.where((F.col("feed_seq") >= a) & (F.col("feed_seq") < b)), f"feed_seq:{a}-{b}")
    return seen.read()


def build_url_pool_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pool keys of every discovered feed URL, in first-seen order per host."""
    return P.build_url_pool(_feed(spark, table_dir))
