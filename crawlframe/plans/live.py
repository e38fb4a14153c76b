"""Live jobs: fetching a run's start list over HTTP, and crawling live sites.

Both take their limits from the run's `crawl_runs` row: request timeout,
requests in flight per host and the delay between starts on a host. Their
responses depend on the network, so they have no fixed expected output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators.fetch import PooledTransport, Transport, fetch_urls, last_starts
from crawlframe.operators.frontier import start_frontier
from crawlframe.plans.crawl import Crawl, CrawlResult, run_config
from crawlframe.session import new_work_dir
from crawlframe.sources.tables import read_table
from crawlframe.sources.versioned import committed_dirs, new_attempt


def live_run(spark: SparkSession, table_dir: str) -> int:
    """The smallest run_id of a real (not simulated), non-collector run that
    has a start list."""
    runs = read_table(spark, table_dir, "crawl_runs").where((F.col("mode") == "real") & ~F.col("is_collector"))
    starts = read_table(spark, table_dir, "start_urls").select("run_id").distinct()
    got = runs.join(starts, "run_id").agg(F.min("run_id")).first()[0]
    if got is None:
        raise ValueError("no real crawl run with a start list")
    return int(got)


def run_start_frontier(spark: SparkSession, table_dir: str, run_id: int) -> DataFrame:
    starts = read_table(spark, table_dir, "start_urls").where(F.col("run_id") == run_id)
    return start_frontier(starts).select("url", "host", "pos")


class LiveFetcher:
    """A crawl fetcher over HTTP that keeps host politeness across rounds.

    Each call fetches one frontier, writes the responses under `work_dir` at
    once (so no later stage repeats a request) and records each host's
    earliest next start, which the next call joins onto its frontier."""

    def __init__(self, spark: SparkSession, work_dir: str, transport: Transport | None = None,
                 timeout: float = 10.0, max_per_host: int = 10, delay: float = 0.5):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.transport = transport if transport is not None else PooledTransport()
        self.timeout = timeout
        self.max_per_host = max_per_host
        self.delay = delay
        # Host state outlives the process: a resumed crawl goes on from it.
        saved = committed_dirs(spark, f"{self.work_dir}/host_state/*")
        self.calls = len(saved)
        self.state = saved[-1] if saved else None

    def __call__(self, frontier: DataFrame) -> DataFrame:
        if self.state is not None:
            frontier = frontier.join(self.spark.read.parquet(self.state), "host", "left")
        responses = fetch_urls(frontier, self.transport, self.timeout, self.max_per_host, self.delay)
        call = f"call={self.calls:06d}-{new_attempt()}"
        path = f"{self.work_dir}/responses/{call}"
        responses.write.parquet(path)
        fetched = self.spark.read.parquet(path)
        state = last_starts(fetched, self.delay)
        if self.state is not None:
            state = state.unionByName(self.spark.read.parquet(self.state))
        state.groupBy("host").agg(F.max("not_before").alias("not_before")).write.parquet(f"{self.work_dir}/host_state/{call}")
        self.state = f"{self.work_dir}/host_state/{call}"
        self.calls += 1
        return fetched


def fetcher_for_run(spark: SparkSession, table_dir: str, run_id: int, work_dir: str,
                    transport: Transport | None = None) -> LiveFetcher:
    cfg = run_config(spark, table_dir, run_id)
    return LiveFetcher(spark, work_dir, transport, timeout=float(cfg["request_timeout"]),
                       max_per_host=int(cfg["max_per_host"]), delay=float(cfg["delay_per_host"]))


def live_fetch_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every distinct start URL of every run fetched over HTTP once, under
    the limits of the first real run: one response row per URL, failures
    as rows. `runs` counts the start lists holding the URL."""
    run_id = live_run(spark, table_dir)
    work = new_work_dir(spark, "live-fetch")
    starts = read_table(spark, table_dir, "start_urls")
    urls = start_frontier(starts).groupBy("url", "host").agg(F.count(F.lit(1)).alias("runs"))
    fetch = fetcher_for_run(spark, table_dir, run_id, work)
    return fetch(urls).select(
        "url", "host", "runs", "status", "duration", "error", "started_at", F.length("body").alias("body_chars")
    )


def live_crawl(spark: SparkSession, table_dir: str, run_id: int, transport: Transport | None = None,
               max_depth: int | None = None, work_dir: str | None = None) -> CrawlResult:
    """Breadth-first crawl of live sites from the run's start list, under
    its page budget and politeness limits; resumes `work_dir`."""
    cfg = run_config(spark, table_dir, run_id)
    work = work_dir or new_work_dir(spark, f"live-crawl-{run_id}")
    fetch = fetcher_for_run(spark, table_dir, run_id, f"{work}/fetch", transport)
    crawl = Crawl(spark, fetch, max_pages=int(cfg["max_pages"]), max_depth=max_depth, work_dir=work)
    seeds = run_start_frontier(spark, table_dir, run_id).select("url", "pos")
    return crawl.run(seeds)


def live_crawl_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every attempt of a live crawl of the first real run."""
    result = live_crawl(spark, table_dir, live_run(spark, table_dir))
    return result.results(spark).select("url", "host", "depth", "status", "error", "link_count")
