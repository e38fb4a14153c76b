"""Metric jobs over the fetch log. Each job takes a session and the folder of
the crawl tables and returns a DataFrame; the SQL constants state the same
results in DuckDB over views named like the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlframe.operators import metrics as M
from crawlframe.operators.summaries import LatencySummaries, UrlSummaries
from crawlframe.session import new_work_dir
from crawlframe.sources.tables import read_table

# One row per attempt_id (redelivered copies are identical rows).
_ATT = """att AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY attempt_id) AS rn FROM fetch_log) WHERE rn = 1
)"""
_OK = "(error IS NULL AND status BETWEEN 200 AND 299)"
_TS = "(TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds({}))"

# SQL of the result: success, link and error-line flags of every log row.
CLASSIFY_FETCH_SQL = f"""
SELECT attempt_id, status, error, {_OK} AS success, (error IS NULL AND status = 200) AS extracts_links,
       (error IS NOT NULL AND error <> '') AS logged_error
FROM fetch_log
"""

# SQL of the result: pages, successes and failures per label set.
FETCH_COUNTERS_SQL = f"""
WITH {_ATT}
SELECT mode, dns_cache, workers, count(*) AS pages, count(*) FILTER (WHERE {_OK}) AS successes,
       count(*) FILTER (WHERE NOT {_OK}) AS failures
FROM att GROUP BY mode, dns_cache, workers
"""

# SQL of the result: cumulative duration buckets per label set.
DURATION_HISTOGRAM_SQL = f"""
WITH {_ATT},
b(le) AS (VALUES (0.01::DOUBLE), (0.025::DOUBLE), (0.05::DOUBLE), (0.1::DOUBLE), (0.25::DOUBLE), (0.5::DOUBLE),
                 (1.0::DOUBLE), (2.5::DOUBLE), (5.0::DOUBLE), (10.0::DOUBLE), ('Infinity'::DOUBLE)),
per AS (SELECT mode, dns_cache, workers, sum(duration) AS sum, count(*) AS count FROM att GROUP BY ALL),
cum AS (SELECT mode, dns_cache, workers, le, count(*) FILTER (WHERE duration <= le) AS cumulative
        FROM att CROSS JOIN b GROUP BY ALL)
SELECT mode, dns_cache, workers, le, cumulative, sum, count FROM cum JOIN per USING (mode, dns_cache, workers)
"""

_LEVEL = """
iv AS (SELECT run_id, {s} AS s, {e} AS e FROM att),
ch AS (SELECT run_id, s AS ts, 1 AS d FROM iv WHERE e > s UNION ALL SELECT run_id, e, -1 FROM iv WHERE e > s),
pts AS (SELECT run_id, ts, sum(d) AS d FROM ch GROUP BY ALL),
lv AS (SELECT run_id, ts, sum(d) OVER (PARTITION BY run_id ORDER BY ts) AS v FROM pts)
SELECT run_id, {ts} AS ts, CAST(v AS BIGINT) AS {name}, CAST(max(v) OVER (PARTITION BY run_id) AS BIGINT) AS peak FROM lv
"""

# SQL of the result: requests in flight per run at each change point.
ACTIVE_REQUESTS_SQL = f"WITH {_ATT}," + _LEVEL.format(
    s="epoch_us(started_at)", e="epoch_us(started_at) + CAST(round(duration * 1000000) AS BIGINT)",
    ts=_TS.format("ts"), name="active",
)

# SQL of the result: URLs waiting for dispatch per run at each change point.
QUEUE_SIZE_SQL = f"WITH {_ATT}," + _LEVEL.format(
    s="epoch_us(enqueued_at)", e="epoch_us(started_at)", ts=_TS.format("ts"), name="queued",
)

_SUMMARY = """
summary AS (
  SELECT run_id, count(*) AS pages, (epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1000000.0 AS elapsed
  FROM att GROUP BY run_id
)"""

# SQL of the result: pages, elapsed seconds and throughput per run.
RUN_SUMMARY_SQL = f"""
WITH {_ATT}, {_SUMMARY}
SELECT run_id, pages, elapsed, CASE WHEN elapsed <> 0 THEN pages / elapsed END AS pages_per_second FROM summary
"""

# SQL of the result: the full metrics report per run.
CRAWL_METRICS_REPORT_SQL = f"""
WITH {_ATT}, {_SUMMARY},
per AS (
  SELECT run_id, count(*) FILTER (WHERE {_OK}) AS successes, count(*) FILTER (WHERE NOT {_OK}) AS failures,
         count(*) FILTER (WHERE duration <= 1.0) / count(*) AS p_le_1s
  FROM att GROUP BY run_id
),
act AS ({ACTIVE_REQUESTS_SQL.replace("WITH " + _ATT + ",", "WITH ")}),
que AS ({QUEUE_SIZE_SQL.replace("WITH " + _ATT + ",", "WITH ")}),
pa AS (SELECT run_id, max(peak) AS peak_active FROM act GROUP BY run_id),
pq AS (SELECT run_id, max(peak) AS peak_queued FROM que GROUP BY run_id)
SELECT s.run_id, r.mode, r.dns_cache, CAST(r.num_workers AS VARCHAR) AS workers, s.pages, p.successes, p.failures,
       p.p_le_1s, CAST(coalesce(pa.peak_active, 0) AS BIGINT) AS peak_active,
       CAST(coalesce(pq.peak_queued, 0) AS BIGINT) AS peak_queued, s.elapsed,
       CASE WHEN s.elapsed <> 0 THEN s.pages / s.elapsed END AS pages_per_second
FROM summary s JOIN per p USING (run_id) LEFT JOIN pa USING (run_id) LEFT JOIN pq USING (run_id)
LEFT JOIN crawl_runs r USING (run_id)
"""

_WINDOWS = f"""
win AS (
  SELECT {_TS.format("(epoch_us(finished_at) // 15000000) * 15000000")} AS window_start, mode, dns_cache, workers,
         count(*) AS pages, count(*) FILTER (WHERE {_OK}) AS successes, count(*) FILTER (WHERE NOT {_OK}) AS failures,
         count(*) FILTER (WHERE duration <= 1.0) AS le_1s
  FROM att GROUP BY ALL
)"""

# SQL of the result: 15-second windows per label set with running totals.
FETCH_METRICS_WINDOWS_SQL = f"""
WITH {_ATT}, {_WINDOWS}
SELECT *, sum(pages) OVER w AS cum_pages, sum(successes) OVER w AS cum_successes
FROM win WINDOW w AS (PARTITION BY mode, dns_cache, workers ORDER BY window_start
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# SQL of the result: 15-second windows per label set (the streaming result).
WINDOW_COUNTERS_SQL = f"WITH {_ATT}, {_WINDOWS} SELECT * FROM win"

# SQL of the result: run, host and 5-minute windows where most attempts failed.
HOST_BACKOFF_CANDIDATES_SQL = f"""
WITH {_ATT},
w AS (
  SELECT run_id, host, {_TS.format("(epoch_us(started_at) // 300000000) * 300000000")} AS window_start,
         count(*) AS attempts, count(*) FILTER (WHERE NOT {_OK}) AS failures, avg(duration) AS mean_duration
  FROM att GROUP BY ALL
)
SELECT run_id, host, window_start, attempts, failures, mean_duration, failures / attempts AS failure_share
FROM w WHERE attempts >= 5 AND failures / attempts >= 0.5
"""

# SQL of the result: failed attempts per run, status and error text.
ERROR_BREAKDOWN_SQL = f"""
WITH {_ATT}
SELECT run_id, status, error, count(*) AS attempts, count(DISTINCT host) AS hosts
FROM att WHERE NOT {_OK} GROUP BY run_id, status, error
"""

# SQL of the result: attempts, outcomes, durations and links per run and host.
HOST_FETCH_STATS_SQL = f"""
WITH {_ATT}
SELECT run_id, host, count(*) AS attempts, count(*) FILTER (WHERE {_OK}) AS successes,
       count(*) FILTER (WHERE NOT {_OK}) AS failures, avg(duration) AS mean_duration, max(duration) AS max_duration,
       CAST(sum(link_count) AS BIGINT) AS links
FROM att GROUP BY run_id, host
"""

# SQL of the result: starts closer than the run's delay on one host.
POLITENESS_GAPS_SQL = f"""
WITH {_ATT},
x AS (
  SELECT a.run_id, a.host, a.attempt_id, epoch_us(a.started_at) AS s,
         lag(a.attempt_id) OVER w AS prev_attempt_id, lag(epoch_us(a.started_at)) OVER w AS ps,
         CAST(round(r.delay_per_host * 1000000) AS BIGINT) AS delay_us
  FROM att a JOIN crawl_runs r USING (run_id)
  WINDOW w AS (PARTITION BY a.run_id, a.host ORDER BY a.started_at, a.attempt_id)
)
SELECT run_id, host, attempt_id, prev_attempt_id, (s - ps) / 1000000.0 AS gap
FROM x WHERE prev_attempt_id IS NOT NULL AND delay_us > 0 AND s - ps < delay_us
"""

# SQL of the result: peak attempts in flight per run and host against the cap.
HOST_CONCURRENCY_SQL = f"""
WITH {_ATT},
ch AS (SELECT run_id, host, epoch_us(started_at) AS ts, 1 AS d FROM att
       UNION ALL SELECT run_id, host, epoch_us(finished_at), -1 FROM att),
pts AS (SELECT run_id, host, ts, sum(d) AS d FROM ch GROUP BY ALL),
lv AS (SELECT run_id, host, sum(d) OVER (PARTITION BY run_id, host ORDER BY ts) AS v FROM pts),
pk AS (SELECT run_id, host, CAST(max(v) AS BIGINT) AS peak FROM lv GROUP BY ALL)
SELECT pk.run_id, pk.host, pk.peak, r.max_per_host AS cap, pk.peak > r.max_per_host AS over
FROM pk LEFT JOIN crawl_runs r USING (run_id)
"""

_LINE = ("CASE WHEN error IS NOT NULL AND error <> '' THEN 'ERROR ' || url || ': ' || error "
         "ELSE CAST(status AS VARCHAR) || ' ' || url || ' (' || printf('%.2f', duration) || 's, ' "
         "|| CAST(link_count AS VARCHAR) || ' links)' END")

# SQL of the result: console lines of every run, numbered by finish time.
CRAWL_LOG_LINES_SQL = f"""
WITH {_ATT},
s AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY finished_at, attempt_id) AS seq FROM att)
SELECT run_id, seq, attempt_id, '[' || CAST(seq AS VARCHAR) || '] ' || {_LINE} AS line FROM s
"""

# SQL of the result: console line of every attempt, without the sequence.
STREAM_CRAWL_LOG_SQL = f"""
WITH {_ATT}
SELECT attempt_id, run_id, {_LINE} AS line FROM att
"""


def _att(spark: SparkSession, table_dir: str) -> DataFrame:
    return M.attempts(read_table(spark, table_dir, "fetch_log"))


def classify_fetch_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Success, link and error-line flags of every log row, copies kept."""
    return M.classify_fetch(read_table(spark, table_dir, "fetch_log"))


def fetch_counters_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pages crawled, successes and failures per label set."""
    return M.fetch_counters(_att(spark, table_dir))


def duration_histogram_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cumulative request-duration histogram per label set."""
    return M.duration_histogram(_att(spark, table_dir))


def active_requests_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Requests in flight over time per run."""
    return M.active_requests(_att(spark, table_dir))


def queue_size_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """URLs enqueued but not yet dispatched over time per run."""
    return M.queue_size(_att(spark, table_dir))


def run_summary_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pages, elapsed seconds and pages per second per run."""
    return M.run_summary(_att(spark, table_dir))


def crawl_metrics_report_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The full metrics report of every run, written as a table."""
    from crawlframe.session import new_work_dir

    path = f"{new_work_dir(spark, 'report')}/crawl_metrics_report"
    M.crawl_metrics_report(_att(spark, table_dir), read_table(spark, table_dir, "crawl_runs")).write.parquet(path)
    return spark.read.parquet(path)


def fetch_metrics_windows_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counters per 15-second window and label set, with running totals."""
    return M.fetch_metrics_windows(_att(spark, table_dir))


def error_breakdown_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Failed attempts per run by status and error text."""
    return M.error_breakdown(_att(spark, table_dir))


def host_fetch_stats_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Attempts, outcomes, durations and links per run and host."""
    return M.host_fetch_stats(_att(spark, table_dir))


def host_backoff_candidates_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run, host and 5-minute windows with at least 5 attempts of which at
    least half failed: where a crawler should have backed off."""
    return M.backoff_candidates(_att(spark, table_dir)).select(
        "run_id", "host", "window_start", "attempts", "failures", "mean_duration", "failure_share"
    )


def duration_percentiles_approx_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 request duration per label set."""
    return M.duration_percentiles(_att(spark, table_dir))


def politeness_gaps_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Starts on one host closer together than the run's delay."""
    return M.politeness_gaps(_att(spark, table_dir), read_table(spark, table_dir, "crawl_runs"))


def host_concurrency_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Peak requests in flight per run and host against the per-host cap."""
    return M.host_concurrency(_att(spark, table_dir), read_table(spark, table_dir, "crawl_runs"))


def crawl_log_lines_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Numbered console log lines of every run, written to one folder per
    run (run_id=...)."""
    from crawlframe.session import new_work_dir

    path = f"{new_work_dir(spark, 'log-lines')}/lines"
    M.crawl_log_lines(_att(spark, table_dir)).write.partitionBy("run_id").parquet(path)
    return spark.read.schema("seq long, attempt_id long, line string, run_id long").parquet(path).select(
        "run_id", "seq", "attempt_id", "line"
    )


# SQL of the result: one row per attempt with its number of extra copies.
DEDUP_FETCH_LOG_SQL = """
SELECT attempt_id, run_id, url, host, status, error, duration, link_count, started_at, finished_at,
       count(*) - 1 AS dup_copies
FROM fetch_log GROUP BY ALL
"""


def dedup_fetch_log_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ingests the fetch log into the clean attempt table of this input
    (partitioned by run_id, copies folded into dup_copies) and returns the
    table; ingesting the same file again adds nothing."""
    from crawlframe.session import output_dir
    from crawlframe.sources.attempts import AttemptTable
    from crawlframe.sources.tables import table_path

    table = AttemptTable(spark, output_dir(spark, "attempts", table_path(table_dir, "fetch_log"), growing=True))
    table.ingest([table_path(table_dir, "fetch_log")])
    return table.read().select(
        "attempt_id", "run_id", "url", "host", "status", "error", "duration", "link_count", "started_at", "finished_at",
        "dup_copies",
    )


def rolling_latency_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Request-duration percentiles of the last 24 hours, hour by hour and per
    label set, from summaries that answer any time span without the log."""
    summaries = LatencySummaries(spark, new_work_dir(spark, "latency"))
    summaries.add("log", read_table(spark, table_dir, "fetch_log"))
    return summaries.rolling()


def run_url_overlap_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many URLs every two runs both fetched, and how many only one did,
    estimated from one summary per run."""
    summaries = UrlSummaries(spark, new_work_dir(spark, "run-urls"))
    summaries.add("log", read_table(spark, table_dir, "fetch_log"))
    return summaries.overlaps()
