"""Crawl metrics computed from a fetch log.

The in-process counters, gauges and histogram of a crawler become queries
over the log of attempts, grouped by the label set (mode, dns_cache, workers)
or by run. Redelivered log lines (same attempt_id) count once: `attempts`
drops the copies with a partial-then-final aggregate before anything else.

Success means no error and a 2xx status; links come only from error-free
200 responses; an empty-string error is a failure that is not printed as an
error line.

Time series (requests in flight, queued URLs) are running sums over
+1/-1 change points. They run as `running_sum` over time pieces (an hour, or
finer where a run or host is busy, see `with_pieces`) of each
run, so a run holding most of the log still spreads over many tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe.functions.ordering import previous_row, row_index, running_sum, with_pieces
from crawlframe.functions.sizing import broadcast_if_small
from crawlframe.session import materialize, ship_package

LABELS = ("mode", "dns_cache", "workers")
# Upper bounds (seconds) of the request-duration histogram buckets, then +Infinity.
DURATION_BUCKETS = (0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, float("inf"))
# Width of the scrape windows: 15 seconds.
WINDOW_US = 15_000_000


def is_success(status: str = "status", error: str = "error") -> Column:
    return F.col(error).isNull() & F.col(status).between(200, 299)


def yields_links(status: str = "status", error: str = "error") -> Column:
    return F.col(error).isNull() & (F.col(status) == 200)


def is_logged_error(error: str = "error") -> Column:
    return F.col(error).isNotNull() & (F.col(error) != "")


def attempts(log: DataFrame) -> DataFrame:
    """One row per attempt_id; redelivered copies are identical rows."""
    return log.dropDuplicates(["attempt_id"])


ATTEMPT_COLUMNS = (
    "attempt_id", "run_id", "worker_id", "url", "host", "depth", "status", "error", "duration", "link_count",
    "enqueued_at", "started_at", "finished_at", "logged_at", "mode", "dns_cache", "workers",
)


def count_copies(rows: DataFrame, n: str | None = None) -> DataFrame:
    """One row per attempt_id with `rows`, the number of log lines it had
    (an existing `n` column counts for that many lines). The kept columns
    are those of the smallest line; copies are identical anyway. A partial
    aggregate, so copies combine map-side before the shuffle."""
    rest = [c for c in ATTEMPT_COLUMNS if c != "attempt_id"]
    weight = F.col(n) if n else F.lit(1)
    agg = rows.groupBy("attempt_id").agg(F.min(F.struct(*rest)).alias("__r"), F.sum(weight).alias("rows"))
    return agg.select("attempt_id", *[F.col(f"__r.{c}").alias(c) for c in rest], F.col("rows").cast("long"))


def dedup_attempts(log: DataFrame) -> DataFrame:
    """The clean attempt table of a raw log: one row per attempt_id with all
    its columns and dup_copies, its number of extra copies."""
    counted = count_copies(log)
    return counted.withColumn("dup_copies", F.col("rows") - 1).drop("rows")


def merge_attempts(tables: DataFrame) -> DataFrame:
    """One row per attempt_id of the rows of several clean attempt tables."""
    merged = count_copies(tables.withColumn("__n", F.col("dup_copies") + 1).drop("dup_copies"), "__n")
    return merged.withColumn("dup_copies", F.col("rows") - 1).drop("rows")


def classify_fetch(log: DataFrame) -> DataFrame:
    return log.select(
        "attempt_id", "status", "error",
        is_success().alias("success"), yields_links().alias("extracts_links"), is_logged_error().alias("logged_error"),
    )


def _counts(ok: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("pages"),
        F.count_if(ok).alias("successes"),
        F.count_if(~ok).alias("failures"),
    ]


def fetch_counters(att: DataFrame) -> DataFrame:
    return att.groupBy(*LABELS).agg(*_counts(is_success()))


def duration_histogram(att: DataFrame) -> DataFrame:
    """Cumulative bucket counts per label set, one row per bucket."""
    aggs = [F.count_if(F.col("duration") <= F.lit(le)).alias(f"b{i}") for i, le in enumerate(DURATION_BUCKETS)]
    per = att.groupBy(*LABELS).agg(*aggs, F.sum("duration").alias("sum"), F.count(F.lit(1)).alias("count"))
    buckets = F.array(*[F.struct(F.lit(le).cast("double").alias("le"), F.col(f"b{i}").alias("cumulative"))
                        for i, le in enumerate(DURATION_BUCKETS)])
    return per.select(*LABELS, F.inline(buckets), "sum", "count")


def _us(c: str) -> Column:
    return F.unix_micros(F.col(c))


def floor_to(us: Column, width: int) -> Column:
    """`us` rounded down to a multiple of `width`, in exact integer arithmetic."""
    return us - F.pmod(us, F.lit(width))


def _level_series(changes: DataFrame, value: str) -> DataFrame:
    """(run_id, ts_us, delta) change points -> (run_id, ts, value, peak)."""
    points = materialize(changes.groupBy("run_id", "ts_us").agg(F.sum("delta").alias("delta")))
    points = with_pieces(points, ["run_id"], "ts_us")
    level = materialize(running_sum(points, ["run_id"], ["ts_us"], "__piece", "delta", value))
    peaks = level.groupBy("run_id").agg(F.max(value).alias("peak"))
    return level.join(peaks, "run_id").select(
        "run_id", F.timestamp_micros("ts_us").alias("ts"), F.col(value).cast("long").alias(value), F.col("peak").cast("long")
    )


def _interval_changes(att: DataFrame, start_us: Column, end_us: Column) -> DataFrame:
    iv = att.select("run_id", start_us.alias("s"), end_us.alias("e")).where(F.col("e") > F.col("s"))
    return iv.select(
        "run_id",
        F.explode(F.array(F.struct(F.col("s").alias("ts_us"), F.lit(1).alias("delta")),
                          F.struct(F.col("e").alias("ts_us"), F.lit(-1).alias("delta")))).alias("c"),
    ).select("run_id", "c.ts_us", "c.delta")


def end_us(duration: str = "duration", start: str = "started_at") -> Column:
    """started_at plus duration rounded to whole microseconds."""
    return _us(start) + F.round(F.col(duration) * F.lit(1_000_000)).cast("long")


def active_requests(att: DataFrame) -> DataFrame:
    """Requests in flight per run at every change point, on the half-open
    interval [started_at, started_at + duration)."""
    return _level_series(_interval_changes(att, _us("started_at"), end_us()), "active")


def queue_size(att: DataFrame) -> DataFrame:
    """URLs waiting (enqueued, not yet started) per run at every change point."""
    return _level_series(_interval_changes(att, _us("enqueued_at"), _us("started_at")), "queued")


def run_summary(att: DataFrame) -> DataFrame:
    per = att.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"),
        ((F.max(_us("finished_at")) - F.min(_us("started_at"))) / F.lit(1_000_000.0)).alias("elapsed"),
    )
    return per.withColumn(
        "pages_per_second", F.when(F.col("elapsed") != 0, F.col("pages") / F.col("elapsed"))
    )


def crawl_metrics_report(att: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per run of the log: counters, share of requests within 1 s,
    peaks of requests in flight and queued URLs, elapsed time, throughput.
    The deduplicated attempts are materialised once for the four parts."""
    att = materialize(att.select("run_id", "status", "error", "duration", "enqueued_at", "started_at", "finished_at"))
    ok = is_success()
    per = att.groupBy("run_id").agg(
        *_counts(ok), F.count_if(F.col("duration") <= 1.0).alias("__le1")
    ).withColumn("p_le_1s", F.col("__le1") / F.col("pages")).drop("__le1", "pages")
    summary = run_summary(att)
    peak_active = active_requests(att).groupBy("run_id").agg(F.max("peak").alias("peak_active"))
    peak_queued = queue_size(att).groupBy("run_id").agg(F.max("peak").alias("peak_queued"))
    labels = broadcast_if_small(
        runs.select("run_id", "mode", "dns_cache", F.col("num_workers").cast("string").alias("workers"))
    )
    out = (
        summary.join(per, "run_id")
        .join(peak_active, "run_id", "left")
        .join(peak_queued, "run_id", "left")
        .join(labels, "run_id", "left")
    )
    return out.select(
        "run_id", "mode", "dns_cache", "workers", "pages", "successes", "failures", "p_le_1s",
        F.coalesce("peak_active", F.lit(0)).cast("long").alias("peak_active"),
        F.coalesce("peak_queued", F.lit(0)).cast("long").alias("peak_queued"),
        "elapsed", "pages_per_second",
    )


def window_start(ts: str) -> Column:
    """Start of the 15-second epoch-aligned window holding `ts`."""
    return F.timestamp_micros(floor_to(_us(ts), WINDOW_US))


def window_counters(att: DataFrame) -> DataFrame:
    ok = is_success()
    return att.groupBy(window_start("finished_at").alias("window_start"), *LABELS).agg(
        *_counts(ok), F.count_if(F.col("duration") <= 1.0).alias("le_1s")
    )


def fetch_metrics_windows(att: DataFrame) -> DataFrame:
    """Scrape-style windows with running totals per label set. The window
    count is bounded by the time span (one row per 15 s), not by the data,
    so the running total is a plain window over the aggregated rows."""
    per = window_counters(att)
    w = Window.partitionBy(*LABELS).orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumns({"cum_pages": F.sum("pages").over(w), "cum_successes": F.sum("successes").over(w)})


def error_breakdown(att: DataFrame) -> DataFrame:
    failed = att.where(~is_success())
    return failed.groupBy("run_id", "status", "error").agg(
        F.count(F.lit(1)).alias("attempts"), F.countDistinct("host").alias("hosts")
    )


def host_fetch_stats(att: DataFrame) -> DataFrame:
    """Per (run_id, host). Partial aggregation combines a hot host's rows on
    every mapper before the shuffle."""
    ok = is_success()
    return att.groupBy("run_id", "host").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(ok).alias("successes"),
        F.count_if(~ok).alias("failures"),
        F.avg("duration").alias("mean_duration"),
        F.max("duration").alias("max_duration"),
        F.sum("link_count").cast("long").alias("links"),
    )


# Width of the windows a host's failure share is judged over: five minutes.
BACKOFF_WINDOW_US = 300_000_000


def backoff_candidates(att: DataFrame, min_attempts: int = 5, min_failure_share: float = 0.5) -> DataFrame:
    """(run_id, host, 5-minute window of started_at) cells where a host had
    at least `min_attempts` attempts and at least `min_failure_share` of
    them failed: hosts a crawler should slow down or pause. Partial
    aggregation keeps a hot host's rows combined on every mapper, and its
    rows spread over its windows."""
    ok = is_success()
    window = F.timestamp_micros(floor_to(_us("started_at"), BACKOFF_WINDOW_US)).alias("window_start")
    per = att.groupBy("run_id", "host", window).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~ok).alias("failures"),
        F.avg("duration").alias("mean_duration"),
    )
    per = per.withColumn("failure_share", F.col("failures") / F.col("attempts"))
    return per.where((F.col("attempts") >= F.lit(int(min_attempts))) & (F.col("failure_share") >= F.lit(float(min_failure_share))))


def duration_percentiles(att: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 (rank error about 1/accuracy) per label set."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    per = att.groupBy(*LABELS).agg(F.count(F.lit(1)).alias("count"), q.alias("__q"))
    return per.select(*LABELS, "count", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"))


def politeness_gaps(att: DataFrame, runs: DataFrame) -> DataFrame:
    """Attempts that started less than the run's delay after the previous
    start on the same host (a gap equal to the delay is allowed)."""
    delays = broadcast_if_small(runs.select("run_id", F.round(F.col("delay_per_host") * 1_000_000).cast("long").alias("delay_us")))
    rows = materialize(att.select("run_id", "host", "attempt_id", _us("started_at").alias("start_us")))
    rows = with_pieces(rows, ["run_id", "host"], "start_us")
    prev = previous_row(rows, ["run_id", "host"], ["start_us", "attempt_id"], "__piece", ["start_us", "attempt_id"])
    prev = prev.join(delays, "run_id").where(F.col("prev_attempt_id").isNotNull())
    gap_us = F.col("start_us") - F.col("prev_start_us")
    return prev.where((F.col("delay_us") > 0) & (gap_us < F.col("delay_us"))).select(
        "run_id", "host", "attempt_id", "prev_attempt_id", (gap_us / F.lit(1_000_000.0)).alias("gap")
    )


def host_concurrency(att: DataFrame, runs: DataFrame) -> DataFrame:
    """Peak attempts in flight on [started_at, finished_at) per run and host,
    against the run's per-host cap."""
    iv = att.select("run_id", "host", _us("started_at").alias("s"), _us("finished_at").alias("e"))
    changes = iv.select(
        "run_id", "host",
        F.explode(F.array(F.struct(F.col("s").alias("ts_us"), F.lit(1).alias("delta")),
                          F.struct(F.col("e").alias("ts_us"), F.lit(-1).alias("delta")))).alias("c"),
    ).select("run_id", "host", "c.ts_us", "c.delta")
    points = materialize(changes.groupBy("run_id", "host", "ts_us").agg(F.sum("delta").alias("delta")))
    points = with_pieces(points, ["run_id", "host"], "ts_us")
    level = running_sum(points, ["run_id", "host"], ["ts_us"], "__piece", "delta", "level")
    peaks = level.groupBy("run_id", "host").agg(F.max("level").cast("long").alias("peak"))
    caps = broadcast_if_small(runs.select("run_id", F.col("max_per_host").alias("cap")))
    return peaks.join(caps, "run_id", "left").select(
        "run_id", "host", "peak", "cap", (F.col("peak") > F.col("cap")).alias("over")
    )


@F.pandas_udf(T.StringType())
def two_decimals(x: pd.Series) -> pd.Series:
    """Seconds with exactly two decimals, correctly rounded from the stored
    double (Java's formatter rounds the shortest decimal form instead)."""
    return pd.Series([None if v is None or v != v else f"{v:.2f}" for v in x], dtype=object)


def log_line(with_seq: bool) -> Column:
    """The console line of an attempt: 'ERROR url: error' for a non-empty
    error, else 'status url (D.DDs, L links)'; '[seq] ' first when asked."""
    text = F.when(
        is_logged_error(),
        F.concat(F.lit("ERROR "), F.col("url"), F.lit(": "), F.col("error")),
    ).otherwise(
        F.concat(
            F.col("status").cast("string"), F.lit(" "), F.col("url"), F.lit(" ("), two_decimals(F.col("duration")),
            F.lit("s, "), F.col("link_count").cast("string"), F.lit(" links)"),
        )
    )
    if with_seq:
        return F.concat(F.lit("["), F.col("seq").cast("string"), F.lit("] "), text)
    return text


def crawl_log_lines(att: DataFrame) -> DataFrame:
    """Per run, 1-based seq by (finished_at, attempt_id) and the log line."""
    ship_package(att.sparkSession)
    cols = att.select("run_id", "attempt_id", "finished_at", "url", "status", "error", "duration", "link_count")
    ranked = row_index(cols, ["run_id"], ["finished_at", "attempt_id"], out="seq").withColumn("seq", F.col("seq") + 1)
    return ranked.select("run_id", "seq", "attempt_id", log_line(True).alias("line"))
