"""Fetch-log streams: windowed counters and console lines as attempts arrive.

Redelivered lines of an attempt are identical rows, so a streaming
`dropDuplicates(['attempt_id'])` keeps one. It has no watermark: a copy may
arrive any time after the original, and a late original must never be
dropped, so the state holds every attempt id seen (in the state store,
partitioned by attempt id).

Counters use epoch-aligned 15-second tumbling windows of finished_at in
update mode. Each micro-batch writes the windows it changed, with their full
totals, to its own sink folder; the current value of a window is its row in
the latest batch folder, so late lines update old windows instead of being
dropped; a replayed micro-batch finds its committed folder and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crawlframe.operators.metrics import LABELS, is_success, log_line
from crawlframe.session import ship_package
from crawlframe.streaming.runner import BATCH_COLUMN, per_batch_writer

WINDOW = "15 seconds"
WINDOW_KEY = ("window_start", *LABELS)
COUNTER_COLUMNS = ("pages", "successes", "failures", "le_1s")


def window_counters_stream(log: DataFrame) -> DataFrame:
    """Update-mode counters per (window_start, mode, dns_cache, workers)."""
    att = log.dropDuplicates(["attempt_id"])
    ok = is_success()
    agg = att.groupBy(F.window("finished_at", WINDOW).alias("w"), *LABELS).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(ok).alias("successes"),
        F.count_if(~ok).alias("failures"),
        F.count_if(F.col("duration") <= 1.0).alias("le_1s"),
    )
    return agg.select(F.col("w.start").alias("window_start"), *LABELS, *COUNTER_COLUMNS)


def window_counters_writer(log: DataFrame, sink: str) -> DataStreamWriter:
    return window_counters_stream(log).writeStream.outputMode("update").foreachBatch(
        per_batch_writer(sink, lambda b: b)
    )


def current_windows(batches: DataFrame) -> DataFrame:
    """The current row of every window from a sink of per-batch updates: the
    one written by the latest batch."""
    latest = batches.groupBy(*WINDOW_KEY).agg(
        F.max_by(F.struct(*COUNTER_COLUMNS), F.col(BATCH_COLUMN)).alias("__c")
    )
    return latest.select(*WINDOW_KEY, *[F.col(f"__c.{c}").alias(c) for c in COUNTER_COLUMNS])


def log_lines_stream(log: DataFrame) -> DataFrame:
    """attempt_id, run_id and the console line of each distinct attempt."""
    ship_package(log.sparkSession)
    att = log.dropDuplicates(["attempt_id"])
    return att.select("attempt_id", "run_id", log_line(False).alias("line"))


def log_lines_writer(log: DataFrame, sink: str) -> DataStreamWriter:
    """Appends the lines to Parquet files under `sink`; the file sink's own
    log makes the output exactly-once across restarts."""
    return log_lines_stream(log).writeStream.outputMode("append").format("parquet").option("path", sink)
