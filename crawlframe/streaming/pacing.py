"""Polite start times for a stream of newly seen URLs.

Per host, in arrival order, a URL may start at its discovery time but no
sooner than `delay` after the previous URL of the host:
t[i] = max(a[i], t[i-1] + d). The only state is the host's last start time.

Within a micro-batch the recurrence has the closed form
t[i] = i*d + max(last + d, max_{j<=i}(a[j] - j*d)): a row's position within
its host and a running maximum. Both are computed over ranges of the host's
queue, so a host that holds most of a micro-batch spans many tasks.

A micro-batch writes its paced URLs first, then the last start of every host.
The latter follows from the former and from the micro-batch before, so a
replay after a failure at any point gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crawlframe.functions.ordering import row_index, running_max
from crawlframe.streaming.runner import BATCH_COLUMN, batch_output, per_batch_writer

PACED_SCHEMA = "url string, host string, not_before timestamp"
# Rows of a host's queue that one task takes for the running maximum.
RANGE_ROWS = 1_000_000


def paced(new_urls: DataFrame, last: DataFrame | None, delay: float, range_rows: int = RANGE_ROWS) -> DataFrame:
    """url, host and not_before of first-seen URLs (url, feed_seq, host,
    discovered_at and the arrival batch), queued by (batch, feed_seq) behind
    each host's start in `last` (host, not_before)."""
    d = F.lit(int(round(delay * 1_000_000)))
    rows = new_urls.select("url", "host", "feed_seq", BATCH_COLUMN, F.unix_micros("discovered_at").alias("__a"))
    rows = row_index(rows, ["host"], [BATCH_COLUMN, "feed_seq"], out="__i")
    rows = rows.withColumns({"__range": F.floor(F.col("__i") / range_rows), "__v": F.col("__a") - F.col("__i") * d})
    rows = running_max(rows, ["host"], ["__i"], "__range", "__v", "__m")
    earliest = F.col("__m")
    if last is not None:
        before = last.select(F.col("host").alias("__host"), F.unix_micros("not_before").alias("__last"))
        rows = rows.join(before, F.col("host").eqNullSafe(F.col("__host")), "left")
        earliest = F.greatest("__m", F.col("__last") + d)
    return rows.select("url", "host", F.timestamp_micros(F.col("__i") * d + earliest).alias("not_before"))


def pace_writer(new_urls: DataFrame, sink: str, hosts: str, delay: float = 0.5) -> DataStreamWriter:
    """Paces a stream of first-seen URLs into `sink` (url, host, not_before),
    one folder per micro-batch. `hosts` keeps each host's last start."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = batch_output(spark, hosts, batch_id - 1) if batch_id else None
        per_batch_writer(sink, lambda rows: paced(rows, last, delay))(batch, batch_id)
        starts = batch_output(spark, sink, batch_id).select("host", "not_before")
        starts = starts if last is None else starts.unionByName(last)
        per_batch_writer(hosts, lambda rows: rows.groupBy("host").agg(F.max("not_before").alias("not_before")))(starts, batch_id)

    return new_urls.writeStream.outputMode("append").foreachBatch(write)
