"""First arrivals of keys in a stream: URL deduplication and pool growth.

Spark's streaming `dropDuplicates` keeps whichever copy of a key a task meets
first, and after a shuffle that is not the earliest row of the micro-batch.
The operators here keep the earliest instead, exactly and without Python:

* every row is stamped with the micro-batch time (`current_timestamp()` is
  fixed per micro-batch and recorded in the offset log, so a replayed batch
  gets the same stamp);
* an update-mode aggregate per key keeps `min(struct(stamp, order, ...))`,
  the first arrival, and `max(stamp)`, the latest batch that touched the key;
* the sink writes only rows whose first arrival is in the current batch.

A key is therefore emitted once, in the batch it first arrives in, with the
columns of its smallest `order` row of that batch. The state per key is one
row, held in the state store partitioned by key, so no task sees more than
its share of keys and hot keys cost one state update per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crawlframe.functions.urls import url_path_key, url_pool_host
from crawlframe.streaming.runner import per_batch_writer

_STAMP = "__batch_ts"
_FIRST = "__first"
_LAST = "__last_ts"

# Columns a deduplicated feed row keeps.
DEDUP_COLUMNS = ("url", "feed_seq", "host", "depth", "discovered_at")
DEDUP_SCHEMA = "url string, feed_seq bigint, host string, depth int, discovered_at timestamp"
POOL_SCHEMA = "pool_host string, path string, first_seq bigint"


def first_arrivals(stream: DataFrame, key: Sequence[str], order: str, carry: Sequence[str] = ()) -> DataFrame:
    """Update-mode aggregate holding each key's first arrival: the earliest
    micro-batch, then the smallest `order`, with the `carry` columns."""
    stamped = stream.withColumn(_STAMP, F.current_timestamp())
    return stamped.groupBy(*key).agg(
        F.min(F.struct(_STAMP, order, *carry)).alias(_FIRST),
        F.max(_STAMP).alias(_LAST),
    )


def arrived_now(updates: DataFrame) -> DataFrame:
    """Rows of one micro-batch's updates whose key first arrived in it."""
    return updates.where(F.col(f"{_FIRST}.{_STAMP}") == F.col(_LAST))


def dedup_urls_stream(feed: DataFrame) -> DataFrame:
    """Streaming aggregate behind `dedup_urls_writer`."""
    return first_arrivals(feed, ["url"], "feed_seq", ["host", "depth", "discovered_at"])


def dedup_urls_writer(feed: DataFrame, sink: str) -> DataStreamWriter:
    """Each url of the feed stream once, appended to `sink` per micro-batch:
    url, feed_seq, host, depth, discovered_at of its first arrival."""

    def shape(updates: DataFrame) -> DataFrame:
        return arrived_now(updates).select("url", *[F.col(f"{_FIRST}.{c}").alias(c) for c in DEDUP_COLUMNS[1:]])

    return dedup_urls_stream(feed).writeStream.outputMode("update").foreachBatch(per_batch_writer(sink, shape))


def url_pool_stream(feed: DataFrame) -> DataFrame:
    """Streaming aggregate behind `url_pool_writer`: discovered links
    (depth > 0) keyed by (pool_host, path)."""
    keyed = feed.where(F.col("depth") > 0).select(
        url_pool_host("url").alias("pool_host"), url_path_key("url").alias("path"), "feed_seq"
    )
    return first_arrivals(keyed, ["pool_host", "path"], "feed_seq")


def url_pool_writer(feed: DataFrame, sink: str) -> DataStreamWriter:
    """New pool keys appended to `sink` per micro-batch: pool_host, path and
    first_seq, the feed_seq of the key's first arrival."""

    def shape(updates: DataFrame) -> DataFrame:
        return arrived_now(updates).select("pool_host", "path", F.col(f"{_FIRST}.feed_seq").alias("first_seq"))

    return url_pool_stream(feed).writeStream.outputMode("update").foreachBatch(per_batch_writer(sink, shape))
