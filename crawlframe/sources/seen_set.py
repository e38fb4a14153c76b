"""The persistent seen set of a crawl: one row per admitted URL with its first
admission (feed_seq and time) and how many times it was discovered.

Batches are merged when the set is read (see `merged`): the smallest first_seq
wins and counts add up. A batch id already merged is skipped, so re-running a batch changes
nothing, and batches may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlframe.operators.frontier import merge_seen, seen_summary
from crawlframe.session import new_work_dir
from crawlframe.sources.merged import MergedTable

SEEN_SCHEMA = "url string, first_seq bigint, first_at timestamp, times bigint"


class SeenSet:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = MergedTable(spark, path, merge_seen)

    @classmethod
    def create(cls, spark: SparkSession, path: str | None = None) -> "SeenSet":
        """A seen set stored at `path`, or in a new folder under the
        session's checkpoint folder."""
        return cls(spark, path or new_work_dir(spark, "seen-set"))

    def read(self) -> DataFrame:
        df = self.table.read()
        return df if df is not None else self.spark.createDataFrame([], SEEN_SCHEMA)

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merges feed rows (url, feed_seq, discovered_at); False if the batch
        was merged before."""
        if batch_id in self.table.batches():
            return False
        self.table.add(seen_summary(batch), {batch_id})
        return True
