"""The page store as a table: one current response per URL.

A batch of snapshots is stored by itself (see `merged`), and a read merges the
batches by url (latest fetched_at, then larger snap_id, wins), so they can
arrive in any order. The store remembers batch ids, so merging a batch again
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlframe.operators.store import STORE_COLUMNS, latest_snapshots
from crawlframe.sources.merged import MergedTable


class PageStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = MergedTable(spark, path, latest_snapshots)

    def read(self) -> DataFrame | None:
        df = self.table.read()
        return None if df is None else df.select(*STORE_COLUMNS)

    def merge(self, snapshots: DataFrame, batch_id: str) -> bool:
        """Upserts a batch of snapshots; False if the batch was merged before."""
        if batch_id in self.table.batches():
            return False
        self.table.add(latest_snapshots(snapshots), {batch_id})
        return True
