"""The clean attempt table: the fetch log with redelivered lines folded in.

Raw log files are ingested with the log's fixed schema and merged on
attempt_id: a line whose attempt is already stored only raises that
attempt's `dup_copies`. Ingesting writes the new files' attempts alone (see
`merged`), partitioned by run_id. The table remembers which files it has
ingested, so ingesting a file again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlframe.operators.metrics import ATTEMPT_COLUMNS, dedup_attempts, merge_attempts
from crawlframe.sources.merged import MergedTable
from crawlframe.sources.tables import SCHEMAS
from crawlframe.sources.versioned import data_files


class AttemptTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = MergedTable(spark, path, merge_attempts, partition_by=["run_id"])

    def read(self) -> DataFrame | None:
        df = self.table.read()
        return None if df is None else df.select(*ATTEMPT_COLUMNS, "dup_copies")

    def ingest(self, paths: list[str]) -> int:
        """Merges the log files at `paths`, files or folders, that were not
        ingested before; returns how many were new."""
        files = {f"{f}|{mark}": f for p in paths for f, mark in data_files(self.spark, p).items()}
        done = self.table.batches()
        todo = files.keys() - done
        if not todo:
            return 0
        lines = self.spark.read.schema(SCHEMAS["fetch_log"]).parquet(*sorted(files[f] for f in todo))
        self.table.add(dedup_attempts(lines), set(todo))
        return len(todo)
