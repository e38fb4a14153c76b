"""Append-only tables of mergeable summaries.

Every batch of input adds its own small folder, and a reader merges what the
batches say about a key. Adding a batch therefore never rewrites earlier ones,
and adding it again after a failure changes nothing: of several attempts at a
batch, one counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlframe.sources.versioned import committed_dirs, new_attempt


class SummaryTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def batches(self) -> dict[str, str]:
        """The folder that counts for each batch."""
        found: dict[str, str] = {}
        for folder in committed_dirs(self.spark, f"{self.path}/batch=*/attempt=*"):
            found.setdefault(folder.rsplit("/", 2)[-2].removeprefix("batch="), folder)
        return found

    def add(self, batch: str, rows: DataFrame) -> None:
        """Stores `rows` as batch `batch`, a name of letters, digits, - and _."""
        if batch in self.batches():
            return
        rows.write.parquet(f"{self.path}/batch={batch}/attempt={new_attempt()}")

    def read(self, without: str | None = None) -> DataFrame | None:
        """The rows of all batches, or of all but one; None if there are none."""
        tables = [self.spark.read.parquet(f) for b, f in sorted(self.batches().items()) if b != without]
        if not tables:
            return None
        out = tables[0]
        for t in tables[1:]:
            out = out.unionByName(t)
        return out
