"""Tables that take in a batch by writing that batch alone.

A batch becomes a new version that holds only its own rows. Reading merges the
versions by the table's key, so taking in a small batch costs the same however
large the table has grown. `compact` is a step of its own: it writes the merged
rows as one complete version, and later reads start from there.

A table has one writer at a time. Batches may come in any order, and one that
the table has is not taken in again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from crawlframe.sources.versioned import VersionedTable, exists

_PART = "_PART"


class MergedTable:
    """`merge` turns the rows of several versions into one row per key."""

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], partition_by: list[str] | None = None):
        self.spark = spark
        self.table = VersionedTable(spark, path)
        self.merge = merge
        self.partition_by = partition_by

    def parts(self) -> list[int]:
        """The versions that a read merges: the last complete one and those
        after it."""
        found: list[int] = []
        for version in reversed(self.table.versions()):
            found.append(version)
            if not exists(self.spark, f"{self.table.folder(version)}/{_PART}"):
                break
        return found[::-1]

    def batches(self) -> set[str]:
        return set().union(*(self.table.batches(v) for v in self.parts()))

    def add(self, rows: DataFrame, batches: set[str]) -> None:
        """Takes in `rows`, which have one row per key, as `batches`."""
        self.table.write(rows, batches, self.partition_by, marks=(_PART,))

    def read(self) -> DataFrame | None:
        parts = [self.table.read(v) for v in self.parts()]
        if len(parts) < 2:
            return parts[0] if parts else None
        return self.merge(reduce(DataFrame.unionByName, parts))

    def compact(self) -> None:
        """Writes the merged rows as one version, if there are several."""
        if len(self.parts()) > 1:
            self.table.write(self.read(), self.batches(), self.partition_by)
