"""Bucketed Parquet tables, so repeated joins on a key shuffle only the other
side."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int | None = None) -> DataFrame:
    """Writes `df` bucketed and sorted by `key` at the new folder `path`
    (an existing one is an error), registers it under
    a fresh name in the session catalog and returns the table. The default
    bucket count is the shuffle partition count, so a join with data
    shuffled by `key` reads the table without a shuffle."""
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"crawlframe_{uuid.uuid4().hex[:16]}"
    df.write.bucketBy(n, key).sortBy(key).format("parquet").option("path", path).saveAsTable(name)
    return spark.table(name)
