"""URL pool documents: JSON objects {total, hosts, urls_by_host}.

A pool is written as one object, or, if it is large, as JSON lines that each
hold a slice of it: some hosts, and of their paths those from position `first`
on. `total` and `hosts` always count the whole pool. Slices are written by many
tasks and merged again on reading, so a pool may have any size.

Writing to a target folder replaces its document without deleting anything:
each write is a new committed version under the target (see `versioned`),
and readers take the newest. A plain document file is read as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe.sources.versioned import VersionedTable

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("total", T.LongType()),
        T.StructField("hosts", T.LongType()),
        T.StructField("first", T.LongType()),
        T.StructField("urls_by_host", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    ]
)
# Paths that a slice holds, about, and most positions of one host in it.
SLICE_PATHS = 200_000


def pool_slices(rows: DataFrame, slice_paths: int = SLICE_PATHS) -> DataFrame:
    """(host, pos, path) rows -> rows {total, hosts, first, urls_by_host}, a
    single one for a pool of up to `slice_paths` paths. Hosts with no paths
    (null path) keep an empty list."""
    size = rows.agg(F.count("path").alias("total"), F.countDistinct("host").alias("hosts")).first()
    first = F.coalesce(F.col("pos") - F.col("pos") % slice_paths, F.lit(0)).cast("long")
    part = F.pmod(F.xxhash64("host"), F.lit(size["total"] // slice_paths + 1))
    per_host = rows.groupBy(part.alias("part"), first.alias("first"), "host").agg(
        F.array_sort(F.collect_list(F.when(F.col("path").isNotNull(), F.struct("pos", "path")))).alias("__p")
    )
    entry = F.struct("host", F.transform("__p", lambda e: e["path"]).alias("paths"))
    slices = per_host.groupBy("part", "first").agg(F.map_from_entries(F.collect_list(entry)).alias("urls_by_host"))
    return slices.select(F.lit(size["total"]).alias("total"), F.lit(size["hosts"]).alias("hosts"), "first", "urls_by_host")


def write_pool_document(rows: DataFrame, path: str, slice_paths: int = SLICE_PATHS) -> None:
    """Writes the pool of (host, pos, path) rows as the new current version
    under `path`; earlier versions stay, unread."""
    versions = VersionedTable(rows.sparkSession, path)
    target = versions.begin()
    pool_slices(rows, slice_paths).write.option("encoding", "UTF-8").json(f"{target}/document")
    versions.commit(target)


def write_pool_documents(docs: DataFrame, path: str) -> str:
    """Writes one document per pool_name as a new version under `path`;
    returns the folder holding the `pool_name=...` documents."""
    versions = VersionedTable(docs.sparkSession, path)
    target = versions.begin()
    docs.select("pool_name", "total", "hosts", "urls_by_host").repartition("pool_name").write.partitionBy(
        "pool_name"
    ).option("encoding", "UTF-8").json(f"{target}/documents")
    versions.commit(target)
    return f"{target}/documents"


def current_document(spark: SparkSession, path: str) -> str:
    """The newest committed document under `path`, or `path` itself when it
    holds no versions."""
    folder = VersionedTable(spark, path).folder()
    return path if folder is None else f"{folder}/document"


def read_pool_document(spark: SparkSession, path: str) -> DataFrame:
    """(host, pos, path, total) rows of a pool document. A missing document,
    or one without hosts, is an error. total is trusted as stated."""
    # Written slices are JSON lines; a file from elsewhere may span lines.
    found = current_document(spark, path)
    doc = spark.read.schema(DOCUMENT_SCHEMA).option("multiLine", found == path).json(found)
    if doc.where(F.size(F.coalesce("urls_by_host", F.create_map())) > 0).isEmpty():
        raise ValueError(f"URL pool document {path!r} has no hosts")
    hosts = doc.select(F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("first", F.lit(0)).alias("first"), F.explode("urls_by_host").alias("host", "paths"))
    rows = hosts.select("host", "first", F.posexplode_outer("paths").alias("pos", "path"), "total")
    return rows.select("host", (F.col("first") + F.col("pos")).cast("int").alias("pos"), "path", "total")
