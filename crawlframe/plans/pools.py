"""Jobs over saved URL pools: summaries, loading, saving as documents and
seeded sampling. A pool is the rows of `url_pools` sharing a pool_name; jobs
that need one pool use the largest (most entries, then smallest name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators import pool as P
from crawlframe.session import output_dir
from crawlframe.sources.pool_files import write_pool_documents
from crawlframe.sources.tables import read_table, table_path

# Seed and draw count of the registered sampling jobs.
SAMPLE_SEED = 42
SAMPLE_DRAWS = 100_000
HOST_SAMPLE_COUNT = 5

_BIGGEST = "(SELECT pool_name FROM url_pools GROUP BY pool_name ORDER BY count(*) DESC, pool_name LIMIT 1)"

# SQL of the result: recomputed and declared totals of every pool.
POOL_SUMMARY_SQL = """
SELECT pool_name, CAST(sum(len(paths)) AS BIGINT) AS total, count(DISTINCT host) AS hosts,
       max(declared_total) AS declared, CAST(sum(len(paths)) AS BIGINT) = max(declared_total) AS agrees
FROM url_pools GROUP BY pool_name
"""

# SQL of the result: rows of the largest pool.
LOAD_URL_POOL_SQL = f"""
WITH e AS (SELECT * FROM url_pools WHERE pool_name = {_BIGGEST})
SELECT host, CAST(p.pos - 1 AS INTEGER) AS pos, p.path, declared_total AS total
FROM e, LATERAL (SELECT unnest(CASE WHEN len(e.paths) = 0 THEN [NULL] ELSE e.paths END) AS path,
                        unnest(CASE WHEN len(e.paths) = 0 THEN [NULL] ELSE range(1, len(e.paths) + 1) END) AS pos) p
"""

# SQL of the result: one document row per pool.
SAVE_URL_POOL_SQL = """
WITH h AS (
  SELECT pool_name, host, flatten(list(paths ORDER BY entry_id)) AS paths FROM url_pools GROUP BY pool_name, host
)
SELECT pool_name, CAST(sum(len(paths)) AS BIGINT) AS total, count(*) AS hosts,
       map_from_entries(list(struct_pack(k := host, v := paths))) AS urls_by_host
FROM h GROUP BY pool_name
"""


def _pools(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "url_pools")


def biggest_pool(pools: DataFrame) -> str:
    row = pools.groupBy("pool_name").count().orderBy(F.col("count").desc(), F.col("pool_name")).first()
    if row is None:
        raise ValueError("no URL pools")
    return row["pool_name"]


def pool_summary_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recomputed total, hosts and declared total of every saved pool."""
    return P.pool_summary(_pools(spark, table_dir))


def load_url_pool_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The largest saved pool as one row per host path."""
    pools = _pools(spark, table_dir)
    return P.pool_rows(pools, biggest_pool(pools))


def save_url_pool_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every pool as one document {total, hosts, urls_by_host}, written as
    JSON per pool, as the new version of this input's pool documents."""
    pools = _pools(spark, table_dir)
    docs = P.pool_documents(pools)
    write_pool_documents(docs, output_dir(spark, "pool-documents", table_path(table_dir, "url_pools")))
    return docs.select("pool_name", "total", "hosts", "urls_by_host")


def sample_links_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """100,000 host-balanced draws with replacement from the largest pool."""
    pools = _pools(spark, table_dir)
    return P.sample_links(pools, biggest_pool(pools), SAMPLE_DRAWS, SAMPLE_SEED)


def sample_host_links_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Up to 5 distinct links of every host of the largest pool."""
    pools = _pools(spark, table_dir)
    name = biggest_pool(pools)
    hosts = pools.where(F.col("pool_name") == name).select("host")
    return P.sample_host_links(pools, name, hosts, HOST_SAMPLE_COUNT, SAMPLE_SEED)


def simulated_page_links_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Random 5-to-20 link lists from the largest pool for every clean 200
    attempt of the simulated runs."""
    pools = _pools(spark, table_dir)
    return P.simulated_page_links(
        read_table(spark, table_dir, "fetch_log"), read_table(spark, table_dir, "crawl_runs"), pools,
        biggest_pool(pools), SAMPLE_SEED,
    )
