"""Jobs over the page store: link extraction, link graph reports and the URL
pool built from stored pages. Each job takes a session and the folder that
holds the crawl tables and returns its result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.urls import sql_host, sql_path_key, sql_pool_host, url_host, url_path_key, url_pool_host
from crawlframe.operators import links as L
from crawlframe.operators import pool as P
from crawlframe.operators import rank as R
from crawlframe.operators import store as S
from crawlframe.sources.tables import read_table, table_path

# SQL of the result: URL keys of every feed row.
URL_KEYS_SQL = f"""
SELECT feed_seq, url, {sql_host("url")} AS host, {sql_pool_host("url")} AS pool_host, {sql_path_key("url")} AS path
FROM url_feed
"""

# SQL of the result: one current snapshot per URL.
UPSERT_LATEST_SNAPSHOTS_SQL = """
SELECT url, snap_id, status, body, duration, error, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, snap_id DESC) AS rn FROM page_snapshots)
WHERE rn = 1
"""

# SQL of the result: start URLs answered from the page store.
FETCH_SNAPSHOT_SQL = f"""
WITH store AS ({UPSERT_LATEST_SNAPSHOTS_SQL})
SELECT s.start_id, s.url,
       CAST(CASE WHEN p.url IS NULL THEN 404 ELSE p.status END AS INTEGER) AS status,
       p.body,
       CASE WHEN p.url IS NULL THEN 0.0 ELSE p.duration END AS duration,
       p.error
FROM start_urls s LEFT JOIN store p ON s.url = p.url
"""


def store(spark: SparkSession, table_dir: str) -> DataFrame:
    return S.latest_snapshots(read_table(spark, table_dir, "page_snapshots"))


def parsed(spark: SparkSession, table_dir: str) -> DataFrame:
    return S.parsed_store(read_table(spark, table_dir, "page_snapshots"))


def url_keys_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Frontier host, pool host and pool path of every feed URL."""
    feed = read_table(spark, table_dir, "url_feed")
    return feed.select(
        "feed_seq", "url", url_host("url").alias("host"), url_pool_host("url").alias("pool_host"),
        url_path_key("url").alias("path"),
    )


def extract_hrefs_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every anchor href of every stored body, in document order."""
    return L.extract_hrefs(read_table(spark, table_dir, "page_snapshots"))


def resolve_links_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Absolute http(s) link targets of every stored body."""
    return L.resolve_links(read_table(spark, table_dir, "page_snapshots")).select("snap_id", "src_url", "pos", "dst_url")


def page_links_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ordered link list of each stored response."""
    snaps = read_table(spark, table_dir, "page_snapshots").select("snap_id", "url", "status", "error", "body")
    return L.page_links(snaps).select("snap_id", "url", "status", "error", "links", "link_count")


# Batches the snapshots are merged in by the store job, by snap_id range.
STORE_BATCHES = 4


def upsert_latest_snapshots_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The page store: one current response per URL, built by merging the
    snapshots in snap_id batches into a versioned store table; a rerun on
    the same input finds its batches applied and changes nothing."""
    from crawlframe.session import output_dir
    from crawlframe.sources.page_store import PageStore

    snaps = read_table(spark, table_dir, "page_snapshots")
    page_store = PageStore(spark, output_dir(spark, "page-store", table_path(table_dir, "page_snapshots")))
    lo, hi = snaps.agg(F.min("snap_id"), F.max("snap_id")).first()
    if lo is None:
        return store(spark, table_dir).select(*S.STORE_COLUMNS)
    step = (hi - lo) // STORE_BATCHES + 1
    for k in range(STORE_BATCHES):
        a, b = lo + k * step, lo + (k + 1) * step
        page_store.merge(snaps.where((F.col("snap_id") >= a) & (F.col("snap_id") < b)), f"snap_id:{a}-{b}")
    return page_store.read()


def fetch_snapshot_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Start URLs answered from the page store, as if fetched."""
    starts = read_table(spark, table_dir, "start_urls").select("start_id", "url")
    current = S.store_for(starts, read_table(spark, table_dir, "page_snapshots"))
    return S.fetch_snapshot(starts, current).select("start_id", "url", "status", "body", "duration", "error")


def url_pool_from_snapshots_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pool of distinct discovered paths per host over the current store,
    saved as the new version of this input's pool document."""
    from crawlframe.session import new_work_dir, output_dir
    from crawlframe.sources.pool_files import write_pool_document

    work = new_work_dir(spark, "store-pool")
    P.pool_from_edges(S.store_edges(parsed(spark, table_dir))).write.parquet(f"{work}/pool_rows")
    pool = spark.read.parquet(f"{work}/pool_rows")
    write_pool_document(pool.withColumnRenamed("pool_host", "host"), output_dir(spark, "store-pool", table_path(table_dir, "page_snapshots")))
    return pool.select("pool_host", "pos", "path")


def host_url_counts_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hosts ranked by distinct discovered pool paths across stored pages."""
    return P.host_url_counts(S.store_edges(parsed(spark, table_dir)))


def host_link_graph_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Links between hosts over the current store."""
    return S.host_link_graph(parsed(spark, table_dir)).select("src_host", "dst_host", "links", "distinct_targets", "pages")


def broken_links_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Links to pages that failed when last fetched, with the page to mend."""
    return S.broken_links(parsed(spark, table_dir))


def dangling_links_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Link targets of current pages that have no stored response."""
    snaps = read_table(spark, table_dir, "page_snapshots")
    return S.dangling_links(parsed(spark, table_dir), snaps)


def link_rank_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every known URL, fetched or not, with its weight in the link graph:
    what to fetch or refresh first."""
    return R.link_rank(parsed(spark, table_dir))
