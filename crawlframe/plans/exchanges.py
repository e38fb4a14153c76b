"""Jobs over recorded HTTP traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlframe.operators import exchanges as X
from crawlframe.session import new_work_dir
from crawlframe.sources.tables import read_table

REDIRECT_TARGETS_SQL = """
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY hop, exchange_id) AS i,
         count(*) OVER (PARTITION BY fetch_id) AS n
  FROM http_exchanges
), last AS (
  SELECT *, status <> 0 AND error IS NULL
            AND NOT (status IN (301, 302, 303, 307, 308) AND coalesce(location, '') <> '') AS ended
  FROM e WHERE i = n AND n > 1
)
SELECT fetch_id, first.url, CASE WHEN ended THEN last.url END AS final_url,
       CAST(last.n - 1 AS INTEGER) AS redirects, CASE WHEN ended THEN last.status END AS status
FROM last JOIN (SELECT fetch_id, url FROM e WHERE i = 1) first USING (fetch_id)
"""


def redirect_targets_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where redirected fetches ended, so that links resolve against the page
    that was served."""
    return X.redirect_targets(read_table(spark, table_dir, "http_exchanges"))


def import_http_exchanges_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recorded traffic as stored pages, written as a table that crawls read."""
    path = f"{new_work_dir(spark, 'imported-pages')}/pages"
    X.responses(read_table(spark, table_dir, "http_exchanges")).write.parquet(path)
    return spark.read.parquet(path)


def misresolved_links_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Links of redirected pages that a crawler would follow to the wrong
    place if it resolved them against the URL it asked for."""
    return X.misresolved_links(read_table(spark, table_dir, "http_exchanges"))
