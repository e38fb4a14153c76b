"""Link extraction over stored page bodies.

* `extract_hrefs`: every <a href> of every body, in document order.
* `resolve_links`: the edge table, hrefs resolved to absolute http(s) links.
* `page_links`: the ordered link list of each response, empty unless the
  response is a clean status-200 one.

Bodies cross to Python once, in Arrow batches; everything around the parser
(gating, exploding, keys) is JVM-side. Bodies are dropped right after
parsing, before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions import html
from crawlframe.session import ship_package


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster when the input has fewer
    partitions than cores (a small file read as one split); a large input
    keeps its file splits and is not shuffled."""
    sc = df.sparkSession.sparkContext
    if df.rdd.getNumPartitions() < sc.defaultParallelism:
        return df.repartition(sc.defaultParallelism)
    return df


def links_gate(status: str = "status", error: str = "error") -> Column:
    """Links are taken only from responses with no error and status 200."""
    return F.col(error).isNull() & (F.col(status) == 200)


def extract_hrefs(pages: DataFrame, body: str = "body", keep: tuple[str, ...] = ("snap_id", "url")) -> DataFrame:
    """One row per counted anchor: `keep` columns, `pos` (0-based) and `href`."""
    ship_package(pages.sparkSession)
    parsed = spread(pages.select(*keep, body)).select(*keep, html.anchor_hrefs_udf(F.col(body)).alias("__hrefs"))
    return parsed.select(*keep, F.posexplode("__hrefs").alias("pos", "href")).withColumn("pos", F.col("pos").cast("int"))


def resolve_links(
    pages: DataFrame, body: str = "body", url: str = "url", key: str = "snap_id", on_error: str = "stop"
) -> DataFrame:
    """One row per resolved link: `key`, `src_url`, `pos` (the anchor's
    position among the page's anchors) and `dst_url`. An unparsable href
    ends its page's links, or with `on_error="skip"` drops only itself."""
    ship_package(pages.sparkSession)
    parsed = spread(pages.select(key, url, body)).select(
        key, F.col(url).alias("src_url"), html.resolve_udf(on_error)(F.col(body), F.col(url)).alias("__links")
    )
    return (
        parsed.select(key, "src_url", F.posexplode("__links").alias("pos", "dst_url"))
        .where(F.col("dst_url").isNotNull())
        .withColumn("pos", F.col("pos").cast("int"))
    )


def page_links(
    responses: DataFrame, body: str = "body", url: str = "url", drop_body: bool = True, on_error: str = "stop"
) -> DataFrame:
    """Adds `links` (ordered, duplicates kept, never null) and `link_count`.

    The parser's input is nulled for gated rows, so only clean 200 bodies are
    parsed: Python UDFs are evaluated on every row whatever `when` says.
    `on_error` is as in `resolve_links`.
    """
    ship_package(responses.sparkSession)
    gated = F.when(links_gate(), F.col(body))
    parsed = html.links_udf(on_error)(gated, F.col(url))
    out = spread(responses).withColumn("links", F.coalesce(parsed, F.array().cast("array<string>")))
    out = out.withColumn("link_count", F.size("links").cast("int"))
    return out.drop(body) if drop_body else out


def link_edges(responses: DataFrame, url: str = "url") -> DataFrame:
    """Explodes `links` of `page_links` output into (src_url, link_pos, dst_url)."""
    return responses.select(F.col(url).alias("src_url"), F.posexplode("links").alias("link_pos", "dst_url"))
