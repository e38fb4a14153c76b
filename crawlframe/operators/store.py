"""The page store: one current response per URL, and lookups against it.

* `latest_snapshots`: keeps, per exact URL, the snapshot with the latest
  `fetched_at` (ties: larger `snap_id`). The choice is a max, so merging
  batches in any order or twice gives the same store.
* `fetch_snapshot`: answers URLs from the store as a fetcher would: the
  stored response, or 404 with no body.
* `parsed_store`: the store with each page's link list instead of its body.
* `dangling_links`, `host_link_graph`: link-graph reports over the store.

Bodies are nearly all of a page store's bytes, so they never cross a
shuffle unless a result needs them: link lists are parsed in the scan stage
from every snapshot, and only the small parsed rows are shuffled by url to
pick each URL's latest. Lookups of a few URLs semi-join the snapshots with
the wanted URLs before choosing the latest, so only matching bodies move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.urls import url_host
from crawlframe.operators.links import link_edges, page_links

STORE_COLUMNS = ("url", "snap_id", "status", "body", "duration", "error", "fetched_at")
PARSED_COLUMNS = ("url", "snap_id", "status", "error", "duration", "fetched_at", "links", "link_count")


def latest_snapshots(snapshots: DataFrame, columns: tuple[str, ...] = STORE_COLUMNS) -> DataFrame:
    """One row per url: the `columns` of its latest snapshot (by fetched_at,
    then snap_id). An aggregate with a map-side partial step, so repeated
    URLs are combined before the shuffle."""
    rest = [c for c in columns if c != "url"]
    picked = snapshots.groupBy("url").agg(
        F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct("fetched_at", "snap_id")).alias("__s")
    )
    return picked.select("url", *[F.col("__s")[c].alias(c) for c in rest])


def parsed_store(snapshots: DataFrame) -> DataFrame:
    """The current store with `links` and `link_count` in place of `body`.

    Every snapshot is parsed where it is read; the latest is chosen after,
    over rows without bodies."""
    parsed = page_links(snapshots.select(*[c for c in STORE_COLUMNS]))
    return latest_snapshots(parsed, PARSED_COLUMNS)


def store_for(urls: DataFrame, snapshots: DataFrame, url: str = "url") -> DataFrame:
    """The current store restricted to the URLs of `urls`: snapshots are
    semi-joined with the wanted URLs before the latest is chosen."""
    wanted = urls.select(F.col(url).alias("url")).distinct()
    return latest_snapshots(snapshots.join(wanted, "url", "left_semi"))


def fetch_snapshot(urls: DataFrame, store: DataFrame, url: str = "url") -> DataFrame:
    """Adds status, body, duration and error to each row of `urls` from the
    store (exact string match on `url`); a miss is 404, null body, 0.0 s."""
    s = store.select(F.col("url").alias("__u"), F.col("status").alias("__st"), F.col("body").alias("__b"),
                     F.col("duration").alias("__d"), F.col("error").alias("__e"))
    j = urls.join(s, urls[url] == s["__u"], "left")
    hit = F.col("__u").isNotNull()
    return j.withColumns(
        {
            "status": F.when(hit, F.col("__st")).otherwise(F.lit(404)).cast("int"),
            "body": F.when(hit, F.col("__b")),
            "duration": F.when(hit, F.col("__d")).otherwise(F.lit(0.0)),
            "error": F.when(hit, F.col("__e")),
        }
    ).drop("__u", "__st", "__b", "__d", "__e")


def store_edges(parsed: DataFrame) -> DataFrame:
    """(src_url, link_pos, dst_url) of every link of a `parsed_store`."""
    return link_edges(parsed.where(F.col("link_count") > 0))


def dangling_links(parsed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Link targets with no stored response at all: inlinks (occurrences),
    sources (distinct source pages) and host."""
    # Counted first, so a target that most pages link to joins as one row.
    targets = store_edges(parsed).groupBy(F.col("dst_url").alias("url")).agg(
        F.count(F.lit(1)).alias("inlinks"), F.countDistinct("src_url").alias("sources")
    )
    missing = targets.join(snapshots.select("url").distinct(), "url", "left_anti")
    return missing.select("url", url_host("url").alias("host"), "inlinks", "sources")


def broken_links(parsed: DataFrame) -> DataFrame:
    """Links between stored pages whose target's current response is a
    failure: src_url, dst_url, the number of such links on the page, and the
    target's status and error."""
    failed = parsed.where(F.col("error").isNotNull() | ~F.col("status").between(200, 299))
    links = store_edges(parsed).groupBy("src_url", "dst_url").agg(F.count(F.lit(1)).alias("links"))
    return links.join(failed.select(F.col("url").alias("dst_url"), "status", "error"), "dst_url").select(
        "src_url", "dst_url", "links", "status", "error"
    )


def host_link_graph(parsed: DataFrame) -> DataFrame:
    """Links between hosts: occurrences, distinct targets and source pages."""
    edges = store_edges(parsed).withColumns({"src_host": url_host("src_url"), "dst_host": url_host("dst_url")})
    return edges.groupBy("src_host", "dst_host").agg(
        F.count(F.lit(1)).alias("links"),
        F.countDistinct("dst_url").alias("distinct_targets"),
        F.countDistinct("src_url").alias("pages"),
    )
