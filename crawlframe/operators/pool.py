"""URL pools: per-host lists of distinct discovered paths, and samples drawn
from them.

A pool key is (pool_host, path) as `crawlframe.functions.urls` defines it:
the scheme, fragment and last-segment params are dropped, so several URLs can
share one key. Positions within a host are first-discovery ranks, computed
with `row_index`, so a host holding most keys is still ranked by many tasks.

Sampling is seeded by hashing (seed, draw number): the same seed gives the
same rows on any cluster and under task retries.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.functions.ordering import row_index
from crawlframe.functions.sizing import broadcast_if_small
from crawlframe.functions.urls import url_path_key, url_pool_host


def pool_keys(links: DataFrame, url: str = "dst_url") -> DataFrame:
    return links.withColumns({"pool_host": url_pool_host(url), "path": url_path_key(url)})


def first_discovery(keyed: DataFrame, order_cols: list[str], count_as: str | None = None) -> DataFrame:
    """One row per (pool_host, path) with the smallest `order_cols` tuple,
    then `pos`, the key's 0-based rank within its pool_host. With
    `count_as`, also the number of input rows of the key."""
    aggs = [F.min(F.struct(*order_cols)).alias("__first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    firsts = keyed.groupBy("pool_host", "path").agg(*aggs)
    firsts = firsts.select("pool_host", "path", *[F.col("__first")[c].alias(c) for c in order_cols], *([count_as] if count_as else []))
    ranked = row_index(firsts, ["pool_host"], order_cols, out="pos")
    return ranked.withColumn("pos", F.col("pos").cast("int"))


def build_url_pool(feed: DataFrame) -> DataFrame:
    """Pool of every discovered feed URL (depth > 0), fetched or not:
    pool_host, pos, path and first_seq."""
    keyed = pool_keys(feed.where(F.col("depth") > 0).select("url", "feed_seq"), "url")
    out = first_discovery(keyed.withColumnRenamed("feed_seq", "first_seq"), ["first_seq"])
    return out.select("pool_host", "pos", "path", "first_seq")


def pool_from_edges(edges: DataFrame) -> DataFrame:
    """Pool of link edges (src_url, link_pos, dst_url), first discovery by
    source URL then link position: pool_host, pos, path, links."""
    keyed = pool_keys(edges).select("pool_host", "path", "src_url", "link_pos")
    firsts = first_discovery(keyed, ["src_url", "link_pos"], count_as="links")
    return firsts.select("pool_host", "pos", "path", "links")


def host_url_counts(edges: DataFrame) -> DataFrame:
    """Hosts ranked by distinct pool paths that `edges` lead to (desc), then
    pool_host (binary asc). Paths are counted, not ordered."""
    keys = pool_keys(edges).groupBy("pool_host", "path").agg(F.count(F.lit(1)).alias("links"))
    per_host = keys.groupBy("pool_host").agg(F.count(F.lit(1)).alias("paths"), F.sum("links").alias("links"))
    ranked = row_index(per_host, [], [F.col("paths").desc(), F.col("pool_host").asc()], out="rank")
    return ranked.select("pool_host", "paths", F.col("links").cast("long"), (F.col("rank") + 1).cast("int").alias("rank"))


def pool_summary(pools: DataFrame) -> DataFrame:
    """Per saved pool: recomputed total, distinct hosts, declared total."""
    return (
        pools.groupBy("pool_name")
        .agg(
            F.sum(F.size("paths")).cast("long").alias("total"),
            F.countDistinct("host").alias("hosts"),
            F.max("declared_total").alias("declared"),
        )
        .withColumn("agrees", F.col("total") == F.col("declared"))
    )


def pool_rows(pools: DataFrame, pool_name: str) -> DataFrame:
    """One row per (host, path) of one saved pool: host, pos, path, total.

    A host with no paths gives one row with null pos and path; total is the
    declared total as stated. Raises ValueError if the pool has no rows.
    """
    one = pools.where(F.col("pool_name") == pool_name)
    if one.isEmpty():
        raise ValueError(f"URL pool {pool_name!r} does not exist or has no hosts")
    return one.select(
        "host", F.posexplode_outer("paths").alias("pos", "path"), F.col("declared_total").alias("total")
    ).withColumn("pos", F.col("pos").cast("int")).select("host", "pos", "path", "total")


def pool_documents(pools: DataFrame) -> DataFrame:
    """One row per pool: total, hosts and urls_by_host (host -> paths).

    Entries repeating a host (only '' does in practice) are concatenated in
    entry order, so no path is lost.
    """
    per_host = pools.groupBy("pool_name", "host").agg(
        F.flatten(
            F.transform(F.array_sort(F.collect_list(F.struct("entry_id", "paths"))), lambda e: e["paths"])
        ).alias("paths")
    )
    return per_host.groupBy("pool_name").agg(
        F.sum(F.size("paths")).cast("long").alias("total"),
        F.count(F.lit(1)).alias("hosts"),
        F.map_from_entries(F.collect_list(F.struct("host", "paths"))).alias("urls_by_host"),
    )


def unit_hash(seed: int | Column, *parts: Column) -> Column:
    """A non-negative 63-bit hash of (seed, parts...); `seed` is a number or
    a long column."""
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed)).cast("long")
    return F.xxhash64(seed_col, *parts).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def host_path_rank(seed: int | Column) -> Column:
    """The seeded order of paths within a host used by `sample_host_links`."""
    return unit_hash(seed, F.col("host"), F.col("path"))


def _one_pool(pools: DataFrame, pool_name: str | None) -> DataFrame:
    return pools if pool_name is None else pools.where(F.col("pool_name") == pool_name)


def indexed_entries(pools: DataFrame, pool_name: str | None = None) -> DataFrame:
    """Pool entries numbered 0..n-1 by entry_id within their pool: pool_name,
    entry_id, host, n_paths, host_idx and n_hosts. Path lists stay behind,
    so the ranking never moves them."""
    one = _one_pool(pools, pool_name).select("pool_name", "entry_id", "host", F.size("paths").alias("n_paths"))
    ranked = row_index(one, ["pool_name"], ["entry_id"], out="host_idx")
    counts = one.groupBy("pool_name").agg(F.count(F.lit(1)).alias("n_hosts"))
    return ranked.join(counts, "pool_name")


def entry_paths(pools: DataFrame, pool_name: str | None = None) -> DataFrame:
    """One row per path element: pool_name, entry_id, path_idx (0-based), path."""
    return _one_pool(pools, pool_name).select(
        "pool_name", "entry_id", F.posexplode("paths").alias("path_idx", "path")
    ).withColumn("path_idx", F.col("path_idx").cast("int"))


def draw_from_entries(
    draws: DataFrame, entries: DataFrame, paths: DataFrame, seed: int, draw_cols: list[str]
) -> DataFrame:
    """Each draw row picks a uniform entry, then a uniform path of it.

    `draws` has `pool_name` and the key columns `draw_cols`; `entries` comes
    from `indexed_entries` and `paths` from `entry_paths`. A draw landing on
    a host without paths yields no row. Returns draw_cols, host and url
    ('https://' + host + path).

    Each draw is matched to its path by an equi-join on (pool, entry,
    position), so a host holding most of a pool's paths never has its path
    list copied per draw.
    """
    keys = [F.col(c) for c in draw_cols]
    n_hosts = broadcast_if_small(entries.select("pool_name", "n_hosts").distinct(), derived=True)
    sizes = entries.select("pool_name", "host_idx", "entry_id", "host", "n_paths")
    picked = draws.join(n_hosts, "pool_name").withColumn(
        "host_idx", F.pmod(unit_hash(seed, F.lit("host"), *keys), F.col("n_hosts"))
    )
    hit = picked.join(sizes, ["pool_name", "host_idx"]).where(F.col("n_paths") > 0)
    hit = hit.withColumn("path_idx", F.pmod(unit_hash(seed, F.lit("path"), *keys), F.col("n_paths")).cast("int"))
    got = hit.join(paths, ["pool_name", "entry_id", "path_idx"])
    return got.select(*draw_cols, "host", F.concat(F.lit("https://"), F.col("host"), F.col("path")).alias("url"))


def sample_links(pools: DataFrame, pool_name: str, count: int, seed: int) -> DataFrame:
    """`count` host-balanced draws with replacement from one pool."""
    spark = pools.sparkSession
    entries = indexed_entries(pools, pool_name)
    paths = entry_paths(pools, pool_name)
    draws = spark.range(count).select(F.col("id").alias("draw"), F.lit(pool_name).alias("pool_name"))
    return draw_from_entries(draws, entries, paths, seed, ["draw"]).select("draw", "host", "url")


def sample_host_links(pools: DataFrame, pool_name: str, hosts: DataFrame | Iterable[str], count: int, seed: int) -> DataFrame:
    """Up to `count` distinct paths of each requested host, without replacement.

    Paths are ranked by a seeded hash and the first `count` are kept; the
    literal limit lets Spark cut each host to `count` rows before shuffling.
    """
    spark = pools.sparkSession
    if not isinstance(hosts, DataFrame):
        hosts = spark.createDataFrame([(h,) for h in hosts], "host string")
    wanted = hosts.select("host").distinct()
    exploded = pools.where(F.col("pool_name") == pool_name).select("host", F.explode("paths").alias("path"))
    paths = exploded.join(wanted, "host", "left_semi").distinct()
    paths = paths.withColumn("__h", host_path_rank(seed))
    w = Window.partitionBy("host").orderBy("__h", "path")
    top = paths.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= F.lit(int(count)))
    return top.select("host", F.concat(F.lit("https://"), F.col("host"), F.col("path")).alias("url"))


def simulated_page_links(attempts: DataFrame, runs: DataFrame, pools: DataFrame, pool_name: str, seed: int) -> DataFrame:
    """A random link list for each clean 200 simulated attempt.

    n is uniform in the run's [links_min, links_max] (defaults 5 and 20);
    then n draws as `sample_links` makes them. Lists hold at most links_max
    entries, so collecting them per attempt is bounded.
    """
    ok = attempts.where((F.col("mode") == "simulation") & (F.col("status") == 200) & F.col("error").isNull())
    ok = ok.select("attempt_id", "run_id").dropDuplicates(["attempt_id"])
    bounds = runs.select(
        "run_id", F.coalesce("links_min", F.lit(5)).alias("lo"), F.coalesce("links_max", F.lit(20)).alias("hi")
    )
    sized = ok.join(broadcast_if_small(bounds), "run_id", "left").withColumns(
        {"lo": F.coalesce("lo", F.lit(5)), "hi": F.coalesce("hi", F.lit(20))}
    )
    sized = sized.withColumn(
        "n", (F.col("lo") + F.pmod(unit_hash(seed, F.lit("n"), F.col("attempt_id")), F.col("hi") - F.col("lo") + 1)).cast("int")
    )
    # sequence(0, -1) counts down, so attempts drawing no links are left out first.
    draws = sized.where(F.col("n") > 0).select(
        "attempt_id", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("j"), F.lit(pool_name).alias("pool_name")
    )
    entries = indexed_entries(pools, pool_name)
    got = draw_from_entries(draws, entries, entry_paths(pools, pool_name), seed, ["attempt_id", "j"])
    lists = got.groupBy("attempt_id").agg(F.array_sort(F.collect_list(F.struct("j", "url"))).alias("__l"))
    out = sized.select("attempt_id", "n").join(lists, "attempt_id", "left")
    return out.select(
        "attempt_id", "n", F.coalesce(F.transform("__l", lambda e: e["url"]), F.array().cast("array<string>")).alias("links")
    )
