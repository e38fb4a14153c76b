"""DNS and Bloom-filter jobs over the lookup log, the cache table and the
discovery feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.ordering import row_index
from crawlframe.functions.urls import sql_dns_name
from crawlframe.operators import bloom as B
from crawlframe.operators import dns as D
from crawlframe.session import materialize, new_work_dir, output_dir
from crawlframe.sources.tables import read_table, table_path
from crawlframe.sources.versioned import exists

AS_OF = "2026-03-09T00:00:00Z"

_HITS = f"""
l AS (SELECT lookup_id, run_id, {sql_dns_name("host")} AS name, epoch_us(requested_at) AS t FROM dns_lookups),
c AS (SELECT run_id, coalesce(dns_cache, 'off') = 'on' AS cache_on, coalesce(dns_ttl_s, 300) * 1000000 AS ttl FROM crawl_runs),
m AS (
  SELECT l.lookup_id, r.ips,
         row_number() OVER (PARTITION BY l.lookup_id ORDER BY r.resolved_at DESC, r.resolution_id DESC) AS rn
  FROM l JOIN c USING (run_id) JOIN dns_resolutions r ON r.host = l.name
  WHERE c.cache_on AND epoch_us(r.resolved_at) <= l.t AND l.t < epoch_us(r.resolved_at) + c.ttl
),
x AS (
  SELECT l.lookup_id, l.run_id, l.name, m.lookup_id IS NOT NULL AS hit, m.ips
  FROM l LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (lookup_id)
)"""

# SQL of the result: cache answer of every lookup.
DNS_CACHE_LOOKUP_SQL = f"WITH {_HITS} SELECT lookup_id, run_id, name, hit, ips FROM x"

# SQL of the result: hits, misses and live cache entries per run.
DNS_STATS_SQL = f"""
WITH {_HITS},
cnt AS (SELECT run_id, count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE NOT hit) AS misses FROM x GROUP BY run_id),
lastq AS (SELECT run_id, max(t) AS as_of FROM l GROUP BY run_id),
fresh AS (
  SELECT n.run_id, count(DISTINCT n.name) AS cache_size
  FROM (SELECT DISTINCT run_id, name FROM l) n JOIN lastq USING (run_id) JOIN c USING (run_id)
  JOIN dns_resolutions r ON r.host = n.name
  WHERE c.cache_on AND epoch_us(r.resolved_at) <= lastq.as_of AND lastq.as_of < epoch_us(r.resolved_at) + c.ttl
  GROUP BY n.run_id
)
SELECT cnt.run_id, r.mode, r.dns_cache, CAST(r.num_workers AS VARCHAR) AS workers, cnt.hits, cnt.misses,
       CAST(coalesce(fresh.cache_size, 0) AS BIGINT) AS cache_size
FROM cnt LEFT JOIN fresh USING (run_id) LEFT JOIN crawl_runs r USING (run_id)
"""

# SQL of the result: fresh cache answers of every looked-up name at the cut-off.
RESOLVE_HOSTS_SQL = f"""
WITH n AS (SELECT DISTINCT {sql_dns_name("host")} AS name FROM dns_lookups),
f AS (
  SELECT host AS name, ips, resolved_at,
         row_number() OVER (PARTITION BY host ORDER BY resolved_at DESC, resolution_id DESC) AS rn
  FROM dns_resolutions
  WHERE resolved_at <= TIMESTAMPTZ '2026-03-09 00:00:00+00'
    AND epoch_us(TIMESTAMPTZ '2026-03-09 00:00:00+00') < epoch_us(resolved_at) + 300000000
)
SELECT n.name, f.name IS NOT NULL AS hit, f.ips, f.resolved_at
FROM n LEFT JOIN (SELECT * FROM f WHERE rn = 1) f USING (name)
"""


def dns_cache_lookup_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cache hit or miss, with the cached addresses, of every DNS lookup."""
    return D.dns_cache_lookup(
        read_table(spark, table_dir, "dns_lookups"), read_table(spark, table_dir, "dns_resolutions"),
        read_table(spark, table_dir, "crawl_runs"),
    )


def dns_cache_replay_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every DNS lookup answered by a cache that its run's own misses fill."""
    return D.dns_cache_replay(
        read_table(spark, table_dir, "dns_lookups"), read_table(spark, table_dir, "dns_resolutions"),
        read_table(spark, table_dir, "crawl_runs"),
    )


def dns_stats_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """DNS cache hits, misses and live entries per run."""
    return D.dns_stats(
        read_table(spark, table_dir, "dns_lookups"), read_table(spark, table_dir, "dns_resolutions"),
        read_table(spark, table_dir, "crawl_runs"),
    )


def resolve_hosts_job(spark: SparkSession, table_dir: str, resolver: D.Resolver = D.system_resolver) -> DataFrame:
    """Distinct looked-up names with their fresh cached answers at the end
    of the week.

    Each missed name is then resolved once (A records; a failed lookup caches
    an empty list), and the answers are appended to this cache's additions,
    where the next run finds them; hits keep their entries."""
    resolutions = read_table(spark, table_dir, "dns_resolutions")
    answered = materialize(D.resolve_hosts(read_table(spark, table_dir, "dns_lookups"), resolutions, AS_OF))
    cache = output_dir(spark, "dns-additions", table_path(table_dir, "dns_resolutions"))
    misses, kept = answered.where(~F.col("hit")).select("name"), resolutions
    if exists(spark, f"{cache}/_SUCCESS"):
        additions = spark.read.schema(resolutions.schema).parquet(cache)
        kept = resolutions.unionByName(additions)
        again = D.resolve_hosts(misses.withColumnRenamed("name", "host"), additions, AS_OF)
        misses = again.where(~F.col("hit")).select("name")
    now = dt.datetime.fromisoformat(AS_OF.replace("Z", "+00:00"))
    # Written before anything else reads them, so that no name is asked twice.
    fresh = materialize(D.refresh_cache(misses, resolver, now=now))
    first_id = (kept.agg(F.max("resolution_id")).first()[0] or 0) + 1
    ranked = row_index(fresh, [], ["host"], out="__r")
    ranked.select((F.lit(first_id) + F.col("__r")).alias("resolution_id"), "host", "ips", "resolved_at").write.mode("append").parquet(cache)
    return answered.select("name", "hit", "ips", "resolved_at")


def _bloom_run(spark: SparkSession, table_dir: str):
    runs = read_table(spark, table_dir, "crawl_runs")
    return runs.where(F.col("use_bloom_filter")).orderBy("run_id").first()


def bloom_build_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bloom filter table of every distinct feed URL, sized by the first
    Bloom-filter run's capacity and error rate, saved for later probes."""
    run = _bloom_run(spark, table_dir)
    n, p = (run["bloom_capacity"], run["bloom_error_rate"]) if run else (100_000, 0.01)
    m, k = B.bloom_size(n, p)
    urls = read_table(spark, table_dir, "url_feed").select("url").distinct()
    bloom = B.build_filter(urls, m, k)
    path = f"{new_work_dir(spark, 'bloom')}/filter"
    bloom.write.parquet(path)
    return spark.read.parquet(path).select(
        "block", *B.WORDS, F.lit(m).cast("long").alias("m"), F.lit(k).alias("k"), F.lit(n).cast("long").alias("capacity"),
        F.lit(p).alias("error_rate"),
    )


def bloom_dedup_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Feed URLs admitted against a Bloom filter of 100,000 URLs at 1%, in
    eight feed_seq batches; the filter table is written for the next batch."""
    feed = read_table(spark, table_dir, "url_feed").select("url", "feed_seq")
    admitted, bloom, refused = B.bloom_dedup(feed, 100_000, 0.01, batches=8)
    work = new_work_dir(spark, "bloom-dedup")
    bloom.write.parquet(f"{work}/filter")
    return admitted.select("url", "feed_seq", F.lit(refused).cast("long").alias("dropped"))


def bloom_memory_savings_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Memory of a Bloom-filter seen set against an exact one, per Bloom
    configuration of the runs.

    The distinct feed URLs are split in two by a hash of the url: the filter
    holds one half (members) and the other half is probed to measure the
    false-positive rate, beside the rate the filter's load predicts. exact_bytes counts the UTF-8 bytes of the member
    URLs, a lower bound for any exact set; bloom_bytes is the filter's bits
    / 8, which does not grow with the URLs. At the filter's design load the
    exact set would hold `capacity` URLs of the members' mean size:
    exact_bytes_at_capacity, and its ratio to bloom_bytes."""
    urls = read_table(spark, table_dir, "url_feed").select("url").distinct()
    half = F.pmod(F.xxhash64(F.lit(17), "url"), F.lit(2))
    work = new_work_dir(spark, "bloom-memory")
    urls.withColumn("member", half == 0).write.parquet(f"{work}/urls")
    split = spark.read.parquet(f"{work}/urls")
    members, held_out = split.where("member"), split.where("NOT member")
    n, exact_bytes = members.agg(F.count(F.lit(1)), F.sum(F.octet_length("url"))).first()
    n_out = held_out.count()
    configs = (
        read_table(spark, table_dir, "crawl_runs").where(F.col("use_bloom_filter"))
        .select("bloom_capacity", "bloom_error_rate").distinct().orderBy("bloom_capacity", "bloom_error_rate").collect()
    )
    rows = []
    for cfg in configs:
        m, k = B.bloom_size(int(cfg["bloom_capacity"]), float(cfg["bloom_error_rate"]))
        bloom = B.build_filter(members, m, k)
        false_pos = B.probe(held_out, bloom, m, k).where("present").count() if n_out else 0
        expected = B.expected_rate(n, m, k)
        bloom_bytes = B.block_count(m) * B.BLOCK_BITS // 8
        at_capacity = int(round(int(cfg["bloom_capacity"]) * (exact_bytes or 0) / n)) if n else 0
        rows.append((int(cfg["bloom_capacity"]), float(cfg["bloom_error_rate"]), int(m), int(k), int(n),
                     int(exact_bytes or 0), int(bloom_bytes), (exact_bytes or 0) / bloom_bytes, at_capacity,
                     at_capacity / bloom_bytes, int(n_out), false_pos / n_out if n_out else None, expected))
    return spark.createDataFrame(
        rows,
        "capacity long, error_rate double, m_bits long, k int, members long, exact_bytes long, bloom_bytes long, "
        "exact_to_bloom double, exact_bytes_at_capacity long, exact_to_bloom_at_capacity double, probes long, "
        "false_positive_rate double, expected_rate double",
    )


# SQL of the result: resolver calls with and without the cache per run.
DNS_RESOLVER_SAVINGS_SQL = f"""
WITH {_HITS}
SELECT run_id, count(*) AS lookups, count(DISTINCT name) AS names, count(*) FILTER (WHERE hit) AS hits,
       count(*) FILTER (WHERE NOT hit) AS resolver_calls,
       CASE WHEN count(*) FILTER (WHERE NOT hit) > 0
            THEN count(*) / count(*) FILTER (WHERE NOT hit) END AS calls_saved_factor
FROM x GROUP BY run_id
"""


def dns_resolver_savings_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run: lookups, distinct names, cache hits, resolver calls made
    (the misses) and how many times fewer calls the cache needed than one
    per lookup."""
    answered = dns_cache_lookup_job(spark, table_dir)
    per = answered.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lookups"), F.countDistinct("name").alias("names"),
        F.count_if("hit").alias("hits"), F.count_if(~F.col("hit")).alias("resolver_calls"),
    )
    return per.withColumn(
        "calls_saved_factor", F.when(F.col("resolver_calls") > 0, F.col("lookups") / F.col("resolver_calls"))
    )
