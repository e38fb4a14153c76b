"""Bloom-filter laws: size, no false negatives, false-positive rate,
merging, and the admission rules of bloom_dedup."""

from __future__ import annotations

from pyspark.sql import functions as F

from crawlframe.operators import bloom as B


def _urls(spark, start, n, prefix="https://b.test/p/"):
    return spark.range(start, start + n).select(F.concat(F.lit(prefix), F.col("id").cast("string")).alias("url"))


def test_optimal_size():
    assert B.bloom_size(100_000, 0.01) == (958_506, 7)


def test_no_false_negatives_and_rate(spark):
    n, p = 20_000, 0.01
    m, k = B.bloom_size(n, p)
    members = _urls(spark, 0, n)
    bloom = B.build_filter(members, m, k).checkpoint()
    assert bloom.count() <= B.block_count(m) == (m + 511) // 512
    inside = B.probe(members, bloom, m, k)
    assert inside.where(~F.col("present")).count() == 0
    outside = B.probe(_urls(spark, n, 50_000), bloom, m, k)
    rate = outside.where("present").count() / 50_000
    assert rate <= p + 0.005
    assert abs(rate - B.expected_rate(n, m, k)) < 0.002


def test_large_filters_join_one_row_per_url(spark, monkeypatch):
    monkeypatch.setattr(B, "BROADCAST_MAX_BLOCKS", 0)
    m, k = B.bloom_size(1_000, 0.001)
    bloom = B.build_filter(_urls(spark, 0, 1_000), m, k).checkpoint()
    urls = _urls(spark, 0, 2_000).withColumn("block", F.lit("x")).unionAll(_urls(spark, 0, 1).withColumn("block", F.lit("x")))
    probed = B.probe(urls, bloom, m, k)
    assert "Generate" not in probed._jdf.queryExecution().toString()
    rows = probed.collect()
    assert len(rows) == 2_001 and 1_001 <= sum(r.present for r in rows) <= 1_011


def test_merge_equals_build_of_union(spark):
    m, k = B.bloom_size(5_000, 0.01)
    a, b = _urls(spark, 0, 3_000), _urls(spark, 3_000, 2_000)
    merged = B.merge_filters(B.build_filter(a, m, k), B.build_filter(b, m, k))
    whole = B.build_filter(a.unionByName(b), m, k)
    assert sorted(merged.collect()) == sorted(whole.collect())


def test_bloom_dedup_laws(spark, sf001):
    from crawlframe.sources.tables import read_table

    feed = read_table(spark, sf001, "url_feed").select("url", "feed_seq")
    firsts = {r.url: r.s for r in feed.groupBy("url").agg(F.min("feed_seq").alias("s")).collect()}
    admitted, bloom, dropped = B.bloom_dedup(feed, 100_000, 0.01, batches=4)
    rows = admitted.collect()
    assert len({r.url for r in rows}) == len(rows)
    assert all(firsts[r.url] == r.feed_seq for r in rows)
    assert dropped == len(firsts) - len(rows)
    assert dropped / len(firsts) <= 0.015
    capped, _, capped_dropped = B.bloom_dedup(feed, 50, 0.01, batches=4)
    assert capped.count() <= 50
    assert capped_dropped == len(firsts) - capped.count()


def test_memory_report_is_consistent(spark, sf001):
    from crawlframe.plans.dns import bloom_memory_savings_job
    from crawlframe.sources.tables import read_table

    distinct = read_table(spark, sf001, "url_feed").select("url").distinct().count()
    for r in bloom_memory_savings_job(spark, sf001).collect():
        assert (r.m_bits, r.k) == B.bloom_size(r.capacity, r.error_rate)
        assert r.bloom_bytes == (r.m_bits + 511) // 512 * 64
        assert r.members + r.probes == distinct
        assert r.false_positive_rate <= r.error_rate
