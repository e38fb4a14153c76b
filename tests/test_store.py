"""The page store: upserts in any order, re-runs and lookups."""

from __future__ import annotations

from pyspark.sql import functions as F

from crawlframe.operators import store as S
from crawlframe.sources.page_store import PageStore
from crawlframe.sources.tables import read_table


def test_merge_order_and_reruns_do_not_matter(spark, sf0001, tmp_path):
    snaps = read_table(spark, sf0001, "page_snapshots")
    a = snaps.where(F.col("snap_id") % 2 == 0)
    b = snaps.where(F.col("snap_id") % 2 == 1)
    one = PageStore(spark, str(tmp_path / "one"))
    assert one.merge(a, "a") and one.merge(b, "b")
    assert not one.merge(a, "a")
    two = PageStore(spark, str(tmp_path / "two"))
    two.merge(b, "b")
    two.merge(a, "a")
    whole = S.latest_snapshots(snaps).select(*S.STORE_COLUMNS)
    assert sorted(one.read().collect()) == sorted(two.read().collect()) == sorted(whole.collect())


def test_small_batches_write_their_own_rows_only(spark, sf0001, tmp_path):
    snaps = read_table(spark, sf0001, "page_snapshots")
    store = PageStore(spark, str(tmp_path))
    store.merge(snaps.where("snap_id % 10 != 0"), "most")
    few = snaps.where("snap_id % 10 = 0")
    store.merge(few, "few")
    parts = store.table.parts()
    assert len(parts) == 2
    assert store.table.table.read(parts[-1]).count() == few.select("url").distinct().count()
    want = sorted(S.latest_snapshots(snaps).select(*S.STORE_COLUMNS).collect())
    assert sorted(store.read().collect()) == want
    store.table.compact()
    assert len(store.table.parts()) == 1
    assert not store.merge(few, "few")
    assert sorted(store.read().collect()) == want
    store.merge(few, "again")
    assert len(store.table.parts()) == 2
    assert sorted(store.read().collect()) == want


def test_parsed_store_matches_parsing_the_latest(spark, sf0001):
    snaps = read_table(spark, sf0001, "page_snapshots")
    parsed = {r.url: (r.snap_id, list(r.links)) for r in S.parsed_store(snaps).collect()}
    from crawlframe.operators.links import page_links

    direct = page_links(S.latest_snapshots(snaps).select("url", "snap_id", "status", "error", "body"))
    assert {r.url: (r.snap_id, list(r.links)) for r in direct.collect()} == parsed


def test_lookup_only_moves_wanted_urls(spark, sf0001):
    snaps = read_table(spark, sf0001, "page_snapshots")
    wanted = snaps.select("url").distinct().limit(5).unionByName(spark.createDataFrame([("https://nowhere.test/",)], "url string"))
    got = S.fetch_snapshot(wanted, S.store_for(wanted, snaps)).collect()
    assert len(got) == 6
    miss = [r for r in got if r.url == "https://nowhere.test/"][0]
    assert (miss.status, miss.body, miss.duration, miss.error) == (404, None, 0.0, None)
