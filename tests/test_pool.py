"""URL pools: documents, loading, saving and seeded sampling."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crawlframe.operators import pool as P
from crawlframe.sources import pool_files as PF
from crawlframe.sources.tables import read_table

DOC = {"total": 3, "hosts": 3, "urls_by_host": {"z.test": ["/b", "/é"], "a.test:81": ["/"], "e.test": []}}


def test_read_document(spark, tmp_path):
    path = tmp_path / "pool.json"
    path.write_text(json.dumps(DOC, ensure_ascii=False), encoding="utf-8")
    rows = sorted((r.host, r.pos, r.path, r.total) for r in PF.read_pool_document(spark, str(path)).collect())
    assert rows == sorted([("z.test", 0, "/b", 3), ("z.test", 1, "/é", 3), ("a.test:81", 0, "/", 3),
                           ("e.test", None, None, 3)], key=lambda r: (r[0], r[1] is None, r[1] or 0))


def test_bad_documents_fail(spark, tmp_path):
    with pytest.raises(Exception):
        PF.read_pool_document(spark, str(tmp_path / "missing.json")).collect()
    empty = tmp_path / "empty.json"
    empty.write_text(json.dumps({"total": 0, "hosts": 0, "urls_by_host": {}}))
    with pytest.raises(ValueError):
        PF.read_pool_document(spark, str(empty))


def test_save_then_load_round_trip(spark, sf001, tmp_path):
    pools = read_table(spark, sf001, "url_pools")
    target = PF.write_pool_documents(P.pool_documents(pools), str(tmp_path / "docs"))
    names = [r.pool_name for r in pools.select("pool_name").distinct().collect()]
    for name in names[:3]:
        back = PF.read_pool_document(spark, f"{target}/pool_name={name}")
        want = pools.where(F.col("pool_name") == name).select("host", F.posexplode_outer("paths").alias("pos", "path"))
        def key(r):
            return (r.host, r.pos is None, r.pos or 0, r.path or "")

        got_rows = sorted(back.select("host", "pos", "path").collect(), key=key)
        want_rows = sorted(want.collect(), key=key)
        if want.groupBy("host").count().where("count > 1").count() == 0:
            assert [(r.host, r.pos, r.path) for r in got_rows] == [(r.host, r.pos, r.path) for r in want_rows]
        else:
            assert {(r.host, r.path) for r in got_rows} == {(r.host, r.path) for r in want_rows}


def test_rewriting_a_document_keeps_the_old_one(spark, tmp_path):
    rows = spark.createDataFrame([("a.test", 0, "/x")], "host string, pos int, path string")
    target = str(tmp_path / "pool")
    PF.write_pool_document(rows, target)
    first = PF.current_document(spark, target)
    PF.write_pool_document(rows.unionByName(spark.createDataFrame([("b.test", 0, "/y")], rows.schema)), target)
    assert PF.current_document(spark, target) != first
    assert sorted(r.host for r in PF.read_pool_document(spark, target).collect()) == ["a.test", "b.test"]
    assert spark.read.json(first).count() == 1


def test_missing_pool_fails(spark, sf001):
    with pytest.raises(ValueError):
        P.pool_rows(read_table(spark, sf001, "url_pools"), "no such pool")


def _made_up_pool(spark):
    # A made-up pool: three hosts with paths, one without.
    rows = [(1, "p", "a.test", ["/1", "/2"], 9), (2, "p", "b.test", ["/x"], 9),
            (3, "p", "c.test", [f"/{i}" for i in range(5)], 9), (4, "p", "e.test", [], 9)]
    return spark.createDataFrame(rows, "entry_id long, pool_name string, host string, paths array<string>, "
                                       "declared_total long")


def test_sample_links_is_host_balanced(spark):
    pools = _made_up_pool(spark)
    n = 100_000
    draws = P.sample_links(pools, "p", n, seed=7).cache()
    got = draws.count()
    shares = {r.host: r["count"] / n for r in draws.groupBy("host").count().collect()}
    assert set(shares) == {"a.test", "b.test", "c.test"}
    assert all(abs(s - 0.25) <= 0.05 * 0.25 for s in shares.values())
    assert got < n
    per_path = [r["count"] for r in draws.where("host = 'c.test'").groupBy("url").count().collect()]
    mean = sum(per_path) / len(per_path)
    assert len(per_path) == 5 and all(abs(c - mean) <= 0.1 * mean for c in per_path)
    assert all(u.startswith("https://") for u, in draws.select("url").limit(100).collect())
    again = P.sample_links(pools, "p", 1000, seed=7).collect()
    assert sorted(again) == sorted(P.sample_links(pools, "p", 1000, seed=7).collect())


def test_sample_host_links(spark):
    pools = _made_up_pool(spark)
    got = P.sample_host_links(pools, "p", ["c.test", "a.test", "nowhere.test"], 3, seed=1).collect()
    by_host = {}
    for r in got:
        by_host.setdefault(r.host, []).append(r.url)
    assert sorted(by_host) == ["a.test", "c.test"]
    assert len(by_host["a.test"]) == 2 and len(by_host["c.test"]) == 3
    assert len(set(by_host["c.test"])) == 3


def test_host_path_rank_is_uniform_over_seeds(spark):
    paths = F.array(*[F.lit(f"/{i}") for i in range(10)])
    seeds = spark.range(4000).select(F.col("id").alias("seed"), F.lit("c.test").alias("host"))
    ranked = seeds.select("seed", "host", F.explode(paths).alias("path")).withColumn("h", P.host_path_rank(F.col("seed")))
    w = Window.partitionBy("seed").orderBy("h", "path")
    top = ranked.withColumn("rn", F.row_number().over(w)).where("rn <= 3")
    counts = [r["count"] for r in top.groupBy("path").count().collect()]
    expected = 4000 * 3 / 10
    assert len(counts) == 10 and all(abs(c - expected) <= 0.1 * expected for c in counts)


def test_a_pool_in_slices_comes_back_in_order(spark, tmp_path):
    paths = [("big.test", i, f"/{i}") for i in range(95)] + [(f"h{i}.test", 0, "/é") for i in range(30)] + [("none.test", None, None)]
    rows = spark.createDataFrame(paths, "host string, pos int, path string")
    PF.write_pool_document(rows, str(tmp_path / "pool"), slice_paths=10)
    back = PF.read_pool_document(spark, str(tmp_path / "pool")).collect()
    assert sorted(map(str, ((r.host, r.pos, r.path) for r in back))) == sorted(map(str, paths))
    assert {r.total for r in back} == {125}
    assert PF.pool_slices(rows).count() == 1
