"""Link-graph reports and link jobs against plain-Python recomputations."""

from __future__ import annotations

from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from crawlframe.functions import html
from crawlframe.plans import links as LJ
from crawlframe.plans import pools as PJ
from crawlframe.sources.tables import read_table


def _authority(url: str) -> str:
    cleaned = url.lstrip("".join(chr(c) for c in range(0x21))).replace("\t", "").replace("\r", "").replace("\n", "")
    return urlsplit(cleaned).netloc if "//" in cleaned else ""


def _path_key(url: str) -> str:
    parts = urlsplit(url.replace("\t", "").replace("\r", "").replace("\n", ""))
    path = parts.path
    if ";" in path.rsplit("/", 1)[-1]:
        head, _, last = path.rpartition("/")
        path = (head + "/" if head or path.startswith("/") else "") + last.split(";", 1)[0]
    path = path or "/"
    return path + ("?" + parts.query if parts.query else "")


@pytest.fixture(scope="module")
def pages(spark, sf0001):
    snaps = read_table(spark, sf0001, "page_snapshots").collect()
    latest = {}
    for r in snaps:
        if r.url not in latest or (r.fetched_at, r.snap_id) > (latest[r.url].fetched_at, latest[r.url].snap_id):
            latest[r.url] = r
    links = {
        u: (html.page_link_list(r.body, u) if r.error is None and r.status == 200 else []) for u, r in latest.items()
    }
    return snaps, links


def test_table_link_jobs(spark, sf0001, pages):
    snaps, _ = pages
    got = {(r.snap_id, r.pos): r.href for r in LJ.extract_hrefs_job(spark, sf0001).collect()}
    want = {(r.snap_id, i): h for r in snaps for i, h in enumerate(html.anchor_hrefs(r.body))}
    assert got == want
    got = {(r.snap_id, r.pos): r.dst_url for r in LJ.resolve_links_job(spark, sf0001).collect()}
    want = {(r.snap_id, i): d for r in snaps for i, d in enumerate(html.resolved_anchors(r.body, r.url)) if d is not None}
    assert got == want
    got = {r.snap_id: list(r.links) for r in LJ.page_links_job(spark, sf0001).collect()}
    want = {r.snap_id: (html.page_link_list(r.body, r.url) if r.error is None and r.status == 200 else []) for r in snaps}
    assert got == want


def test_pool_and_host_counts(spark, sf0001, pages):
    _, links = pages
    first = {}
    occurrences = Counter()
    for src in sorted(links, key=lambda u: u.encode()):
        for i, dst in enumerate(links[src]):
            key = (_authority(dst), _path_key(dst))
            occurrences[key[0]] += 1
            first.setdefault(key, (src.encode(), i))
    by_host = defaultdict(list)
    for (host, path), order in first.items():
        by_host[host].append((order, path))
    want_pool = {(h, p): pos for h, items in by_host.items() for pos, (_, p) in enumerate(sorted(items))}
    got_pool = {(r.pool_host, r.path): r.pos for r in LJ.url_pool_from_snapshots_job(spark, sf0001).collect()}
    assert got_pool == want_pool
    ranked = sorted(by_host, key=lambda h: (-len(by_host[h]), h.encode()))
    want_counts = {h: (len(by_host[h]), occurrences[h], i + 1) for i, h in enumerate(ranked)}
    got_counts = {r.pool_host: (r.paths, r.links, r.rank) for r in LJ.host_url_counts_job(spark, sf0001).collect()}
    assert got_counts == want_counts


def test_host_graph_and_dangling(spark, sf0001, pages):
    snaps, links = pages
    edges = [(src, dst) for src, ls in links.items() for dst in ls]

    def host(u):
        return _authority(u) or "unknown"

    want = defaultdict(lambda: [0, set(), set()])
    for src, dst in edges:
        w = want[(host(src), host(dst))]
        w[0] += 1
        w[1].add(dst)
        w[2].add(src)
    got = {(r.src_host, r.dst_host): (r.links, r.distinct_targets, r.pages)
           for r in LJ.host_link_graph_job(spark, sf0001).collect()}
    assert got == {k: (v[0], len(v[1]), len(v[2])) for k, v in want.items()}
    stored = {r.url for r in snaps}
    dangling = defaultdict(lambda: [0, set()])
    for src, dst in edges:
        if dst not in stored:
            dangling[dst][0] += 1
            dangling[dst][1].add(src)
    got = {r.url: (r.host, r.inlinks, r.sources) for r in LJ.dangling_links_job(spark, sf0001).collect()}
    assert got == {u: (host(u), v[0], len(v[1])) for u, v in dangling.items()}


def test_simulated_link_counts(spark, data_root):
    import os

    sf = os.path.join(data_root, "sf0.1")
    got = PJ.simulated_page_links_job(spark, sf)
    runs = read_table(spark, sf, "crawl_runs").select("run_id", "links_min", "links_max")
    log = read_table(spark, sf, "fetch_log").select("attempt_id", "run_id").dropDuplicates(["attempt_id"])
    rows = got.join(log, "attempt_id").join(runs, "run_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("n").alias("mean"), F.avg((F.col("links_min") + F.col("links_max")) / 2).alias("mid"),
        F.sum(F.when((F.col("n") < F.col("links_min")) | (F.col("n") > F.col("links_max")), 1).otherwise(0)).alias("out"),
        F.sum(F.when(F.size("links") > F.col("n"), 1).otherwise(0)).alias("too_many"),
    ).first()
    assert rows["n"] >= 10_000
    assert abs(rows["mean"] - rows["mid"]) <= 0.02 * rows["mid"]
    assert rows["out"] == 0 and rows["too_many"] == 0


def test_pool_document_is_replaced_by_a_rerun(spark, sf0001):
    from crawlframe.session import output_dir
    from crawlframe.sources import pool_files as PF
    from crawlframe.sources.versioned import VersionedTable

    from crawlframe.sources.tables import table_path

    target = output_dir(spark, "store-pool", table_path(sf0001, "page_snapshots"))
    before = VersionedTable(spark, target).current() or 0
    rows = LJ.url_pool_from_snapshots_job(spark, sf0001).collect()
    LJ.url_pool_from_snapshots_job(spark, sf0001)
    assert VersionedTable(spark, target).current() == before + 2
    doc = PF.read_pool_document(spark, target).collect()
    assert sorted((r.host, r.pos, r.path) for r in doc) == sorted((r.pool_host, r.pos, r.path) for r in rows)
    assert {r.total for r in doc} == {len(rows)}
