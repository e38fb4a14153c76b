"""DNS cache lookups on hand-made entries and an injected resolver."""

from __future__ import annotations

import datetime as dt
import random

from crawlframe.operators import dns as D

T0 = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)


def _at(s):
    return T0 + dt.timedelta(seconds=s)


def test_ttl_edges(spark):
    # Made-up cache entries with documentation addresses.
    res = spark.createDataFrame(
        [(1, "old.test", ["192.0.2.1"], _at(0)), (2, "fresh.test", [], _at(0)), (3, "edge.test", ["192.0.2.3"], _at(0)),
         (4, "two.test", ["192.0.2.4"], _at(0)), (5, "two.test", ["192.0.2.5"], _at(10))],
        "resolution_id long, host string, ips array<string>, resolved_at timestamp",
    )
    runs = spark.createDataFrame([(1, "on", 300), (2, "off", 300)], "run_id long, dns_cache string, dns_ttl_s int")
    looks = spark.createDataFrame(
        [(1, 1, "u:p@old.test:80", _at(301)), (2, 1, "fresh.test", _at(5)), (3, 1, "edge.test", _at(299)),
         (4, 1, "two.test", _at(20)), (5, 2, "edge.test", _at(5)), (6, 1, "none.test", _at(5))],
        "lookup_id long, run_id long, host string, requested_at timestamp",
    )
    got = {r.lookup_id: (r.name, r.hit, r.ips) for r in D.dns_cache_lookup(looks, res, runs).collect()}
    assert got[1] == ("old.test", False, None)
    assert got[2] == ("fresh.test", True, [])
    assert got[3] == ("edge.test", True, ["192.0.2.3"])
    assert got[4] == ("two.test", True, ["192.0.2.5"])
    assert got[5] == ("edge.test", False, None)
    assert got[6] == ("none.test", False, None)


def test_refresh_resolves_each_miss_once(spark):
    res = spark.createDataFrame([(1, "a.test", ["192.0.2.1"], _at(0))],
                                "resolution_id long, host string, ips array<string>, resolved_at timestamp")
    looks = spark.createDataFrame(
        [(i, 1, h, _at(10)) for i, h in enumerate(["a.test", "b.test", "B.test:8080", "b.test", "bad.test"])],
        "lookup_id long, run_id long, host string, requested_at timestamp",
    )
    answered = D.resolve_hosts(looks, res, _at(60), ttl_s=300)
    misses = answered.where("NOT hit").select("name")

    def fake_resolver(name):
        # Made-up answers: one name fails, which caches an empty list.
        if name == "bad.test":
            raise OSError("no answer")
        return ["192.0.2.9"]

    def safe(name):
        try:
            return fake_resolver(name)
        except OSError:
            return []

    new = D.refresh_cache(misses, safe, now=_at(60)).collect()
    assert sorted((r.host, tuple(r.ips)) for r in new) == [("B.test", ("192.0.2.9",)), ("b.test", ("192.0.2.9",)),
                                                           ("bad.test", ())]
    assert [r.name for r in answered.where("hit").collect()] == ["a.test"]


def test_missed_names_are_resolved_once_and_kept(spark, sf0001, tmp_path):
    from crawlframe.plans.dns import resolve_hosts_job

    log = str(tmp_path / "asked")

    def resolver(name):
        with open(log, "a") as f:
            f.write(f"{name}\n")
        return ["192.0.2.1"]

    open(log, "w").close()
    first = resolve_hosts_job(spark, sf0001, resolver).collect()
    asked = open(log).read().splitlines()
    assert len(asked) == len(set(asked)) and set(asked) <= {r.name for r in first if not r.hit}
    assert sorted(resolve_hosts_job(spark, sf0001, resolver).collect(), key=str) == sorted(first, key=str)
    assert open(log).read().splitlines() == asked


def replayed(lookups, resolutions, runs):
    """Every run's lookups one after another, with a dictionary as its cache."""
    out, cache = {}, {}
    for i, run, host, t in sorted(lookups, key=lambda r: (r[3], r[0])):
        name = host.rsplit("@", 1)[-1].split(":")[0]
        mode, ttl = runs.get(run, ("off", 0))
        entry = cache.get((run, name))
        if mode == "on" and entry and (t - entry[0]).total_seconds() < ttl:
            out[i] = (run, name, True, *entry[1:])
            continue
        known = [(at, r, ips) for r, h, ips, at in resolutions if h == name and at <= t]
        cache[run, name] = (t, i, max(known)[2] if known else [])
        out[i] = (run, name, False, *cache[run, name][1:])
    return out


def test_replay_follows_the_runs_own_misses(spark, monkeypatch):
    # Pieces of a few minutes, so that chains and answers cross many of them.
    pieces = D.with_pieces
    monkeypatch.setattr(D, "with_pieces", lambda df, group, ts: pieces(df, group, ts, width=400_000_000, target_rows=20))
    rng = random.Random(12)
    runs = {1: ("on", 300), 2: ("on", 7), 3: ("off", 300), 4: ("on", 0)}
    hosts = ["hot.test", "u:p@hot.test:80", "warm.test", "Warm.test", "rare.test"]
    lookups = [(i, rng.choice([1, 1, 1, 2, 3, 4, 9]), hosts[min(4, int(rng.expovariate(1)))], _at(rng.randrange(20_000) / 2)) for i in range(1500)]
    lookups += [(2000 + i, 1, "steady.test", _at(100 * i)) for i in range(100)]
    resolutions = [(i, rng.choice(hosts + ["steady.test"]), [f"192.0.2.{i}"] * (i % 3), _at(rng.randrange(10_000))) for i in range(60)]
    found = D.dns_cache_replay(
        spark.createDataFrame(lookups, "lookup_id long, run_id long, host string, requested_at timestamp"),
        spark.createDataFrame(resolutions, "resolution_id long, host string, ips array<string>, resolved_at timestamp"),
        spark.createDataFrame([(r, *c) for r, c in runs.items()], "run_id long, dns_cache string, dns_ttl_s int"),
    )
    expected = replayed(lookups, resolutions, runs)
    assert {r.lookup_id: (r.run_id, r.name, r.hit, r.source_id, r.ips) for r in found.collect()} == expected
    assert sum(r[2] for r in expected.values()) > 300


def test_replay_of_the_lookup_log(spark, sf001, odd):
    from crawlframe.plans.dns import dns_cache_replay_job
    from crawlframe.sources.tables import read_table

    for folder in (sf001, odd):
        read = lambda name, *cols: [tuple(r) for r in read_table(spark, folder, name).select(*cols).collect()]
        lookups = read("dns_lookups", "lookup_id", "run_id", "host", "requested_at")
        runs = {r: (mode, ttl) for r, mode, ttl in read("crawl_runs", "run_id", "dns_cache", "dns_ttl_s")}
        expected = replayed(lookups, read("dns_resolutions", "resolution_id", "host", "ips", "resolved_at"), runs)
        rows = dns_cache_replay_job(spark, folder).collect()
        assert len(rows) == len(lookups)
        assert {r.lookup_id: (r.run_id, r.name, r.hit, r.source_id, r.ips) for r in rows} == expected
