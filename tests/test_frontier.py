"""Frontier operators on hand-made tables and random ones."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from crawlframe.operators import frontier as FR

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(microseconds=round(seconds * 1_000_000))


def _out(seconds: float) -> dt.datetime:
    """A timestamp as Spark returns it in a UTC session: naive UTC."""
    return _ts(seconds).replace(tzinfo=None)


def _frontier(spark, rows):
    """rows: (url, host, feed_seq, arrival seconds)."""
    return spark.createDataFrame(
        [(u, h, s, _ts(a)) for u, h, s, a in rows], "url string, host string, feed_seq long, discovered_at timestamp"
    )


def _state(spark, rows):
    return spark.createDataFrame(
        [(h, a, None if t is None else _ts(t)) for h, a, t in rows], "host string, active int, last_access timestamp"
    )


def model_pace(arrivals, delay, last=None):
    out, prev = [], None
    for i, a in enumerate(arrivals):
        t = a if i else (a if last is None else max(a, last + delay))
        if prev is not None:
            t = max(t, prev + delay)
        out.append(t)
        prev = t
    return out


def test_pacing_example(spark):
    f = _frontier(spark, [(f"u{i}", "h.test", i, a) for i, a in enumerate([0, 0, 0.2, 5, 5.1])])
    got = {r.url: r.not_before for r in FR.pace_by_host(f, delay=0.5).collect()}
    assert [got[f"u{i}"] for i in range(5)] == [_out(x) for x in (0, 0.5, 1.0, 5, 5.5)]


def test_pacing_respects_last_access(spark):
    f = _frontier(spark, [("a", "h.test", 1, 10.0), ("b", "h.test", 2, 10.0), ("c", "g.test", 3, 10.0)])
    state = _state(spark, [("h.test", 0, 9.8), ("g.test", 0, None)])
    got = {r.url: r.not_before for r in FR.pace_by_host(f, state, delay=0.5).collect()}
    assert got == {"a": _out(10.3), "b": _out(10.8), "c": _out(10.0)}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a.test", "b.test", "C.test"]), st.integers(0, 20_000_000)), min_size=1,
                max_size=40))
def test_pacing_equals_recurrence(spark, rows):
    f = _frontier(spark, [(f"u{i}", h, i, us / 1e6) for i, (h, us) in enumerate(rows)])
    got = {r.url: r.not_before for r in FR.pace_by_host(f, delay=0.5).collect()}
    for host in {h for h, _ in rows}:
        mine = sorted((us, i) for i, (h, us) in enumerate(rows) if h == host)
        starts = model_pace([us / 1e6 for us, _ in mine], 0.5)
        for (us, i), t in zip(mine, starts):
            assert got[f"u{i}"] == _out(t)


def test_next_batch_free_slots_and_delay(spark):
    rows = []
    for host in ("full.test", "eight.test", "recent.test", "new.test"):
        rows += [(f"https://{host}/{i}", host, len(rows) + i, 0.0) for i in range(12)]
    f = _frontier(spark, rows)
    as_of = _ts(100.0)
    state = _state(spark, [("full.test", 10, None), ("eight.test", 8, None), ("recent.test", 0, 99.6)])
    batch = FR.next_batch(f, state, max_per_host=10, delay=0.5, as_of=as_of).collect()
    per_host = {}
    for r in batch:
        per_host.setdefault(r.host, []).append(r.queue_pos)
    assert sorted(per_host) == ["eight.test", "new.test"]
    assert sorted(per_host["eight.test"]) == [1, 2]
    assert sorted(per_host["new.test"]) == list(range(1, 11))
    sched = {r.url: r.not_before for r in FR.fetch_schedule(FR.next_batch(f, state, as_of=as_of), as_of=as_of).collect()}
    assert sched["https://new.test/0"] == _out(100.0)
    assert sched["https://new.test/1"] == _out(100.5)


def test_dedup_is_idempotent_and_partition_free(spark):
    rows = [(u, i) for i, u in enumerate(["a", "b", "a", "c", "b", "d", "a"])]
    cand = spark.createDataFrame(rows, "url string, feed_seq long")
    seen = spark.createDataFrame([("c",)], "url string")
    for parts in (1, 3, 7):
        new, grown = FR.dedup_urls(cand.repartition(parts), seen)
        assert sorted((r.url, r.feed_seq) for r in new.collect()) == [("a", 0), ("b", 1), ("d", 5)]
        again, _ = FR.dedup_urls(cand, grown)
        assert again.count() == 0


def test_limit_pages_is_breadth_first(spark, monkeypatch):
    from crawlframe.functions import ordering

    rows = [(f"u{i}", i % 3, 100 - i) for i in range(30)]
    f = spark.createDataFrame(rows, "url string, depth int, feed_seq long").repartition(3)
    want = sorted((d, s) for _, d, s in rows)[:10]
    for merge_rows in (ordering.TOP_K_MERGE_ROWS, 0):
        # Both the top-k path and the range-ranked path for large budgets.
        monkeypatch.setattr(ordering, "TOP_K_MERGE_ROWS", merge_rows)
        got = [(r.depth, r.feed_seq) for r in FR.limit_pages(f, 12, already=2).orderBy("depth", "feed_seq").collect()]
        assert got == want
        assert FR.limit_pages(f, 5, already=9).count() == 0


def test_seen_set_merges_in_any_order_once(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    from crawlframe.sources.seen_set import SeenSet
    from crawlframe.sources.tables import read_table

    feed = read_table(spark, sf0001, "url_feed")
    parts = [feed.where(F.col("feed_seq") % 3 == k) for k in range(3)]
    one = SeenSet.create(spark, str(tmp_path / "one"))
    for k in (0, 1, 2):
        assert one.merge(parts[k], f"part{k}")
    two = SeenSet.create(spark, str(tmp_path / "two"))
    for k in (2, 0, 1):
        two.merge(parts[k], f"part{k}")
    assert not two.merge(parts[0], "part0")
    a, b = sorted(one.read().collect()), sorted(two.read().collect())
    assert a == b
    want = FR.seen_summary(feed).select("url", F.col("first_seq"), "first_at", "times")
    assert a == sorted(want.collect())
