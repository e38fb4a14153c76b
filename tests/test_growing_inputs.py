"""Stateful tables equal one pass over all data after their input has grown."""

from __future__ import annotations

import pytest

from crawlframe.plans import frontier, links, metrics
from crawlframe.sources.tables import read_table


@pytest.mark.parametrize("first,second", [("", ""), ("/day=1/part=1", "/day=1/part=2")])
@pytest.mark.parametrize(
    "job,table,order",
    [
        (frontier.merge_seen_set_job, "url_feed", "feed_seq"),
        (links.upsert_latest_snapshots_job, "page_snapshots", "snap_id"),
        (metrics.dedup_fetch_log_job, "fetch_log", "attempt_id"),
    ],
)
def test_files_added_later_are_taken_in(spark, sf0001, tmp_path, job, table, order, first, second):
    rows = read_table(spark, sf0001, table)
    middle = rows.approxQuantile(order, [0.5], 0.0)[0]
    grown, whole = tmp_path / "grown", tmp_path / "whole"
    target = f"{grown}/{table}.parquet"
    rows.where(f"{order} > {middle}").write.parquet(target + first)
    before = job(spark, str(grown)).count()
    rows.where(f"{order} <= {middle}").write.mode("append").parquet(target + second)
    rows.write.parquet(f"{whole}/{table}.parquet")
    after, expected = job(spark, str(grown)), job(spark, str(whole))
    assert sorted(map(str, after.collect())) == sorted(map(str, expected.select(after.columns).collect()))
    assert after.count() > before
