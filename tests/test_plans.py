"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from crawlframe.operators import store as S
from crawlframe.plans import frontier as FJ
from crawlframe.plans import metrics as MJ
from crawlframe.sources.tables import read_table


def plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return str(jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted"))


def exchanges(text: str) -> list[tuple[str, str]]:
    """(input columns, node text) of the Exchange nodes of a formatted plan."""
    out = []
    for block in re.split(r"\n\(\d+\) ", text):
        if block.startswith("Exchange"):
            m = re.search(r"Input \[\d+\]: \[(.*?)\]", block)
            out.append((m.group(1) if m else "", block))
    return out


def exchange_inputs(text: str) -> list[str]:
    return [i for i, _ in exchanges(text)]


def test_per_host_limit_runs_before_the_shuffle(spark, sf001):
    text = plan(FJ.next_batch_job(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_bodies_never_cross_a_shuffle(spark, sf001):
    parsed = S.parsed_store(read_table(spark, sf001, "page_snapshots"))
    found = exchanges(plan(parsed))
    by_url = [i for i, node in found if "hashpartitioning(url" in node]
    assert by_url and all("body" not in i for i in by_url), "the latest snapshot is chosen over parsed rows"
    for inputs, node in found:
        if "body" in inputs:
            # Only the spread of a single-split input, before parsing, moves bodies.
            assert "RoundRobinPartitioning" in node and "links" not in inputs


def test_filters_and_columns_reach_the_scan(spark, sf001):
    from crawlframe.operators import frontier as FR

    feed = read_table(spark, sf001, "url_feed")
    new, _ = FR.dedup_urls(feed.select("url", "feed_seq", "depth"), feed.where(F.col("depth") == 0).select("url"))
    text = plan(new)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(depth,0\)", text)
    text = plan(MJ.classify_fetch_job(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"attempt_id", "status", "error"}


def test_a_modest_budget_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan(FJ.limit_pages_job(spark, sf001))
