"""Every job with a DuckDB statement of its result matches it, on sf0.01 and
on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest
from compare import assert_same, duck

from crawlframe.plans import dns, frontier, links, metrics, pools, streams

CASES = {
    "start_frontier": (frontier.start_frontier_job, frontier.START_FRONTIER_SQL),
    "dedup_urls": (frontier.dedup_urls_job, frontier.DEDUP_URLS_SQL),
    "merge_seen_set": (frontier.merge_seen_set_job, frontier.MERGE_SEEN_SET_SQL),
    "host_queues": (frontier.host_queues_job, frontier.HOST_QUEUES_SQL),
    "next_batch": (frontier.next_batch_job, frontier.NEXT_BATCH_SQL),
    "pace_by_host": (frontier.pace_by_host_job, frontier.PACE_BY_HOST_SQL),
    "limit_pages": (frontier.limit_pages_job, frontier.LIMIT_PAGES_SQL),
    "fetch_schedule": (frontier.fetch_schedule_job, frontier.FETCH_SCHEDULE_SQL),
    "unfetched_discoveries": (frontier.unfetched_discoveries_job, frontier.UNFETCHED_DISCOVERIES_SQL),
    "build_url_pool": (frontier.build_url_pool_job, frontier.BUILD_URL_POOL_SQL),
    "dns_cache_lookup": (dns.dns_cache_lookup_job, dns.DNS_CACHE_LOOKUP_SQL),
    "dns_stats": (dns.dns_stats_job, dns.DNS_STATS_SQL),
    "resolve_hosts": (dns.resolve_hosts_job, dns.RESOLVE_HOSTS_SQL),
    "dns_resolver_savings": (dns.dns_resolver_savings_job, dns.DNS_RESOLVER_SAVINGS_SQL),
    "stream_dedup_urls": (streams.stream_dedup_urls_job, streams.STREAM_DEDUP_URLS_SQL),
    "stream_fetch_metrics": (streams.stream_fetch_metrics_job, streams.STREAM_FETCH_METRICS_SQL),
    "stream_crawl_log": (streams.stream_crawl_log_job, streams.STREAM_CRAWL_LOG_SQL),
    "stream_url_pool": (streams.stream_url_pool_job, streams.STREAM_URL_POOL_SQL),
    "stream_pace_by_host": (streams.stream_pace_by_host_job, streams.STREAM_PACE_BY_HOST_SQL),
    "pool_summary": (pools.pool_summary_job, pools.POOL_SUMMARY_SQL),
    "load_url_pool": (pools.load_url_pool_job, pools.LOAD_URL_POOL_SQL),
    "save_url_pool": (pools.save_url_pool_job, pools.SAVE_URL_POOL_SQL),
    "url_keys": (links.url_keys_job, links.URL_KEYS_SQL),
    "upsert_latest_snapshots": (links.upsert_latest_snapshots_job, links.UPSERT_LATEST_SNAPSHOTS_SQL),
    "fetch_snapshot": (links.fetch_snapshot_job, links.FETCH_SNAPSHOT_SQL),
    "classify_fetch": (metrics.classify_fetch_job, metrics.CLASSIFY_FETCH_SQL),
    "fetch_counters": (metrics.fetch_counters_job, metrics.FETCH_COUNTERS_SQL),
    "duration_histogram": (metrics.duration_histogram_job, metrics.DURATION_HISTOGRAM_SQL),
    "active_requests": (metrics.active_requests_job, metrics.ACTIVE_REQUESTS_SQL),
    "queue_size": (metrics.queue_size_job, metrics.QUEUE_SIZE_SQL),
    "run_summary": (metrics.run_summary_job, metrics.RUN_SUMMARY_SQL),
    "crawl_metrics_report": (metrics.crawl_metrics_report_job, metrics.CRAWL_METRICS_REPORT_SQL),
    "fetch_metrics_windows": (metrics.fetch_metrics_windows_job, metrics.FETCH_METRICS_WINDOWS_SQL),
    "error_breakdown": (metrics.error_breakdown_job, metrics.ERROR_BREAKDOWN_SQL),
    "host_backoff_candidates": (metrics.host_backoff_candidates_job, metrics.HOST_BACKOFF_CANDIDATES_SQL),
    "host_fetch_stats": (metrics.host_fetch_stats_job, metrics.HOST_FETCH_STATS_SQL),
    "dedup_fetch_log": (metrics.dedup_fetch_log_job, metrics.DEDUP_FETCH_LOG_SQL),
    "politeness_gaps": (metrics.politeness_gaps_job, metrics.POLITENESS_GAPS_SQL),
    "host_concurrency": (metrics.host_concurrency_job, metrics.HOST_CONCURRENCY_SQL),
    "crawl_log_lines": (metrics.crawl_log_lines_job, metrics.CRAWL_LOG_LINES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), duck(odd), sql)
