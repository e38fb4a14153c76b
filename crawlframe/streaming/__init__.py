"""Structured Streaming forms of the crawl operators.

* `first_seen`: each URL of a discovery feed once for the life of the stream,
  and the per-host pool of distinct paths grown from the same feed.
* `pacing`: the earliest polite start of each newly seen URL, with one
  timestamp of state per host.
* `fetch_log`: windowed counters over a fetch log stream and its console
  lines.

Every query writes to a sink folder and keeps its progress in a checkpoint
folder, so a restarted query continues where it stopped without emitting a
row twice. `runner.run_available` drives a query over everything its source
holds, which is how the batch jobs and the tests use them.
"""
