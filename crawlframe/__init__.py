"""crawlframe: web-crawl data processing on Spark.

Operators are plain functions from DataFrames to DataFrames. They extract and
resolve links from stored pages, keep exact or Bloom-filter seen sets, build
polite per-host fetch lists, crawl breadth-first over a page store, enrich
hosts from a DNS cache, build, save and sample per-host URL pools, and compute
throughput, latency and backlog metrics from fetch logs, in batch or as
Structured Streaming queries.
"""

__version__ = "0.1.0"
