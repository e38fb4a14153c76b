"""Fixed schemas of the crawl tables and a reader that applies them.

Every job reads its inputs through `read_table`, so column types never depend
on inference and a missing or retyped column fails at scan time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D, _B, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "crawl_runs": _schema(
        ("run_id", _L), ("mode", _S), ("dns_cache", _S), ("num_workers", _I), ("max_pages", _I),
        ("max_per_host", _I), ("delay_per_host", _D), ("request_timeout", _D), ("use_bloom_filter", _B),
        ("bloom_capacity", _L), ("bloom_error_rate", _D), ("dns_ttl_s", _I), ("links_min", _I),
        ("links_max", _I), ("is_collector", _B), ("started_at", _TS),
    ),
    "start_urls": _schema(("start_id", _L), ("run_id", _L), ("pos", _I), ("url", _S)),
    "page_snapshots": _schema(
        ("snap_id", _L), ("url", _S), ("status", _I), ("body", _S), ("duration", _D), ("error", _S),
        ("fetched_at", _TS),
    ),
    "fetch_log": _schema(
        ("attempt_id", _L), ("run_id", _L), ("worker_id", _I), ("url", _S), ("host", _S), ("depth", _I),
        ("status", _I), ("error", _S), ("duration", _D), ("link_count", _I), ("enqueued_at", _TS),
        ("started_at", _TS), ("finished_at", _TS), ("logged_at", _TS), ("mode", _S), ("dns_cache", _S),
        ("workers", _S),
    ),
    "url_feed": _schema(
        ("feed_seq", _L), ("url", _S), ("src_url", _S), ("host", _S), ("depth", _I), ("discovered_at", _TS),
    ),
    "dns_resolutions": _schema(
        ("resolution_id", _L), ("host", _S), ("ips", T.ArrayType(_S, True)), ("resolved_at", _TS),
    ),
    "dns_lookups": _schema(("lookup_id", _L), ("run_id", _L), ("host", _S), ("requested_at", _TS)),
    "host_state": _schema(("host", _S), ("active", _I), ("last_access", _TS)),
    "url_pools": _schema(
        ("entry_id", _L), ("pool_name", _S), ("host", _S), ("paths", T.ArrayType(_S, True)),
        ("declared_total", _L),
    ),
    "http_exchanges": _schema(
        ("exchange_id", _L), ("fetch_id", _L), ("hop", _I), ("url", _S), ("status", _I), ("location", _S),
        ("content_type", _S), ("body", T.BinaryType()), ("error", _S), ("sent_at", _TS), ("duration", _D),
    ),
}

TABLES = tuple(SCHEMAS)


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one crawl table of `table_dir` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(table_dir, name))
