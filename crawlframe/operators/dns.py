"""DNS cache lookups as table operators.

A lookup asks for the name of a host: the authority without 'userinfo@' and
':port', case kept. A cache entry answers it when
resolved_at <= requested_at < resolved_at + ttl; the latest such entry wins
(ties: larger resolution_id), and an empty address list is a valid answer.
With the run's cache 'off' every lookup is a miss.

The lookup is an as-of join. Instead of pairing every lookup with every entry
of its name (a hot name holds a fifth of all lookups), lookups and entries
are cut into time buckets of the largest ttl, each entry is copied into its
own and the next bucket, and a window over (name, bucket) carries the latest
entry forward. No bucket mixes more than two ttl spans of one name.
"""

from __future__ import annotations

import datetime as dt
import socket
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.functions.ordering import previous_row, running_max, with_pieces
from crawlframe.functions.sizing import broadcast_if_small
from crawlframe.functions.urls import dns_name
from crawlframe.session import materialize, ship_package

DEFAULT_TTL_S = 300


def _run_cache(runs: DataFrame) -> DataFrame:
    return broadcast_if_small(
        runs.select(
            "run_id",
            (F.coalesce("dns_cache", F.lit("off")) == "on").alias("cache_on"),
            (F.coalesce("dns_ttl_s", F.lit(DEFAULT_TTL_S)).cast("long") * 1_000_000).alias("ttl_us"),
        )
    )


def dns_cache_lookup(lookups: DataFrame, resolutions: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per lookup: lookup_id, run_id, name, hit and the cached ips."""
    cache = _run_cache(runs)
    width = cache.agg(F.max("ttl_us")).first()[0] or DEFAULT_TTL_S * 1_000_000
    width = max(int(width), 1)
    look = lookups.select("lookup_id", "run_id", dns_name("host").alias("name"), F.unix_micros("requested_at").alias("ts"))
    look = look.withColumn("bucket", F.floor(F.col("ts") / F.lit(width)).cast("long"))
    ent = resolutions.select(
        F.col("host").alias("name"), F.unix_micros("resolved_at").alias("ts"), "resolution_id", "ips"
    ).withColumn("b0", F.floor(F.col("ts") / F.lit(width)).cast("long"))
    ent = ent.select("name", "ts", "resolution_id", "ips", F.explode(F.array("b0", F.col("b0") + 1)).alias("bucket"))
    both = look.select(
        "name", "bucket", "ts", F.lit(1).alias("kind"), "lookup_id", "run_id",
        F.lit(None).cast("long").alias("resolution_id"), F.lit(None).cast("struct<ts:bigint,ips:array<string>>").alias("entry"),
    ).unionByName(
        ent.select(
            "name", "bucket", "ts", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("lookup_id"),
            F.lit(None).cast("long").alias("run_id"), "resolution_id", F.struct("ts", "ips").alias("entry"),
        )
    )
    w = Window.partitionBy("name", "bucket").orderBy("ts", "kind", "resolution_id").rowsBetween(Window.unboundedPreceding, 0)
    asof = both.withColumn("latest", F.last("entry", ignorenulls=True).over(w)).where(F.col("kind") == 1)
    j = asof.join(cache, "run_id", "left")
    hit = (
        F.coalesce(F.col("cache_on"), F.lit(False))
        & F.col("latest").isNotNull()
        & (F.col("ts") < F.col("latest.ts") + F.coalesce(F.col("ttl_us"), F.lit(DEFAULT_TTL_S * 1_000_000)))
    )
    return j.select("lookup_id", "run_id", "name", hit.alias("hit"), F.when(hit, F.col("latest.ips")).alias("ips"))


def _next_lookup(rows: DataFrame) -> DataFrame:
    """(run_id, name, ts, to): for each row of `rows` (run_id, name, ts, until)
    the time of the first row of its run and name at `until` or later; rows
    without one are left out. Times run backwards here, so that the nearest
    later row is a running maximum."""
    none = F.lit(None).cast("long")
    asked = rows.select("run_id", "name", (-F.col("until")).alias("back"), F.lit(1).alias("kind"), "ts", none.alias("at"))
    given = rows.select("run_id", "name", (-F.col("ts")).alias("back"), F.lit(0).alias("kind"), "ts", (-F.col("ts")).alias("at"))
    both = with_pieces(materialize(asked.unionByName(given)), ["run_id", "name"], "back")
    found = running_max(both, ["run_id", "name"], ["back", "kind"], "__piece", "at", "next")
    return found.where("kind = 1 and next is not null").select("run_id", "name", "ts", (-F.col("next")).alias("to"))


def cache_misses(times: DataFrame) -> DataFrame:
    """The rows of `times` (run_id, name, ts, ttl_us; distinct) at which a cache
    that starts empty has to ask, its entries living `ttl_us` from then.

    Each miss decides the next one: the first lookup that comes a lifetime or
    more after it. A lookup that follows a pause of a lifetime is a miss in any
    case. From there the chains are followed by doubling: in every step all
    rows learn where twice as many misses lead, so a name that is looked up all
    week takes a dozen steps, whose joins are by time as well as by name.
    """
    key = ["run_id", "name"]
    pieces = with_pieces(materialize(times), key, "ts")
    rows = previous_row(pieces, key, ["ts"], "__piece", ["ts"])
    fresh = F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") >= F.col("ttl_us"))
    rows = materialize(rows.select(*key, "ts", "ttl_us", "__piece", fresh.alias("fresh")))
    # Within a lifetime of the last pause, all lookups but the first are hits.
    rows = running_max(rows.withColumn("__start", F.when(F.col("fresh"), F.col("ts"))), key, ["ts"], "__piece", "__start", "start")
    rows = materialize(rows.select(*key, "ts", "fresh", "start", (F.col("ts") + F.col("ttl_us")).alias("until")))
    late = F.col("ts") - F.col("start") >= F.col("until") - F.col("ts")
    open_ = rows.where(late).select(*key, "start").distinct()
    jumps = rows.join(open_.withColumnRenamed("start", "__s"), key).where("start = __s").select(*key, "ts", "until")
    missed = materialize(rows.where("fresh").select(*key, "ts"))
    jumps = materialize(_next_lookup(jumps))
    while not jumps.isEmpty():
        reached = missed.join(jumps, [*key, "ts"]).select(*key, F.col("to").alias("ts"))
        missed = materialize(missed.unionByName(reached).distinct())
        onward = jumps.select(*key, F.col("ts").alias("to"), F.col("to").alias("__next"))
        jumps = materialize(jumps.join(onward, [*key, "to"]).select(*key, "ts", F.col("__next").alias("to")))
    return missed


def dns_cache_replay(lookups: DataFrame, resolutions: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per lookup: lookup_id, run_id, name, hit, source_id and ips, as
    if each run had filled a cache of its own by its misses.

    A lookup is a hit while the run's latest miss of the name is younger than
    the run's lifetime of entries, and repeats that miss's addresses. A miss
    gets those of the name's latest resolution so far, or none; source_id is
    the lookup that asked. Runs without a cache miss every time.
    """
    order = ["ts", "lookup_id"]
    ttl = F.when(F.col("cache_on"), F.coalesce("ttl_us", F.lit(DEFAULT_TTL_S * 1_000_000))).otherwise(0)
    look = lookups.select("lookup_id", "run_id", dns_name("host").alias("name"), F.unix_micros("requested_at").alias("ts"))
    look = materialize(look.join(_run_cache(runs), "run_id", "left").select("*", F.greatest(F.coalesce(ttl, F.lit(0)), F.lit(0)).alias("life")))
    cached = look.where("life > 0")
    times = cached.groupBy("run_id", "name", "ts").agg(F.min("lookup_id").alias("first"), F.max("life").alias("ttl_us"))
    missed = cache_misses(times.select("run_id", "name", "ts", "ttl_us")).join(times, ["run_id", "name", "ts"])
    missed = missed.select(F.col("first").alias("lookup_id"), "name", "ts").unionByName(look.where("life = 0").select("lookup_id", "name", "ts"))

    # The latest resolution of its name before each miss.
    answer = "struct<ts:bigint,resolution_id:bigint,ips:array<string>>"
    known = resolutions.select(F.col("host").alias("name"), F.unix_micros("resolved_at").alias("ts"), "resolution_id", "ips")
    both = missed.select("name", "ts", F.lit(1).alias("kind"), "lookup_id", F.lit(None).cast(answer).alias("given")).unionByName(
        known.select("name", "ts", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("lookup_id"), F.struct("ts", "resolution_id", "ips").alias("given"))
    )
    both = running_max(with_pieces(materialize(both), ["name"], "ts"), ["name"], ["ts", "kind"], "__piece", "given", "answer")
    nothing = F.array().cast("array<string>")
    asked = both.where("kind = 1").select(F.col("lookup_id").alias("source_id"), F.coalesce("answer.ips", nothing).alias("__ips"))

    # Every lookup takes the answer of the latest miss up to it.
    rows = look.join(asked, F.col("lookup_id") == F.col("source_id"), "left")
    source = F.when(F.col("source_id").isNotNull(), F.struct("ts", "source_id", F.col("__ips").alias("ips")))
    rows = materialize(rows.select("lookup_id", "run_id", "name", "ts", source.alias("source")))
    rows = running_max(with_pieces(rows, ["run_id", "name"], "ts"), ["run_id", "name"], order, "__piece", "source", "latest")
    return rows.select("lookup_id", "run_id", "name", F.col("source").isNull().alias("hit"), "latest.source_id", "latest.ips")


def dns_stats(lookups: DataFrame, resolutions: DataFrame, runs: DataFrame, answered: DataFrame | None = None) -> DataFrame:
    """Hits, misses and live cache entries (names of the run with a fresh
    entry at the run's last lookup; 0 with the cache off) per run."""
    answered = answered if answered is not None else dns_cache_lookup(lookups, resolutions, runs)
    counts = answered.groupBy("run_id").agg(F.count_if("hit").alias("hits"), F.count_if(~F.col("hit")).alias("misses"))
    cache = _run_cache(runs)
    look = lookups.select("run_id", dns_name("host").alias("name"), F.unix_micros("requested_at").alias("t"))
    as_of = look.groupBy("run_id").agg(F.max("t").alias("as_of"))
    names = look.select("run_id", "name").distinct().join(as_of, "run_id").join(cache, "run_id", "left")
    # Only entries written within one ttl before some run's cut-off can be
    # fresh at it; dropping the rest first keeps a name resolved all week
    # from pairing every entry with every run.
    lo, hi, ttl = as_of.join(cache, "run_id", "left").agg(
        F.min("as_of"), F.max("as_of"), F.max(F.coalesce("ttl_us", F.lit(DEFAULT_TTL_S * 1_000_000)))
    ).first()
    ent = resolutions.select(F.col("host").alias("name"), F.unix_micros("resolved_at").alias("r"))
    if lo is not None:
        ent = ent.where((F.col("r") > F.lit(lo - ttl)) & (F.col("r") <= F.lit(hi)))
    fresh = names.join(ent, "name").where(
        F.coalesce("cache_on", F.lit(False))
        & (F.col("r") <= F.col("as_of"))
        & (F.col("as_of") < F.col("r") + F.coalesce("ttl_us", F.lit(DEFAULT_TTL_S * 1_000_000)))
    )
    size = fresh.groupBy("run_id").agg(F.countDistinct("name").alias("cache_size"))
    labels = broadcast_if_small(runs.select("run_id", "mode", "dns_cache", F.col("num_workers").cast("string").alias("workers")))
    return (
        counts.join(size, "run_id", "left")
        .join(labels, "run_id", "left")
        .select("run_id", "mode", "dns_cache", "workers", "hits", "misses",
                F.coalesce("cache_size", F.lit(0)).cast("long").alias("cache_size"))
    )


def resolve_hosts(
    lookups: DataFrame, resolutions: DataFrame, as_of: dt.datetime | str = "2026-03-09T00:00:00Z", ttl_s: int = DEFAULT_TTL_S
) -> DataFrame:
    """Distinct names of `lookups` with their fresh cached answer at `as_of`
    (hit, ips, resolved_at), or a miss with nulls."""
    at = F.to_timestamp(F.lit(as_of.replace("Z", "+00:00"))) if isinstance(as_of, str) else F.lit(as_of)
    names = lookups.select(dns_name("host").alias("name")).distinct()
    ttl_us = int(ttl_s) * 1_000_000
    fresh = resolutions.where(
        (F.col("resolved_at") <= at) & (F.unix_micros(at) < F.unix_micros("resolved_at") + F.lit(ttl_us))
    )
    latest = fresh.groupBy(F.col("host").alias("name")).agg(
        F.max_by(F.struct("ips", "resolved_at"), F.struct("resolved_at", "resolution_id")).alias("__e")
    )
    j = names.join(latest, "name", "left")
    return j.select(
        "name", F.col("__e").isNotNull().alias("hit"), F.col("__e.ips").alias("ips"), F.col("__e.resolved_at").alias("resolved_at")
    )


Resolver = Callable[[str], list[str]]
# Names that one task looks up at the same time.
LOOKUPS_AT_ONCE = 16


def system_resolver(name: str) -> list[str]:
    """IPv4 (A record) addresses of `name` from the system resolver; [] on
    any error, which is cached like an answer."""
    try:
        infos = socket.getaddrinfo(name, None, family=socket.AF_INET, type=socket.SOCK_STREAM)
    except (OSError, UnicodeError):
        return []
    out: list[str] = []
    for info in infos:
        ip = info[4][0]
        if ip not in out:
            out.append(ip)
    return out


def refresh_cache(misses: DataFrame, resolver: Resolver = system_resolver, now: dt.datetime | None = None) -> DataFrame:
    """Resolves each missed name once, in parallel tasks, and returns new
    cache rows (host, ips, resolved_at) to append; hits are never
    rewritten. `misses` must hold distinct names, as `resolve_hosts` gives."""
    ship_package(misses.sparkSession)
    stamp = now or dt.datetime.now(dt.timezone.utc)

    def resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(LOOKUPS_AT_ONCE) as pool:
            for b in batches:
                yield pd.DataFrame({"host": b["name"], "ips": list(pool.map(resolver, b["name"]))})

    answers = misses.select("name").mapInPandas(resolve, "host string, ips array<string>")
    return answers.withColumn("resolved_at", F.lit(stamp).cast("timestamp"))
