"""Bloom-filter seen sets with the filter kept as a table.

The filter is cut into blocks of 512 bits, one row each. A URL has one block,
found by hash, and sets its k bits inside it, so a probe joins one row per URL
however large the filter is. Building and merging filters is a `bit_or`
aggregate per block, so filters built on any number of tasks or batches merge
exactly.

Sizes follow the standard optimum: m = ceil(-n ln p / (ln 2)^2) bits, rounded
up to whole blocks, and k = round((m / n) ln 2) hashes for n items at
false-positive rate p. Blocks fill unevenly, which lets the rate of a full
filter exceed p slightly; `expected_rate` says by how much.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.ordering import first_rows
from crawlframe.session import materialize

log = logging.getLogger(__name__)

BLOCK_BITS = 512
WORDS = [f"w{i}" for i in range(BLOCK_BITS // 64)]
# Filters up to this many blocks (128 MiB of bits) are broadcast to probes.
BROADCAST_MAX_BLOCKS = 250_000
FILTER_SCHEMA = "block bigint, " + ", ".join(f"{w} bigint" for w in WORDS)
# A 64-bit hash gives seven places of nine bits.
PLACES = 7


def bloom_size(capacity: int, error_rate: float) -> tuple[int, int]:
    """(m bits, k hashes) for `capacity` items at `error_rate`."""
    m = math.ceil(-capacity * math.log(error_rate) / (math.log(2) ** 2))
    k = max(1, round((m / capacity) * math.log(2)))
    return m, k


def block_count(m: int) -> int:
    return (m + BLOCK_BITS - 1) // BLOCK_BITS


def expected_rate(n: int, m: int, k: int) -> float:
    """The false-positive rate of a filter that holds `n` items: the mean over
    blocks, whose loads follow a Poisson distribution."""
    load = n / block_count(m)
    most = int(load + 12 * math.sqrt(load) + 12)
    chance = (math.exp(i * math.log(load) - load - math.lgamma(i + 1)) if load else float(i == 0) for i in range(most))
    return sum(c * (1 - (1 - 1 / BLOCK_BITS) ** (k * i)) ** k for i, c in enumerate(chance))


def _with_bits(urls: DataFrame, m: int, k: int) -> DataFrame:
    """Adds `__block` and, as `__w0`, `__w1`, ..., the bits of each row's url."""
    hashes = {f"__h{i}": F.xxhash64(F.lit(0x5EED2 + i), "url") for i in range((k - 1) // PLACES + 1)}
    places = [f"(shiftrightunsigned(__h{i // PLACES}, {9 * (i % PLACES)}) & {BLOCK_BITS - 1})" for i in range(k)]

    def word(j: int) -> Column:
        bits = (f"shiftleft(CAST(shiftright({p}, 6) = {j} AS BIGINT), CAST({p} & 63 AS INT))" for p in places)
        return F.expr(" | ".join(bits))

    block = F.pmod(F.xxhash64(F.lit(0x5EED1), "url"), F.lit(block_count(m)))
    hashed = urls.withColumns({"__block": block, **hashes})
    return hashed.withColumns({f"__{w}": word(j) for j, w in enumerate(WORDS)}).drop(*hashes)


def build_filter(urls: DataFrame, m: int, k: int) -> DataFrame:
    """The filter table of the `url` column of `urls`."""
    bits = _with_bits(urls.select("url"), m, k)
    return bits.groupBy(F.col("__block").alias("block")).agg(*[F.bit_or(f"__{w}").alias(w) for w in WORDS])


def merge_filters(*filters: DataFrame) -> DataFrame:
    out = filters[0]
    for f in filters[1:]:
        out = out.unionByName(f)
    return out.groupBy("block").agg(*[F.bit_or(w).alias(w) for w in WORDS])


def probe(candidates: DataFrame, bloom: DataFrame, m: int, k: int) -> DataFrame:
    """Adds `present`: whether the filter reports each candidate row's url.

    The filter is broadcast when its block count (known from m) is small;
    otherwise candidates and blocks are joined by block, one row each."""
    side = bloom.select(F.col("block").alias("__at"), *[F.col(w).alias(f"__f{w}") for w in WORDS])
    side = F.broadcast(side) if block_count(m) <= BROADCAST_MAX_BLOCKS else side
    joined = _with_bits(candidates, m, k).join(side, F.col("__block") == F.col("__at"), "left")
    held = F.lit(True)
    for w in WORDS:
        held = held & (F.col(f"__f{w}").bitwiseAND(F.col(f"__{w}")) == F.col(f"__{w}"))
    return joined.select(*[candidates[c] for c in candidates.columns], F.coalesce(held, F.lit(False)).alias("present"))


class BloomSeen:
    """A seen set of fixed size: admits URLs that its filter doesn't report,
    up to its capacity. It never admits a URL twice but refuses a few new
    ones, and every new one once it is full."""

    def __init__(self, spark: SparkSession, capacity: int, error_rate: float, bloom: DataFrame | None = None, admitted: int = 0):
        self.capacity = int(capacity)
        self.m, self.k = bloom_size(self.capacity, error_rate)
        self.bloom = bloom if bloom is not None else spark.createDataFrame([], FILTER_SCHEMA)
        self.admitted = int(admitted)
        self.warned = False

    def unseen(self, candidates: DataFrame, order: Sequence[str]) -> DataFrame:
        """The rows of `candidates` (distinct urls) to admit. Where they exceed
        the room left, the first in `order` get it."""
        room = self.capacity - self.admitted
        passed = materialize(probe(candidates, self.bloom, self.m, self.k).where(~F.col("present")).drop("present"))
        if passed.count() <= room:
            return passed
        if not self.warned:
            log.warning("Bloom filter is full at %d URLs: new URLs are refused from now on", self.capacity)
            self.warned = True
        return materialize(first_rows(passed, order, room))

    def add(self, urls: DataFrame) -> None:
        """Puts admitted URLs into the filter."""
        self.admitted += urls.count()
        self.bloom = materialize(merge_filters(self.bloom, build_filter(urls, self.m, self.k)))


def bloom_dedup(
    feed: DataFrame,
    capacity: int = 100_000,
    error_rate: float = 0.01,
    batches: int = 8,
    bloom: DataFrame | None = None,
    admitted_before: int = 0,
) -> tuple[DataFrame, DataFrame, int]:
    """Admits first occurrences of feed urls (by feed_seq) against a Bloom
    filter, batch by batch.

    Candidates are the first occurrence of each url. In feed_seq batches,
    candidates the filter reports present are refused (false positives: the
    filter never misses an admitted url), the rest are admitted in order up
    to the capacity, and the batch's urls join the filter. Returns
    (admitted rows url/feed_seq, filter table, refused new urls).
    """
    seen = BloomSeen(feed.sparkSession, capacity, error_rate, bloom, admitted_before)
    firsts = materialize(feed.groupBy("url").agg(F.min("feed_seq").alias("feed_seq")))
    lo, hi, total = firsts.agg(F.min("feed_seq"), F.max("feed_seq"), F.count(F.lit(1))).first()
    out = firsts.limit(0)
    step = (hi - lo) // max(1, batches) + 1 if total else 0
    for i in range(max(1, batches) if total else 0):
        if seen.admitted >= seen.capacity:
            break
        batch = firsts.where(F.col("feed_seq").between(lo + i * step, lo + (i + 1) * step - 1))
        took = seen.unseen(batch, ["feed_seq"])
        seen.add(took)
        out = out.unionByName(took)
    return out, seen.bloom, total - (seen.admitted - int(admitted_before))
