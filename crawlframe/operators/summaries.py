"""Reports answered from stored summaries instead of the fetch log.

* `LatencySummaries` keeps a quantile sketch of request durations per hour and
  label set. Sketches merge, so any span of hours has its percentiles, and a
  late line only adds to the hour that it belongs to.
* `UrlSummaries` keeps a sketch of the URLs that each run fetched. Two of them
  tell how many URLs the runs share and how many only one has.

Log lines come in batches. A batch adds its own rows and rewrites nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators.metrics import LABELS, attempts, floor_to
from crawlframe.session import materialize
from crawlframe.sources.summaries import SummaryTable

HOUR_US = 3_600_000_000
# Size of a latency sketch: ranks are off by about 0.2%, for 35 kB at most.
LATENCY_K = 1600
# A URL sketch is exact up to 2^15 URLs; beyond, counts are off by about 0.6%.
URLS_LG_K = 15
# Runs are compared in squares of this many groups a side.
RUN_GROUPS = 8


def _percentiles(rows: DataFrame, keys: list[Column | str]) -> DataFrame:
    merged = rows.groupBy(*keys).agg(
        F.sum("count").alias("count"), F.sum("timed").alias("timed"), F.kll_merge_agg_double("sketch", LATENCY_K).alias("sketch"),
        F.max("own").alias("own"),
    )
    quantiles = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)))
    found = merged.where("own").withColumn("__q", F.when(F.col("timed") > 0, quantiles))
    return found.withColumns({name: F.col("__q")[i] for i, name in enumerate(("p50", "p90", "p99"))})


class LatencySummaries:
    """Request durations per hour (UTC, by finished_at), mode, dns_cache and
    workers. An attempt counts once, however often its line is delivered and
    in whichever batches. Attempts without an end are left out; those without
    a duration count but have no part in the percentiles."""

    def __init__(self, spark: SparkSession, path: str):
        self.sketches = SummaryTable(spark, f"{path}/sketches")
        self.known = SummaryTable(spark, f"{path}/attempts")

    def add(self, batch: str, lines: DataFrame) -> None:
        hour = floor_to(F.unix_micros("finished_at"), HOUR_US)
        new = attempts(lines.where("finished_at is not null")).select("attempt_id", hour.alias("hour"), *LABELS, "duration")
        earlier = self.known.read(without=batch)
        if earlier is not None:
            # Copies of a line end in the same hour, so only the hours of this
            # batch are looked up.
            new = materialize(new)
            first, last = new.agg(F.min("hour"), F.max("hour")).first()
            new = new.join(earlier.where(F.col("hour").between(first, last)), ["hour", "attempt_id"], "left_anti")
        new = materialize(new)
        timed = F.col("duration").isNotNull() & ~F.isnan("duration")
        self.sketches.add(batch, new.groupBy("hour", *LABELS).agg(
            F.count("*").alias("count"), F.count_if(timed).alias("timed"),
            F.kll_sketch_agg_double(F.when(timed, F.col("duration")), LATENCY_K).alias("sketch"),
        ))
        self.known.add(batch, new.select("hour", "attempt_id").sortWithinPartitions("hour"))

    def _stored(self) -> DataFrame:
        stored = self.sketches.read()
        if stored is None:
            raise ValueError("no log lines were added yet")
        return stored

    def rolling(self, hours: int = 24) -> DataFrame:
        """hour, labels, count, p50, p90 and p99 of the `hours` hours that end
        with each hour in which the label set has an attempt."""
        covering = F.sequence(F.col("hour"), F.col("hour") + (hours - 1) * HOUR_US, F.lit(HOUR_US))
        rows = self._stored().withColumn("until", F.explode(covering)).withColumn("own", F.col("until") == F.col("hour"))
        return _percentiles(rows, ["until", *LABELS]).select(F.timestamp_micros("until").alias("hour"), *LABELS, "count", "p50", "p90", "p99")

    def between(self, start: Column, end: Column) -> DataFrame:
        """Labels, count, p50, p90 and p99 of the hours from `start` up to,
        but not including, `end`."""
        rows = self._stored().where((F.col("hour") >= F.unix_micros(start)) & (F.col("hour") < F.unix_micros(end)))
        return _percentiles(rows.withColumn("own", F.lit(True)), list(LABELS)).select(*LABELS, "count", "p50", "p90", "p99")


class UrlSummaries:
    """The distinct URLs of every run, whatever the outcome of the fetches."""

    def __init__(self, spark: SparkSession, path: str):
        self.sketches = SummaryTable(spark, path)

    def add(self, batch: str, lines: DataFrame) -> None:
        # Sketches skip empty strings, which a prefix prevents.
        url = F.concat(F.lit("="), "url")
        self.sketches.add(batch, lines.where("run_id is not null").groupBy("run_id").agg(F.theta_sketch_agg(url, URLS_LG_K).alias("urls")))

    def overlaps(self) -> DataFrame:
        """run_a, run_b, both, only_a and only_b for every two runs, run_a
        being the smaller. Each run is sent to the squares of its group only,
        where it meets every other run once."""
        stored = self.sketches.read()
        if stored is None:
            raise ValueError("no log lines were added yet")
        runs = materialize(stored.groupBy("run_id").agg(F.theta_union_agg("urls", URLS_LG_K).alias("urls")))
        other = F.explode(F.sequence(F.lit(0), F.lit(RUN_GROUPS - 1)))
        runs = runs.withColumn("group", F.pmod(F.xxhash64("run_id"), F.lit(RUN_GROUPS)).cast("int")).withColumn("other", other)
        runs = runs.select("run_id", "urls", "group", F.least("group", "other").alias("x"), F.greatest("group", "other").alias("y"))
        b = runs.select(*[F.col(c).alias(f"{c}_b") for c in runs.columns])
        meet = (F.col("x") == F.col("x_b")) & (F.col("y") == F.col("y_b")) & (F.col("run_id") < F.col("run_id_b"))
        pairs = runs.join(b, meet & ((F.col("group") != F.col("group_b")) | (F.col("x") == F.col("y"))))
        return pairs.select(
            F.col("run_id").alias("run_a"), F.col("run_id_b").alias("run_b"),
            F.theta_sketch_estimate(F.theta_intersection("urls", "urls_b")).alias("both"),
            F.theta_sketch_estimate(F.theta_difference("urls", "urls_b")).alias("only_a"),
            F.theta_sketch_estimate(F.theta_difference("urls_b", "urls")).alias("only_b"),
        )
