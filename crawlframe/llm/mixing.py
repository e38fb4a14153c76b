"""Mixing sources to target weights over the course of a training run.

Each source has a weight that moves in a line from `start` to `end`. The
integral of that line sets how many words the mix takes from the source, and
its course sets when: the document that holds the source's n-th word trains at
the time by which the source's cumulative demand reaches n. Sources whose
target exceeds their size are repeated in whole passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.functions.ordering import row_index, running_sum
from crawlframe.functions.sizing import broadcast_if_small
from crawlframe.llm.corpus import text_key, word_count
from crawlframe.session import materialize

# Most times a document may be repeated.
MAX_PASSES = 3
# A source's documents are dealt to this many pieces by hash, so that running
# totals over the largest source spread over many tasks.
PIECES = 4096


def source_targets(sources: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Adds `target` to `sources` (source_size, start, end; one row each).

    The targets share the size of all sources by mean weight. None exceeds
    `max_passes` times its source's size; what that cuts off goes to the other
    sources by weight, until none is above.
    """
    weight = (F.col("start") + F.col("end")) / 2
    cap = F.col("source_size") * max_passes
    rows = sources.withColumn("__w", weight).withColumn("__cap", F.when(weight > 0, cap).otherwise(0).cast("double"))
    rows = rows.withColumn("__full_at", F.when(F.col("__w") > 0, F.col("__cap") / F.col("__w")).otherwise(0.0))
    # In the order in which growing targets meet their caps: words per weight
    # for those not yet full, were all before them full.
    all_rows = Window.partitionBy(F.lit(0))
    order = all_rows.orderBy("__full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("__cap").over(before), F.lit(0.0))
    rows = rows.withColumn("__level", F.try_divide(rest, F.sum("__w").over(order.rowsBetween(0, Window.unboundedFollowing))))
    level = F.max(F.when(F.col("__full_at") > F.col("__level"), F.col("__level"))).over(all_rows)
    target = F.when(F.col("__full_at") > F.col("__level"), level * F.col("__w")).otherwise(F.col("__cap"))
    return rows.withColumn("target", F.coalesce(target, F.lit(0.0))).drop("__w", "__cap", "__full_at", "__level")


def _time_of(share: Column) -> Column:
    """When a source's cumulative demand reaches `share` of its target: the
    inverse of the integral of its weight line, from 0 to 1."""
    start, end = F.col("start"), F.col("end")
    root = start + F.sqrt(F.greatest(start * start + share * (end * end - start * start), F.lit(0.0)))
    return F.least(F.lit(1.0), F.coalesce(F.try_divide(share * (start + end), root), F.lit(0.0)))


def default_schedule(sources: DataFrame) -> DataFrame:
    """Mean weights 1, 2, 3, repeating over the sources by code point, null
    last. Sources of weight 1 fade out, those of weight 3 come in."""
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    weight = ((rank - 1) % 3 + 1).cast("double")
    tilt = (weight - 2) / 2
    return sources.select("*", (weight * (1 - tilt)).alias("start"), (weight * (1 + tilt)).alias("end"))


def mix(docs: DataFrame, schedule: DataFrame | None = None, max_passes: int = MAX_PASSES, seed: int = 7) -> DataFrame:
    """One row per row of `docs` (doc_id, source, text): doc_id, text_key,
    source, size, source_size, target, taken, and `passes`, an array of
    (position, words) for each time the document is trained on.

    `schedule` has source, start and end; sources it lacks get nothing.
    Without one, `default_schedule` holds. A document's size is its number of
    words, 0 for a null text. Documents are taken whole, in a hashed order
    that reruns repeat, but for the one that completes its source's target.
    """
    sizes = docs.select("doc_id", "source", text_key(docs["text"]).alias("text_key"), word_count(docs["text"]).alias("size"))
    order = F.xxhash64(F.lit(seed), "doc_id", "text_key")
    sizes = materialize(sizes.withColumn("__order", order).withColumn("__piece", F.shiftright(order, 52).cast("long")))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if schedule is None:
        sources = default_schedule(sources)
    else:
        given = schedule.select(F.col("source").alias("__source"), "start", "end")
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source").fillna(0.0, ["start", "end"])
    sources = broadcast_if_small(source_targets(sources, max_passes).withColumnRenamed("source", "__source"), derived=True)

    rows = running_sum(sizes, ["source"], ["__order", "doc_id"], "__piece", "size", "__end")
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("__source")))

    def one_pass(p: Column) -> Column:
        begin = p * F.col("source_size") + F.col("__end") - F.col("size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - begin))
        return F.struct(_time_of(F.try_divide(begin + words / 2, F.col("target"))).alias("position"), words.alias("words"))

    passes = F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), lambda p: one_pass(p.cast("long")))
    rows = rows.withColumn("passes", F.filter(passes, lambda x: x["words"] > 0))
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda total, x: total + x["words"])
    return rows.select("doc_id", "text_key", "source", "size", "source_size", "target", taken.alias("taken"), "passes")


def with_places(mixed: DataFrame) -> DataFrame:
    """`mixed` with `places`: where each pass of a document stands in the
    training order, from 0. Passes are sorted by range, in many tasks."""
    mixed = materialize(mixed.withColumn("__row", F.monotonically_increasing_id()))
    passes = row_index(mixed.select("__row", "doc_id", F.inline("passes")), [], ["position", "doc_id", "__row"], out="place")
    places = passes.groupBy("__row").agg(F.sort_array(F.collect_list("place")).alias("places"))
    none = F.array().cast("array<long>")
    return mixed.join(places, "__row", "left").withColumn("places", F.coalesce("places", none)).drop("__row")


def training_order(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of `docs` in training order, repeats included, with `position`
    (0 to 1) and `words`, the number of leading words to train on."""
    taken = mixed.where("taken > 0").select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), "passes")
    taken = broadcast_if_small(taken.dropDuplicates(["__id", "__key"]), derived=True)
    same = docs["doc_id"].eqNullSafe(F.col("__id")) & text_key(docs["text"]).eqNullSafe(F.col("__key"))
    rows = docs.join(taken, same).select(*[docs[c] for c in docs.columns], F.inline("passes"))
    return rows.orderBy("position", "doc_id")
