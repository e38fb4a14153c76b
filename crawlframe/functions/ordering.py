"""Ranks, running totals and previous-row lookups that never put one whole
group into a single task.

A plain `Window.partitionBy(g).orderBy(o)` sends every row of a group to one
task, so a host holding a third of the data is processed by one core. These
helpers cut each group into ordered pieces, work inside the pieces in
parallel, and carry a small per-piece summary (count, sum, max or last row)
across the pieces of a group:

* `row_index`: 0-based position of every row in its group. The data is range
  sorted by (group, order) across all partitions; after a reliable checkpoint
  a row's position is its partition's offset within the group plus its
  distance from the group's first row in that partition.
* `running_sum` / `running_max` / `previous_row`: pieces are ranges of a
  numeric order column (`piece`, e.g. a time bucket), so no sampling or
  checkpoint is needed. `with_pieces` makes such a column from a time in
  microseconds: hourly ranges, cut finer for the groups whose busiest hour
  holds more than `target_rows` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.functions.sizing import broadcast_if_small
from crawlframe.session import checkpoint_root

# Rows one task may merge for a top-k: a smaller k x partitions uses Spark's
# top-k, a larger one ranks by range instead.
TOP_K_MERGE_ROWS = 2_000_000
# Widest piece: one hour of microseconds.
PIECE_US = 3_600_000_000
# Rows a piece should hold at most, so one task's sort stays small.
PIECE_TARGET_ROWS = 2_000_000


def _key_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on `keys` treating null as an ordinary value."""
    if not keys:
        raise ValueError("a key join needs at least one key")
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def row_index(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], out: str = "row_index") -> DataFrame:
    """Adds `out`, the 0-based position of each row within its group in the
    given order (ties broken arbitrarily). Rows are distributed by range, so
    a hot group spans many tasks."""
    spark = df.sparkSession
    checkpoint_root(spark)
    group_cols = list(group_cols)
    sorted_df = (
        df.orderBy(*[F.col(g) for g in group_cols], *[F.col(o) if isinstance(o, str) else o for o in order_cols])
        .withColumn("__oid", F.monotonically_increasing_id())
        .withColumn("__part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    pieces = sorted_df.groupBy(*group_cols, "__part").agg(F.min("__oid").alias("__first"), F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*group_cols).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("__off", F.coalesce(F.sum("__n").over(w), F.lit(0))).drop("__n")
    # A piece is a (group, partition) pair of the range-sorted data: at most
    # groups + partitions of them, and just the partitions for a global rank.
    side = F.broadcast(pieces) if not group_cols else broadcast_if_small(pieces, derived=True)
    joined = _key_join(sorted_df, side, group_cols + ["__part"])
    return joined.withColumn(out, F.col("__off") + F.col("__oid") - F.col("__first")).drop("__oid", "__part", "__first", "__off")


def first_rows(df: DataFrame, order_cols: Sequence[Column | str], k: int) -> DataFrame:
    """The first `k` rows of `df` in the given order.

    When k times the shuffle partition count is at most `TOP_K_MERGE_ROWS`, Spark's
    top-k runs (each task keeps its best k and one task merges them);
    otherwise rows are ranked with `row_index`, so no task gathers them."""
    k = max(0, int(k))
    if k * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) <= TOP_K_MERGE_ROWS:
        return df.orderBy(*order_cols).limit(k)
    return row_index(df, [], order_cols, out="__first_rank").where(F.col("__first_rank") < F.lit(k)).drop("__first_rank")


def with_pieces(
    df: DataFrame,
    group_cols: Sequence[str],
    ts_us: str,
    out: str = "__piece",
    width: int = PIECE_US,
    target_rows: int = PIECE_TARGET_ROWS,
) -> DataFrame:
    """Adds `out`, a piece number that never decreases with `ts_us` within a
    group: the start of the row's `width`-wide time range, with ranges cut
    into 2^j equal parts for groups whose fullest range has more than
    `target_rows` rows (j just large enough to bring it under the target).

    The hot groups are found with one partial aggregate; there are at most
    (rows / target_rows) of them, so their table is broadcast after a size
    check."""
    group_cols = list(group_cols)
    coarse = F.col(ts_us) - F.pmod(F.col(ts_us), F.lit(width))
    counts = df.groupBy(*group_cols, coarse.alias("__range")).agg(F.count(F.lit(1)).alias("__n"))
    hot = counts.where(F.col("__n") > F.lit(target_rows)).groupBy(*group_cols).agg(F.max("__n").alias("__max"))
    split = F.pow(F.lit(2.0), F.ceil(F.log2(F.col("__max") / F.lit(float(target_rows))))).cast("long")
    hot = broadcast_if_small(hot.select(*group_cols, split.alias("__split")), derived=True)
    joined = _key_join(df, hot, group_cols, how="left")
    w = F.greatest(F.lit(1).cast("long"), F.floor(F.lit(width) / F.coalesce(F.col("__split"), F.lit(1))).cast("long"))
    return joined.withColumn(out, F.col(ts_us) - F.pmod(F.col(ts_us), w)).drop("__split")


def _piece_window(group_cols: Sequence[str], piece: str, order_cols: Sequence[Column | str]):
    return Window.partitionBy(*group_cols, piece).orderBy(*order_cols)


def running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    piece: str,
    value: str,
    out: str,
) -> DataFrame:
    """Adds `out`, the inclusive running sum of `value` within each group in
    the given order. `piece` must be a numeric column that never decreases
    along the order (such as a time bucket); rows are split by it."""
    group_cols = list(group_cols)
    local = df.withColumn(
        "__local", F.sum(value).over(_piece_window(group_cols, piece, order_cols).rowsBetween(Window.unboundedPreceding, 0))
    )
    totals = df.groupBy(*group_cols, piece).agg(F.sum(value).alias("__tot"))
    w = Window.partitionBy(*group_cols).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("__off", F.coalesce(F.sum("__tot").over(w), F.lit(0))).drop("__tot")
    joined = _key_join(local, broadcast_if_small(totals, derived=True), group_cols + [piece])
    return joined.withColumn(out, F.col("__off") + F.col("__local")).drop("__off", "__local")


def running_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    piece: str,
    value: str,
    out: str,
) -> DataFrame:
    """Adds `out`, the inclusive running maximum of `value` within each group
    in the given order, split by the non-decreasing numeric column `piece`."""
    group_cols = list(group_cols)
    local = df.withColumn(
        "__local", F.max(value).over(_piece_window(group_cols, piece, order_cols).rowsBetween(Window.unboundedPreceding, 0))
    )
    tops = df.groupBy(*group_cols, piece).agg(F.max(value).alias("__top"))
    w = Window.partitionBy(*group_cols).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.withColumn("__before", F.max("__top").over(w)).drop("__top")
    joined = _key_join(local, broadcast_if_small(tops, derived=True), group_cols + [piece])
    return joined.withColumn(out, F.greatest(F.col("__before"), F.col("__local"))).drop("__before", "__local")


def previous_row(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    piece: str,
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Adds `prefix + c` for each column `c` of `carry`: its value on the
    previous row of the group in the order `order_cols` (null on the first
    row). Split by the non-decreasing numeric column `piece`."""
    group_cols = list(group_cols)
    w = _piece_window(group_cols, piece, [F.col(o) for o in order_cols])
    local = df
    for c in carry:
        local = local.withColumn(f"__lag_{c}", F.lag(c).over(w))
    local = local.withColumn("__first", F.row_number().over(w) == 1)
    key = F.struct(*[F.col(o) for o in order_cols])
    lasts = df.groupBy(*group_cols, piece).agg(F.max_by(F.struct(*[F.col(c) for c in carry]), key).alias("__last"))
    wp = Window.partitionBy(*group_cols).orderBy(piece)
    lasts = lasts.withColumn("__prev_last", F.lag("__last").over(wp)).drop("__last")
    joined = _key_join(local, broadcast_if_small(lasts, derived=True), group_cols + [piece])
    for c in carry:
        joined = joined.withColumn(
            f"{prefix}{c}", F.when(F.col("__first"), F.col("__prev_last")[c]).otherwise(F.col(f"__lag_{c}"))
        )
    return joined.drop("__first", "__prev_last", *[f"__lag_{c}" for c in carry])
