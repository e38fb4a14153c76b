"""Skew-proof ranks and running totals equal plain window functions."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from crawlframe.functions.ordering import previous_row, row_index, running_max, running_sum, with_pieces

ROWS = st.lists(st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(0, 7_200_000_000), st.integers(-5, 5)),
                min_size=1, max_size=60)


def _df(spark, rows):
    data = [(g, ts, i, v) for i, (g, ts, v) in enumerate(rows)]
    return spark.createDataFrame(data, "g string, ts long, id long, v long")


@settings(max_examples=6, deadline=None)
@given(ROWS)
def test_running_totals_equal_windows(spark, rows):
    df = _df(spark, rows)
    # A tiny target makes every group "hot", so pieces are cut finer.
    pieced = with_pieces(df, ["g"], "ts", target_rows=2)
    order = [F.col("ts"), F.col("id")]
    got = running_sum(pieced, ["g"], order, "__piece", "v", "s")
    got = running_max(got, ["g"], order, "__piece", "v", "m")
    got = previous_row(got, ["g"], ["ts", "id"], "__piece", ["id"])
    w = Window.partitionBy("g").orderBy(*order)
    want = df.select(
        "id", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("m"), F.lag("id").over(w).alias("prev_id"),
    )
    assert sorted(got.select("id", "s", "m", "prev_id").collect()) == sorted(want.collect())


@settings(max_examples=4, deadline=None)
@given(ROWS)
def test_row_index_equals_row_number(spark, rows):
    df = _df(spark, rows).repartition(3)
    got = row_index(df, ["g"], ["ts", "id"], out="r").select("id", "r")
    w = Window.partitionBy("g").orderBy("ts", "id")
    want = df.select("id", (F.row_number().over(w) - 1).alias("r"))
    assert sorted(got.collect()) == sorted(want.collect())
