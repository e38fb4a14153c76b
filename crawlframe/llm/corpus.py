"""Reading the corpus tables and applying row decisions to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.sizing import broadcast_if_small

# A word is a maximal run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Words in `text`; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_key(text: Column) -> Column:
    """A key that tells apart rows which share a doc_id but not their text."""
    return F.xxhash64(text)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` without the rows listed in `dropped` (doc_id, text_key).

    The list is broadcast while it is small; beyond that both sides shuffle.
    Rows whose doc_id is null are never dropped.
    """
    d = broadcast_if_small(dropped.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).distinct(), derived=True)
    return docs.join(d, (docs["doc_id"] == d["__id"]) & (text_key(docs["text"]) == d["__key"]), "left_anti")
