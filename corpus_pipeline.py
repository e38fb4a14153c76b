"""From crawled documents to a training mix, in five stages.

Each stage takes (spark, docs, table_dir) and returns the documents that it
keeps. `run` writes every stage's result as Parquet to the shared work folder
and reads it for the next, so that a lost executor never repeats a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm import decontamination, jobs, mixing, near_duplicates, pseudonyms, quality
from crawlframe.llm.corpus import corpus_table
from crawlframe.session import new_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    scored = quality.with_quality(docs, jobs.quality_model(spark, docs, table_dir), "__quality")
    return scored.where("__quality >= 0.5").drop("__quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, corpus_table(spark, table_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    changed = pseudonyms.pseudonymise(docs, jobs.PSEUDONYM_KEY)
    return changed.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The training mix in order, repeats included."""
    return mixing.training_order(docs, mixing.mix(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("pseudonyms", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """The training mix of the documents in `table_dir`."""
    docs = corpus_table(spark, table_dir, "documents")
    folder = new_work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, table_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
