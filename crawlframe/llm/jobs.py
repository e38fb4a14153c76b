"""Jobs over the corpus tables of a folder: `documents` (doc_id, text, source),
`labels` (doc_id, quality, toxic), `benchmark` (item_id, text), `pages`
(page_id, url) and `embeddings` (vec_id, embedding, label)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm import (
    decontamination,
    fingerprints,
    mixing,
    near_duplicates,
    pseudonyms,
    quality,
    resampling,
    secret_scan,
    token_counts,
    toxicity,
    url_filter,
    vector_codes,
    vector_duplicates,
)
from crawlframe.llm.corpus import corpus_table

# Stands in for the secret key that a deployment passes to `pseudonymise`.
PSEUDONYM_KEY = "example-key"

URL_RULES = [
    url_filter.Rule("net", "/", allow=False),
    url_filter.Rule("example.net", "/en/", allow=True),
    url_filter.Rule("example.com", "/de/", allow=False),
    url_filter.Rule("org", "/fr/", allow=True),
]


def held_out() -> Column:
    """A third of the labelled documents, never used for training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def quality_model(spark: SparkSession, docs: DataFrame, table_dir: str) -> quality.RuleModel:
    labels = corpus_table(spark, table_dir, "labels").where(~held_out())
    return quality.fit_rules(docs, labels.select("doc_id", F.col("quality").alias("label")))


def mixed_sources_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """How often each document trains, and its places in the training order, so
    that sources meet their target weights."""
    return mixing.with_places(mixing.mix(corpus_table(spark, table_dir, "documents")))


def near_duplicates_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each to keep."""
    return near_duplicates.near_duplicates(corpus_table(spark, table_dir, "documents"))


def quality_scores_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quality of every document, learnt from two thirds of the labels."""
    docs = corpus_table(spark, table_dir, "documents")
    scored = quality.with_quality(docs.select("doc_id", "text"), quality_model(spark, docs, table_dir), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secrets_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.scan_secrets(corpus_table(spark, table_dir, "documents"))


def pseudonyms_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document with personal data replaced, and what was replaced."""
    docs = corpus_table(spark, table_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, PSEUDONYM_KEY, values="replaced")


def benchmark_leaks_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(corpus_table(spark, table_dir, "documents"), corpus_table(spark, table_dir, "benchmark"))


def token_counts_job(spark: SparkSession, table_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document before and after personal data is replaced.

    Only the parts that the pseudonyms touch are encoded again; `encoded` is
    their number of characters. `vocabulary` is a file of token ranks, by
    default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    ranks = token_counts.read_ranks(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = corpus_table(spark, table_dir, "documents").select("doc_id", "text", F.col("text").alias("old"))
    docs = pseudonyms.pseudonymise(docs, PSEUDONYM_KEY, values="replaced")
    counts = token_counts.recounted(F.col("old"), F.col("text"), F.col("replaced"), ranks)
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def toxicity_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The severity of toxic language in every document, learnt from two
    thirds of the labels."""
    docs = corpus_table(spark, table_dir, "documents")
    labels = corpus_table(spark, table_dir, "labels").where(~held_out())
    return toxicity.score_severity(docs, toxicity.fit_severity(docs, labels))


def url_verdicts_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether to crawl each page's URL again, by rule or by model."""
    pages = corpus_table(spark, table_dir, "pages").select("page_id", "url")
    model = url_filter.fit_urls(url_filter.label_by_words(pages))
    return url_filter.judge_urls(pages, URL_RULES, model).drop("url")


def vector_duplicates_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return vector_duplicates.near_duplicate_vectors(corpus_table(spark, table_dir, "embeddings"))


def vector_codes_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every embedding as eight numbers of codebook entries."""
    return vector_codes.encode_vectors(corpus_table(spark, table_dir, "embeddings"))


def fingerprints_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit."""
    return fingerprints.fingerprint_edits(corpus_table(spark, table_dir, "documents"))


def resampled_documents_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return resampling.resample(corpus_table(spark, table_dir, "documents"), corpus_table(spark, table_dir, "benchmark"))
