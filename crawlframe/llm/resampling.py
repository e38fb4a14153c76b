"""Drawing the documents that look most like a target collection.

Words and runs of words are hashed to buckets. A bucket's gain is the log of
how much more often the target uses it than the corpus does, and a document's
weight is the sum of its features' gains. Seeded Gumbel noise on the weights
turns "take the highest scores" into a draw without replacement in proportion
to the importance weights.

Texts are featurised a batch at a time: they are joined with a separator that
no word can hold, one regular expression finds the words of all of them, and
runs that would cross from one document into the next are masked by looking up
the words' documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.ordering import row_index
from crawlframe.session import materialize, ship_package

# Letters and digits, and every character beyond ASCII. A to Z are lower-cased.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\0"
BUCKETS = 10_000
# Gains and scores are whole thousandths.
PRECISION = 1000
# Bytes of text joined at a time; one longer text is taken alone.
CHUNK_BYTES = 1 << 20


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in runs of about CHUNK_BYTES, each with its first row."""
    texts = texts.cast(pa.large_string()).cast(pa.large_binary()).fill_null(b"")
    reach = np.cumsum(np.asarray(pa.compute.binary_length(texts), dtype=np.int64))
    at = 0
    while at < len(texts):
        done = reach[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(reach, done + CHUNK_BYTES, side="right")))
        yield at, texts.slice(at, stop - at).to_pylist()
        at = stop


def features(texts: list[bytes], longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... `longest` words: the text of each and its bucket."""
    begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    words, starts = [], []
    for m in WORD.finditer(SEPARATOR.join(texts).lower()):
        words.append(m.group())
        starts.append(m.start())
    owner = np.searchsorted(begins, np.array(starts, dtype=np.int64), side="right") - 1
    hashes = [crc32(w) for w in words]
    for more in range(longest):
        if more:
            hashes = [crc32(b" " + w, h) for h, w in zip(hashes, words[more:])]
        first = owner[: len(hashes)]
        inside = first == owner[more:]
        yield first[inside], np.array(hashes, dtype=np.int64)[inside] % buckets


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts in `docs` each bucket holds."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, texts in _chunks(batch.column(0)):
                for _, bucket in features(texts, longest, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    # As many rows as there are buckets, whatever the input.
    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for bucket, n in rows.collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log of the target's share of each bucket over the corpus's, with one
    added to every count."""
    s_all, t_all, k = int(corpus.sum()), int(target.sum()), len(corpus)
    ratio = [float((t + 1) * (s_all + k)) / float((s + 1) * (t_all + k)) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(PRECISION * math.log(r)) for r in ratio], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row of `docs`."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, found, weight = np.zeros((3, len(batch)), dtype=np.int64)
            for at, texts in _chunks(batch.column(1)):
                rows = slice(at, at + len(texts))
                for more, (owner, bucket) in enumerate(features(texts, longest, len(gains))):
                    n = np.bincount(owner, minlength=len(texts))
                    found[rows] += n
                    words[rows] += n if more == 0 else 0
                    # Sums of whole numbers far below 2**53, so exact.
                    weight[rows] += np.bincount(owner, weights=gains[bucket], minlength=len(texts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, found, weight))], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS, percent: int = 10, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_features, weight,
    score and rank, which is 1, 2, 3, ... for the documents drawn and null for
    all others.

    Features are runs of up to `longest` words. `percent` percent of the
    documents of at least `min_words` words are drawn, the highest scores
    first, then the smaller doc_id. Null and empty texts have no features and
    weigh 0. Rows that share a doc_id share their noise and are drawn each for
    itself. An empty `target` (text) favours rare features. Other columns are
    ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    noise = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    score = F.col("weight") + F.floor(-PRECISION * F.log(-F.log(noise)))
    eligible = F.col("n_words") >= min_words
    scored = materialize(weigh(docs, gains, longest).select("*", score.cast("long").alias("score"), eligible.alias("eligible")))
    drawn = scored.where("eligible").count() * percent // 100
    ranked = row_index(scored, [], [F.col("eligible").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()], out="rank")
    rank = F.when(F.col("rank") < drawn, F.col("rank") + 1)
    return ranked.select("doc_id", "n_features", "weight", "score", rank.cast("long").alias("rank"))
