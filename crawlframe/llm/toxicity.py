"""Severity of toxic language by cumulative-link ordinal regression.

Features are word stems: the first three to eight letters of each word, so
that inflected and compound forms share them. A text has a stem or not. One
weight per stem is shared by all thresholds between the grades, and a lasso
penalty leaves most weights at zero.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.sizing import broadcast_if_small
from crawlframe.session import materialize, ship_package

# Most labelled documents used for training, and stems that it considers.
TRAINING_ROWS = 20_000
STEMS = 1000
SHORTEST, LONGEST = 3, 8
# A stem is telling when at least this many toxic documents have it, and it is
# this many times as frequent there as in others.
LEAST_DOCUMENTS, LEAST_RATIO = 5, 10.0
# Telling words from which a toxic document has the second and third grade.
GRADES = (3, 8)
LASSO, STEPS, RATE = 0.0005, 400, 0.05

_WORDS = re.compile(r"[^\W\d_]{3,}")


def words(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


def stems(found: set[str]) -> set[str]:
    return {w[:n] for w in found for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def above(self, text: str | None) -> np.ndarray:
        """The chance that the text's grade is above each threshold."""
        starts = {s[:SHORTEST] for s in self.weights}
        likely = {w for w in set(words(text)) if w[:SHORTEST] in starts}
        total = sum(self.weights.get(s, 0.0) for s in sorted(stems(likely)))
        return _logistic(total - np.array(self.thresholds))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _telling_stems(sample: DataFrame) -> dict[str, float]:
    """The most telling stems, by how much more often toxic documents have
    them. Every task counts its own documents, and only counts are shuffled."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"]):
                counts[toxic].update(stems(set(words(text))))
        rows = [(s, n, counts[0][s]) for s, n in counts[1].items()]
        yield pd.DataFrame(rows, columns=["stem", "toxic", "clean"])
        yield pd.DataFrame([(s, 0, n) for s, n in counts[0].items() if s not in counts[1]], columns=["stem", "toxic", "clean"])

    n_toxic, n = sample.agg(F.sum("toxic"), F.count("*")).first()
    counted = sample.select("text", "toxic").mapInPandas(count, "stem string, toxic long, clean long")
    counted = counted.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = F.col("toxic") / n_toxic / ((F.col("clean") + 0.5) / (n - n_toxic))
    best = counted.where(F.col("toxic") >= LEAST_DOCUMENTS).withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO)
    return {r.stem: r.ratio for r in best.orderBy(F.desc(F.col("toxic") * F.log("ratio")), "stem").limit(STEMS).collect()}


def _fit_ordinal(x: np.ndarray, grade: np.ndarray, grades: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds that maximise the likelihood of `grade`,
    by proximal gradient steps with Adam's scaling."""
    shares = np.array([(grade > k).mean() for k in range(grades - 1)])
    thresholds = np.log((1 - shares + 1e-6) / (shares + 1e-6))
    w, rows = np.zeros(x.shape[1]), np.arange(len(x))
    mean, square = np.zeros(len(w) + grades - 1), np.zeros(len(w) + grades - 1)
    for step in range(1, STEPS + 1):
        # Chances that the grade is at most k, with 0 before the first grade.
        most = np.column_stack([np.zeros(len(x)), _logistic(thresholds - (x @ w.astype(x.dtype))[:, None]), np.ones(len(x))])
        high, low = most[rows, grade + 1], most[rows, grade]
        chance = np.maximum(high - low, 1e-9)
        by_row = 1 - high - low
        by_threshold = np.array([
            (np.where(grade == k, -high * (1 - high), 0) + np.where(grade == k + 1, low * (1 - low), 0)) @ (1 / chance)
            for k in range(grades - 1)
        ])
        slope = np.concatenate([by_row.astype(x.dtype) @ x, by_threshold]) / len(x)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        w = w - move[: len(w)]
        w = np.sign(w) * np.maximum(np.abs(w) - RATE * LASSO, 0)
        thresholds = np.sort(thresholds - move[len(w) :])
    return w, thresholds


def fit_severity(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Learn from `labels` (doc_id, toxic 0 or 1) and the texts of `docs`.

    Clean documents have grade 0. Toxic ones are graded 1 to 3 by how many of
    their words have a telling stem. Training uses at most `TRAINING_ROWS`
    labelled documents, picked by a hash of doc_id. Null and contradictory
    labels are left out; without toxic or clean examples nothing is toxic.
    """
    ship_package(docs.sparkSession)
    agreed = labels.groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
    agreed = agreed.where("doc_id is not null and toxic = most and toxic in (0, 1)").select(F.col("doc_id").alias("__id"), "toxic")
    picked = broadcast_if_small(agreed.orderBy(F.xxhash64("__id"), "__id").limit(TRAINING_ROWS), derived=True)
    sample = materialize(docs.select("doc_id", "text").join(picked, F.col("doc_id") == F.col("__id")).select("text", "toxic"))
    if sample.select("toxic").distinct().count() < 2:
        return SeverityModel({}, (50.0,))
    telling = list(_telling_stems(sample))
    place = {s: i for i, s in enumerate(telling)}

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, toxic in zip(frame["text"], frame["toxic"]):
                hits = Counter(words(text))
                have = {w: own for w in hits if (own := stems({w}) & place.keys())}
                rows.append((toxic, sum(hits[w] for w in have), sorted({place[s] for own in have.values() for s in own})))
            yield pd.DataFrame(rows, columns=["toxic", "hits", "stems"])

    found = sample.mapInPandas(find, "toxic int, hits int, stems array<int>").toPandas()
    grade = np.where(found["toxic"] == 1, 1 + np.searchsorted(GRADES, found["hits"], side="right"), 0)
    x = np.zeros((len(found), len(telling)), dtype=np.float32)
    for i, own in enumerate(found["stems"]):
        x[i, own] = 1
    w, thresholds = _fit_ordinal(x, grade, len(GRADES) + 2)
    return SeverityModel({s: float(v) for s, v in zip(telling, w) if v}, tuple(map(float, thresholds)))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, `severity`, the
    expected grade from 0 to 3, `chance` that the text is toxic at all, and
    `toxic`, 1 from a chance of one half. Null and empty texts have no stems."""
    ship_package(docs.sparkSession)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            above = [model.above(text) for text in frame["text"]]
            chance = [float(a[0]) for a in above]
            yield pd.DataFrame(
                {"doc_id": frame["doc_id"], "severity": [float(a.sum()) for a in above], "chance": chance, "toxic": [int(c >= 0.5) for c in chance]}
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(score, "doc_id long, severity double, chance double, toxic int")
