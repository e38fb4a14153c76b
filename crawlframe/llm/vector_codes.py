"""Short codes for embeddings by product quantisation in exact integers.

Vectors are cut into equal parts, and each part is replaced by the number of
its nearest entry in the codebook of that part's position. Codebooks are
refined over a fixed number of rounds, so a rerun gives the same codes.

Most distances are never computed. A few entries of the first codebook, far
from each other, are the pivots of a position. Distances from parts to pivots
are computed once and stored. In a round, the distances from pivots to entries
bound the distance between a part and an entry from below: it is at least the
difference of their distances to any pivot. Entries are tried in the order of
that bound, until it exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.sizing import broadcast_if_small
from crawlframe.session import materialize, new_work_dir, ship_package

PARTS = 8
ENTRIES = 16
ROUNDS = 6
PIVOTS = 4
# A component x becomes floor(SCALE * x), at most LARGEST from 0, so that
# squared distances fit 64 bits.
SCALE = 4096
LARGEST = 1 << 26
# Stored distances are rounded; bounds are lowered by this share of them.
ROUNDING = 1e-6


def _points(vectors: pa.Array | pa.ChunkedArray, parts: int) -> np.ndarray:
    """Vectors of one length as integers, by row, part and position. A last
    part that would be shorter is filled up with zeros."""
    flat = np.asarray(vectors.flatten() if isinstance(vectors, pa.Array) else vectors.combine_chunks().flatten(), dtype=np.float64)
    whole = np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1)
    return np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts))).reshape(len(vectors), parts, -1)


def choose_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Entries far from each other, beginning with the first."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(np.square(entries[:, None] - entries[chosen]).sum(axis=2).min(axis=1).argmax()))
    return entries[chosen]


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances from each point (row) to each of a few others."""
    return np.stack([np.sqrt(np.square(points - o).sum(axis=1)) for o in others], axis=1)


def nearest(points: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point, the smaller number among equals, its
    squared distance, and how many distances that took."""
    between = distances(entries, pivots)
    least = np.zeros((len(points), len(entries)))
    for p in range(len(pivots)):
        a, b = to_pivots[:, p, None].astype(np.float64), between[None, :, p]
        np.maximum(least, np.abs(a - b) - ROUNDING * (a + b), out=least)
    order = np.argsort(least, axis=1, kind="stable")
    best = np.full(len(points), np.iinfo(np.int64).max)
    found = np.full(len(points), len(entries))
    tried = np.zeros(len(points), dtype=np.int64)
    asking = np.arange(len(points))
    for column in order.T:
        asking = asking[np.square(least[asking, column[asking]]) <= best[asking]]
        if not len(asking):
            break
        entry = column[asking]
        exact = np.square(points[asking] - entries[entry]).sum(axis=1)
        closer = (exact < best[asking]) | ((exact == best[asking]) & (entry < found[asking]))
        best[asking[closer]], found[asking[closer]] = exact[closer], entry[closer]
        tried[asking] += 1
    return found, best, tried


def _assigned(batch: pa.RecordBatch, pivots: list[np.ndarray], books: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each part position: the points, and what `nearest` says of them."""
    parts = len(books)
    points = np.asarray(batch.column("points").flatten()).astype(np.int64).reshape(len(batch), parts, -1)
    to_pivots = np.asarray(batch.column("to_pivots").flatten()).reshape(len(batch), parts, -1)
    for p in range(parts):
        yield points[:, p], *nearest(points[:, p], to_pivots[:, p], pivots[p], books[p])


def _refined(stored: DataFrame, pivots: list[np.ndarray], books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry becomes the mean of the parts
    nearest to it, rounded down; an entry without parts stays."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            for p, (points, entry, _, _) in enumerate(_assigned(batch, pivots, books)):
                sums[p, :, :width] += (entry == np.arange(entries)[:, None]).astype(np.int64) @ points
                sums[p, :, width] += np.bincount(entry, minlength=entries)
        cell = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(sums.ravel()[cell])], ["cell", "total"])

    # As many rows as the codebooks have numbers, whatever the input.
    rows = stored.select("points", "to_pivots").mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
    sums = np.zeros((parts, entries, width + 1), dtype=np.int64)
    for cell, total in rows.collect():
        sums.ravel()[cell] = total
    count = sums[:, :, width:]
    return np.where(count > 0, sums[:, :, :width] // np.maximum(count, 1), books)


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """One row per vector of `vectors` (vec_id, embedding, label): vec_id, code
    (two hex digits a part), error (squared distance to what the code stands
    for), label_error (errors of all rows with the same label, nulls together),
    codebooks_sha256 (all entries in order) and tried, the distances computed
    of parts * entries.

    The first codebooks are the parts of the rows with the smallest vec_ids.
    Rows are left out if their vector is null or empty, holds null or
    non-finite components, or has another length than that of the smallest
    vec_id left. Components beyond +-16,384 count as that. Repeated rows count
    as often as they come. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "embedding", "label").where(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))
    order = [F.col("vec_id").asc_nulls_last(), F.col("embedding")]
    first = kept.orderBy(*order).limit(1).select(F.size("embedding")).first()
    schema = "vec_id long, code string, error long, label_error long, codebooks_sha256 string, tried long"
    if first is None:
        return spark.createDataFrame([], schema)
    kept = kept.where(F.size("embedding") == first[0])
    start = kept.orderBy(*order).limit(entries).select("embedding").toArrow().column(0)
    books = _points(start, parts).transpose(1, 0, 2)
    pivots = [choose_pivots(book, PIVOTS) for book in books]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _points(batch.column("embedding"), parts)
            to_pivots = np.stack([distances(points[:, p], pivots[p]) for p in range(parts)], axis=1)
            lists = [
                pa.array(list(points.reshape(len(batch), -1).astype(np.int32)), pa.list_(pa.int32())),
                pa.array(list(to_pivots.reshape(len(batch), -1).astype(np.float32)), pa.list_(pa.float32())),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *lists], ["vec_id", "label", "points", "to_pivots"])

    ids = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.select("vec_id", "label").schema)
    path = new_work_dir(spark, "vector-codes")
    kept.mapInArrow(measure, f"{ids}, points array<int>, to_pivots array<float>").write.parquet(path)
    stored = spark.read.parquet(path)

    for _ in range(rounds):
        before, books = books, _refined(stored, pivots, books)
        if (before == books).all():
            break

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, entry, error, tried = zip(*_assigned(batch, pivots, books))
            codes = [bytes(row).hex() for row in np.stack(entry, axis=1).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(sum(error)), pa.array(sum(tried))],
                ["vec_id", "label", "code", "error", "tried"],
            )

    coded = materialize(stored.mapInArrow(encode, f"{ids}, code string, error long, tried long"))
    totals = coded.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    rows = coded.join(broadcast_if_small(totals, derived=True), F.col("label").eqNullSafe(F.col("__label")))
    return rows.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"), "tried")
