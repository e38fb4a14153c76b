"""Near-duplicate documents by HyperMinHash sketches.

1. `sketch`: each document's word shingles go to 96 buckets by hash. A bucket
   keeps its smallest value as a leading-zero count and ten mantissa bits.
2. Documents with equal shingle sets form a class; one row stands for each.
3. Registers are banded four by four. In each band bucket the smallest doc_id
   is the head, and the bucket's other members join the head's star. Two
   documents at the threshold share no bucket with a chance of 1 in 10,000.
4. Stars are cut into cells of bounded size. In a cell, pairs whose
   collision-corrected Jaccard estimate is near the threshold are confirmed on
   their full shingle sets. A cell yields only links that join two groups.
5. In a star of several cells, members outside its largest group are compared
   with all its cells, so no link between groups is lost however large a group
   of copies is.
6. Components of the links are the groups of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.sizing import broadcast_if_small
from crawlframe.llm.components import connected_components
from crawlframe.llm.corpus import text_key, without
from crawlframe.llm.shingles import mix, shingle_sets
from crawlframe.session import materialize, ship_package

BUCKETS = 96
BAND = 4
MANTISSA_BITS = 10
# Estimates this far below the threshold are still confirmed: five standard
# deviations of a 96-register estimate at 0.75.
ESTIMATE_MARGIN = 0.22
# Most members and shingles of one cell.
CELL_MEMBERS = 256
CELL_SHINGLES = 1_000_000

_EMPTY = np.uint64(2**64 - 1)
# For each bucket, the order in which an empty one borrows from the others.
_BORROW = np.stack([np.argsort(mix(np.arange(BUCKETS, dtype=np.uint64) + np.uint64(BUCKETS * j))) for j in range(BUCKETS)])


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty shingle set: one uint16 per bucket."""
    low = np.full(BUCKETS, _EMPTY)
    value = mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)) - np.uint64(1)
    np.minimum.at(low, ((shingles >> np.uint64(32)) * np.uint64(BUCKETS) >> np.uint64(32)).astype(np.int64), value)
    filled = low != _EMPTY
    if not filled.all():
        low = np.where(filled, low, low[_BORROW[np.arange(BUCKETS), filled[_BORROW].argmax(axis=1)]])
    zeros = np.minimum(53 - np.frexp((low >> np.uint64(11)).astype(np.float64))[1], 53).astype(np.uint64)
    mantissa = (low << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    return (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)


def estimate(equal: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the number of equal registers, less those that
    unrelated sets of these sizes are expected to share by chance."""
    chance = 0.7213 / (1 << MANTISSA_BITS) * size * sizes / np.square(size + sizes.astype(np.float64))
    return (equal / BUCKETS - chance) / (1 - chance)


def sketch(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_a, set_b, bands) of every row.

    `set_a` and `set_b` identify the shingle set; `bands` holds the registers,
    four to a number, and is null for a text without words.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, a, b, bands = [], [], [], []
            for s in shingle_sets(batch.column(2)):
                sizes.append(len(s))
                a.append(int(np.sum(s, dtype=np.uint64).astype(np.int64)))
                b.append(int(np.sum(mix(s), dtype=np.uint64).astype(np.int64)))
                bands.append(registers(s).view(np.int64) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "set_a", "set_b", "bands"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), text_key(docs["text"]).alias("text_key"), docs["text"].alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_key long, n_shingles long, set_a long, set_b long, bands array<long>")


def _stars(classes: DataFrame) -> DataFrame:
    """(head, doc_id, text_key, n_shingles, cells): the members of every star,
    and the number of cells it is cut into."""
    banded = classes.select("doc_id", "text_key", "n_shingles", F.posexplode("bands").alias("band", "value"))
    heads = banded.groupBy("band", "value").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    heads = broadcast_if_small(heads, derived=True)
    stars = materialize(banded.join(heads, ["band", "value"]).select("head", "doc_id", "text_key", "n_shingles").distinct())
    sized = stars.groupBy("head").agg(
        F.ceil(F.greatest(F.count("*") / CELL_MEMBERS, F.sum("n_shingles") / CELL_SHINGLES)).cast("int").alias("cells")
    )
    large = broadcast_if_small(sized.where("cells > 1"), derived=True)
    return materialize(stars.join(large, "head", "left").withColumn("cells", F.coalesce("cells", F.lit(1))))


def _cell_links(members: DataFrame, docs: DataFrame, threshold: int) -> DataFrame:
    """(a, b): confirmed links that join groups inside the cells of `members`.

    `members` has head, cell, doc_id, text_key, the group each document is
    known to be in, and whether to compare it with the whole cell (`asks`);
    null leaves that to the cell: all that its head's group does not hold.
    """
    members = broadcast_if_small(members)
    texts = docs.select(F.col("doc_id").alias("__id"), text_key(docs["text"]).alias("__key"), F.col("text").alias("__text"))
    rows = texts.join(members, (F.col("__id") == members["doc_id"]) & (F.col("__key") == members["text_key"]))
    rows = rows.select("head", "cell", "doc_id", "group", "asks", F.col("__text").alias("text"))
    ship_package(docs.sparkSession)

    def run(cell: pa.Table) -> pa.Table:
        return pa.table(dict(zip("ab", _link(cell, threshold))), schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return rows.groupBy("head", "cell").applyInArrow(run, "a long, b long")


def _link(cell: pa.Table, threshold: int) -> tuple[list[int], list[int]]:
    ids = cell.column("doc_id").to_numpy()
    sets = [s for chunk in cell.column("text").chunks for s in shingle_sets(chunk)]
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([registers(s) for s in sets])
    group = cell.column("group").to_numpy().copy()
    head = int(np.argmin(ids))
    asks = cell.column("asks").to_pylist()
    order = [head, *(i for i in range(len(ids)) if i != head)]
    a, b = [], []
    for q in order:
        if asks[q] is False or (asks[q] is None and q != head and group[q] == group[head]):
            continue
        near = estimate((sketches == sketches[q]).sum(axis=1), sizes[q], sizes) >= threshold / 100 - ESTIMATE_MARGIN
        for c in np.flatnonzero(near & (group != group[q])):
            if group[c] == group[q]:
                continue
            common = len(np.intersect1d(sets[q], sets[c], assume_unique=True))
            if 100 * common >= threshold * (sizes[q] + sizes[c] - common):
                a.append(int(ids[q]))
                b.append(int(ids[c]))
                group[group == group[c]] = group[q]
    return a, b


def _links(classes: DataFrame, docs: DataFrame, threshold: int) -> DataFrame:
    """(a, b): links that join all documents of a group of near duplicates."""
    stars = _stars(classes)
    own = F.pmod(F.xxhash64("doc_id"), F.col("cells")).cast("int")
    every = F.sequence(F.lit(0), F.col("cells") - 1)
    members = stars.withColumn("cell", F.explode(F.when(F.col("doc_id") == F.col("head"), every).otherwise(F.array(own))))
    members = members.select("head", "cell", "doc_id", "text_key", F.col("doc_id").alias("group"), F.lit(None).cast("boolean").alias("asks"))
    links = materialize(_cell_links(members, docs, threshold))

    large = stars.where("cells > 1")
    if large.isEmpty():
        return links
    known = broadcast_if_small(connected_components(links), derived=True)
    large = materialize(large.join(known, F.col("doc_id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "doc_id")))
    main = large.groupBy("head", "group").agg(F.count("*").alias("n")).groupBy("head").agg(
        F.max_by("group", "n").alias("main"), (F.sum("n") - F.max("n")).alias("outside")
    )
    main = main.where("outside > 0").withColumn("parts", F.ceil(F.col("outside") / CELL_MEMBERS).cast("int"))
    large = large.join(broadcast_if_small(main, derived=True), "head")
    part = F.pmod(F.xxhash64("text_key"), F.col("parts")).cast("int")
    asked = large.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), own.alias("at"), F.lit(False).alias("asks"))
    asking = large.where("group != main").select("*", part.alias("part"), F.explode(every).alias("at"), F.lit(True).alias("asks"))
    both = asked.unionByName(asking).select(
        "head", (F.col("at") * F.col("parts") + F.col("part")).alias("cell"), "doc_id", "text_key", "group", "asks"
    )
    return links.unionByName(materialize(_cell_links(materialize(both), docs, threshold)))


def near_duplicates(docs: DataFrame, threshold: int = 75) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, text_key, n_shingles,
    component_id and kept.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of at least `threshold` percent. `component_id` is the smallest
    doc_id reachable by links, and `kept` marks the document that bears it.
    Empty and null texts are linked with nothing. Rows that share a doc_id
    count as one document. A row without a doc_id is kept and has no
    component. Other columns of `docs` are ignored.
    """
    rows = materialize(sketch(docs))
    key = ["set_a", "set_b", "n_shingles"]
    classes = rows.where("doc_id is not null and n_shingles > 0").groupBy(*key, "bands").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.count("*").alias("copies")
    )
    classes = materialize(classes.select(*key, "bands", "first.*", "copies"))
    found = connected_components(_links(classes, docs, threshold))
    grouped = classes.join(broadcast_if_small(found, derived=True), F.col("doc_id") == F.col("node"), "left")
    grouped = grouped.where("copies > 1 or component is not null").select(*key, F.coalesce("component", "doc_id").alias("component"))
    joined = rows.join(broadcast_if_small(grouped, derived=True), key, "left")
    component = F.coalesce("component", "doc_id")
    return joined.select(
        "doc_id", "text_key", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, threshold: int = 75) -> DataFrame:
    """`docs` with one document left of each group of near duplicates. Exact
    repeats of a row count as one document."""
    decided = materialize(near_duplicates(docs, threshold))
    left = without(docs, decided.where(~F.col("kept")))
    repeated = decided.where("kept and doc_id is not null").groupBy("doc_id", "text_key").agg(F.count("*").alias("n")).where("n > 1")
    repeated = materialize(repeated.select("doc_id", "text_key"))
    if repeated.isEmpty():
        return left
    again = left.join(broadcast_if_small(repeated.select(F.col("doc_id").alias("__id")).distinct()), F.col("doc_id") == F.col("__id"), "left_semi")
    return without(left, repeated).unionByName(again.dropDuplicates(["doc_id"]))
