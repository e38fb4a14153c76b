"""Near-duplicate embeddings by nearest-neighbour descent.

1. Equal vectors of a label become one node. Its unit vector is stored in one
   byte a component, which is near enough for finding candidates.
2. In several random orders, in which near vectors tend to lie close together,
   the nodes of a label are cut into cells of one size and compared within
   them. That gives every node a first list of near neighbours.
3. Neighbours of neighbours are compared, and nearer ones enter the lists, until
   few lists gain duplicates. A list that is full of duplicates may grow.
4. An audit compares a sample of nodes with all others. While it finds too many
   links that the lists missed, fresh orders are tried and the descent goes on.
5. Nodes tied together by candidate links form groups. Each group is compared
   in double precision, block by block: only links confirmed there count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.ordering import row_index
from crawlframe.functions.sizing import broadcast_if_small
from crawlframe.llm.components import connected_components
from crawlframe.llm.shingles import mix
from crawlframe.session import materialize, ship_package

# Length of a neighbour list at first, and after it has grown.
NEIGHBOURS, MOST_NEIGHBOURS = 8, 32
# Orders tried at a time, and the random planes that make one.
ORDERS, PLANES = 8, 24
# Nodes of a cell, and of a block of the last comparison.
CELL, BLOCK = 2048, 2048
# By how much a cosine of byte vectors may be off.
MARGIN = 0.008
# The descent ends when the links of a smaller share of the lists change.
SETTLED = 0.01
# The share of an audited node's links that its group must hold, on average,
# how many nodes with links that takes, and how many nodes are compared.
RECALL, ENOUGH, AUDITED, MOST_AUDITED = 0.995, 30, 500, 4000

_NEAR = "array<struct<cosine: int, node: long>>"
_LISTS = f"node long, near {_NEAR}, anchor long"
_LISTS_ARROW = pa.schema([
    ("node", pa.int64()), ("near", pa.list_(pa.struct([("cosine", pa.int32()), ("node", pa.int64())]))), ("anchor", pa.int64())
])
_FAR = np.iinfo(np.int64).max


def _unit(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows of a list column, of equal length, scaled to length 1."""
    flat = vectors.combine_chunks().flatten() if isinstance(vectors, pa.ChunkedArray) else vectors.flatten()
    flat = np.asarray(flat, dtype=np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1)[:, None]
    return flat / np.linalg.norm(flat, axis=1)[:, None]


def _unpacked(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Byte vectors of equal length, scaled to length 1."""
    whole = np.frombuffer(b"".join(packed.to_pylist()), dtype=np.int8).reshape(len(packed), -1).astype(np.float32)
    return whole / np.linalg.norm(whole, axis=1)[:, None]


def _rows(vectors: DataFrame) -> DataFrame:
    """(vec_id, part, a, b, packed) of every vector that can have links. Only
    vectors of a part are comparable; a and b tell them from others."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pa.compute.list_value_length(batch.column(4)))
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                unit = _unit(own.column(4))
                packed = np.rint(unit * (127 / np.abs(unit).max(axis=1)[:, None])).astype(np.int8)
                yield pa.RecordBatch.from_arrays([*own.columns[:4], pa.array([r.tobytes() for r in packed], pa.binary())], ["vec_id", "part", "a", "b", "packed"])

    rows = vectors.select("vec_id", F.xxhash64("label", F.size("embedding")).alias("part"), "a", "b", "embedding")
    return materialize(rows.mapInArrow(pack, "vec_id long, part long, a long, b long, packed binary"))


def _reached(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest node that each of the nodes `a` (rows) and `b` (columns)
    reaches over links, itself included."""
    while True:
        left = np.minimum(a, np.where(linked, b, _FAR).min(axis=1))
        right = np.minimum(b, np.where(linked, left[:, None], _FAR).min(axis=0))
        if (left == a).all() and (right == b).all():
            return a, b
        a, b = left, right


def _compare(ids: np.ndarray, units: np.ndarray, threshold: float) -> pa.Table:
    """The nearest of the given nodes for each of them, and the smallest node
    it reaches over candidate links; nothing for a node without near ones."""
    # A node is only of use to another's descent within twice a link's angle.
    useful = 2 * threshold**2 - 1 - MARGIN
    cosines = units @ units.T
    np.fill_diagonal(cosines, -2)
    near = np.flatnonzero((cosines >= useful).any(axis=1))
    if not len(near):
        return _LISTS_ARROW.empty_table()
    cosines, ids = cosines[np.ix_(near, near)], ids[near]
    linked = cosines >= threshold - MARGIN
    least = _reached(linked, ids, ids)[0] if linked.any() else ids
    k = min(MOST_NEIGHBOURS, len(ids) - 1)
    best = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    found = np.take_along_axis(cosines, best, axis=1)
    kept = found >= useful
    entries = [pa.array(np.rint(found[kept] * 1000).astype(np.int32)), pa.array(ids[best[kept]])]
    ends = pa.array(np.concatenate([[0], np.cumsum(kept.sum(axis=1))]).astype(np.int32))
    lists = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(entries, ["cosine", "node"]))
    return pa.table([pa.array(ids), lists.cast(_LISTS_ARROW.field("near").type), pa.array(least)], schema=_LISTS_ARROW)


def _compared(cells: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Neighbour lists from comparing the nodes of each cell in `cells` (cell,
    node). Several cells share a task's group, so that tasks are few."""

    def compare(bundle: pa.Table) -> pa.Table:
        bundle = bundle.sort_by("cell")
        ids, cell = bundle.column("node").to_numpy(), bundle.column("cell").to_numpy()
        edges, out = np.flatnonzero(np.diff(cell)) + 1, [_LISTS_ARROW.empty_table()]
        for a, b in zip([0, *edges], [*edges, len(ids)]):
            if b - a > 1:
                out.append(_compare(ids[a:b], _unpacked(bundle.column("packed").slice(a, b - a)), threshold))
        return pa.concat_tables(out)

    cells = materialize(cells)
    bundle = F.pmod("cell", F.lit(cells.count() // CELL + 1)).alias("bundle")
    rows = cells.join(nodes.select("node", "packed"), "node").select(bundle, "cell", "node", "packed")
    return materialize(rows.groupBy("bundle").applyInArrow(compare, _LISTS))


def _ordered_cells(nodes: DataFrame, first: int) -> DataFrame:
    """(cell, node) for ORDERS random orders, numbered from `first`, of the
    nodes of each part. An order goes by the sides of random planes through the
    part's mean, so it is as fine where vectors share a direction."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.asarray(batch.column(0))
            for part in np.unique(parts):
                sums = _unpacked(batch.column(1).filter(pa.array(parts == part))).sum(axis=0)
                columns = [np.full(len(sums), part), np.arange(len(sums)), sums.astype(np.float64), np.full(len(sums), (parts == part).sum())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "at", "sum", "n"])

    sums = nodes.select("part", "packed").mapInArrow(add_up, "part long, at long, sum double, n long").groupBy("part", "at")
    means = sums.agg((F.sum("sum") / F.sum("n")).alias("mean")).groupBy("part")
    means = means.agg(F.array_sort(F.collect_list(F.struct("at", "mean")))["mean"].alias("mean"))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pa.compute.list_value_length(batch.column(3)))
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                away = _unpacked(own.column(2)) - np.asarray(own.column(3).flatten(), dtype=np.float32).reshape(len(own), -1)
                seeds = np.arange(ORDERS * PLANES * size, dtype=np.uint64) + np.uint64(first * PLANES * size + 1)
                planes = (mix(seeds).astype(np.float64) / 2.0**63 - 1).reshape(ORDERS * PLANES, size).astype(np.float32)
                codes = (away @ planes.T > 0).reshape(len(own), ORDERS, PLANES) @ (1 << np.arange(PLANES)[::-1])
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), pa.array(list(codes), pa.list_(pa.int64()))], ["node", "part", "codes"])

    # Few parts exceed a cell, and each has one mean.
    rows = nodes.join(broadcast_if_small(means, max_rows=10_000, derived=True), "part").select("node", "part", "packed", "mean")
    codes = rows.mapInArrow(project, "node long, part long, codes array<long>").select("node", "part", F.posexplode("codes").alias("order", "code"))
    ranked = row_index(materialize(codes), ["part", "order"], ["code", "node"], out="rank")
    return ranked.select(F.xxhash64("part", "order", F.floor(F.col("rank") / CELL)).alias("cell"), "node")


def _merged(lists: DataFrame, found: DataFrame, threshold: float) -> DataFrame:
    """`lists` (node, near, room) with the neighbours in `found`, and whether
    the links in each list changed. A list full of links gets twice the room."""
    rows = lists.select("node", "near", "near", "room").toDF("node", "near", "old", "room").unionByName(found.select("node", "near"), allowMissingColumns=True)
    rows = rows.groupBy("node").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("near"))), asc=False).alias("near"),
        F.first("old", ignorenulls=True).alias("old"), F.coalesce(F.max("room"), F.lit(NEIGHBOURS)).alias("room"),
    )
    full = F.coalesce(F.try_element_at("near", F.col("room") + 1)["cosine"] >= int(1000 * threshold), F.lit(False))
    rows = rows.withColumn("room", F.when(full, F.least(F.col("room") * 2, F.lit(MOST_NEIGHBOURS))).otherwise(F.col("room")))
    rows = rows.withColumn("near", F.slice("near", F.lit(1), F.col("room")))
    links = lambda near: F.filter(F.coalesce(F.col(near), F.array().cast(_NEAR)), lambda x: x["cosine"] >= int(1000 * threshold))
    return materialize(rows.select("node", "near", "room", (links("near") != links("old")).alias("changed")))


def _around(lists: DataFrame, grouped: DataFrame) -> DataFrame:
    """(cell, node): the neighbours, in both directions, of every node around
    which a list has changed. They are left out where all belong to one group,
    as links within a group are found in the end."""
    pairs = lists.select(F.col("node").alias("a"), F.explode("near.node").alias("b"), "changed")
    both = pairs.select(F.col("a").alias("middle"), F.col("b").alias("node"), "changed").unionByName(
        pairs.select(F.col("b").alias("middle"), F.col("a").alias("node"), "changed")
    )
    both = both.groupBy("middle", "node").agg(F.max("changed").alias("changed"))
    both = materialize(both.join(grouped.select("node", "component"), "node"))
    sizes = both.groupBy("middle").agg(
        F.ceil(F.count("*") / CELL).alias("cuts"), F.max("changed").alias("changed"), (F.min("component") < F.max("component")).alias("apart")
    )
    around = both.join(broadcast_if_small(sizes.where("changed and apart").select("middle", "cuts"), derived=True), "middle")
    return around.select(F.xxhash64("middle", F.pmod(F.xxhash64("node"), F.col("cuts"))).alias("cell"), "node")


def _groups(nodes: DataFrame, links: DataFrame, a: str = "node", b: str = "anchor") -> DataFrame:
    """`nodes` with the smallest node that each reaches over `links`."""
    found = broadcast_if_small(connected_components(links, a, b).withColumnRenamed("node", "__node"), derived=True)
    grouped = nodes.join(found, F.col("node") == F.col("__node"), "left").drop("__node")
    return materialize(grouped.withColumn("component", F.coalesce("component", "node")))


def audit(nodes: DataFrame, grouped: DataFrame, threshold: float, seed: int) -> tuple[float, DataFrame]:
    """The share of a node's links that lie inside its group (`component` in
    `grouped`), on average over a sample, and the links found on the way (node,
    anchor).

    Only nodes with links count, and only those outside large groups, which
    would otherwise decide alone. The sample grows until it holds enough.
    """
    large = grouped.groupBy("component").agg(F.count("*").alias("n")).where(F.col("n") > NEIGHBOURS * 8).select("component")
    small = grouped.join(broadcast_if_small(large, derived=True), "component", "left_anti").orderBy(F.xxhash64(F.lit(seed), "node"))
    size = AUDITED
    while True:
        sample = small.limit(size).select("node", "part", "packed").toArrow()
        own, own_part, packed = sample.column(0).to_numpy(), sample.column(1).to_numpy(), sample.column(2).combine_chunks()

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, parts = np.asarray(batch.column(0)), np.asarray(batch.column(1))
                for part in np.intersect1d(parts, own_part):
                    here, asked = np.flatnonzero(parts == part), np.flatnonzero(own_part == part)
                    cosines = _unpacked(packed.take(pa.array(asked))) @ _unpacked(batch.column(2).take(pa.array(here))).T
                    i, j = np.nonzero((cosines >= threshold) & (own[asked][:, None] != ids[here]))
                    yield pa.RecordBatch.from_arrays([pa.array(own[asked[i]]), pa.array(ids[here[j]])], ["node", "anchor"])

        true = materialize(nodes.select("node", "part", "packed").mapInArrow(search, "node long, anchor long"))
        group = grouped.select("node", "component")
        pairs = true.join(group, "node").join(group.toDF("anchor", "other"), "anchor")
        shares = pairs.groupBy("node").agg(F.avg((F.col("component") == F.col("other")).cast("double")).alias("share"))
        held, count = shares.agg(F.avg("share"), F.count("*")).first()
        if count >= ENOUGH or size >= MOST_AUDITED or len(own) < size:
            return (1.0 if held is None else held), true
        size *= 4


def _candidates(nodes: DataFrame, threshold: float) -> DataFrame:
    """(node, anchor): links that tie together all near duplicates, and a few
    others whose cosine is just below `threshold`."""
    parts = materialize(nodes.groupBy("part").agg(F.count("*").alias("n")))
    large = broadcast_if_small(parts.where(F.col("n") > CELL).select("part"))
    found = [_compared(nodes.join(large, "part", "left_anti").select(F.col("part").alias("cell"), "node"), nodes, threshold)]
    nodes = nodes.join(large, "part", "left_semi")
    if not large.isEmpty():
        nodes = materialize(nodes)
        lists = nodes.select("node", F.lit(None).cast(_NEAR).alias("near"), F.lit(NEIGHBOURS).alias("room")).limit(0)
        first, recall = 0, 0.0
        while recall < RECALL:
            step = _compared(_ordered_cells(nodes, first), nodes, threshold)
            while True:
                links = reduce(DataFrame.unionByName, [f.select("node", "anchor") for f in [*found, step]])
                found = [materialize(links.where("node != anchor").distinct())]
                grouped = _groups(nodes, found[0])
                lists = _merged(lists, step, threshold)
                total, changed = lists.agg(F.count("*"), F.count_if("changed")).first()
                if changed <= SETTLED * total:
                    break
                step = _compared(_around(lists, grouped), nodes, threshold)
            recall, missed = audit(nodes, grouped, threshold, first)
            found, first = [*found, missed], first + ORDERS
    return reduce(DataFrame.unionByName, [f.select("node", "anchor") for f in found]).where("node != anchor").distinct()


def _confirmed(grouped: DataFrame, threshold: float) -> DataFrame:
    """(node, links, anchor): how many rows each node is linked with in double
    precision, for every pair of blocks of its group, and the smallest node
    that it reaches there."""
    sizes = grouped.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("cuts"), F.count("*").alias("n")).where("n > 1")
    rows = grouped.join(broadcast_if_small(sizes, derived=True), "component")
    rows = rows.withColumn("cut", F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    rows = rows.select("component", F.least("cut", "other").alias("i"), F.greatest("cut", "other").alias("j"), "cut", "node", "copies", "embedding")

    def count(cell: pa.Table) -> pa.Table:
        units, cut = _unit(cell.column("embedding")), cell.column("cut").to_numpy()
        ids, copies = cell.column("node").to_numpy(), cell.column("copies").to_numpy()
        i, j = cell.column("i")[0].as_py(), cell.column("j")[0].as_py()
        a, b = np.flatnonzero(cut == i), np.flatnonzero(cut == j)
        linked = units[a] @ units[b].T >= threshold
        if i == j:
            np.fill_diagonal(linked, False)
        left, right = _reached(linked, ids[a], ids[b])
        sides = [(ids[a], linked @ copies[b], left)] + ([(ids[b], copies[a] @ linked, right)] if i != j else [])
        return pa.table([np.concatenate(c).astype(np.int64) for c in zip(*sides)], names=["node", "links", "anchor"])

    return materialize(rows.groupBy("component", "i", "j").applyInArrow(count, "node long, links long, anchor long"))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """One row per row of `vectors` (vec_id, embedding, label): vec_id,
    n_links, component_id and kept.

    Vectors of the same label are linked from a cosine of `threshold`. n_links
    counts the other rows linked directly, component_id is the smallest vec_id
    reachable, and kept marks the row that bears it. Vectors that are null,
    zero or hold null or non-finite components, and those without a label or
    vec_id, are linked with nothing. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    number = F.col("embedding")
    good = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(number, lambda x: x != 0)
    good = F.coalesce(good & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    digests = [F.xxhash64("label", number).alias("a"), F.xxhash64(number, "label").alias("b")]
    vectors = vectors.select("vec_id", "embedding", "label", good.alias("good"), *digests)

    rows = _rows(vectors.where("good"))
    nodes = rows.groupBy("part", "a", "b").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.any_value("packed").alias("packed"))
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))
    grouped = _groups(nodes.drop("packed"), _candidates(nodes.select("node", "part", "packed"), threshold))

    several = grouped.groupBy("component").agg(F.count("*").alias("n")).where("n > 1").select("component")
    several = grouped.join(broadcast_if_small(several, derived=True), "component", "left_semi")
    first = several.select("node", "component", "copies", F.col("least").alias("vec_id"), "a", "b")
    first = broadcast_if_small(first, derived=True).join(vectors.select("vec_id", "a", "b", "embedding"), ["vec_id", "a", "b"])
    confirmed = _confirmed(first.dropDuplicates(["node"]), threshold)

    grouped = _groups(nodes.drop("packed"), confirmed.select("node", "anchor"))
    links = confirmed.groupBy("node").agg(F.sum("links").alias("links"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    found = grouped.join(links, "node", "left").where("copies > 1 or links > 0").join(least, "component")
    found = found.select(F.col("a").alias("__a"), F.col("b").alias("__b"), "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    joined = vectors.join(broadcast_if_small(found, derived=True), F.col("good") & (F.col("a") == F.col("__a")) & (F.col("b") == F.col("__b")), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
