"""Fingerprints of texts from prefix polynomial hashes.

The code points of many texts lie in one array, and a second array holds the
polynomial hash of every prefix of it. The hash of any span is then one
subtraction and one product, whatever its length, so two spans of any texts
are compared in constant time (`SpanHashes.of`), and how far two texts run
alike from two places is found by binary search (`SpanHashes.common`).

A fingerprint is the hash of the whole text followed by a sketch of its short
spans. Fingerprints of texts that share most of their spans share most of
their sketch, which `likeness` turns into the share of spans in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.llm.shingles import mix
from crawlframe.session import ship_package

PRIME = np.uint64(2**31 - 1)
# Two independent hashes make 62 bits.
BASES = (1_103_515_245, 69_069_069)
# Characters of a span that the sketch looks at; a shorter text is one span.
SPAN = 16
# Values of a sketch, of three hex digits each.
REGISTERS = 128
# Characters hashed at a time; one longer text is hashed alone.
CHUNK_CHARS = 1 << 17
# Documents sorted together to find each one's successor, unless that makes
# more pieces than the Spark driver should know.
PIECE_ROWS = 4096
MAX_PIECES = 20_000

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1, modulo PRIME."""
    have = _powers.get(base, np.ones(1, dtype=np.uint64))
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), int(PRIME))) % PRIME])
    _powers[base] = have
    return have[:n]


class SpanHashes:
    """Hashes of any span of an array of code points."""

    def __init__(self, codes: np.ndarray):
        self.prefixes = []
        for base in BASES:
            sums = np.zeros(len(codes) + 1, dtype=np.uint64)
            np.cumsum((codes + np.uint64(1)) * _power(base, len(codes)) % PRIME, out=sums[1:])
            self.prefixes.append(sums % PRIME)

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """One number for each span; equal spans have equal ones."""
        out = np.zeros(len(start), dtype=np.uint64)
        for base, sums in zip(BASES, self.prefixes):
            back = _power(pow(base, -1, int(PRIME)), len(sums))
            out = (out << np.uint64(31)) | (sums[start + size] + PRIME - sums[start]) * back[start] % PRIME
        return out

    def every(self, size: int) -> np.ndarray:
        """One number for the span of `size` characters from each place that
        has so many after it; half as long as those of `of`."""
        sums = self.prefixes[0]
        spans = max(0, len(sums) - size)
        return (sums[size:] + PRIME - sums[:spans]) * _power(pow(BASES[0], -1, int(PRIME)), spans) % PRIME

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many characters, up to `most`, are the same from `a` and `b` on."""
        low, high = np.zeros(len(a), dtype=np.int64), most.astype(np.int64)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.of(a, middle) == self.of(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, np.minimum(high, middle - 1))
        return low


def _chunks(*columns: pa.Array) -> Iterator[tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]]:
    """Runs of rows as the code points of their texts, column after column, and
    where each text of a column starts and how long it is."""
    columns = [c.cast(pa.large_string()).fill_null("") for c in columns]
    sizes = [np.asarray(pa.compute.utf8_length(c), dtype=np.int64) for c in columns]
    reach, at = np.cumsum(sum(sizes)), 0
    while at < len(reach):
        done = reach[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(reach, done + CHUNK_CHARS, side="right")))
        text = "".join("".join(c.slice(at, stop - at).to_pylist()) for c in columns)
        own = [s[at:stop] for s in sizes]
        starts = np.concatenate([[0], np.cumsum(np.concatenate(own))[:-1]]).reshape(len(columns), -1)
        yield np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64), list(starts), own
        at = stop


def sketches(hashes: SpanHashes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sketch of each text, one row of REGISTERS numbers below 4096; 0
    stands for a register that no span falls into. The texts lie one after
    another and fill the whole array."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    begin = np.flatnonzero(np.arange(SPAN, len(owner) + SPAN) <= np.repeat(starts + sizes, sizes))
    short = np.flatnonzero((sizes > 0) & (sizes < SPAN))
    value = mix(np.concatenate([hashes.every(SPAN)[begin], hashes.of(starts[short], sizes[short])]))
    place = np.concatenate([owner[begin], short]) * REGISTERS + (value & np.uint64(REGISTERS - 1)).astype(np.int64)
    none = np.uint64(2**64 - 1)
    least = np.full(len(sizes) * REGISTERS, none, dtype=np.uint64)
    np.minimum.at(least, place, value)
    return np.where(least == none, 0, mix(least) % np.uint64(4095) + np.uint64(1)).reshape(-1, REGISTERS)


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text: 16 hex digits that tell it from others and
    the 384 of its sketch. A null text counts as empty."""

    def run(texts: pa.Array) -> pa.Array:
        out = []
        for codes, (starts,), (sizes,) in _chunks(texts):
            hashes = SpanHashes(codes)
            sketch = sketches(hashes, starts, sizes)
            pairs = (sketch[:, 0::2] << np.uint64(12) | sketch[:, 1::2]).astype(">u4").view(np.uint8).reshape(len(sizes), -1, 4)[:, :, 1:]
            out += [f"{whole:016x}{row.tobytes().hex()}" for whole, row in zip(hashes.of(starts, sizes).tolist(), pairs)]
        return pa.array(out, pa.string())

    return F.arrow_udf(run, "string")(text)


def common_start(a: Column | str, b: Column | str) -> Column:
    """How many characters two texts have in common from their beginning."""

    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        out = [np.empty(0, dtype=np.int64)]
        for codes, starts, sizes in _chunks(left, right):
            out.append(SpanHashes(codes).common(*starts, np.minimum(*sizes)))
        return pa.array(np.concatenate(out))

    return F.arrow_udf(run, "long")(a, b)


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of spans that two fingerprinted texts have in common, from 0
    to 1, estimated with an error of about 0.03; 1 for equal fingerprints."""

    def registers(prints: pa.Array) -> np.ndarray:
        packed = np.frombuffer(bytes.fromhex("".join(prints.to_pylist())), dtype=np.uint8).reshape(len(prints), -1, 3).astype(np.uint16)
        return np.stack([packed[:, :, 0] << 4 | packed[:, :, 1] >> 4, (packed[:, :, 1] & 15) << 8 | packed[:, :, 2]], axis=2)

    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        x, y = (registers(pa.compute.utf8_slice_codeunits(side, 16)) for side in (left, right))
        same = ((x == y) & (x > 0)).sum(axis=(1, 2))
        jaccard = same / np.maximum(((x > 0) | (y > 0)).sum(axis=(1, 2)), 1)
        equal = np.asarray(pa.compute.equal(left, right))
        return pa.array(np.where(equal, 1.0, 2 * jaccard / (1 + jaccard)))

    return F.arrow_udf(run, "double")(a, b)


def with_next(docs: DataFrame) -> DataFrame:
    """Adds `next_text`, the text of the document with the next larger doc_id;
    the last is followed by the first.

    `docs` has doc_id and text. Documents are dealt to pieces by ranges of
    doc_id, and the first one of each piece goes to the piece before as well,
    so texts are shuffled once and no task sorts them all. Rows without a
    doc_id come first, rows that share one in the order of their texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    smallest = -(2**63)
    rows = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(smallest)).alias("__at"))
    pieces = min(MAX_PIECES, max(1, rows.count() // PIECE_ROWS))
    cuts = [i / pieces for i in range(1, pieces)]
    bounds = np.array(sorted(set(rows.stat.approxQuantile("__at", cuts, 0.2 / pieces))) if cuts else [], dtype=np.int64)

    def piece(at: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, np.asarray(at), side="right"))

    firsts = rows.groupBy(F.arrow_udf(piece, "long")("__at").alias("piece")).agg(F.min("__at")).orderBy("piece").collect()
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}

    def places(at: pa.Array) -> pa.Array:
        at = np.asarray(at)
        own = np.searchsorted(bounds, at, side="right")
        return pa.array([[p] if before.get(a) is None else [p, before[a]] for a, p in zip(at.tolist(), own.tolist())], pa.list_(pa.int64()))

    dealt = rows.select("*", F.posexplode(F.arrow_udf(places, "array<long>")("__at")).alias("__guest", "__piece"))
    order = Window.partitionBy("__piece").orderBy("__guest", "__at", "text")
    return dealt.withColumn("next_text", F.lead("text").over(order)).where("__guest = 0").select("doc_id", "text", "next_text")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """How well fingerprints follow an edit: the last quarter of each text
    gives way to the beginning of the next document.

    One row per row of `docs` (doc_id, text): doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (the likeness to
    the edited text and to the next document), and unchanged, the number of
    characters before the first difference. A null text counts as empty. Other
    columns are ignored.
    """
    rows = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    size = F.length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), size - cut), F.substr("next_text", F.lit(1), cut))
    rows = rows.select("doc_id", "text", edited.alias("edited"), "next_text", size.cast("long").alias("n_chars"))
    rows = rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint("text").alias("fingerprint"),
        fingerprint("edited").alias("edited_fingerprint"), fingerprint("next_text").alias("__next"), common_start("text", "edited").alias("unchanged"),
    )
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "__next").alias("near_next"), "unchanged",
    )
