"""Vector codes, fingerprints and resampling against plain versions. All texts
and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from crawlframe.llm import fingerprints, resampling, vector_codes


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes by comparing every part with every entry, in whole numbers."""
    rows = sorted((i, v, label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    points = [[[math.floor(4096 * x) for x in v[p * len(v) // parts : (p + 1) * len(v) // parts]] for p in range(parts)] for _, v, _ in rows]
    books = [[list(x[p]) for x in points[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for x in points:
                groups.setdefault(nearest(p, x[p])[1], []).append(x[p])
            for i, members in groups.items():
                books[p][i] = [sum(c) // len(members) for c in zip(*members)]
    out = {}
    for (i, _, label), x in zip(rows, points):
        found = [nearest(p, x[p]) for p in range(parts)]
        out[i] = ("".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), label)
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    return out, digest


VECTORS = "vec_id long, embedding array<float>, label int, code string, points int"


def vector_rows(n, seed, size=16):
    rng = np.random.default_rng(seed)
    rows = [(i, rng.normal(size=size).astype(np.float32).tolist(), None if i % 7 == 0 else i % 3, "x", 1) for i in range(n)]
    rows += [(n + i, rows[i][1], 1, "x", 1) for i in range(min(5, n))]
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1)]
    return rows + [(-1 - i, v, 1, "x", 1) for i, v in enumerate(odd)]


@pytest.mark.parametrize("n", [3, 300])
def test_codes_equal_those_of_comparing_every_entry(spark, n):
    rows = vector_rows(n, seed=n)
    found = vector_codes.encode_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    expected, digest = plain_codes([r[:3] for r in rows])
    assert {r.vec_id: (r.code, r.error) for r in found} == {i: (code, error) for i, (code, error, _) in expected.items()}
    assert {r.codebooks_sha256 for r in found} == {digest}
    by_label = {}
    for _, error, label in expected.values():
        by_label[label] = by_label.get(label, 0) + error
    assert all(r.label_error == by_label[expected[r.vec_id][2]] for r in found)


def test_bounds_save_distances_and_ties_go_to_the_smaller_entry():
    rng = np.random.default_rng(4)
    entries = rng.integers(-1000, 1000, size=(16, 4))
    entries[9] = entries[2]
    points = np.concatenate([entries, entries[rng.integers(0, 16, 500)] + rng.integers(-40, 40, size=(500, 4))])
    pivots = vector_codes.choose_pivots(entries, 4)
    found, error, tried = vector_codes.nearest(points, vector_codes.distances(points, pivots).astype(np.float32), pivots, entries)
    every = np.square(points[:, None] - entries).sum(axis=2)
    assert (found == every.argmin(axis=1)).all() and (error == every.min(axis=1)).all()
    assert found[9] == 2
    assert tried.mean() < 6


def test_codes_of_odd_tables(spark):
    assert vector_codes.encode_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    # Vectors of another length, a length that eight parts don't divide, huge components.
    rows = [(1, [1.0] * 10, 0, "", 0), (2, [2.0] * 10, 0, "", 0), (3, [1.0] * 8, 0, "", 0), (4, [3e38] * 10, None, "", 0)]
    found = {r.vec_id: r for r in vector_codes.encode_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    assert set(found) == {1, 2, 4} and all(r.error == 0 for r in found.values())


def test_spans_and_common_extensions():
    rng = random.Random(5)
    text = "".join(rng.choices("ab\0\U0001f600", k=400))
    hashes = fingerprints.SpanHashes(np.array([ord(c) for c in text], dtype=np.uint64))
    pairs = np.array([[rng.randrange(390) for _ in range(3)] for _ in range(3000)])
    a, b = pairs[:, 0], pairs[:, 1]
    size = np.minimum(pairs[:, 2] % 9, 400 - np.maximum(a, b))
    same = hashes.of(a, size) == hashes.of(b, size)
    assert same.tolist() == [text[i : i + n] == text[j : j + n] for i, j, n in zip(a, b, size)]

    def run(i, j):
        n = 0
        while max(i, j) + n < 400 and text[i + n] == text[j + n]:
            n += 1
        return n

    assert hashes.common(a, b, 400 - np.maximum(a, b)).tolist() == [run(i, j) for i, j in zip(a, b)]


def shared_spans(a, b):
    x, y = ({t[i : i + fingerprints.SPAN] for i in range(max(1, len(t) - fingerprints.SPAN + 1))} if t else set() for t in (a, b))
    return 1.0 if a == b else 2 * len(x & y) / max(1, len(x) + len(y))


def test_fingerprints_follow_edits(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "PIECE_ROWS", 7)
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijé\U0001f600", k=rng.randint(2, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)]
    texts += [None, "", "a", "abcde", texts[3], texts[3], "long " * 60_000]
    rows = [(3 * i - 40, t, "x", 1) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, next_text int").repartition(5)
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect()}
    assert len(found) == len(texts)
    texts = [t or "" for t in texts]
    for i, text in enumerate(texts):
        after, r = texts[(i + 1) % len(texts)], found[3 * i - 40]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.unchanged == next((k for k, (x, y) in enumerate(zip(text, edited)) if x != y), min(len(text), len(edited)))
        assert abs(r.near_edited - shared_spans(text, edited)) < 0.2
        assert abs(r.near_next - shared_spans(text, after)) < 0.2
    by_text = {}
    for i, text in enumerate(texts):
        by_text.setdefault(text, set()).add(found[3 * i - 40].fingerprint)
    assert all(len(prints) == 1 for prints in by_text.values())
    assert len(set.union(*by_text.values())) == len(by_text)


def test_fingerprints_of_odd_tables(spark):
    schema = "doc_id long, text string"
    assert fingerprints.fingerprint_edits(spark.createDataFrame([], schema)).count() == 0
    (alone,) = fingerprints.fingerprint_edits(spark.createDataFrame([(None, "abcdefgh")], schema)).collect()
    assert alone.edited_sha256 == hashlib.sha256(b"abcdefab").hexdigest() and alone.near_next == 1.0
    repeated = spark.createDataFrame([(None, "c"), (None, "b"), (1, "x"), (1, "x"), (1, "w")], schema)
    nexts = [(r.doc_id, r.text, r.next_text) for r in fingerprints.with_next(repeated).collect()]
    assert sorted(nexts, key=str) == sorted([(None, "b", "c"), (None, "c", "w"), (1, "w", "x"), (1, "x", "x"), (1, "x", "b")], key=str)


def plain_draw(docs, target, longest, percent, min_words, buckets=10_000, seed=2024):
    def features(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    def counts(texts):
        out = [0] * buckets
        for t in texts:
            for b in features(t)[1]:
                out[b] += 1
        return out

    s, t = counts(x for _, x in docs), counts(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    rows = []
    for i, text in docs:
        n, found = features(text)
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append((i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    eligible = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(eligible[: len(eligible) * percent // 100])}
    return {r[0]: (*r[2:], ranks.get(r[0])) for r in rows}


@pytest.mark.parametrize("longest", [1, 3])
def test_draws_equal_a_plain_version(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "CHUNK_BYTES", 2000)
    rng = random.Random(7)
    words = ["Alpha", "beta,gamma", "Été", "\U0001f600", "x1", "\0", "~", "9", "KK", "the", "end."]
    text = lambda most: " ".join(rng.choices(words, k=rng.randint(0, most)))
    docs = [(i, text(60)) for i in range(200)] + [(200, None), (201, ""), (202, "Alpha " * 20_000)] + [(203 + i, "the end " * 15) for i in range(9)]
    target = [text(30) for _ in range(20)] + [None]
    found = resampling.resample(
        spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, weight int").repartition(3),
        spark.createDataFrame([(t,) for t in target], "text string"), longest=longest,
    )
    expected = plain_draw(docs, target, longest, 10, 20)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()} == expected


def test_draws_from_odd_tables(spark):
    schema = "doc_id long, text string"
    none = spark.createDataFrame([], schema)
    assert resampling.resample(none, none).count() == 0
    docs = spark.createDataFrame([(None, "a " * 30), (None, None), (1, "a " * 30), (1, "a " * 30)], schema)
    found = resampling.resample(docs, none, percent=50).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1] and len(found) == 4


def test_draws_favour_texts_like_the_target(spark):
    rng = random.Random(8)
    near, far = [f"near{i}" for i in range(50)], [f"far{i}" for i in range(50)]
    docs = [(i, " ".join(rng.choices(near if i % 10 == 0 else far, k=40))) for i in range(500)]
    target = spark.createDataFrame([(" ".join(rng.choices(near, k=200)),)], "text string")
    drawn = resampling.resample(spark.createDataFrame(docs, "doc_id long, text string"), target).where("rank is not null").collect()
    assert len(drawn) == 50 and all(r.doc_id % 10 == 0 for r in drawn)
