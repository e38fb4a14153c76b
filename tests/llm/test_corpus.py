"""Operators that compare rows with each other, against brute force, and the
pipeline. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crawlframe.llm import decontamination, mixing, near_duplicates, url_filter, vector_duplicates
from crawlframe.llm.components import connected_components


def smallest_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        x, y = sorted((root(a), root(b)))
        parent[y] = x
    return {n: root(n) for n in nodes}


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def texts():
    """Unrelated texts, short ones, exact copies and a large group of copies
    with a few words changed, whose similarities lie around the threshold."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    base = [word() for _ in range(120)]
    out = [None, "", " \n", "One", "one", "a b c", "A B  C", "a b c d"]
    for _ in range(400):
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(120)] = word()
        out.append(" ".join(copy))
    out += [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(60)]
    return out + out[20:30]


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 300)] + [(300, 301), (301, 302), (302, 300), (5, 5)]
    rng.shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == smallest_reachable({n for pair in links for n in pair}, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    sets = [shingles(t) for t in texts]
    near = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = smallest_reachable(range(len(texts)), near)
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), c, c == i) for i, c in expected.items()}
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(set(expected.values()))


def test_near_duplicates_of_odd_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, None), (2, None), (3, "A b c d e f"), (4, "w " * 20000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted(near_duplicates.drop_near_duplicates(docs).collect(), key=str)
    assert sorted(str(r.doc_id) for r in left) == ["1", "2", "4", "None"]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_vector_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=32)
    vectors = [centre + 0.25 * rng.normal(size=32) for _ in range(600)] + [rng.normal(size=32) for _ in range(300)]
    vectors += [v + 0.1 * rng.normal(size=32) for v in vectors[600:640]] + vectors[:5] + vectors[700:705]
    rows = [(i, [float(x) for x in v], i % 2 if 600 <= i < 900 else 0) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31, []]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, [1.0, 2.0], 0), (2002, [2.0, 4.0], 0)]
    links = []
    good = [r for r in rows if r[0] < 1000]
    units = np.array([np.array(v) / np.linalg.norm(v) for _, v, _ in good])
    for a, b in np.argwhere(np.triu(units @ units.T >= 0.93, 1)):
        if good[a][2] == good[b][2]:
            links.append((int(a), int(b)))
    links.append((2001, 2002))
    expected = smallest_reachable([r[0] for r in rows], links)
    found = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    degree = {i: 0 for i in expected}
    for a, b in links:
        degree[a] += 1
        degree[b] += 1
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (degree[i], c, c == i) for i, c in expected.items()}


def test_isolated_pairs_are_found_beside_a_large_group(spark):
    rng = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    first = unit(rng.normal(size=(1500, 48)))
    aside = rng.normal(size=first.shape)
    aside = unit(aside - (aside * first).sum(axis=1, keepdims=True) * first)
    copies = unit(rng.normal(size=48)) + 0.02 * rng.normal(size=(3000, 48))
    vectors = np.concatenate([first, 0.935 * first + (1 - 0.935**2) ** 0.5 * aside, copies, rng.normal(size=(2000, 48))])
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.near_duplicate_vectors(rows).collect()}
    expected = {i: (1, i % 1500) for i in range(3000)} | {i: (2999, 3000) for i in range(3000, 6000)} | {i: (0, i) for i in range(6000, 8000)}
    assert found == expected


def test_vectors_that_share_a_direction_and_columns_that_clash(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "CELL", 256)
    rng = np.random.default_rng(9)
    noise = rng.normal(size=(1500, 48))
    vectors = noise / np.linalg.norm(noise, axis=1)[:, None] + np.eye(48)[0]
    vectors[:150] = vectors[150:300] + 0.02 * rng.normal(size=(150, 48))
    rows = [(i, v.tolist(), 0, 1, "x", 2) for i, v in enumerate(vectors)]
    # An id that repeats with another vector keeps both vectors' links.
    rows[1400] = (3, vectors[700].tolist(), 0, 1, "x", 2)
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, component int, links string, node int")
    found = vector_duplicates.near_duplicate_vectors(docs).collect()
    expected = {(i, 1, i % 150) for i in range(300)} | {(i, 0, i) for i in range(300, 1500) if i not in (700, 1400)} | {(700, 1, 3), (3, 1, 3)}
    assert len(found) == 1500 and {(r.vec_id, r.n_links, r.component_id) for r in found} == expected


def test_leaks_are_found_with_other_numbers_and_names(spark):
    item = "Tom has 5 apples and then buys 7 more apples from Anna in Paris, how many kg does he carry home"
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, "")], "item_id long, text string")
    docs = [
        f"Some words first. {item}? And more.",
        f"x {item.replace('5', '9').replace('Anna', 'Berta').upper().lower().replace('berta', 'Berta').replace('paris', 'Rome')} y",
        "Tom has 5 apples and then buys many other things from a shop in a town that nobody knows",
        None, "", "w " * 20000,
    ]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(docs)], "doc_id long, text string, hash int")
    assert {(r.doc_id, r.item_id, r.reworded) for r in decontamination.find_leaks(rows, items).collect()} == {(0, 1, False), (1, 1, True)}
    left = decontamination.drop_leaks(rows, items)
    assert left.columns == rows.columns and sorted(r.doc_id for r in left.collect()) == [2, 3, 4, 5]
    assert decontamination.find_leaks(rows.limit(0), items).count() == decontamination.find_leaks(rows, items.limit(0)).count() == 0


def test_leaks_are_found_without_capitals_or_plain_words(spark):
    items = ["we saw Anna walk to the old mill while Peter was on his way to buy bread and milk", "3.5 17 22 4.25 90 81 7", "Anna Berta Carl Dora Emil Frieda"]
    docs = [f"so {items[0].lower()} again", f"Row: {items[1]}", f"with {items[2]}.", "Row: 35 17 22 425 90 81 7"]
    frame = lambda texts, key: spark.createDataFrame(list(enumerate(texts)), f"{key} long, text string")
    found = decontamination.find_leaks(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in found) == [(0, 0, False), (1, 1, False), (2, 2, False)]


def test_large_benchmarks_join_without_texts(spark, monkeypatch):
    rng = random.Random(13)
    words = ["Anna", "Tom", "17", "3.5", "kg", "apples", "and", "the", "buys", "from", "with", "so", "many", "Rome", "12"]
    texts = [" ".join(rng.choices(words, k=30)) for _ in range(60)]
    items = spark.createDataFrame(list(enumerate(texts[:12])), "item_id long, text string")
    docs = [(i, f"{t} {texts[rng.randrange(60)].replace('17', '18')}") for i, t in enumerate(texts)] + [(None, texts[1]), (None, None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    expected = sorted(map(str, decontamination.find_leaks(docs, items).collect()))
    assert len(expected) > 12
    assert decontamination._windows(docs, ["doc_id"]).columns == ["doc_id", "at", "hash"]
    monkeypatch.setattr(decontamination, "broadcast_if_small", lambda df, **_: df)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(map(str, decontamination.find_leaks(docs, items).collect())) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_texts_full_of_items_need_no_row_with_all_their_words(spark, monkeypatch):
    rng = random.Random(5)
    items = [" ".join(rng.choices(["tom", "buys", "apples", "and", "from", "with", "so", "many", "17", "12"], k=20)) for _ in range(40)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(items)), (2, items[3]), (None, items[4]), (3, "none of them")], "doc_id long, text string")
    keys, sent, send = ["doc_id", "text_key"], [], decontamination.broadcast_if_small
    monkeypatch.setattr(decontamination, "broadcast_if_small", lambda df, **how: sent.append(df.columns) or send(df, **how))
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, i) for i in range(40)} | {(2, 3), (None, 4)}
    assert [c for c in sent if "doc_id" in c] == [keys]
    texts = docs.withColumn("text_key", F.xxhash64("text"))
    plan = decontamination._slots_at(texts, texts.select(*keys, F.lit(0).alias("at")), keys)._jdf.queryExecution().sparkPlan().toString()
    # The columns that are copied into every row generated from a text.
    copied = re.findall(r"Generate .*, \[([^\[\]]*)\], (?:true|false), \[", plan)
    assert [re.findall(r"(\w+)#", c) for c in copied] == [keys]


def test_slots_must_be_filled_consistently(spark):
    items = spark.createDataFrame([(1, "if x is 5 then y plus 5 makes what and why is 5 so nice")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "if x is 8 then y plus 8 makes what and why is 8 so nice"), (2, "if x is 8 then y plus 3 makes what and why is 4 so nice")], "doc_id long, text string")
    assert [r.doc_id for r in decontamination.find_leaks(docs, items).collect()] == [1]


def plain_targets(sizes, cap=3):
    """Words shared by weight; what exceeds a cap is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    targets, left, free = {}, float(sum(sizes.values())), set(names)
    while free:
        level = left / sum(weights[s] for s in free)
        above = {s for s in free if level * weights[s] >= cap * sizes[s]}
        for s in above or free:
            targets[s] = float(cap * sizes[s]) if above else level * weights[s]
        left -= sum(targets[s] for s in above)
        free = free - above if above else set()
    return targets


def test_mix_meets_its_targets(spark):
    rng = random.Random(8)
    sources = ["a", "b", "c", "ä", "Z", "none", None]
    docs = [(i, s, "w " * rng.choice([0, 1, 7, 40])) for i, s in enumerate(rng.choices(sources[:5], [50, 1, 9, 1, 9], k=900))]
    docs += [(900, "none", None), (901, None, "a b c"), (901, None, "a b c"), (None, "a", "x y")]
    rows = spark.createDataFrame(docs, "doc_id long, source string, text string").withColumn("size", F.lit("clash"))
    sizes = {s: sum(len((t or "").split()) for _, own, t in docs if own == s) for s in {d[1] for d in docs}}
    mixed = mixing.mix(rows).collect()
    expected = plain_targets(sizes)
    assert len(mixed) == len(docs) and all(r.taken <= 3 * r.size for r in mixed)
    for s in sizes:
        own = [r for r in mixed if r.source == s]
        assert all(r.source_size == sizes[s] and abs(r.target - expected[s]) < 1e-6 for r in own)
        assert abs(sum(r.taken for r in own) - expected[s]) <= 1
        for r in own:
            positions = [p.position for p in r.passes]
            assert positions == sorted(positions) and all(0 <= p <= 1 for p in positions)
    assert sorted(map(str, mixing.mix(rows).collect())) == sorted(map(str, mixed))
    assert mixing.mix(rows.limit(0)).count() == 0


def test_training_order_follows_the_schedule(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "w " * 10) for i in range(2000)], "doc_id long, source string, text string")
    schedule = spark.createDataFrame([("a", 1.0, 0.0), ("b", 0.0, 1.0)], "source string, start double, end double")
    order = mixing.training_order(docs, mixing.mix(docs, schedule)).collect()
    assert len(order) == 2000 and [r.position for r in order] == sorted(r.position for r in order)
    # Demand for b grows as time squared, so a quarter of it comes by half time.
    assert abs(sum(r.source == "b" for r in order if r.position < 0.5) - 250) < 10
    assert abs(sum(r.source == "a" for r in order if r.position < 0.5) - 750) < 10


def test_every_pass_has_its_place_in_the_training_order(spark):
    texts = [(i % 50, "abc"[i % 3], "w " * (i % 7)) for i in range(200)]
    docs = spark.createDataFrame(texts + [(None, None, None)], "doc_id long, source string, text string")
    rows = mixing.with_places(mixing.mix(docs)).collect()
    assert len(rows) == 201 and all(len(r.places) == len(r.passes) for r in rows)
    order = sorted((place, p.position) for r in rows for place, p in zip(r.places, r.passes))
    assert [place for place, _ in order] == list(range(len(order)))
    assert [position for _, position in order] == sorted(position for _, position in order)


def test_url_rules_and_model(spark):
    urls = [None, "", "x", "HTTP://A.Net", "http://a.net/x?y#z", "s://B.example.NET/en/?q", "s://example.com/de/", "s://xexample.com/de/", "a://b://c/d", "s://u?x/y"]
    rules = [url_filter.Rule("net", "/", False), url_filter.Rule("example.net", "/en/", True), url_filter.Rule("example.com", "/de/", False)]
    labelled = [(f"https://www.{w}-{i}.test/p/{i}", w == "casino") for i in range(200) for w in ("casino", "garden")]
    model = url_filter.fit_urls(spark.createDataFrame(labelled, "url string, blocked boolean"))
    rows = spark.createDataFrame([(u, 1) for u in urls], "url string, suffix int")
    judged = [(r.host, r.path, r.rule) for r in url_filter.judge_urls(rows, rules, model).collect()]
    assert judged == [
        ("", "", None), ("", "", None), ("", "", None), ("a.net", "", None), ("a.net", "/x", "net/"), ("b.example.net", "/en/", "example.net/en/"),
        ("example.com", "/de/", "example.com/de/"), ("xexample.com", "/de/", None), ("b:", "//c/d", None), ("u", "", None),
    ]
    unseen = spark.createDataFrame([("https://www.casino-7.test/p/3",), ("https://www.garden-7.test/p/3",)], "url string")
    assert [r.verdict for r in url_filter.judge_urls(unseen, rules, model).collect()] == ["block", "allow"]
    assert url_filter.judge_urls(unseen, [], url_filter.fit_urls(spark.createDataFrame([], "url string, blocked boolean"))).count() == 2


def test_pipeline_stages_keep_the_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), odd).count() == 0
    last = corpus_pipeline.run(spark, odd)
    assert last.columns == [*docs.columns, "position", "words"] and last.count() > 0
