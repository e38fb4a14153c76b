"""Link ranks against a plain power iteration."""

from __future__ import annotations

import random

from crawlframe.operators.rank import link_rank


def plain_ranks(pages):
    """Scores by repeating the definition until they stand still."""
    links = {url: set(targets) for url, targets in pages.items()}
    urls = sorted(set(links).union(*links.values()))
    score = dict.fromkeys(urls, 1 / len(urls))
    for _ in range(400):
        idle = sum(score[u] for u in urls if not links.get(u))
        new = dict.fromkeys(urls, (0.15 + 0.85 * idle) / len(urls))
        for u, targets in links.items():
            for t in targets:
                new[t] += 0.85 * score[u] / len(targets)
        score = new
    return score


def ranked(spark, pages):
    rows = [(url, targets, len(targets)) for url, targets in pages.items()]
    return link_rank(spark.createDataFrame(rows, "url string, links array<string>, link_count int")).collect()


def same(rows, pages):
    expected = plain_ranks(pages)
    assert {r.url for r in rows} == set(expected)
    assert all(abs(r.score - expected[r.url]) <= 1e-3 * expected[r.url] for r in rows)
    assert abs(sum(r.score for r in rows) - 1) < 1e-9
    for r in rows:
        assert r.stored == (r.url in pages) and r.inlinks == sum(r.url in set(t) for t in pages.values())


def test_ranks_of_odd_graphs(spark):
    # A ring that nothing leaves, a chain that ends, a page that links to itself, a page without links.
    pages = {f"ring{i}": [f"ring{(i + 1) % 9}"] for i in range(9)} | {f"chain{i}": [f"chain{i + 1}"] * 3 for i in range(12)}
    pages |= {"self": ["self", "self", "ring0"], "alone": []}
    same(ranked(spark, pages), pages)
    assert ranked(spark, {}) == []


def test_ranks_of_a_random_graph(spark):
    rng = random.Random(3)
    pages = {f"p{i}": [f"p{int(rng.expovariate(0.01))}" for _ in range(rng.randrange(8))] for i in range(300)}
    same(ranked(spark, pages), pages)


def test_ranks_of_the_page_store(spark, sf0001):
    from crawlframe.plans.links import link_rank_job, parsed

    pages = {r.url: r.links for r in parsed(spark, sf0001).collect()}
    same(link_rank_job(spark, sf0001).collect(), pages)


def test_a_slowly_fading_graph_takes_few_rounds(spark, monkeypatch):
    from crawlframe.operators import rank

    saved = []
    monkeypatch.setattr(rank, "materialize", lambda df, save=rank.materialize: saved.append(df) or save(df))
    # Every page links to others here, so no weight leaves the graph.
    rng = random.Random(5)
    pages = {f"p{i}": [f"p{rng.randrange(200)}" for _ in range(6)] + [f"only-linked{i}"] * (i % 2) for i in range(200)}
    same(ranked(spark, pages), pages)
    assert len(saved) <= 25
