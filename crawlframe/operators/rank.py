"""The weight of every URL in the link graph.

A page passes 85% of its score on to the pages it links to, in equal parts;
the rest of all scores, and the scores of URLs without links, are spread evenly
over all URLs. That even part only scales the scores. So they are summed up
without it: every URL starts with a weight of 1, which moves on from link to
link, and at the end the sums are scaled to add up to 1.

URLs without links pass nothing on. The rounds leave them out, and they get
their weight once, from the finished sums of the pages that link to them.

After some rounds, what still moves mostly shrinks by the same factor in every
place. All that is to follow of it is then added at once, as a geometric series.
This can add too much or too little; the difference moves on like any other
weight, below zero if need be. It is done only where it leaves less to move than
an ordinary round, so the total shrinks by at least 15% a round. Rounds go on
until no URL has more left to pass on than a small part of the 1 it started with,
which limits the error of every score to that part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.operators.store import store_edges
from crawlframe.session import materialize, new_work_dir
from crawlframe.sources.bucketed import write_bucketed

FOLLOWED = 0.85
# Largest share of any score that may be missing at the end.
TOLERANCE = 1e-4


def link_rank(parsed: DataFrame, followed: float = FOLLOWED, tolerance: float = TOLERANCE) -> DataFrame:
    """url, stored, inlinks and score of every URL that is in `parsed` (a
    parsed store) or that one of its pages links to.

    Repeated links of a page count once, links to itself count. URLs are
    numbered once, and links are stored bucketed by their source's number, so a
    round shuffles only the weights that still move.
    """
    spark = parsed.sparkSession
    pages = materialize(parsed.select("url", "links", "link_count"))
    links = materialize(store_edges(pages).select("src_url", "dst_url").distinct())
    seen = lambda rows, url, **of: rows.select(F.col(url).alias("url"), *[F.lit(of.get(c, 0)).alias(c) for c in ("stored", "in", "out")])
    known = seen(pages, "url", stored=1).unionByName(seen(links, "dst_url", **{"in": 1})).unionByName(seen(links, "src_url", out=1))
    known = known.groupBy("url").agg((F.max("stored") == 1).alias("stored"), F.sum("in").alias("inlinks"), F.sum("out").alias("out"))
    urls = materialize(known.withColumn("id", F.monotonically_increasing_id()))

    sources = urls.where("out > 0").select(F.col("url").alias("src_url"), F.col("id").alias("src"), (followed / F.col("out")).alias("share"))
    targets = urls.select(F.col("url").alias("dst_url"), F.col("id").alias("dst"), (F.col("out") > 0).alias("passes_on"))
    edges = links.join(targets, "dst_url").join(sources, "src_url").select("src", "dst", "share", "passes_on")
    edges = write_bucketed(edges, f"{new_work_dir(spark, 'link-rank')}/edges", "src")

    weights = _weights(urls.where("out > 0").select("id"), edges.where("passes_on"), tolerance)
    arrived = weights.join(edges, F.col("id") == F.col("src")).groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("weight") * F.col("share")).alias("weight"))
    scores = materialize(urls.join(arrived, "id", "left").select("url", "stored", "inlinks", (1 + F.coalesce("weight", F.lit(0.0))).alias("weight")))
    total = scores.agg(F.sum("weight")).first()[0]
    return scores.select("url", "stored", "inlinks", (F.col("weight") / F.lit(total)).alias("score"))


def _weights(ids: DataFrame, edges: DataFrame, tolerance: float) -> DataFrame:
    """(id, weight) of the URLs `ids`, all of which link to something. `edges`
    are the links between them."""
    nothing = F.lit(0.0)
    state = ids.select("id", nothing.alias("weight"), F.lit(1.0).alias("moving"))
    while True:
        passed = state.join(edges, F.col("id") == F.col("src")).select(
            F.col("dst").alias("id"), nothing.alias("weight"), nothing.alias("moving"), (F.col("moving") * F.col("share")).alias("next")
        )
        state = state.withColumn("next", nothing).unionByName(passed)
        state = materialize(state.groupBy("id").agg(*[F.sum(c).alias(c) for c in ("weight", "moving", "next")]))
        # The factor by which most of the moving weight shrinks.
        factor = state.agg(F.sum(F.col("moving") * F.col("next")) / F.sum(F.col("moving") * F.col("moving"))).first()[0] or 0.0
        times = 1 / (1 - factor) if factor < 1 else 1.0
        series = (1 - times) * F.col("moving") + times * F.col("next")
        left = state.agg(*[f(F.abs(c)) for c in (F.col("next"), series) for f in (F.sum, F.max)]).first()
        if (left[2] or 0.0) < (left[0] or 0.0):
            state, largest = state.select("id", (F.col("weight") + times * F.col("moving")).alias("weight"), series.alias("moving")), left[3]
        else:
            state, largest = state.select("id", (F.col("weight") + F.col("moving")).alias("weight"), F.col("next").alias("moving")), left[1]
        if (largest or 0.0) <= tolerance:
            return state.select("id", "weight")
