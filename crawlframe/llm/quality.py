"""Document quality by a sparse rule ensemble.

Shallow trees are grown on text statistics. Every path from a root is a rule,
a conjunction of thresholds such as `symbol_share > 0.08 and n_words > 12`. A
lasso logistic regression weighs the rules and drops most of them, and the
rest compile into one Spark column expression, so scoring runs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.sizing import broadcast_if_small
from crawlframe.session import materialize, new_work_dir

# Most labelled documents used for training.
TRAINING_ROWS = 20_000
TREES = 16
DEPTH = 3
LASSO = 0.0005

_SPACE = r"[\x20\x09-\x0D]+"


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text by name; all 0 for an empty or null one."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.trim(text), _SPACE)
    n = F.size(words)
    chars = F.greatest(F.length(text), F.lit(1))
    pairs = F.zip_with(F.slice(words, 1, F.greatest(n - 1, F.lit(0))), F.slice(words, 2, F.greatest(n - 1, F.lit(0))), lambda a, b: a == b)
    return {
        "n_words": n.cast("double"),
        "word_length": chars / n,
        "distinct_share": F.size(F.array_distinct(words)) / n,
        "repeat_share": F.size(F.filter(pairs, lambda same: same)) / n,
        "upper_share": F.regexp_count(text, F.lit(r"\p{Lu}")) / chars,
        "symbol_share": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:'\"()-]")) / chars,
        "digit_share": F.regexp_count(text, F.lit("[0-9]")) / chars,
        "line_share": (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))) / chars,
    }


@dataclass(frozen=True)
class Rule:
    """Thresholds that all hold: (statistic, whether above, threshold)."""

    terms: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        return reduce(Column.__and__, [F.col(s) > t if above else F.col(s) <= t for s, above, t in self.terms])


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score is the logistic of their sum."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        total = reduce(Column.__add__, [F.when(r.column(), w).otherwise(0.0) for r, w in self.weights], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _tree_rules(nodes: DataFrame, names: list[str]) -> list[Rule]:
    """The path to every node below a root, each once. `nodes` is the node
    table of a saved forest, of a size set by its depth and tree count."""
    trees: dict[int, dict] = {}
    for tree, node in nodes.select("treeID", "nodeData").collect():
        trees.setdefault(tree, {})[node.id] = node
    rules: dict[Rule, None] = {}

    def walk(tree: dict, at: int, terms: tuple) -> None:
        if terms:
            rules[Rule(terms)] = None
        node = tree[at]
        if node.leftChild >= 0:
            name, threshold = names[node.split.featureIndex], node.split.leftCategoriesOrThreshold[0]
            walk(tree, node.leftChild, (*terms, (name, False, threshold)))
            walk(tree, node.rightChild, (*terms, (name, True, threshold)))

    for _, tree in sorted(trees.items()):
        walk(tree, 0, ())
    return list(rules)


def fit_rules(docs: DataFrame, labels: DataFrame, seed: int = 17) -> RuleModel:
    """Learn from `labels` (doc_id, label 0 or 1) and the texts of `docs`.

    Training uses at most `TRAINING_ROWS` labelled documents, picked by a hash
    of doc_id. Documents with null or contradictory labels are left out. With
    labels of one kind only, the model returns their share for every text.
    """
    spark = docs.sparkSession
    agreed = labels.groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("most"))
    agreed = agreed.where("doc_id is not null and label = most and label in (0, 1)").select(F.col("doc_id").alias("__id"), "label")
    sample = broadcast_if_small(agreed.orderBy(F.xxhash64("__id"), "__id").limit(TRAINING_ROWS), derived=True)
    stats = statistics(F.col("text"))
    names = list(stats)
    rows = docs.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("__id"))
    rows = materialize(rows.select(F.col("label").cast("double").alias("label"), *[c.alias(k) for k, c in stats.items()]))
    n, ones = rows.agg(F.count("*"), F.sum("label")).first()
    if not n or ones in (0, n):
        return RuleModel(20.0 if n and ones else -20.0 if n else 0.0, ())

    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, seed=seed, featuresCol="stats")
    path = new_work_dir(spark, "quality-forest")
    forest.fit(VectorAssembler(inputCols=names, outputCol="stats").transform(rows)).write().save(path)
    rules = _tree_rules(spark.read.parquet(f"{path}/data"), names)

    hits = rows.select("label", F.array(*[r.column().cast("double") for r in rules]).alias("hits"))
    hits = hits.select("label", array_to_vector("hits").alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60).fit(hits)
    weights = tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients) if w)
    return RuleModel(float(lasso.intercept), weights)


def with_quality(docs: DataFrame, model: RuleModel, score: str = "quality_score") -> DataFrame:
    """`docs` with the column `score`, from 0 (junk) to 1 (good prose). Null
    and empty texts are scored too, from statistics of 0."""
    held = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row")
    stats = docs.select(held, *[c.alias(k) for k, c in statistics(F.col("text")).items()])
    return stats.select("__row.*", model.score().alias(score))
