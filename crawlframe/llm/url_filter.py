"""URL filtering: explicit rules first, then boosted trees on lexical features.

All features are Spark expressions over the URL. The trees learn from labelled
URLs and judge those that no rule fits.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.sizing import broadcast_if_small
from crawlframe.session import materialize

# Most labelled URLs used to grow the trees; suffix statistics use all.
TRAINING_ROWS = 20_000
TREES = 20
DEPTH = 4

# Host words of unwanted categories, from which `label_by_words` labels URLs.
UNWANTED_WORDS = (
    "ad", "ads", "adserver", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "malware",
    "payday", "phishing", "pills", "poker", "porn", "sex", "slots", "spam", "track", "tracker", "viagra", "warez", "xxx",
)


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains and the paths below `path`."""

    host: str
    path: str
    allow: bool

    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.endswith(F.col("host"), F.lit("." + self.host))
        return host & F.startswith(F.col("path"), F.lit(self.path))


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Adds `host` and `path`: what follows the first '://' up to '/', '?' or
    '#', with A to Z in lower case, and what follows that up to '?' or '#'.
    Both are empty for a null url or one without '://'."""
    url = F.coalesce(F.col("url"), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return urls.withColumns({"host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase), "path": path})


def _features() -> dict[str, Column]:
    url, host, path = F.coalesce(F.col("url"), F.lit("")), F.col("host"), F.col("path")
    size = F.greatest(F.length(url), F.lit(1))
    chars = F.split(host, "")
    share = lambda c: (F.length(host) - F.length(F.replace(host, c, F.lit("")))) / F.length(host)
    entropy = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda total, c: total - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))
    return {
        "url_length": size.cast("double"),
        "host_length": F.length(host).cast("double"),
        "host_depth": F.size(F.split(host, r"\.")).cast("double"),
        "host_hyphens": F.regexp_count(host, F.lit("-")).cast("double"),
        "host_entropy": F.coalesce(entropy, F.lit(0.0)),
        "path_depth": F.regexp_count(path, F.lit("/[^/]")).cast("double"),
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / size,
        "parameters": F.regexp_count(url, F.lit(r"[?&][^&=#]+=")).cast("double"),
    }


def _suffixes() -> list[Column]:
    """The last one, two and three labels of the host."""
    return [F.substring_index("host", ".", -n) for n in (1, 2, 3)]


@dataclass(frozen=True)
class UrlModel:
    trees: GBTClassificationModel | None
    suffixes: DataFrame | None

    def blocks(self, urls: DataFrame, out: str) -> DataFrame:
        """Adds `out`, whether to block the URL. Needs `host` and `path`."""
        if self.trees is None:
            return urls.withColumn(out, F.lit(False))
        rows = urls.select(F.struct(*[F.col(f"`{c}`") for c in urls.columns]).alias("__row"), "url", "host", "path")
        judged = self.trees.transform(_assembled(rows, self.suffixes))
        return judged.select("__row.*", (F.col("prediction") == 1).alias(out))


def _assembled(rows: DataFrame, suffixes: DataFrame) -> DataFrame:
    """`rows` with their features in one vector. Hosts with an unknown suffix
    take the statistics of the next shorter one."""
    for n, suffix in enumerate(_suffixes(), 1):
        known = suffixes.select(F.col("suffix").alias(f"__s{n}"), F.col("blocked_share").alias(f"__b{n}"))
        rows = rows.join(known, suffix == F.col(f"__s{n}"), "left")
        shorter = F.col(f"suffix_{n - 1}") if n > 1 else F.lit(0.5)
        rows = rows.withColumn(f"suffix_{n}", F.coalesce(f"__b{n}", shorter))
    rows = rows.withColumns(_features())
    names = [*_features(), "suffix_1", "suffix_2", "suffix_3"]
    return VectorAssembler(inputCols=names, outputCol="__features").transform(rows)


def label_by_words(urls: DataFrame, words: tuple[str, ...] = UNWANTED_WORDS) -> DataFrame:
    """(url, blocked): URLs labelled by whether a word of their host, between
    dots and hyphens, names an unwanted category."""
    rows = with_host_and_path(urls.select("url")).where("host != ''")
    return rows.select("url", F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words))).alias("blocked"))


def fit_urls(labelled: DataFrame, seed: int = 5) -> UrlModel:
    """Learn from `labelled` (url, blocked). The trees see at most
    `TRAINING_ROWS` URLs, picked by hash. With labels of one kind only, or
    none, the model blocks nothing."""
    rows = materialize(with_host_and_path(labelled.where("url is not null and blocked is not null")))
    if rows.select("blocked").distinct().count() < 2:
        return UrlModel(None, None)
    suffix = F.explode(F.array_distinct(F.array(*_suffixes())))
    by_suffix = rows.select(suffix.alias("suffix"), F.col("blocked").cast("double").alias("b")).groupBy("suffix")
    suffixes = broadcast_if_small(by_suffix.agg(((F.sum("b") + 0.5) / (F.count("b") + 1)).alias("blocked_share")), derived=True)
    sample = rows.orderBy(F.xxhash64("url"), "url").limit(TRAINING_ROWS)
    sample = materialize(_assembled(sample, suffixes).select(F.col("blocked").cast("double").alias("label"), "__features"))
    trees = GBTClassifier(featuresCol="__features", maxIter=TREES, maxDepth=DEPTH, seed=seed)
    return UrlModel(trees.fit(sample), suffixes)


def judge_urls(urls: DataFrame, rules: list[Rule], model: UrlModel) -> DataFrame:
    """Adds host, path, `rule` and `verdict` (allow or block) to `urls` (url).

    The longest rule that fits decides; `rule` is null where none does and the
    model decides. A URL without a host is judged by the model as well.
    """
    rows = model.blocks(with_host_and_path(urls), "__blocks")
    ordered = sorted(rules, key=lambda r: (-len(r.name()), r.name()))
    choose = lambda value, last: reduce(lambda rest, r: F.when(r.fits(), value(r)).otherwise(rest), reversed(ordered), last)
    verdict = choose(lambda r: F.lit("allow" if r.allow else "block"), F.when(F.col("__blocks"), "block").otherwise("allow"))
    rule = choose(lambda r: F.lit(r.name()), F.lit(None).cast("string"))
    return rows.withColumns({"rule": rule, "verdict": verdict}).drop("__blocks")
