"""Finding benchmark questions in documents, re-parameterised ones included.

Words are brought to a template: numbers, names and units become typed
placeholders, the rest loses case and punctuation. Five-word windows of the
templates are joined by hash. An item leaks into a document when the document
holds at least three quarters of the item's windows and the placeholders are
filled consistently: each value of the item stands for one value there.

Windows of the plain words, in lower case, are joined as well. They find copies
whose names have lost their capitals, and items made up of numbers or names. An
item leaks if either kind of window covers it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.ordering import _key_join
from crawlframe.functions.sizing import broadcast_if_small
from crawlframe.llm.corpus import text_key, without
from crawlframe.session import materialize

WIDTH = 5
COVERAGE = 0.75
# A window with fewer plain words than this says nothing about its source.
LEAST_WORDS = 3

NUMBER, NAME, UNIT = "\u0001", "\u0002", "\u0003"
# Units of measure and currency signs that stand behind a number.
UNITS = (
    "mm|cm|dm|m|km|in|inch|inches|ft|feet|foot|yd|yards?|miles?|mg|g|kg|t|oz|lbs?|pounds?|ml|cl|l|litres?|liters?|gallons?"
    "|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|mph|kmh|dollars?|cents?|euros?|percent|degrees?"
)


def _spaced(text: Column) -> Column:
    """`text` with single spaces between its words."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x00-\x1F]+", " ")
    return F.trim(F.regexp_replace(text, " {2,}", " "))


def _templates(text: Column) -> tuple[Column, Column]:
    """The words of `text` and, in step, their templates."""
    text = _spaced(text)
    # A capitalised word that follows a lower-case word or comma is a name.
    # What stands before a match is looked at after its first character, which
    # rules out most places at once.
    marked = F.regexp_replace(text, r"\p{Lu}(?<=\p{Ll},? .)\p{Ll}[\p{L}'’-]*", NAME)
    marked = F.regexp_replace(marked, r"[0-9](?<![^ (\[$€£-].)[0-9.,:/]*", NUMBER)
    marked = F.regexp_replace(marked, rf"{NUMBER} (?:{UNITS})(?![\p{{L}}\p{{N}}])", f"{NUMBER} {UNIT}")
    plain = F.regexp_replace(F.lower(marked), rf"[^\p{{L}}\p{{N}}{NUMBER}{NAME}{UNIT} ]+", "")
    return F.split(text, " "), F.split(plain, " ")


def _windows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, at, hash) for every window of the templates of `text`. The texts
    stay behind, so that a join of windows never moves them."""
    rows = rows.select(*keys, _templates(F.col("text"))[1].alias("templates"))
    return _exploded(rows.select(*keys, F.transform("templates", lambda t: F.xxhash64(t)).alias("hashes")), keys)


def _slots_at(rows: DataFrame, places: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, at, slots, literal) for the windows listed in `places` (keys, at):
    the words behind their placeholders and how many plain words they hold."""
    places = materialize(places.groupBy(*keys).agg(F.collect_set("at").alias("ats")))
    # Only keys are broadcast, as a text may hold any number of places.
    rows = _key_join(rows, broadcast_if_small(places.select(*keys)), keys, "leftsemi")
    words, templates = _templates(F.col("text"))
    rows = _key_join(rows, places, keys).select(*keys, "ats", words.alias("words"), templates.alias("templates"))
    literal = lambda at: F.size(F.filter(F.slice("templates", at + 1, WIDTH), lambda t: (t != "") & ~t.rlike(f"[{NUMBER}{NAME}{UNIT}]")))
    # Slots are taken before rows are generated, so that no row copies the words
    # of its whole text. No `ats` is empty; the outer form only keeps Spark from
    # inferring a filter that takes all slots once more.
    windows = F.transform("ats", lambda at: F.struct(at.alias("at"), _slots(at).alias("slots"), literal(at).alias("literal")))
    return rows.select(*keys, F.inline_outer(windows)).distinct()


def _plain_windows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, at, hash) for every window of the plain words of `text`."""
    # Punctuation stays between digits, where it tells numbers apart.
    mark = r"[^\p{L}\p{N} ]+"
    words = F.split(F.regexp_replace(F.lower(_spaced(F.col("text"))), rf"(?<![0-9]){mark}|{mark}(?![0-9])", ""), " ")
    return _exploded(rows.select(*keys, F.transform(words, lambda w: F.xxhash64(w)).alias("hashes")), keys)


def _exploded(rows: DataFrame, kept: list[str]) -> DataFrame:
    """(kept, at, hash) for every window of the word hashes in `hashes`."""
    starts = F.sequence(F.lit(1), F.size("hashes") - (WIDTH - 1))
    hashes = F.when(F.size("hashes") >= WIDTH, F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i, WIDTH))))
    # Not posexplode: Spark would infer a filter from it that computes every
    # template once more. The row left for a short text has a null hash.
    # The hashes are a column of their own first, so that rows are generated
    # and joined in compiled code, which copies no array for an unmatched row.
    rows = rows.select(*kept, hashes.alias("hashes"))
    return rows.select(*kept, F.posexplode_outer("hashes").alias("at", "hash"))


def _slots(at: Column) -> Column:
    """The words behind the placeholders of the window that starts at `at`."""
    pairs = F.zip_with(F.slice("templates", at + 1, WIDTH), F.slice("words", at + 1, WIDTH), lambda t, w: F.when(t.rlike(f"[{NUMBER}{NAME}{UNIT}]"), F.lower(w)))
    return F.transform(pairs, lambda w: F.regexp_replace(w, r"[^\p{L}\p{N}]+$", ""))


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, text_key, item_id, coverage, reworded) for each benchmark item
    that a document holds; `reworded` marks those with other slot values.

    `docs` has doc_id and text, `benchmark` item_id and text. Whole texts are
    searched. Items of fewer than five words, null and empty texts match
    nothing. Repeated rows are reported once.
    """
    bench = benchmark.select("item_id", text_key(benchmark["text"]).alias("item_key"), "text").dropDuplicates()
    own = ["item_id", "item_key"]
    items = materialize(_windows(bench, own).where("hash is not null"))
    items = _key_join(items, _slots_at(bench, items.select(*own, "at"), own), [*own, "at"]).where(F.col("literal") >= LEAST_WORDS)
    items = materialize(items.select("item_id", F.col("at").alias("item_at"), "hash", F.col("slots").alias("item_slots")))
    sizes = items.groupBy("item_id").agg(F.countDistinct("item_at").alias("windows"))

    texts = docs.select("doc_id", text_key(docs["text"]).alias("text_key"), "text")
    keys = ["doc_id", "text_key"]
    found = materialize(_windows(texts, keys).join(broadcast_if_small(items), "hash").drop("hash"))
    found = _key_join(found, _slots_at(texts, found.select(*keys, "at"), keys), [*keys, "at"])
    slots = F.arrays_zip("item_slots", F.col("slots").alias("doc_slots"))
    found = materialize(found.select(*keys, "item_id", "item_at", (F.col("at") - F.col("item_at")).alias("shift"), slots.alias("slots")))

    # One occurrence of an item keeps the distance between text and item. Its
    # slots agree when each value of the item meets one value of the document.
    place = ["doc_id", "text_key", "item_id", "shift"]
    filled = found.select(*place, F.explode("slots").alias("s")).where("s.item_slots is not null").select(*place, "s.*").distinct()
    filled = filled.groupBy(*place, "item_slots").agg(F.count("*").alias("values"), F.max(F.col("item_slots") != F.col("doc_slots")).alias("other"))
    filled = filled.groupBy(*place).agg(F.max("values").alias("values"), F.max("other").alias("other"))
    fitting = _key_join(found, filled, place, "left").where("values is null or values = 1")
    held = fitting.groupBy(*place[:3]).agg(F.countDistinct("item_at").alias("n"), F.max(F.coalesce("other", F.lit(False))).alias("reworded"))
    share = F.col("n") / F.col("windows")
    covered = lambda held, sizes: held.join(broadcast_if_small(sizes), "item_id").where(share >= coverage).select(*place[:3], share.alias("coverage"), "reworded")

    plain = _plain_windows(benchmark.select("item_id", "text").dropDuplicates(), ["item_id"]).where("hash is not null")
    plain = materialize(plain.select("item_id", F.col("at").alias("item_at"), "hash"))
    same = _plain_windows(texts, ["doc_id", "text_key"]).join(broadcast_if_small(plain), "hash")
    same = same.groupBy(*place[:3]).agg(F.countDistinct("item_at").alias("n"), F.lit(False).alias("reworded"))
    either = covered(held, sizes).unionByName(covered(same, plain.groupBy("item_id").agg(F.countDistinct("item_at").alias("windows"))))
    return either.groupBy(*place[:3]).agg(F.max("coverage").alias("coverage"), F.max("reworded").alias("reworded"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """`docs` without the documents that hold a benchmark item."""
    return without(docs, find_leaks(docs, benchmark, coverage))
