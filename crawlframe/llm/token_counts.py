"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves of some 256 characters. A binary tree over them holds
the characters and tokens below every node. An edit re-encodes the leaves that
it touches, with the characters around it that decide where tokens may end, and
updates the sums on the way to the root.

Leaves are cut where white space begins, and between letters, digits and other
characters. The split patterns of byte-level BPE vocabularies end a piece there
whatever stands around it, so the counts of leaves add up to the count of the
text. Only an apostrophe may belong to the letters after it.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from crawlframe.session import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 256

_CUT = regex.compile(
    r"(?<=\S)(?=\s)|(?<=\p{L})(?=[^\s\p{L}])|(?<=\p{N})(?=[^\s\p{N}])|(?<=[^\s\p{L}\p{N}])(?=\p{N})|(?<=[^\s\p{L}\p{N}'])(?=\p{L})"
)
TREE = "struct<tokens: long, chars: array<int>, counts: array<int>>"
EDITED = "struct<tokens: long, encoded: long, chars: array<int>, counts: array<int>>"
Counter = Callable[[list[str]], list[int]]


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file of token ranks, from any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def counter(ranks: bytes) -> Counter:
    """A function that counts the tokens of each of several texts."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    return lambda texts: [len(encoding.encode_ordinary(text)) for text in texts]


def split(text: str) -> list[str]:
    """`text` in leaves of LEAF characters, or more where no cut is possible."""
    cuts = [0]
    while cut := _CUT.search(text, cuts[-1] + LEAF):
        cuts.append(cut.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


@dataclass
class TokenTree:
    """Heaps of sums: node i has the children 2i and 2i + 1, the leaves come
    last, and node 1 is the root."""

    chars: np.ndarray
    counts: np.ndarray

    @classmethod
    def over(cls, chars: list[int], counts: list[int]) -> TokenTree:
        size = 1 << max(0, len(chars) - 1).bit_length()
        heaps = np.zeros((2, 2 * size), dtype=np.int64)
        heaps[0, size : size + len(chars)], heaps[1, size : size + len(counts)] = chars, counts
        while size > 1:
            half = size // 2
            heaps[:, half:size] = heaps[:, size : 2 * size].reshape(2, half, 2).sum(axis=2)
            size = half
        return cls(*heaps)

    @classmethod
    def of(cls, text: str, count: Counter) -> TokenTree:
        leaves = split(text)
        return cls.over([len(leaf) for leaf in leaves], count(leaves))

    def leaves(self) -> tuple[np.ndarray, np.ndarray]:
        half = len(self.chars) // 2
        return self.chars[half:], self.counts[half:]

    def _set(self, node: int, chars: int, tokens: int) -> None:
        more, less = chars - self.chars[node], tokens - self.counts[node]
        while node:
            self.chars[node] += more
            self.counts[node] += less
            node //= 2

    def edit(self, text: str, edits: list[tuple[int, int, str]], count: Counter) -> tuple[str, int]:
        """Replace text[start:end] by `new` for each of `edits` (start, end, new;
        ascending, not overlapping). Returns the new text and how many
        characters were encoded for it: each leaf that edits touch, once."""
        if not edits:
            return text, 0
        half = len(self.chars) // 2
        ends = np.cumsum(self.chars[half:])
        full = np.flatnonzero(self.chars[half:])
        holder = lambda at: int(np.searchsorted(ends, min(at, len(text) - 1), side="right")) if len(full) else 0
        groups: list[tuple[int, int, list]] = []
        for edit in edits:
            first, last = holder(max(0, edit[0] - 2)), holder(edit[1])
            if groups and first <= groups[-1][1]:
                first, _, members = groups.pop()
                members.append(edit)
                groups.append((first, last, members))
            else:
                groups.append((first, last, [edit]))
        out, done, regions = [], 0, []
        for first, last, members in groups:
            a, b = int(ends[first] - self.chars[half + first]), int(ends[last])
            region, at = [], a
            for start, end, new in members:
                region += [text[at:start], new]
                at = end
            leaves = split("".join([*region, text[at:b]]))
            room = last - first + 1
            out += [text[done:a], *leaves]
            leaves[room - 1 :] = ["".join(leaves[room - 1 :])]
            regions.append((half + first, leaves + [""] * (room - len(leaves))))
            done = b
        encoded = [leaf for _, leaves in regions for leaf in leaves if leaf]
        counts = iter(count(encoded))
        for node, leaves in regions:
            for i, leaf in enumerate(leaves):
                self._set(node + i, len(leaf), next(counts) if leaf else 0)
        return "".join([*out, text[done:]]), sum(map(len, encoded))


def token_tree(text: Column, ranks: bytes) -> Column:
    """The token tree of `text`: its `tokens` and the `chars` and `counts` of
    its leaves. A null or empty text has no tokens."""
    ship_package(SparkSession.active())

    @F.pandas_udf(TREE)
    def build(texts: pd.Series) -> pd.DataFrame:
        count = counter(ranks)
        trees = [TokenTree.of(text or "", count) for text in texts]
        leaves = [tree.leaves() for tree in trees]
        return pd.DataFrame({"tokens": [int(t.counts[1]) for t in trees], "chars": [c for c, _ in leaves], "counts": [n for _, n in leaves]})

    return build(text)


def edited_tree(text: Column, tree: Column, edits: Column, ranks: bytes) -> Column:
    """The tree of `text` after `edits`, an array of (start, end, new) that do
    not overlap, in characters of `text`. `encoded` is how many characters had
    to be encoded; without edits, none."""
    ship_package(SparkSession.active())

    @F.pandas_udf(EDITED)
    def apply(texts: pd.Series, trees: pd.DataFrame, edits: pd.Series) -> pd.DataFrame:
        count, rows = counter(ranks), []
        for text, chars, counts, changes in zip(texts, trees["chars"], trees["counts"], edits):
            own = TokenTree.over(list(chars), list(counts))
            ordered = sorted((c["start"], c["end"], c["new"]) for c in (changes if changes is not None else ()))
            _, encoded = own.edit(text or "", ordered, count)
            rows.append((int(own.counts[1]), encoded, *own.leaves()))
        return pd.DataFrame(rows, columns=["tokens", "encoded", "chars", "counts"])

    return apply(text, tree, edits)


def edits_between(old: str, new: str, replaced: list[dict]) -> list[tuple[int, int, str]]:
    """Where `new` differs from `old`, given the replaced values in order."""
    edits, at, shift = [], 0, 0
    for change in replaced:
        value, other = change["value"], change["pseudonym"]
        at = old.index(value, at)
        while not new.startswith(other, at + shift):
            at = old.index(value, at + 1)
        edits.append((at, at + len(value), other))
        at, shift = at + len(value), shift + len(other) - len(value)
    return edits


def recounted(old: Column, new: Column, replaced: Column, ranks: bytes) -> Column:
    """Tokens of `old` and, through its tree, of `new`, which came from it by
    replacing values. For texts that are edited as they are first counted; one
    pass then needs no tree column. See `edited_tree` for `encoded`."""
    ship_package(SparkSession.active())

    @F.pandas_udf("struct<tokens: long, tokens_after: long, encoded: long>")
    def recount(olds: pd.Series, news: pd.Series, changes: pd.Series) -> pd.DataFrame:
        count, rows = counter(ranks), []
        for old, new, replaced in zip(olds, news, changes):
            tree = TokenTree.of(old or "", count)
            before = int(tree.counts[1])
            _, encoded = tree.edit(old or "", edits_between(old or "", new or "", replaced), count)
            rows.append((before, int(tree.counts[1]), encoded))
        return pd.DataFrame(rows, columns=["tokens", "tokens_after", "encoded"])

    return recount(old, new, replaced)
