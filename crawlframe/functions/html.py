"""Anchor extraction and link resolution for stored page bodies.

HTML is tokenized with the standard library's tolerant `html.parser`: tag and
attribute names are lower-cased, entities in attribute values are decoded,
and comments and the contents of <script> and <style> are skipped. Only <a>
start tags with an href count; of two hrefs on one tag the last wins and a
valueless href reads as "".

Links are resolved with `urllib.parse.urljoin` against the page URL:
hrefs starting exactly with 'javascript:', 'mailto:' or '#' are skipped,
results whose scheme is not http(s) are dropped and the fragment is cut. An
href the URL parser rejects ends the page by default: it and every later
anchor give nothing, as a single try around the loop would. With
`on_error="skip"` only that href is dropped.

The helpers are small per-row Python functions; Spark calls them through
Arrow UDFs in the operators of `crawlframe.operators.links`.
"""

from __future__ import annotations

from collections.abc import Callable
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Hrefs with these prefixes are skipped before resolution (case-sensitive).
SKIPPED_PREFIXES = ("javascript:", "mailto:", "#")
# Schemes kept after resolution.
LINK_SCHEMES = ("http", "https")
# Pages whose text and links are Python objects at the same time.
PAGES_AT_A_TIME = 100
_STRINGS = pa.list_(pa.string())


class _AnchorParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        href = None
        found = False
        for name, value in attrs:
            if name == "href":
                found = True
                href = "" if value is None else value
        if found:
            self.hrefs.append(href)


def anchor_hrefs(body: str | None) -> list[str]:
    """Every <a href> value of `body` in document order; [] if unparsable."""
    if not body:
        return []
    parser = _AnchorParser()
    try:
        parser.feed(body)
        parser.close()
    except Exception:
        return []
    return parser.hrefs


def resolve_href(href: str, base: str) -> str | None:
    """The absolute http(s) link of `href` on page `base`, or None if dropped.

    Raises ValueError when the URL parser rejects the href.
    """
    if href.startswith(SKIPPED_PREFIXES):
        return None
    absolute = urljoin(base, href)
    if urlsplit(absolute).scheme not in LINK_SCHEMES:
        return None
    absolute = absolute.replace("\t", "").replace("\r", "").replace("\n", "")
    return absolute.split("#", 1)[0]


def resolved_anchors(body: str | None, base: str | None, on_error: str = "stop") -> list[str | None]:
    """One entry per anchor of `body`: its link, or None where it is dropped.

    An href the URL parser rejects ends the list (`on_error="stop"`) or
    gives None like any dropped href (`on_error="skip"`)."""
    if on_error not in ("stop", "skip"):
        raise ValueError(f"on_error must be 'stop' or 'skip', not {on_error!r}")
    hrefs = anchor_hrefs(body)
    out: list[str | None] = []
    if not hrefs:
        return out
    base = base or ""
    for href in hrefs:
        try:
            out.append(resolve_href(href, base))
        except Exception:
            if on_error == "stop":
                break
            out.append(None)
    return out


def page_link_list(body: str | None, base: str | None, on_error: str = "stop") -> list[str]:
    """The ordered links of one page, duplicates and self-links kept."""
    return [x for x in resolved_anchors(body, base, on_error) if x is not None]


def _lists(of: Callable[..., list], *columns: pa.Array) -> pa.Array:
    """The list that `of` gives for each row of `columns`. Only a few pages at a
    time are Python objects, so that a worker needs little more memory than the
    Arrow batch it was given."""
    slices = (zip(*(c.slice(at, PAGES_AT_A_TIME).to_pylist() for c in columns)) for at in range(0, len(columns[0]), PAGES_AT_A_TIME))
    lists = [pa.array([of(*page) for page in pages], _STRINGS) for pages in slices]
    return pa.concat_arrays(lists) if lists else pa.array([], _STRINGS)


@F.arrow_udf(T.ArrayType(T.StringType()))
def anchor_hrefs_udf(body: pa.Array) -> pa.Array:
    return _lists(anchor_hrefs, body)


@F.arrow_udf(T.ArrayType(T.StringType()))
def resolved_anchors_udf(body: pa.Array, base: pa.Array) -> pa.Array:
    return _lists(resolved_anchors, body, base)


@F.arrow_udf(T.ArrayType(T.StringType()))
def resolved_anchors_skip_udf(body: pa.Array, base: pa.Array) -> pa.Array:
    return _lists(lambda b, u: resolved_anchors(b, u, "skip"), body, base)


@F.arrow_udf(T.ArrayType(T.StringType()))
def page_links_udf(body: pa.Array, base: pa.Array) -> pa.Array:
    return _lists(page_link_list, body, base)


@F.arrow_udf(T.ArrayType(T.StringType()))
def page_links_skip_udf(body: pa.Array, base: pa.Array) -> pa.Array:
    return _lists(lambda b, u: page_link_list(b, u, "skip"), body, base)


def resolve_udf(on_error: str = "stop"):
    """The UDF giving one entry per anchor (None where dropped)."""
    return {"stop": resolved_anchors_udf, "skip": resolved_anchors_skip_udf}[on_error]


def links_udf(on_error: str = "stop"):
    """The UDF giving a page's ordered link list."""
    return {"stop": page_links_udf, "skip": page_links_skip_udf}[on_error]
