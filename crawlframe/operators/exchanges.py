"""Recorded HTTP traffic: requests and responses, redirects as their own rows."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions import html
from crawlframe.functions.charsets import charset_of
from crawlframe.session import ship_package

REDIRECTS = (301, 302, 303, 307, 308)


def _is_redirect(row: str) -> Column:
    return F.col(f"{row}.status").isin(*REDIRECTS) & (F.coalesce(F.col(f"{row}.location"), F.lit("")) != "")


def _fetches(exchanges: DataFrame, last: list[str]) -> DataFrame:
    """One row per fetch_id: the `first` and, with the columns `last`, the
    `last` exchange in (hop, exchange_id) order, their number and duration."""
    order = F.struct("hop", "exchange_id")
    return exchanges.groupBy("fetch_id").agg(
        F.min_by(F.struct("url", "sent_at"), order).alias("first"), F.max_by(F.struct(*last), order).alias("last"),
        F.count(F.lit(1)).alias("exchanges"), F.sum("duration").alias("duration"),
    )


def redirect_targets(exchanges: DataFrame) -> DataFrame:
    """Where each redirected fetch ended: fetch_id, url, final_url, redirects
    and status. final_url and status are null if no final response came."""
    rows = _fetches(exchanges, ["url", "status", "location", "error"]).where("exchanges > 1")
    ended = (F.col("last.status") != 0) & F.col("last.error").isNull() & ~_is_redirect("last")
    return rows.select(
        "fetch_id", F.col("first.url").alias("url"), F.when(ended, F.col("last.url")).alias("final_url"),
        (F.col("exchanges") - 1).cast("int").alias("redirects"), F.when(ended, F.col("last.status")).alias("status"),
    )


def responses(exchanges: DataFrame) -> DataFrame:
    """What each fetch returned after its redirects, in the columns of stored
    pages: fetch_id, url, status, body, duration, error and fetched_at.

    Bodies are decoded strictly by their declared charset. A fetch fails, with
    status 0, an empty body and an error, if no response came, if its last
    redirect was not followed, or if its body does not decode."""
    ship_package(exchanges.sparkSession)
    rows = _fetches(exchanges, ["status", "location", "error", "content_type", "body"])

    @F.pandas_udf("struct<text: string, error: string>")
    def decode(bodies: pd.Series, types: pd.Series) -> pd.DataFrame:
        out = []
        for body, kind in zip(bodies, types):
            try:
                out.append((bytes(body or b"").decode(charset_of(kind)), None))
            except UnicodeError as e:
                out.append((None, str(e)))
        return pd.DataFrame(out, columns=["text", "error"])

    failed = F.when(F.col("last.error").isNotNull(), F.col("last.error")).when(F.col("last.status") == 0, "no response")
    rows = rows.withColumn("failed", failed.when(_is_redirect("last"), "redirect not followed"))
    rows = rows.withColumn("decoded", decode(F.when(F.col("failed").isNull(), F.col("last.body")), F.col("last.content_type")))
    error = F.coalesce("failed", "decoded.error")
    return rows.select(
        "fetch_id", F.col("first.url").alias("url"), F.when(error.isNull(), F.col("last.status")).otherwise(0).alias("status"),
        F.when(error.isNull(), F.col("decoded.text")).otherwise("").alias("body"), "duration", error.alias("error"),
        F.col("first.sent_at").alias("fetched_at"),
    )


def misresolved_links(exchanges: DataFrame) -> DataFrame:
    """Links of redirected pages that lead elsewhere from the requested URL
    than from the one that was served: fetch_id, pos, href, requested_dst and
    final_dst, null where that reading gives no link."""
    served = redirect_targets(exchanges).where("status = 200").select("fetch_id", "final_url")
    pages = responses(exchanges).where("status = 200 and error is null").select("fetch_id", "url", "body").join(served, "fetch_id")
    resolve = html.resolve_udf()
    pages = pages.select(
        "fetch_id", html.anchor_hrefs_udf("body").alias("hrefs"), resolve(F.col("body"), F.col("url")).alias("requested"),
        resolve(F.col("body"), F.col("final_url")).alias("final"),
    )
    links = pages.select("fetch_id", "requested", "final", F.posexplode("hrefs").alias("pos", "href"))
    links = links.select(
        "fetch_id", "pos", "href", F.get("requested", "pos").alias("requested_dst"), F.get("final", "pos").alias("final_dst")
    )
    return links.where(~F.col("requested_dst").eqNullSafe(F.col("final_dst")))
