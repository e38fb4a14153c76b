"""Size checks in front of broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.session import materialize

# Largest row count broadcast to every executor without further checks.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, derived: bool = False) -> DataFrame:
    """`df` marked for broadcast if it has at most `max_rows` rows, else `df`
    unchanged, so the join falls back to a shuffle join.

    Meant for dimension-like inputs (run configurations, small filters); the
    check costs one count over them. With `derived`, `df` is an aggregate of
    a larger input: it is materialised first, so the count and the join read
    the result instead of computing it twice.
    """
    if derived:
        df = materialize(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
