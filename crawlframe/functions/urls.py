"""URL keys as Spark column expressions (JVM side, no Python).

The keys follow the standard library's URL splitting: leading control
characters and blanks are stripped, tabs and line breaks are removed, the
scheme is the part before the first ':' when it is a valid scheme, the
authority follows a '//' and runs to the first '/', '?' or '#'.

* `host`: the authority exactly as written (userinfo, port and case kept),
  'unknown' when empty. This is the frontier's politeness key.
* `pool_host`: the same authority, '' when empty. This is the URL pool's key.
* `path_key`: the path without the last segment's ';params', '/' when empty,
  plus '?query' when the query is non-empty. The fragment is dropped.
* `dns_name`: the authority without 'userinfo@' and ':port'.

Spark's `parse_url` is not used: it rejects spaces and stray '%' and reads
hosts with underscores as null, all of which occur in crawled URLs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme, authority, path and query of a URL reference (fragment excluded).
URL_PARTS = r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_url(url: Column | str) -> Column:
    """The URL as a URL parser reads it: leading C0 controls and blanks
    stripped, tabs, CR and LF removed."""
    return F.regexp_replace(F.regexp_replace(_col(url), r"[\t\r\n]", ""), r"^[\x00-\x20]+", "")


def url_authority(url: Column | str) -> Column:
    return F.regexp_extract(clean_url(url), URL_PARTS, 2)


def url_host(url: Column | str) -> Column:
    """Frontier host key: the raw authority, 'unknown' if there is none."""
    auth = url_authority(url)
    return F.when(auth == "", F.lit("unknown")).otherwise(auth)


def url_pool_host(url: Column | str) -> Column:
    """Pool host key: the raw authority, '' if there is none."""
    return url_authority(url)


def url_path_key(url: Column | str) -> Column:
    """Pool path key: path without last-segment params, '/' if empty, '?query'."""
    cleaned = clean_url(url)
    path = F.regexp_replace(F.regexp_extract(cleaned, URL_PARTS, 3), r";[^/]*$", "")
    query = F.regexp_extract(cleaned, URL_PARTS, 4)
    path = F.when(path == "", F.lit("/")).otherwise(path)
    return F.when(query == "", path).otherwise(F.concat(path, F.lit("?"), query))


def dns_name(host: Column | str) -> Column:
    """The name a resolver is asked for: no 'userinfo@' prefix, no ':port'."""
    return F.regexp_replace(F.regexp_replace(_col(host), r"^.*@", ""), r":[0-9]*$", "")


def with_url_keys(df, url_col: str = "url"):
    """Adds `host`, `pool_host` and `path` computed from `url_col`."""
    return df.withColumns(
        {
            "host": url_host(url_col),
            "pool_host": url_pool_host(url_col),
            "path": url_path_key(url_col),
        }
    )


def _sql_part(col: str, group: int) -> str:
    cleaned = rf"regexp_replace(regexp_replace({col}, '[\t\r\n]', '', 'g'), '^[\x00-\x20]+', '')"
    return f"regexp_extract({cleaned}, '{URL_PARTS}', {group})"


def sql_host(col: str) -> str:
    """DuckDB SQL for `url_host` of column `col`, for SQL statements of job results."""
    return f"(CASE WHEN {_sql_part(col, 2)} = '' THEN 'unknown' ELSE {_sql_part(col, 2)} END)"


def sql_pool_host(col: str) -> str:
    """DuckDB SQL for `url_pool_host` of column `col`."""
    return _sql_part(col, 2)


def sql_path_key(col: str) -> str:
    """DuckDB SQL for `url_path_key` of column `col`."""
    path = f"regexp_replace({_sql_part(col, 3)}, ';[^/]*$', '')"
    query = _sql_part(col, 4)
    return (f"((CASE WHEN {path} = '' THEN '/' ELSE {path} END) || "
            f"(CASE WHEN {query} = '' THEN '' ELSE '?' || {query} END))")


def sql_dns_name(col: str) -> str:
    """DuckDB SQL for `dns_name` of column `col`."""
    return f"regexp_replace(regexp_replace({col}, '^.*@', ''), ':[0-9]*$', '')"
