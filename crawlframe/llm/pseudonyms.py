"""Format-preserving pseudonyms for personal data, as Spark expressions.

A keyed Feistel network permutes the values of a format among themselves, so
equal values stay equal in every document, different ones stay different, and
a pseudonym still looks like what it stands for:

* card numbers (13 to 19 digits that pass the Luhn check) become card numbers
  that pass it;
* phone numbers keep their country code and punctuation;
* e-mail addresses keep their domain and the shape of the name;
* IPv4 addresses become IPv4 addresses, and calendar dates from 1900 to 2079
  become such dates, written alike. With slashes, the day may come first or
  the month; what is valid both ways counts as day first.

Digit runs that fail their check are left as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_AREA = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
PHONE = rf"(?:\+1 ?|(?<![0-9A-Za-z+])){_AREA}|\+[0-9]{{1,3}}(?:[ .-]?\(?[0-9]{{2,5}}\)?){{2,5}}(?![0-9])"
IPV4 = rf"(?<![0-9A-Za-z.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9A-Za-z]|\.[0-9])"
DATE = r"(?<![0-9A-Za-z])(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3][0-9]([./])[01][0-9]\1(?:19|20)[0-9]{2}|[01][0-9]/[0-3][0-9]/(?:19|20)[0-9]{2})(?![0-9A-Za-z])"
CARD = r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9A-Za-z])"
ANY = "|".join([EMAIL, PHONE, IPV4, DATE, CARD])


def _noise(key: str, kind: str, step: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), half.cast("string")), 512)


def _shifted(half: Column, noise: Column) -> Column:
    """`half` with each letter and digit moved on within its kind."""

    def move(c: Column, i: Column) -> Column:
        code, by = F.ascii(c), F.conv(F.substr(noise, 2 * (i % 64) + 1, F.lit(2)), 16, 10).cast("int")
        out = c
        for first, last in ("09", "az", "AZ"):
            n = ord(last) - ord(first) + 1
            out = F.when(c.between(first, last), F.char(F.lit(ord(first)) + (code - ord(first) + by) % n)).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(half, ""), move), "")


def _permuted(value: Column, key: str, kind: str) -> Column:
    """A permutation of the strings that share the format of `value`."""
    middle = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(F.substr(value, F.lit(1), middle).alias("a"), F.substr(value, middle + 1).alias("b"))
    step = lambda s, i: F.struct(s["b"].alias("a"), _shifted(s["a"], _noise(key, kind, i, F.lower(s["b"]))).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, step, lambda s: F.concat(s["a"], s["b"]))


def _permuted_number(value: Column, half: int, key: str, kind: str) -> Column:
    """A permutation of the numbers from 0 to half * half - 1."""
    halves = F.struct(F.floor(value / half).cast("long").alias("a"), (value % half).cast("long").alias("b"))

    def step(s: Column, i: Column) -> Column:
        noise = F.conv(F.substr(_noise(key, kind, i, s["b"]), F.lit(1), F.lit(12)), 16, 10).cast("long")
        return F.struct(s["b"].alias("a"), ((s["a"] + noise) % half).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, step, lambda s: s["a"] * half + s["b"])


def _luhn(digits: Column) -> Column:
    """The Luhn sum; a multiple of 10 for a valid number."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, i, F.lit(1)).cast("int")
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return total + F.when((n - i) % 2 == 1, twice).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add)


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[ -]", "")
    body = _permuted(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = (10 - _luhn(F.concat(body, F.lit("0"))) % 10) % 10
    new = F.concat(body, check.cast("string"))
    at = lambda i: F.length(F.regexp_replace(F.substr(value, F.lit(1), i), "[ -]", ""))
    refill = lambda c, i: F.when(c.between("0", "9"), F.substr(new, at(i + 1), F.lit(1))).otherwise(c)
    same_format = F.when(digits == value, new).otherwise(F.array_join(F.transform(F.split(value, ""), refill), ""))
    return F.when(_luhn(digits) % 10 == 0, same_format).otherwise(value)


def _ipv4(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda total, x: total * 256 + x.cast("long"))
    new = _permuted_number(number, 1 << 16, key, "ipv4")
    return F.concat_ws(".", *[(F.shiftright(new, s) % 256).cast("string") for s in (24, 16, 8, 0)])


def _date(value: Column, key: str) -> Column:
    formats = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "dd/MM/yyyy"}
    first = F.lit("1900-01-01").cast("date")
    number = lambda form: F.datediff(F.try_to_timestamp(value, F.lit(form)), first)
    date = lambda day: F.date_add(first, day.cast("int"))
    moved = lambda day: _permuted_number(day, 256, key, "date")
    # A date valid only with the month first is moved on until it is so again:
    # otherwise it could get the pseudonym of a date with the day first.
    day = number("MM/dd/yyyy")
    again = lambda new, _: F.when(F.dayofmonth(date(new)) > 12, new).otherwise(moved(new))
    new = F.aggregate(F.sequence(F.lit(1), F.lit(100)), moved(day), again)
    out = F.when(F.contains(value, F.lit("/")) & day.between(0, 65535), F.date_format(date(new), "MM/dd/yyyy")).otherwise(value)
    for mark, form in formats.items():
        day = number(form)
        out = F.when(F.contains(value, F.lit(mark)) & day.between(0, 65535), F.date_format(date(moved(day)), form)).otherwise(out)
    return out


def _pseudonym(value: Column, key: str) -> Column:
    name = F.substring_index(value, "@", 1)
    code = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ .(-])|^\+[0-9]", 0)
    return (
        F.when(F.contains(value, F.lit("@")), F.concat(_permuted(name, key, "email"), F.substr(value, F.length(name) + 1)))
        .when(value.rlike(rf"^\+|^{_AREA}$"), F.concat(code, _permuted(F.substr(value, F.length(code) + 1), key, "phone")))
        .when(value.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"), _ipv4(value, key))
        .when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$|[./]"), _date(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymise(docs: DataFrame, key: str, values: str | None = None) -> DataFrame:
    """`docs` with every personal value in `text` replaced by its pseudonym.

    With `values`, a column of that name lists (value, pseudonym) as they
    occur, without the values left as they are. Null texts stay null. All
    other columns are passed on unchanged.
    """
    text = F.col("text")
    held = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row")
    found = F.when(text.rlike("[0-9]|@"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    rows = docs.select(held, found.alias("__found"))
    rows = rows.select("__row", "__found", F.transform("__found", lambda v: _pseudonym(v, key)).alias("__new"))
    between = F.split(F.col("__row.text"), ANY, -1)
    rebuilt = F.array_join(F.zip_with(between, F.col("__new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    text = F.when(F.size("__found") > 0, rebuilt).otherwise(F.col("__row.text"))
    columns = [text.alias(c) if c == "text" else F.col(f"__row.`{c}`") for c in docs.columns]
    if values:
        pairs = F.zip_with("__found", "__new", lambda a, b: F.struct(a.alias("value"), b.alias("pseudonym")))
        columns.append(F.coalesce(F.filter(pairs, lambda x: x["value"] != x["pseudonym"]), F.array()).alias(values))
    return rows.select(*columns)
