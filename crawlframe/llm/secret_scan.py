"""Secrets in texts: pattern matches and structurally confirmed keys.

Patterns find assigned passwords, cloud access ids and long hex strings. Other
encoded runs are reported only if they decode to something with the structure
of a secret: a signed token whose header names an algorithm, a DER sequence
with the fields of a private key, or an OpenSSH private key. Signatures,
certificates and public keys are no secrets.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from crawlframe.session import ship_package

Span = tuple[str, int, int]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Only where a run begins, so that a long run is read once.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# Base64 in one run or in lines, as in PEM files. Hex digits match as well.
_ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}(?:\r?\n[A-Za-z0-9+/_-]{16,})*={0,2}")
# The last line of such a run, if it is short.
_LAST_LINE = re.compile(r"\r?\n[A-Za-z0-9+/_-]{1,15}={0,2}(?![A-Za-z0-9+/_=-])(\s*-----END)?")
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "signed_token", "der_key", "ssh_key")


def pattern_spans(text: str) -> list[Span]:
    spans = []
    if ":" in text or "=" in text:
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    return spans + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _base64(run: str) -> bytes | None:
    run = re.sub(r"[\r\n=]", "", run).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(run + "=" * (-len(run) % 4), validate=True)
    except binascii.Error:
        return None


def _is_signed_token(run: str) -> bool:
    try:
        header = json.loads(_base64(run.split(".")[0]) or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _der_values(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents that fill `data` exactly; None if lengths disagree."""
    values, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size > 127:
            more = size - 128
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size, at = int.from_bytes(data[at : at + more]), at + more
        if at + size > len(data):
            return None
        values.append((tag, data[at : at + size]))
        at += size
    return values


INTEGER, OCTETS, OBJECT, SEQUENCE = 0x02, 0x04, 0x06, 0x30
# The object identifiers of password-based encryption begin with this.
PASSWORD_BASED = bytes.fromhex("2a864886f70d0105")


def _is_private_key(data: bytes) -> bool:
    """A DER sequence with the fields of a private key: RSA (nine integers or
    more), DSA (six), elliptic curve, PKCS#8, or PKCS#8 under a password."""
    outer = _der_values(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    fields = _der_values(outer[0][1]) or []
    tags = [tag for tag, _ in fields]
    named = lambda value: next(iter(_der_values(value) or [(0, b"")]))
    if tags[:2] == [SEQUENCE, OCTETS] and len(tags) == 2:
        return named(fields[0][1])[0] == OBJECT and named(fields[0][1])[1].startswith(PASSWORD_BASED)
    if not tags or tags[0] != INTEGER or fields[0][1] not in (b"\0", b"\1"):
        return False
    if tags[1:3] == [SEQUENCE, OCTETS]:
        return named(fields[1][1])[0] == OBJECT
    if tags[1:2] == [OCTETS]:
        return fields[0][1] == b"\1" and set(tags[2:]) <= {0xA0, 0xA1}
    return tags[:9] == [INTEGER] * 9 or tags == [INTEGER] * 6


def _is_ssh_key(data: bytes) -> bool:
    return data.startswith(b"openssh-key-v1\0")


def confirmed_spans(text: str) -> list[Span]:
    """Encoded runs that decode to a token or key."""
    spans = [("signed_token", *m.span()) for m in _TOKEN.finditer(text) if _is_signed_token(m[0])] if "eyJ" in text else []
    for m in _ENCODED.finditer(text):
        run, (start, end) = m[0], m.span()
        decoded = [(_base64(run), end)]
        if re.fullmatch(r"(?:[0-9a-fA-F]{2})+", run):
            decoded.append((bytes.fromhex(run), end))
        last = None if run.endswith("=") else _LAST_LINE.match(text, end)
        if last:
            # Before an END line it surely belongs to the run; elsewhere it may
            # be a word, so the run is tried without it first.
            stop = last.start(1) if last[1] else last.end()
            whole = text[start:stop].rstrip()
            decoded.insert(0 if last[1] else len(decoded), (_base64(whole), start + len(whole)))
        for data, stop in decoded:
            kind = data and ("der_key" if _is_private_key(data) else "ssh_key" if _is_ssh_key(data) else None)
            if kind:
                spans.append((kind, start, stop))
                break
    return spans


def written(spans: list[Span]) -> str:
    """Spans as kind:start:end, by start and then kind, joined by commas."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, a count for each kind
    (n_assign, n_access, n_hex, ...), `base_sha256`, the digest of the spans
    that patterns find, and `spans`, all spans as text.

    Offsets count code points from 0, ends excluded. Whole texts are read; a
    null or empty one has no spans.
    """
    ship_package(docs.sparkSession)
    counts = [f"n_{k}" for k in KINDS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = pattern_spans(text)
                spans = base + confirmed_spans(text)
                kinds = [s[0] for s in spans]
                rows.append((*(kinds.count(k) for k in KINDS), hashlib.sha256(written(base).encode()).hexdigest(), written(spans)))
            columns = [pa.array(c, pa.int64()) for c in list(zip(*rows))[: len(KINDS)]] if rows else [pa.array([], pa.int64())] * len(KINDS)
            texts = [pa.array([r[i] for r in rows], pa.string()) for i in (-2, -1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, *texts], ["doc_id", *counts, "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{c} long" for c in counts) + ", base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
