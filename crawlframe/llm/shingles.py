"""Word shingles of many texts at once, as 64-bit hashes in numpy arrays.

The texts of an Arrow column lie one after another in a single byte buffer.
Words are found and hashed over that buffer, so no Python object is made for a
word. A to Z count as lower case; white space is ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WIDTH = 5
# Bytes of text hashed at a time; one longer text is hashed alone.
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers (the splitmix64 finaliser)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_PLACE = mix(np.arange(1001, 1001 + WIDTH, dtype=np.uint64)) | np.uint64(1)
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _power_table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, n: int) -> np.ndarray:
    return _power_table(base, max(2 * CHUNK_BYTES, 1 << n.bit_length()))[:n]


def _word_hashes(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word in `data`; texts begin at `first`."""
    n = len(data)
    space = np.ones(n + 1, dtype=bool)
    space[:n] = (data == 32) | ((data >= 9) & (data <= 13))
    cut = np.zeros(n + 1, dtype=bool)
    cut[first] = True
    cut[n] = True
    before = np.concatenate(([True], space[:-1]))
    starts = np.flatnonzero(~space & (before | cut))
    ends = np.flatnonzero(~before & (space | cut))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, n), out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _powers(_INVERSE, n)[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted.

    A text of one to four words has its whole word sequence as its only
    shingle; a null text or one without words has none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    at, sizes = 0, np.asarray(pa.compute.binary_length(texts), dtype=np.int64)
    reach = np.cumsum(sizes)
    while at < len(texts):
        done = reach[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(reach, done + CHUNK_BYTES, side="right")))
        yield from _chunk(texts.slice(at, stop - at))
        at = stop


def _chunk(texts: pa.LargeStringArray) -> Iterator[np.ndarray]:
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    begin, end = int(offsets[0]), int(offsets[-1])
    nothing = np.empty(0, dtype=np.uint64)
    if end == begin:
        yield from (nothing for _ in range(len(texts)))
        return
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[begin:end]
    starts, words = _word_hashes(data, offsets[:-1] - begin)
    bounds = np.searchsorted(starts, offsets - begin)
    full = np.zeros(max(0, len(words) - WIDTH + 1), dtype=np.uint64)
    for k in range(WIDTH):
        full += words[k : k + len(full)] * _PLACE[k]
    full = mix(full)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= WIDTH:
            yield np.unique(full[a : b - WIDTH + 1])
        elif b > a:
            yield mix(np.sum(words[a:b] * _PLACE[: b - a], keepdims=True, dtype=np.uint64) + np.uint64(b - a))
        else:
            yield nothing
