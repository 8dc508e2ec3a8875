"""Words of texts, as Spark expressions and as hashes computed on Arrow batches.

A word is a run of digits, ASCII letters and non-ASCII characters; A-Z count as
a-z. Both forms below agree on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_PIECE_BYTES = 1 << 20
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def words_of(text: Column) -> Column:
    """The words of a text, in order; none for null."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), lambda w: w != "")


def packed(docs: DataFrame) -> DataFrame:
    """(text, rest): all other columns in one struct, so that added columns can't clash with them."""
    return docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("rest"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` back from packed rows, in their order and types."""
    return rows.select(*((F.col("text") if f.name == "text" else F.col(f"rest.`{f.name}`")).cast(f.dataType).alias(f.name)
                         for f in docs.schema))


class Words(NamedTuple):
    """Words of consecutive rows: those of row ``first + i`` lie at bounds[i]:bounds[i + 1]."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, _PIECE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 4 * _PIECE_BYTES:
            _powers[base] = known
    return known[:n]


def _cut(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words in ``data``; no word runs over a position in ``breaks``."""
    folded = _FOLD[data]
    inside = _IN_WORD[folded]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    breaks = breaks[(breaks > 0) & (breaks < len(data))]
    start[breaks] = inside[breaks]
    end[breaks - 1] = inside[breaks - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[folded] * _power(_BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_BASE_INVERSE, len(data) + 1)[starts]), starts, ends


def _cut_long(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for one long text, in pieces that end between words."""
    parts, at = [], 0
    while at < len(data):
        to = min(len(data), at + _PIECE_BYTES)
        while to < len(data) and _IN_WORD[_FOLD[data[to]]]:
            to += 1
        hashes, starts, ends = _cut(data[at:to], np.empty(0, dtype=np.int64))
        parts.append((hashes, starts + at, ends + at))
        at = to
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8), offsets


def hashed_words(texts: pa.Array) -> Iterator[Words]:
    """Words of every text with 64-bit hashes and byte positions, a few rows at a time."""
    if not len(texts):
        return
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _PIECE_BYTES, "right")) - 1)
        part, at = data[offsets[row]:offsets[to]], offsets[row:to + 1] - offsets[row]
        hashes, starts, ends = _cut(part, at) if len(part) <= _PIECE_BYTES else _cut_long(part)
        bounds = np.searchsorted(starts, at)
        inside = np.repeat(at[:-1], np.diff(bounds))
        yield Words(row, bounds, hashes, starts - inside, ends - inside)
        row = to


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k:k + len(out)]
    return mix(out)
