"""Words and word n-grams of many texts at once, as numpy arrays.

Texts arrive in Arrow batches.  They are handled in slices of about a
megabyte, so memory depends on the slice and the longest single text, not on
the batch.  A word is a run of bytes other than ASCII white space.  Hashes are
64-bit polynomials over random values per byte or word, so every span's hash
follows from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D
_powers: dict[int, np.ndarray] = {}


class Texts(NamedTuple):
    """Consecutive texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of consecutive texts: those of text ``i`` are ``first[i]`` up to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into ``(from_row, to_row, texts)``; null counts as empty."""
    if len(column) == 0:
        return
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield at, to, Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if n <= SLICE_BYTES + 1:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def span_hashes(values: np.ndarray, base: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each ``values[start:end]``; equal for equal spans, wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    inverse = powers(pow(base, -1, 2**64), len(values) + 1)
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64) * np.uint64(_WORD_BASE))


def byte_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes."""
    return span_hashes(_BYTE_VALUES[data], _BYTE_BASE, start, end)


def lower_latin(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with ASCII and Latin-1 capitals made small."""
    small = LOWER[data]
    second = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    small[second] += 32
    return small


def split_words(texts: Texts, lower: bool = False, between: np.ndarray = SPACES) -> Words:
    """Words of each text: runs of bytes not marked in ``between``; with ``lower``, A-Z count as a-z."""
    data, offsets = texts
    if lower:
        data = LOWER[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:] = between[data]
    edge[offsets] = True
    inside = ~between[data]
    start = np.flatnonzero(inside & edge[:-1])
    edge = np.ones(len(data) + 1, bool)
    edge[:-1] = ~inside
    edge[offsets] = True
    end = np.flatnonzero(inside & edge[1:]) + 1
    hashes = byte_hashes(data, start, end)
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def gram_starts(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``size`` words of one text start, and the first such run of each text."""
    counts = np.maximum(np.diff(words.first) - size + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    return np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts), first


def sequence_hashes(words: Words, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run of words from ``start`` up to ``end``."""
    return span_hashes(words.hash, _WORD_BASE, start, end)
