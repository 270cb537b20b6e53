"""Hashed word shingles of whole texts, computed on Arrow string buffers.

Words are runs of bytes other than ASCII white space, compared with A-Z in
lower case. A text's set holds one 64-bit hash for each distinct run of
``width`` words; a text with fewer words gives its whole word sequence as a
single shingle, and a text without words gives the empty set. Everything is
vectorised over slices of a few megabytes, so memory does not follow the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes; one longer text makes a slice of its own.
SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix((_LOWER.astype(np.uint64) + np.uint64(1)) * _ODD)
_BYTE_VALUE[_SPACE] = 0


def _powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _ODD)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and how many words begin before each text's end."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = ends[:-1][ends[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    spans = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    values = _BYTE_VALUE[data[starts[0] :]] * _powers(int(spans.max()))[place]
    return mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, ends)


def _distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for arrays of this size, quicker than the hash table behind ``np.unique``."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])]


def _slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and text boundaries (from 0) of consecutive slices."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text, in order; null counts as empty."""
    factors = _powers(width + 1)[1:]
    for data, ends in _slices(texts):
        words, bounds = _word_hashes(data, ends)
        n = max(len(words) - width + 1, 0)
        runs = np.zeros(n, np.uint64)
        for k in range(width):
            runs += words[k : k + n] * factors[k]
        runs = mix(runs)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= width:
                yield _distinct(runs[a : b - width + 1])
            elif b > a:
                yield mix((words[a:b] * factors[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
            else:
                yield runs[:0]
