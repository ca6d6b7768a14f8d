"""Hashes of word shingles, computed with numpy over the bytes of an Arrow column of texts."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: An odd multiplier and its inverse modulo 2**64, for hashes that don't depend on position.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Words hashed at a time.
_BLOCK = 1 << 16


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        factors = np.full(1 << bits, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)
    return powers(_BASE), powers(_INVERSE)


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    """Sums from which `span_hashes` gets the hash of any span of `symbols`."""
    up, _ = _powers(max(20, int(len(symbols) + 1).bit_length()))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * up[:len(symbols)])])


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span; equal spans have equal hashes wherever they lie."""
    _, down = _powers(max(20, len(sums).bit_length()))
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the number of words up to each text's start and the end."""
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    texts = texts.fill_null("") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8))[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    blank = np.ones(len(raw) + 2, bool)  # with a space before and after
    blank[1:-1] = (raw == 32) | ((raw >= 9) & (raw <= 13))
    first, last = ~blank[1:-1] & blank[:-2], ~blank[1:-1] & blank[2:]
    inside = bounds[(bounds > 0) & (bounds < len(raw))]  # a text's end ends its last word
    first[inside] |= ~blank[1:-1][inside]
    last[inside - 1] |= ~blank[1:-1][inside - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), _BLOCK):
        s, e = starts[at:at + _BLOCK], ends[at:at + _BLOCK]
        hashes[at:at + _BLOCK] = span_hashes(prefix_sums(raw[s[0]:e[-1]]), s - s[0], e - s[0])
    return hashes, np.searchsorted(starts, bounds)


def shingle_hashes(texts: pa.StringArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and each text's bounds among them; a shorter text is one run of all its words."""
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    ends = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(ends[-1]) - np.repeat(ends[:-1] - bounds[:-1], runs)  # the first word of each run
    length = np.repeat(np.minimum(counts, size), runs)
    hashes = np.zeros(len(at), np.uint64)
    for i in range(size):
        there = i < length
        hashes[there] = mixed(hashes[there] * np.uint64(_BASE) + words[at[there] + i])
    return hashes, ends
