"""Words of whole texts as 64-bit hashes, computed for all texts of a slice at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from reelpulse.llm.text_batches import IS_SPACE

# Kinds of bytes: white space, letters (all of UTF-8 beyond ASCII too), digits, other marks.
SPACE, LETTER, DIGIT, MARK = range(4)
KIND = np.full(256, MARK, np.uint8)
KIND[IS_SPACE] = SPACE
KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = LETTER
KIND[0x30:0x3A] = DIGIT

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(2)
def _powers(base: int, bits: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64."""
    out = np.ones(1, np.uint64)
    for i in range(bits):
        out = np.concatenate([out, out * np.uint64(pow(base, 1 << i, 1 << 64))])
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any span of ``data``."""
    bits = max(1, int(len(data)).bit_length())
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _powers(BASE, bits)[: len(data)])])


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each [start, end), the same wherever they stand."""
    bits = max(1, (len(sums) - 1).bit_length())
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, bits)[starts])


def word_spans(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all runs of one kind of byte, white space left out; no run goes beyond its text."""
    n = len(kinds)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    edge[1:n] |= kinds[1:] != kinds[:-1]
    edge[[0, n]] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    word = kinds[starts] != SPACE
    return starts[word], ends[word]
