"""Words and five-word windows of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(20240601)
BYTE_HASH = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACE_HASH = _random.integers(1, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each value; a bijection."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


@dataclass
class Words:
    """Words of a run of texts: hash and first byte of each word, and each text's first word (one more entry ends the last)."""

    hashes: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray
    bytes: np.ndarray
    offsets: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `size` words inside one text, and the word each starts at."""
        last = np.repeat(self.firsts[1:], np.diff(self.firsts)) - size
        at = np.flatnonzero(np.arange(len(self.hashes)) <= last)
        total = np.zeros(len(at), np.uint64)
        for k in range(size):
            total += self.hashes[at + k] * PLACE_HASH[k]
        return mixed(total), at


def split_words(texts: pa.StringArray, lower: bool = False) -> Words:
    """Words `[^\\x20\\x09-\\x0D]+` of each text; a null text has none. `lower` folds A-Z."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    data = LOWER[data] if lower else data
    space = SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = ~space[begins]
    starts = np.flatnonzero(first)
    hashes = np.zeros(0, np.uint64)
    if len(starts):
        valued = BYTE_HASH[data] * _powers(len(data), _BASE)
        valued[space] = 0
        hashes = mixed(np.add.reduceat(valued, starts) * _powers(len(data), pow(_BASE, -1, 2**64))[starts])
    return Words(hashes, starts, np.searchsorted(starts, offsets), data, offsets)
