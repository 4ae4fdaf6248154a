"""Hashes of all words and word shingles of many texts at once, in numpy.

A word's hash is a polynomial over its bytes.  Running sums over a block of
text give the hash of every word in it without a loop over words.  Blocks have
a fixed size: a word that crosses from one into the next is carried over, so
memory follows the number of words of a batch (8 bytes each) and not the length
of a text or of a word.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 19
_BASE = 0xD6E8FEB86659FD93


def byte_class(pattern_bytes: bytes) -> np.ndarray:
    """A lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(pattern_bytes, np.uint8)] = True
    return table


#: Space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = byte_class(b" \t\n\v\f\r")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x9E3779B97F4A7C15)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class _Hasher:
    """Hashes the words of one block after the other, with tables made once for many blocks."""

    def __init__(self, gaps: np.ndarray, fold: bool, size: int):
        self.gaps, self.codes = gaps, mix(np.arange(1, 257, dtype=np.uint64))
        if fold:
            self.codes[65:91] = self.codes[97:123]
        self.up, self.down = np.full(size + 1, _BASE, np.uint64), np.full(size + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        self.up[0] = self.down[0] = 1
        np.multiply.accumulate(self.up, out=self.up)
        np.multiply.accumulate(self.down, out=self.down)

    def block(self, blob: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and unmixed hashes of the words, or parts of words, in a block."""
        data = np.frombuffer(blob, np.uint8)
        edges = np.flatnonzero(np.diff(self.gaps[data], prepend=True, append=True))
        starts, ends = edges[0::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[: len(data)], out=sums[1:])
        return starts, ends, (sums[ends] - sums[starts]) * self.down[starts]

    def long_text(self, text: bytes) -> np.ndarray:
        """Hashes of the words of a text of any length, one block at a time."""
        parts, open_hash, open_power = [], np.zeros(0, np.uint64), np.ones(1, np.uint64)
        for at in range(0, len(text), BLOCK):
            piece = text[at : at + BLOCK]
            starts, ends, hashes = self.block(piece)
            if len(open_hash) and len(starts) and starts[0] == 0:
                hashes[:1] = open_hash + open_power * hashes[:1]
            elif len(open_hash):
                parts.append(open_hash)
                open_power = np.ones(1, np.uint64)
            goes_on = len(ends) > 0 and ends[-1] == len(piece)
            if goes_on:
                whole = len(ends) == 1 and starts[0] == 0
                open_power = (open_power if whole else np.ones(1, np.uint64)) * self.up[ends[-1] - starts[-1]]
            else:
                open_power = np.ones(1, np.uint64)
            open_hash = hashes[-1:] if goes_on else np.zeros(0, np.uint64)
            parts.append(hashes[:-1] if goes_on else hashes)
        return np.concatenate([*parts, open_hash])


def word_hashes(texts: list[bytes | None], gaps: np.ndarray = SPACES, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the bounds of each text (one more than texts).

    ``gaps`` marks the bytes between words and must hold the space.  With ``fold``,
    A-Z count as a-z.  A null or empty text has no words.
    """
    counts, parts, i = np.zeros(len(texts) + 1, np.int64), [], 0
    hasher = _Hasher(gaps, fold, min(BLOCK, sum(len(t or b"") + 1 for t in texts)))
    while i < len(texts):
        if len(texts[i] or b"") >= BLOCK:
            parts.append(hasher.long_text(texts[i]))
            counts[i + 1] = len(parts[-1])
            i += 1
            continue
        j, size = i, 0
        while j < len(texts) and size + len(texts[j] or b"") < BLOCK:
            size += len(texts[j] or b"") + 1
            j += 1
        lengths = np.array([len(t or b"") + 1 for t in texts[i:j]])
        starts, _, hashes = hasher.block(b" ".join(t or b"" for t in texts[i:j]))
        counts[i + 1 : j + 1] = np.diff(np.searchsorted(starts, np.cumsum(lengths)), prepend=0)
        parts.append(hashes)
        i = j
    return mix(np.concatenate([np.zeros(0, np.uint64), *parts])), np.cumsum(counts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, one for each start; the last ``size - 1`` words start none."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out += words[k : k + n] * np.uint64(2 * 0x632BE59BD9B4E019 * k + 0x9E3779B97F4A7C15 & (1 << 64) - 1 | 1)
    return mix(out)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of one text; a shorter text is one shingle, an empty one has none."""
    if 0 < len(words) < size:
        return shingle_hashes(words, len(words))
    return np.unique(shingle_hashes(words, size))
