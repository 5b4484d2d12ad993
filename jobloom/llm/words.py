"""Word spans and word hashes of whole Arrow text columns, computed over their UTF-8 bytes with numpy.

Every byte of a character outside ASCII is 0x80 or more, so the word patterns used here, which
take all such characters as part of a word, can be decided byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

# A-Z to a-z, all other bytes to themselves.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes of words [^\x20\x09-\x0D]+
SPACED = np.ones(256, bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False

# Bytes of words [^\x00-\x2F\x3A-\x60\x7B-\x7F]+ in lower-cased text: digits, a-z and non-ASCII characters
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


@dataclass
class Words:
    """The words of a block of texts: ``data[start[i]:end[i]]`` is word i; text t has words ``first[t]:first[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``BLOCK_BYTES`` of text, so memory doesn't follow the batch size."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def lowered_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in a row with A-Z lower-cased, and where each text begins and the last ends; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]]
    return LOWER[raw], at - at[0]


def find_words(data: np.ndarray, texts_at: np.ndarray, members: np.ndarray) -> Words:
    """Maximal runs of ``members`` bytes that don't cross from one text into the next."""
    inside = members[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[texts_at] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[texts_at[1:]] = False
    start = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, start, end, np.searchsorted(start, texts_at))


def spaced_words(words: Words) -> Words:
    """The same words with exactly one space after each, so that a run of words is one slice of the data."""
    keep = np.zeros(len(words.data) + 1, np.int64)
    keep[words.start] += 1
    np.subtract.at(keep, words.end, 1)
    inside = np.cumsum(keep[:-1]) > 0
    size = words.end - words.start + 1
    start = np.cumsum(size) - size
    data = np.full(int(size.sum()), 32, np.uint8)
    letters = np.ones(len(data), bool)
    letters[start + size - 1] = False
    data[letters] = words.data[inside]
    return Words(data, start, start + size - 1, words.first)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# The longest table of powers so far, per base.
POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first n powers of ``base``."""
    if len(POWERS.get(int(base), ())) < n:
        table = np.full(1 << max(n, BLOCK_BYTES).bit_length(), base, np.uint64)
        table[0] = 1
        POWERS[int(base)] = np.cumprod(table, out=table)
    return POWERS[int(base)][:n] if n else np.zeros(0, np.uint64)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash per word that depends on its bytes alone."""
    n = len(words.data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((words.data.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=sums[1:])
    return mixed((sums[words.end] - sums[words.start]) * powers(INVERSE, n)[words.start])


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` consecutive word hashes; runs may cross texts."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    n = len(hashes) - size + 1
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = out * BASE + hashes[i : i + n]
    return mixed(out)
