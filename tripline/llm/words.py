"""Words of Arrow text columns as numpy arrays: one pass over the bytes of many documents at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document is a block of its own.
BLOCK_BYTES = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def white_space() -> np.ndarray:
    """Byte table, true for bytes of words that end at ASCII white space."""
    table = np.ones(256, bool)
    table[[9, 10, 11, 12, 13, 32]] = False
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    return _powers(int(base), 1 << max(n, 2 * BLOCK_BYTES).bit_length())[:n]


class PrefixHash:
    """Polynomial hashes of all prefixes of some bytes, from which any stretch's hash follows at once."""

    def __init__(self, data: np.ndarray):
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * powers(_BASE, len(data)), out=self.total[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * powers(_INVERSE, len(self.total))[start])


@dataclass
class Block:
    """Some documents' bytes and words. Document i has bytes ``ends[i-1]:ends[i]`` and words
    ``first[i]:first[i+1]``; word j has bytes ``start[j]:end[j]`` and hash ``hash[j]``."""

    rows: slice
    data: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, bytes and end offsets of successive runs of documents; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield slice(at, to), data[offsets[at] : offsets[to]], offsets[at + 1 : to + 1] - offsets[at]
        at = to


def word_blocks(texts: pa.Array, inside: np.ndarray, lower: bool = True) -> Iterator[Block]:
    """Words of each document: maximal runs of bytes for which ``inside`` is true, A-Z lower-cased if asked."""
    for rows, data, ends in text_blocks(texts):
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        word = inside[data]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        stops = word.copy()
        stops[:-1] &= ~word[1:]
        cuts = ends[:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begins[cuts] = word[cuts]
        stops[cuts - 1] = word[cuts - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        hashes = PrefixHash(data)(start, end)
        first = np.concatenate([[0], np.searchsorted(start, ends)])
        yield Block(rows, data, ends, first, start, end, hashes)


def shingles(block: Block, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words within a document, and each run's document. A document with fewer
    words, but at least one, has its whole sequence as its only run."""
    n, size = len(block.hash), np.diff(block.first)
    doc = np.repeat(np.arange(len(size)), size)
    out, left = np.zeros(n, np.uint64), size[doc] - (np.arange(n) - block.first[:-1][doc])
    for j in range(k):
        part = np.zeros(n, np.uint64)
        part[: n - j] = block.hash[j:]
        out = np.where(left > j, out * _BASE + part + np.uint64(j), out)
    keep = (left >= k) | ((size[doc] < k) & (left == size[doc]))
    return mix(out[keep]), doc[keep]
