"""Canonical length-limited Huffman codes over token ids, packed and unpacked with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_BITS = 18
#: Tokens between two bit-offset checkpoints.
STRIDE = 256


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code length per id under ``limit`` bits (package-merge); 0 for ids that never occur."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit codes of {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    level, leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(limit - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, pairs])
        rank = np.argsort(both, kind="stable")
        level = both[rank]
        leaf.append(rank < len(leaves))
    take = 2 * len(leaves) - 2
    for here in reversed(leaf):
        own = int(here[:take].sum())
        lengths[order[:own]] += 1
        take = 2 * (take - own)
    return lengths


@dataclass
class Code:
    """Codes by id, and the id and length that any ``bits`` next bits stand for."""

    lengths: np.ndarray
    codes: np.ndarray
    bits: int
    symbol: np.ndarray
    taken: np.ndarray


def canonical(lengths: np.ndarray) -> Code:
    """Codes in order of length, then id: the lengths alone define them."""
    lengths = np.asarray(lengths, np.int64)
    bits = max(1, int(lengths.max(initial=0)))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    span = np.left_shift(1, bits - lengths[order])
    begin = np.cumsum(span) - span
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = begin >> (bits - lengths[order])
    symbol, taken = np.zeros(1 << bits, np.uint32), np.ones(1 << bits, np.int64)
    symbol[: span.sum()], taken[: span.sum()] = np.repeat(order, span), np.repeat(lengths[order], span)
    return Code(lengths, codes, bits, symbol, taken)


def pack(ids: np.ndarray, code: Code) -> tuple[bytes, np.ndarray]:
    """The ids as big-endian bits, and the bit offset of every ``STRIDE``-th id."""
    size = code.lengths[ids]
    at = np.cumsum(size) - size
    total = int(size.sum())
    word = at >> 5
    shifted = code.codes[ids] << (64 - size - (at & 31)).astype(np.uint64)
    n = (total >> 5) + 2
    # Bits never overlap, so sums are unions; 32-bit sums are exact in doubles.
    packed = np.bincount(word, (shifted >> np.uint64(32)).astype(np.float64), n)
    packed += np.bincount(word + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
    return packed.astype(">u4").tobytes(), at[::STRIDE].astype(np.uint32)


def unpack(payload: bytes, offsets: np.ndarray, n: int, code: Code) -> np.ndarray:
    """The ``n`` ids of a block: all stretches between checkpoints are decoded side by side."""
    words = np.concatenate([np.frombuffer(payload, ">u4"), [0]]).astype(np.uint64)
    at = offsets.astype(np.int64)
    out = np.zeros((STRIDE, len(at)), np.uint32)
    mask = np.uint64((1 << code.bits) - 1)
    for i in range(min(STRIDE, n)):
        if i and len(at) * STRIDE - (STRIDE - i) >= n:
            last = n - (len(at) - 1) * STRIDE
            if i == last:
                at = at[:-1]
        word = at >> 5
        pair = (words[word] << np.uint64(32)) | words[word + 1]
        next_bits = (pair >> (64 - code.bits - (at & 31)).astype(np.uint64)) & mask
        out[i, : len(at)] = code.symbol[next_bits]
        at = at + code.taken[next_bits]
    return out.T.reshape(-1)[:n]
