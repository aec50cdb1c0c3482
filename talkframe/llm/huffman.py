"""Canonical, length-limited Huffman codes over token ids, packed and unpacked in numpy.

A block's ids are one bit stream.  The bit offset of every ``STRIDE``-th id is stored as a
checkpoint, so a reader can start at any of them; unpacking walks all checkpoints side by side."""

from __future__ import annotations

import numpy as np

LONGEST = 20
STRIDE = 256


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Best code length of each symbol, none above ``longest``; 0 where the count is 0.

    Package-merge: at each level the symbols are merged with pairs of the level before, and a
    symbol's length is the number of levels at which it is among the cheapest items taken."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols need codes longer than {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    levels, pairs = [], np.zeros(0)
    for _ in range(longest):
        items = np.concatenate([weights, pairs])
        rank = np.argsort(items, kind="stable")
        levels.append(rank < len(weights))
        items = items[rank]
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take, found = 2 * len(weights) - 2, np.zeros(len(weights), np.uint8)
    for is_symbol in reversed(levels):
        symbols = int(np.count_nonzero(is_symbol[:take]))
        found[:symbols] += 1
        take = 2 * (take - symbols)
    lengths[order] = found
    return lengths


class Code:
    """The canonical code for given lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        self.bits = int(lengths.max(initial=1))
        spans = np.left_shift(np.int64(1), self.bits - self.lengths[order])  # table entries of a code
        first = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (first >> (self.bits - self.lengths[order])).astype(np.uint64)
        self.symbol_at = np.zeros(1 << self.bits, np.int32)
        self.length_at = np.ones(1 << self.bits, np.int64)
        self.symbol_at[: spans.sum()] = np.repeat(order, spans)
        self.length_at[: spans.sum()] = np.repeat(self.lengths[order], spans)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream, and the bit offset of every STRIDE-th id."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        size = self.lengths[ids]
        at = np.cumsum(size) - size
        total = int(at[-1] + size[-1])
        left = self.codes[ids] << (64 - size).astype(np.uint64)
        word, shift = at >> 6, (at & 63).astype(np.uint64)
        heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        words = np.zeros((total + 63 >> 6) + 1, np.uint64)
        words[word[heads]] = np.bitwise_or.reduceat(left >> shift, heads)
        over = np.flatnonzero((at & 63) + size > 64)
        words[word[over] + 1] |= left[over] << (np.uint64(64) - shift[over])
        return words.astype(">u8").tobytes()[: (total + 7) // 8], at[::STRIDE]

    def unpack(self, stream: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a stream."""
        padded = stream + b"\0" * (24 - len(stream) % 8)
        words = np.frombuffer(padded, ">u8").astype(np.uint64)
        at, ids = checkpoints.astype(np.int64), np.zeros((STRIDE, len(checkpoints)), np.int32)
        last = (len(words) - 2) << 6
        for step in range(min(STRIDE, n)):
            word, shift = at >> 6, (at & 63).astype(np.uint64)
            seen = (words[word] << shift) | (words[word + 1] >> np.uint64(1) >> (np.uint64(63) - shift))
            entry = (seen >> np.uint64(64 - self.bits)).astype(np.int64)
            ids[step] = self.symbol_at[entry]
            at = np.minimum(at + self.length_at[entry], last)
        return ids.T.reshape(-1)[:n]
