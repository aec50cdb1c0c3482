"""Hashes of the words and word shingles of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from talkframe.llm import pieces


#: Texts that are unpacked at a time.
TEXTS = 256


def few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of a few hundred, so that few texts are unpacked at a time."""
    for batch in batches:
        for at in range(0, len(batch), TEXTS):
            yield batch.slice(at, TEXTS)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x1B873593) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str | None], inside: np.ndarray, fold: np.ndarray) -> Iterator[list[np.ndarray]]:
    """The word hashes of each text, for some texts at a time.

    A word is a run of code points for which ``inside`` is true; ``fold`` maps each code point to
    the one that stands for it."""
    group, held = [], 0
    for k, text in enumerate(texts):
        group.append(text or "")
        held += len(group[-1]) + 1
        if held >= pieces.SLICE or k == len(texts) - 1:
            codes = pieces.code_points(" ".join(group) + " ")
            word = inside[codes]
            change = np.flatnonzero(np.diff(word, prepend=False))
            begin, end = change[::2], change[1::2]
            heads = np.cumsum([0, *(len(x) + 1 for x in group)])
            hashes = pieces.piece_hashes(fold[codes], begin, end)
            yield np.split(hashes, np.searchsorted(begin, heads[1:-1]))
            group, held = [], 0


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one shingle."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = mixed(total ^ words[k : k + n], k + 1)
    return np.unique(total)


def array_of(rows: list[np.ndarray], dtype: str) -> pa.Array:
    """An Arrow column of arrays."""
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*rows, np.zeros(0, dtype)]).astype(dtype))
