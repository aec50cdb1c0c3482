"""Cut texts into pre-tokenizer pieces and look each distinct piece up once, in numpy.

A byte-pair tokenizer first cuts a text into pieces (words, numbers, punctuation, white space) and
then merges inside each piece.  Pieces repeat a lot, so a worker keeps a table of the pieces it has
met, and whole batches of text are processed as arrays of code points.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from tokenizers import Regex, pre_tokenizers

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 0
CODE_POINTS = 0x110000
#: Texts are processed in slices of about this many code points, so that memory stays bounded.
SLICE = 1 << 19
#: Pieces of so many code points are rare.
LONG = 32
_FACTOR = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=1)
def class_runs() -> list[tuple[int, int, int]]:
    """Runs (first, end, class) of letters, numbers and white space, as the tokenizers library's
    own regular expressions see them.  Small enough to travel with a task."""
    points = [c for c in range(CODE_POINTS) if not 0xD800 <= c < 0xE000]
    text, runs = "".join(map(chr, points)), []
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (a, b) in split.pre_tokenize_str(text):
            runs.append((points[a], points[b - 1] + 1, kind))
    return runs


def class_table(runs: list[tuple[int, int, int]]) -> np.ndarray:
    table = np.zeros(CODE_POINTS, np.uint8)
    for a, b, kind in runs:
        table[a:b] = kind
    return table


@dataclass(frozen=True)
class Rules:
    """How one tokenizer cuts text."""

    runs: list[tuple[int, int, int]]
    specials: tuple[str, ...]  # strings that are one token wherever they stand
    attach_space: bool = True
    split_numbers: bool = False
    keep_space: bool = True
    normalize: Callable[[str], str] | None = None


@dataclass
class Pieces:
    """The pieces of some texts: text[begin:end] belongs to the text at position ``row``."""

    text: str
    codes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    row: np.ndarray


def segments(texts: list[str | None], specials: tuple[str, ...], size: int = SLICE) -> Iterator[tuple[int, str]]:
    """(row, segment) for the segments of the texts: special strings, and what lies between them.

    A longer segment is cut before a blank that follows a non-space, where a new piece always
    begins, so the pieces of its parts are the pieces of the whole."""
    pattern = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None
    for row, text in enumerate(texts):
        if not text:
            continue
        parts = pattern.split(text) if pattern and any(s in text for s in specials) else [text]
        for part in parts:
            at = 0
            while at < len(part):
                end = len(part)
                if end - at > size:
                    end = part.find(" ", at + size)
                    while end > 0 and part[end - 1].isspace():
                        end = part.find(" ", end + 1)
                    end = len(part) if end < 0 else end
                yield row, part[at:end]
                at = end


def cut(texts: list[str | None], rules: Rules, kinds: np.ndarray) -> Iterator[Pieces]:
    """The pieces of all texts in order, a bounded number of code points at a time."""
    group, rows, held = [], [], 0
    for row, part in segments(texts, rules.specials):
        group.append(part)
        rows.append(row)
        held += len(part)
        if held >= SLICE:
            yield _cut(group, rows, rules, kinds)
            group, rows, held = [], [], 0
    if group:
        yield _cut(group, rows, rules, kinds)


def _cut(group: list[str], rows: list[int], rules: Rules, kinds: np.ndarray) -> Pieces:
    if rules.normalize:
        group = [x if x in rules.specials else rules.normalize(x) for x in group]
    text = "".join(group)
    codes = code_points(text)
    sizes = np.fromiter(map(len, group), np.int64, len(group))
    heads = np.cumsum(sizes) - sizes
    first = np.zeros(len(codes) + 1, bool)
    first[heads] = True
    first = first[:-1]
    kind = kinds[codes]
    starts = piece_starts(codes, kind, first, rules.attach_space, rules.split_numbers)
    for k, part in enumerate(group):
        if part in rules.specials:
            starts[heads[k] + 1 : heads[k] + sizes[k]] = False
    begin = np.flatnonzero(starts)
    end = np.append(begin[1:], len(codes))
    if not rules.keep_space:
        kept = kind[begin] != SPACE
        begin, end = begin[kept], end[kept]
    row = np.asarray(rows)[np.searchsorted(heads, begin, "right") - 1]
    return Pieces(text, codes, begin, end, row)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def piece_starts(
    codes: np.ndarray, kinds: np.ndarray, first: np.ndarray, attach_space: bool, split_numbers: bool
) -> np.ndarray:
    """True where a piece begins.  ``first`` marks the first code point of each text.

    Pieces are runs of one class.  English contractions ('s 't 're 've 'm 'll 'd) that begin a piece
    stand alone.  With ``attach_space`` one blank joins the run after it and the white space before
    it is a piece; with ``split_numbers`` each digit is a piece."""
    n = len(codes)
    before = np.empty(n, np.uint8)
    before[1:] = kinds[:-1]
    before[:1] = OTHER
    cut = (kinds != before) | first
    space = kinds == SPACE
    if attach_space:
        blank = np.zeros(n, bool)
        blank[1:] = codes[:-1] == 32
        after_blank = blank & ~first & ~space
        cut &= ~after_blank
        last_space = np.zeros(n, bool)  # of a run that is followed by other text
        last_space[:-1] = space[:-1] & ~space[1:] & ~first[1:]
        cut |= last_space
    if split_numbers:
        cut |= kinds == NUMBER
    marks = np.flatnonzero((codes == 39) & cut)
    if len(marks):
        ends = np.append(np.flatnonzero(first), n)
        room = ends[np.searchsorted(ends, marks, "right")] - marks
        one = codes[np.minimum(marks + 1, n - 1)]
        two = codes[np.minimum(marks + 2, n - 1)]
        short = (room > 1) & np.isin(one, [ord(c) for c in "stmd"])
        long = (room > 2) & (
            (two == ord("e")) & ((one == ord("r")) | (one == ord("v"))) | (two == ord("l")) & (one == ord("l"))
        )
        cut[marks[short | long] + 1] = False
        after = np.concatenate([marks[short & (room > 2)] + 2, marks[long & (room > 3)] + 3])
        # A blank after the contraction begins a piece already; any other text begins one here.
        cut[after] = True
    return cut


def piece_hashes(codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of codes[begin:end], from one running sum over the codes.

    Such sums repeat for some long pieces built alike, so long pieces are hashed one by one."""
    powers, inverse = _powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(0x51ED27)) * powers[: len(codes)], out=sums[1:])
    h = (sums[end] - sums[begin]) * inverse[begin]
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    for k in np.flatnonzero(end - begin >= LONG):
        digest = hashlib.blake2b(codes[begin[k] : end[k]].astype("<u4").tobytes(), digest_size=8).digest()
        h[k] = int.from_bytes(digest, "little")
    return h | np.uint64(1)  # 0 marks a free slot


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, SLICE + SLICE // 4)
        made = []
        for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
            p = np.full(size, f, np.uint64)
            p[0] = 1
            made.append(np.cumprod(p))
        if n > 4 * SLICE:
            return made[0], made[1]
        _POWERS[:] = made
    return _POWERS[0], _POWERS[1]


class PieceTable:
    """Positions of distinct pieces in the order they were met, by open addressing.

    ``learn`` is called with the new pieces of a batch, in order, before their positions are
    returned.  Beyond ``limit`` pieces the table starts afresh (``forget`` is called)."""

    def __init__(self, learn: Callable[[list[str]], None], forget: Callable[[], None], limit: int = 1 << 21):
        self.learn, self.forget, self.limit = learn, forget, limit
        self._clear(1 << 17)

    def _clear(self, slots: int) -> None:
        self.keys, self.where, self.size = np.zeros(slots, np.uint64), np.zeros(slots, np.int32), 0

    def _find(self, h: np.ndarray) -> np.ndarray:
        mask = len(self.keys) - 1
        out = np.full(len(h), -1, np.int32)
        todo, slot = np.arange(len(h)), (h >> np.uint64(20)).astype(np.int64) & mask
        while len(todo):
            key = self.keys[slot]
            hit = key == h[todo]
            out[todo[hit]] = self.where[slot[hit]]
            on = ~hit & (key != 0)
            todo, slot = todo[on], (slot[on] + 1) & mask
        return out

    def _insert(self, h: np.ndarray, where: np.ndarray) -> None:
        mask = len(self.keys) - 1
        slot = (h >> np.uint64(20)).astype(np.int64) & mask
        while len(h):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = h[free]
            won = free & (self.keys[slot] == h)
            self.where[slot[won]] = where[won]
            h, where, slot = h[~won], where[~won], (slot[~won] + 1) & mask

    def positions(self, text: str, codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = piece_hashes(codes, begin, end)
        if self.size > self.limit:
            self._clear(1 << 17)
            self.forget()
        found = self._find(h)
        new = np.flatnonzero(found < 0)
        if len(new):
            keys, at = np.unique(h[new], return_index=True)
            at = new[at]
            self.learn([text[a:b] for a, b in zip(begin[at].tolist(), end[at].tolist(), strict=True)])
            where = np.arange(self.size, self.size + len(keys), dtype=np.int32)
            self.size += len(keys)
            if self.size * 2 > len(self.keys):
                old = self.keys != 0
                held, places, size = self.keys[old], self.where[old], self.size
                self._clear(1 << int(self.size * 4).bit_length())
                self.size = size
                self._insert(held, places)
            self._insert(keys, where)
            found[new] = self._find(h[new])
        return found
