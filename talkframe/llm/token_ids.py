"""Token ids of whole texts, as the tokenizers library gives them for a vocabulary file."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from talkframe.llm import pieces


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def special_strings(tokenizer: Tokenizer) -> tuple[str, ...]:
    """Strings that the library takes out of a text first, longest first."""
    added = tokenizer.get_added_tokens_decoder().values()
    return tuple(sorted((t.content for t in added), key=len, reverse=True))


class Encoder:
    """Encodes texts of a byte-level vocabulary; the library sees each distinct piece once."""

    def __init__(self, path: str, runs: list[tuple[int, int, int]]):
        self.tokenizer = load(path)
        self.rules = self.rules_of(runs, special_strings(self.tokenizer))
        self.kinds = pieces.class_table(runs)
        self.table = pieces.PieceTable(self._learn, self._forget)
        self._forget()

    def rules_of(self, runs: list[tuple[int, int, int]], specials: tuple[str, ...]) -> pieces.Rules:
        return pieces.Rules(runs, specials)

    def ids_of(self, new: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]

    def _forget(self) -> None:
        self.ids, self.begin, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, new: list[str]) -> None:
        found = self.ids_of(new)
        size = np.fromiter(map(len, found), np.int64, len(found))
        self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.int32, int(size.sum()))])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for null and empty texts."""
        parts: list[list[np.ndarray]] = [[] for _ in texts]
        for p in pieces.cut(texts, self.rules, self.kinds):
            at = self.table.positions(p.text, p.codes, p.begin, p.end)
            size = self.size[at]
            before = np.cumsum(size) - size
            ids = self.ids[np.repeat(self.begin[at] - before, size) + np.arange(size.sum())]
            heads = np.flatnonzero(np.append(True, p.row[1:] != p.row[:-1]))
            for row, x in zip(p.row[heads].tolist(), np.split(ids, before[heads[1:]]), strict=True):
                parts[row].append(x)
        return [np.concatenate(x) if x else np.zeros(0, np.int32) for x in parts]


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str, runs: list[tuple[int, int, int]]) -> Encoder:
    """One encoder for each Python worker, which keeps its pieces from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path, runs)
    return _ENCODERS[path]
