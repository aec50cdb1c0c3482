"""Byte-pair tokenization compiled to deterministic transducers that count tokens.

Two machines run one after the other:

- ``PIECE_MOVES`` cuts a text into pieces.  It has twelve states, so a chunk of text is a map from
  each entry state to an exit state.  Chunks run side by side for all entry states; a prefix scan
  over their maps gives each chunk's true entry state.
- ``TokenCounter`` reads the bytes of a piece.  Each transition carries the change in the number of
  tokens.  Its states are made when first reached.

The second machine rests on a property of byte-pair merges: a sequence of tokens is the encoding of
its text exactly if each two neighbours are the encoding of theirs.  So every prefix of a piece has
one valid last token, and all that matters later is the set of starts from which a longer token may
still grow, each with the token before it and the count up to it.
"""

from __future__ import annotations

import json

import numpy as np

LETTERS = range(6)
LETTER, STMD, R, V, L, E, NUMBER, MARK, QUOTE, BLANK, SPACE, END = range(12)
BEGIN, WORD, DIGITS, MARKS, ONE_BLANK, ONE_SPACE, BLANKS, SPACES, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L = range(12)
CUT, CUT_BEFORE_LAST = 1, 2
CHUNK = 256


def _opened(symbol: int) -> int:
    """The state in which a piece has just begun with this symbol."""
    if symbol in LETTERS:
        return WORD
    return {NUMBER: DIGITS, MARK: MARKS, QUOTE: QUOTED, BLANK: ONE_BLANK, SPACE: ONE_SPACE, END: BEGIN}[symbol]


def _move(state: int, symbol: int) -> tuple[int, int]:
    """Next state, and where pieces begin: at this symbol, at the one before it, or both."""
    inside = {WORD: LETTERS, DIGITS: (NUMBER,), MARKS: (MARK, QUOTE)}
    joined = MARKS if symbol == QUOTE else _opened(symbol)
    if state in (QUOTED_R, QUOTED_V, QUOTED_L):
        if symbol == (L if state == QUOTED_L else E):
            return BEGIN, 0
        return (WORD, CUT_BEFORE_LAST) if symbol in LETTERS else (_opened(symbol), CUT | CUT_BEFORE_LAST)
    if state == QUOTED:
        if symbol in (STMD, R, V, L):
            return {STMD: BEGIN, R: QUOTED_R, V: QUOTED_V, L: QUOTED_L}[symbol], 0
        return (MARKS, 0) if symbol in (MARK, QUOTE) else (_opened(symbol), CUT)
    if state in (ONE_BLANK, ONE_SPACE, BLANKS, SPACES):
        if symbol in (BLANK, SPACE):
            return (BLANKS if symbol == BLANK else SPACES), 0
        if symbol == END:
            return BEGIN, CUT
        return {
            ONE_BLANK: (joined, 0),
            ONE_SPACE: (_opened(symbol), CUT),
            BLANKS: (joined, CUT_BEFORE_LAST),
            SPACES: (_opened(symbol), CUT | CUT_BEFORE_LAST),
        }[state]
    if symbol in inside.get(state, ()):
        return state, 0
    return _opened(symbol), CUT


PIECE_MOVES = np.array([[_move(s, x) for x in range(12)] for s in range(12)], np.uint8)


def piece_symbols(kinds: np.ndarray) -> np.ndarray:
    """The symbol of each code point, from its class (other, letter, number, white space)."""
    table = np.array([MARK, LETTER, NUMBER, SPACE], np.uint8)[kinds]
    for text, symbol in (("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E), ("'", QUOTE), (" ", BLANK)):
        table[[ord(c) for c in text]] = symbol
    return table


def piece_starts(symbols: np.ndarray) -> np.ndarray:
    """True where a piece begins, the end marks of texts included.  Texts end with END."""
    n = len(symbols)
    lanes = -(-n // CHUNK)
    padded = np.full(lanes * CHUNK, END, np.uint8)
    padded[:n] = symbols
    steps = np.ascontiguousarray(padded.reshape(lanes, CHUNK).T).astype(np.intp)
    follow, output = PIECE_MOVES[:, :, 0].ravel().astype(np.intp), PIECE_MOVES[:, :, 1].ravel()

    exits = np.repeat(np.arange(12)[:, None], lanes, axis=1)
    for k, column in enumerate(steps):
        exits = follow[exits * 12 + column]
        if k % 8 == 7 and len(exits) > 1 and (exits == exits[0]).all():
            exits = exits[:1]  # every entry state leads here: one run stands for all
    maps = np.ascontiguousarray(np.broadcast_to(exits, (12, lanes)).T)
    span = 1
    while span < lanes:  # maps[i] becomes the map of chunks 0 to i
        maps[span:] = np.take_along_axis(maps[span:], maps[:-span], axis=1)
        span *= 2

    state = np.append(BEGIN, maps[:-1, BEGIN]).astype(np.intp)
    out = np.empty((CHUNK, lanes), np.uint8)
    for k, column in enumerate(steps):
        at = state * 12 + column
        out[k], state = output[at], follow[at]
    out = out.T.reshape(-1)[:n]
    starts = (out & CUT) > 0
    starts[:-1] |= (out[1:] & CUT_BEFORE_LAST) > 0
    return starts


def byte_symbols() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 bytes."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class TokenCounter:
    """Counts the tokens of pieces for a byte-level vocabulary file."""

    def __init__(self, path: str, most_states: int = 400_000):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        as_byte = byte_symbols()
        plain = lambda token: bytes(as_byte[c] for c in token)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(plain(a), plain(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.tokens = sorted({bytes([b]) for b in range(256)} | {a + b for a, b in self.ranks})
        self.child: list[dict[int, int]] = [{}]
        self.token_at = [-1]
        for number, token in enumerate(self.tokens):
            node = 0
            for byte in token:
                node = self.child[node].setdefault(byte, len(self.child))
                if node == len(self.child):
                    self.child.append({})
                    self.token_at.append(-1)
            self.token_at[node] = number
        self.valid: dict[tuple[int, int], bool] = {}
        self.most_states = most_states
        self._restart()

    def _restart(self) -> None:
        start = ((0, -1, 0),)
        self.number, self.states = {start: 0}, [start]
        self.moves: dict[int, tuple[int, int]] = {}

    def merged(self, parts: list[bytes]) -> list[bytes]:
        while len(parts) > 1:
            rank, at = min((self.ranks.get(p, len(self.ranks)), k) for k, p in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _neighbours(self, a: int, b: int) -> bool:
        """Whether token b can follow token a in an encoding."""
        found = self.valid.get((a, b))
        if found is None:
            both = self.tokens[a], self.tokens[b]
            found = self.valid[a, b] = self.merged([bytes([x]) for x in both[0] + both[1]]) == [*both]
        return found

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        grown, last, count = [], -1, 0
        for node, before, tokens in self.states[state]:
            node = self.child[node].get(byte, -1)
            if node < 0:
                continue
            token = self.token_at[node]
            if last < 0 <= token and (before < 0 or self._neighbours(before, token)):
                last, count = token, tokens + 1
            if self.child[node]:
                grown.append((node, before, tokens))
        reached = (*((node, before, tokens - count) for node, before, tokens in grown), (0, last, 0))
        number = self.number.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
        self.moves[state << 8 | byte] = number, count
        return number, count

    def count(self, piece: bytes) -> int:
        if len(self.states) > self.most_states:
            self._restart()
        state = total = 0
        for byte in piece:
            move = self.moves.get(state << 8 | byte) or self._compile(state, byte)
            state = move[0]
            total += move[1]
        return total
