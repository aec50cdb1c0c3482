"""Repaired conversations against a search over all repairs."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from talkframe.llm import conversations

SPACE = " \t\n\v\f\r"


def cheapest(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """(cost, audit, repaired turns), by trying every edit of (role, text, fault) from each state."""

    def follow(state: str, role: str) -> str | None:
        return {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}.get((state, role[:1]))

    best = {"": (0, "", [])}

    def grow(reached, state, found):
        if state is not None and (state not in reached or found[:2] < reached[state][:2]):
            reached[state] = found

    def insert(reached):
        for _ in range(4):
            for state, (cost, audit, out) in list(reached.items()):
                for role in ("user", "assistant"):
                    grow(reached, follow(state, role), (cost + 2, audit + "I", [*out, (role, "")]))

    insert(best)
    for role, text, fault in turns:
        reached = {}
        for state, (cost, audit, out) in best.items():
            grow(reached, state, (cost + 3, audit + "D", out))
            if fault not in ("blank", "duplicate"):
                stays = cost + (fault == "truncated")
                grow(reached, follow(state, role), (stays, audit + "K", [*out, (role, text)]))
                for new in ("user", "assistant"):
                    grow(reached, follow(state, new), (stays + 2, audit + "R", [*out, (new, text)]))
        insert(reached)
        best = reached
    return min((best[s] for s in ("", "a") if s in best), key=lambda x: x[:2])


def expected(rows):
    talks = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            talks[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, turns in talks.items():
        turns.sort()
        seen, marked = set(), []
        for _, _, role, text in turns:
            end = text.rstrip(SPACE)[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else ""
            marked.append((role, text, fault))
            seen.add((role, text))
        numbers = {t for known, t, _, _ in turns if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        pairs = [(a[2][:1] + b[2][:1]) for a, b in zip(turns, turns[1:], strict=False)]
        counts = [sum(f == kind for _, _, f in marked) for kind in ("blank", "duplicate", "truncated")]
        cost, audit, repaired = cheapest(marked)
        lines = "\n".join(f"{role}:{text}" for role, text in repaired)
        illegal = sum(p not in ("su", "ua", "au") for p in pairs)
        yield (conv_id, gaps, *counts, illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest() if repaired else None)


def made_up_talks():
    """Made-up chat turns with every kind of fault, null values and repeated rows."""
    pick = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "well", "and then ", "", " \n", None, "Ä. \t", "Fine.\x0b"]
    rows = []
    for conv_id in range(120):
        for turn in range(pick.choice((1, 2, 5, 30))):
            role = pick.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            rows.append((conv_id, pick.choice([turn, turn, turn + 1, None]), role, pick.choice(texts)))
    return [*rows, *rows[:9], (None, 1, "user", "Lost.")]


@pytest.mark.parametrize("block", [conversations.BLOCK, 4])
def test_repairs_are_the_cheapest(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rows = made_up_talks()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS pos", "2 AS block")
    reports, repaired = conversations.repaired_conversations(turns)
    found = reports.join(conversations.digests(repaired), "conv_id", "left").collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows))


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    reports, repaired = conversations.repaired_conversations(empty)
    assert reports.collect() == repaired.collect() == conversations.digests(repaired).collect() == []


def test_long_spans_join_like_short_ones():
    pick = random.Random(4)
    for _ in range(30):
        symbols = "".join(pick.choices("suaoSUAO-", k=pick.randrange(40)))
        cost, audit = conversations.repair(conversations.spans(symbols))
        roles = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}
        turns = [(roles.get(s.lower(), ""), "x", "blank" if s == "-" else "truncated" if s.isupper() else "") for s in symbols]
        assert (cost, audit) == cheapest(turns)[:2]
        assert re.fullmatch("[DIKR]*", audit)
