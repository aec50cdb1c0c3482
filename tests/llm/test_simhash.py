"""SimHash fingerprints and their trie self-join against plain counting and all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from talkframe.llm import simhash

# Made-up texts: copies, small edits, upper case, odd blanks, and texts with few or no words.
WORDS = [f"w{k}" for k in range(300)]


def made_up_documents():
    rng = random.Random(5)
    rows = []
    for k in range(12):
        base = rng.choices(WORDS, k=rng.choice((3, 40, 400)))
        for _ in range(6):
            text = list(base)
            for _ in range(rng.choice((0, 1, 3))):
                text[rng.randrange(len(text))] = rng.choice(WORDS)
            rows.append((len(rows) + k, " ".join(text)))
    odd = [None, "", " \n\t", "One", "one", "One\x0btwo three", "one two three", "ÄÖ Zwei drei vier fünf", "a " * 5000]
    rows += [(1000 + k, text) for k, text in enumerate(odd)]
    return [*rows, rows[0], (rows[3][0], "another text with the same number"), (None, rows[6][1]), (None, None)]


def plain_fingerprint(text: str | None) -> int:
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def first_reached(values: list[int]) -> list[int]:
    """The position of the first value that each can reach over links, by comparing all pairs."""
    first = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 4 and first[i] != first[j]:
                low, high = sorted((first[i], first[j]))
                first = [low if x == high else x for x in first]
    return first


@pytest.mark.parametrize("most", [simhash.MOST_IN_TRIE, 4])
def test_groups_equal_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(simhash, "MOST_IN_TRIE", most)
    rows = made_up_documents()
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS fingerprint", "2 AS component_id")
    found = simhash.similar_documents(frame).collect()
    prints = [plain_fingerprint(text) for _, text in rows]
    first = first_reached(prints)
    least = {}
    for (doc_id, _), group in zip(rows, first, strict=True):
        if doc_id is not None:
            least[group] = min(doc_id, least.get(group, doc_id))
    expected = [(d, p, least.get(g)) for (d, _), p, g in zip(rows, prints, first, strict=True)]
    got = [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_no_documents(spark):
    assert simhash.similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_trie_join_finds_every_link():
    rng = random.Random(7)
    # Dense and far groups: numbers around a few centres, with up to seven bits changed.
    values = {rng.getrandbits(64) for _ in range(50)}
    for centre in list(values)[:8]:
        for _ in range(60):
            values.add(centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(8))))
    values = sorted(values)
    assert simhash.linked(np.array(values, np.uint64)).tolist() == first_reached(values)
