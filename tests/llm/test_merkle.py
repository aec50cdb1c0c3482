"""Merkle trees and proofs against a tree built in one go."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from talkframe.llm import merkle


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(nodes: list[str], values: list) -> tuple[str, list[list[str]]]:
    """The root over ``nodes``, and the siblings on the way up from each of them."""
    proofs, members = [[] for _ in values], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 2)
        for k in range(len(nodes)):
            for leaf in members[k]:
                proofs[leaf] += [nodes[s] for s in range(k - k % 2, min(k - k % 2 + 2, len(nodes))) if s != k]
        members = [sum(members[k : k + 2], []) for k in runs]
        nodes = [digest(*nodes[k : k + 2]) for k in runs]
    return nodes[0], proofs


def expected(rows):
    parts = defaultdict(list)
    for part, key, leaf, shown in rows:
        parts[part].append((key is not None, key or 0, leaf, shown or leaf))
    order = sorted(parts, key=lambda p: b"" if p is None else b"+" + p.encode())
    found = {p: tree([r[2] for r in sorted(parts[p])], parts[p]) for p in order}
    root, upper = tree([found[p][0] for p in order], order)
    for part, above in zip(order, upper, strict=True):
        for (known, key, leaf, shown), proof in zip(sorted(parts[part]), found[part][1], strict=True):
            yield part, key if known else None, leaf, found[part][0], root, proof + above, shown == leaf


@pytest.mark.parametrize("height", [merkle.HEIGHT, 2])
@pytest.mark.parametrize("n_parts", [1, 7])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, height, n_parts):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    monkeypatch.setattr(merkle, "WIDTH", 2**height)
    pick = random.Random(1)
    names = [None, "", "de", "Ä", "z", "\U0001f600", "￮"][-n_parts:]
    rows = []
    for k in range(150):
        leaf = digest(str(k))
        rows.append((pick.choice(names[: 1 + k % n_parts]), pick.choice([k, k, k, None]), leaf, pick.choice([leaf, None, digest("changed")])))
    rows += rows[:5]
    leaves = spark.createDataFrame(rows, "part string, key long, leaf string, shown string")
    found = merkle.merkle_proofs(leaves).collect()
    got = [(r.part, r.key, r.leaf, r.subroot, r.root, r.proof, r.folded_root == r.root) for r in found]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_one_leaf_and_none(spark):
    schema = "part string, key long, leaf string, shown string"
    one = merkle.merkle_proofs(spark.createDataFrame([("de", 1, digest("a"), None)], schema)).first()
    assert (one.subroot, one.root, one.proof, one.folded_root) == (digest("a"), digest("a"), [], digest("a"))
    assert merkle.merkle_proofs(spark.createDataFrame([], schema)).collect() == []


def test_leaf_digest(spark):
    row = spark.createDataFrame([(7, None, "é:")], "a long, b string, c string")
    assert row.select(merkle.leaf_digest("a", "b", "c")).first()[0] == digest("1:7", "-", "3:é:")
