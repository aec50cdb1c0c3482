"""Overlap chains and speaker groups compared with a plain-Python union-find
over the sentence layer."""

from __future__ import annotations

from collections import defaultdict

import pytest

from talkframe.plans import analysis, layers
from tests.conftest import data_dir


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def sentences(request, spark):
    path = data_dir(request.param)
    return spark, path, layers.sentence_layer(spark, path).collect()


def test_overlap_chains(sentences):
    spark, path, rows = sentences
    by_rec = defaultdict(list)
    for s in rows:
        if s.frame_start < s.frame_end:
            by_rec[(s.folder, s.recording)].append(s)
    expected = {}
    for (folder, rec), ss in by_rec.items():
        uf = UnionFind()
        for s in ss:
            uf.find((s.tier_pos, s.anno_pos))
        ss_sorted = sorted(ss, key=lambda s: s.frame_start)
        for i, a in enumerate(ss_sorted):
            for b in ss_sorted[i + 1 :]:
                if b.frame_start >= a.frame_end:
                    continue
                if max(a.frame_start, b.frame_start) < min(a.frame_end, b.frame_end):
                    uf.union((a.tier_pos, a.anno_pos), (b.tier_pos, b.anno_pos))
        members = defaultdict(list)
        for s in ss:
            members[uf.find((s.tier_pos, s.anno_pos))].append(s)
        for root, group in members.items():
            start = min(s.frame_start for s in group)
            end = max(s.frame_end for s in group)
            for s in group:
                expected[(folder, rec, s.tier_pos, s.anno_pos)] = (root[0], root[1], start, end, len(group))
    got = {
        (r.folder, r.recording, r.tier_pos, r.anno_pos): (
            r.chain_tier_pos,
            r.chain_anno_pos,
            r.chain_start,
            r.chain_end,
            r.chain_size,
        )
        for r in analysis.overlap_chains(spark, path).collect()
    }
    assert got == expected


def test_speaker_groups(sentences):
    spark, path, rows = sentences
    per_rec = defaultdict(set)
    for s in rows:
        per_rec[(s.folder, s.recording)].add(s.speaker_id)
    uf = UnionFind()
    for (folder, _), speakers in per_rec.items():
        speakers = sorted(speakers)
        for sp in speakers:
            uf.find((folder, sp))
        for sp in speakers[1:]:
            uf.union((folder, speakers[0]), (folder, sp))
    groups = defaultdict(list)
    for node in list(uf.parent):
        groups[uf.find(node)].append(node)
    expected = {}
    for root, nodes in groups.items():
        for folder, sp in nodes:
            expected[(folder, sp)] = (root[1], len(nodes))
    got = {(r.folder, r.speaker_id): (r.group_id, r.group_size) for r in analysis.speaker_groups(spark, path).collect()}
    assert got == expected
