"""Speaker analyses and approximate statistics checked in plain Python over
the collected layers; approximate results are held to their stated bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from talkframe.plans import analysis, ingest, layers
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def built(request, spark):
    path = data_dir(request.param)
    return (
        spark,
        path,
        layers.sentence_layer(spark, path).collect(),
        layers.word_times(spark, path).collect(),
        layers.speaker_dimension(spark, path).collect(),
    )


def test_demographic_word_counts(built):
    spark, path, sentences, words, dim = built
    n_words = Counter((w.folder, w.recording, w.tier_pos, w.anno_pos) for w in words)
    gender = {}
    for d in dim:
        attrs = dict(d.attrs)
        gender[(d.folder, d.speaker_id)] = "" if d.placeholder else attrs.get("Gender", attrs.get("gender", ""))
    per = defaultdict(lambda: [set(), 0, 0])
    for s in sentences:
        g = gender.get((s.folder, s.speaker_id), "")
        acc = per[(s.folder, g)]
        acc[0].add(s.speaker_id)
        acc[1] += 1
        acc[2] += n_words[(s.folder, s.recording, s.tier_pos, s.anno_pos)]
    expected = {k: (len(v[0]), v[1], v[2]) for k, v in per.items()}
    got = {(r.folder, r.gender): (r.n_speakers, r.n_sentences, r.n_words) for r in analysis.demographic_word_counts(spark, path).collect()}
    assert got == expected


def test_silent_and_unlisted_speakers(built):
    spark, path, sentences, _, dim = built
    speaking = {(s.folder, s.speaker_id) for s in sentences}
    dedup = {(r.folder, r.speaker_id): r.person_id for r in layers.dedup_speakers(spark, path).collect()}
    silent = {(r.folder, r.speaker_id): r.person_id for r in layers.silent_speakers(spark, path).collect()}
    assert silent == {k: v for k, v in dedup.items() if k not in speaking}
    unlisted = {(r.folder, r.speaker_id) for r in layers.unlisted_speakers(spark, path).collect()}
    placeholders = {(d.folder, d.speaker_id) for d in dim if d.placeholder}
    assert unlisted == placeholders
    assert not (unlisted & set(dedup))
    assert speaking <= {(d.folder, d.speaker_id) for d in dim}


def test_category_domain(built):
    spark, path, _, words, _ = built
    expected = Counter((w.folder, w.category) for w in words)
    got = {(r.folder, r.category): r.n_words for r in layers.category_domain(spark, path).collect()}
    assert got == dict(expected)


def test_approximate_statistics_within_bounds(built):
    spark, path, sentences, words, _ = built
    forms = defaultdict(set)
    for w in words:
        forms[w.folder].add(w.form)
        forms["*"].add(w.form)
    for r in analysis.approx_distinct_forms(spark, path).collect():
        exact = len(forms[r.folder])
        assert abs(r.distinct_forms - exact) <= 0.05 * exact
    assert {r.folder for r in analysis.approx_distinct_forms(spark, path).collect()} == set(forms) | {"*"}

    durations = defaultdict(list)
    for s in sentences:
        if s.frame_start < s.frame_end:
            durations[s.folder].append(s.frame_end - s.frame_start)
    for r in analysis.approx_duration_quantiles(spark, path).collect():
        d = sorted(durations[r.folder])
        n = len(d)
        assert r.n == n and r.max_frames == d[-1]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(d) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n

    counts = Counter(w.form for w in words)
    total = sum(counts.values())
    got = {r.form: r.n_estimate for r in analysis.approx_frequent_forms(spark, path).collect()}
    assert {f for f, c in counts.items() if c > total / 1000} <= set(got)
    for f, est in got.items():
        assert counts[f] >= total / 2000
        assert abs(est - counts[f]) <= total / 2000
