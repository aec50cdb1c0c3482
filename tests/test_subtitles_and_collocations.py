"""Subtitles and collocations against plain Python over the collected layers, and on made-up rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from talkframe.plans import analysis, layers, subtitles
from talkframe.plans.corpus import Collection
from talkframe.session import current_version
from tests.conftest import data_dir


def test_a_subtitle_document(spark):
    # Made-up sentences: one without length, one with characters that have a meaning in subtitles.
    rows = [
        ("a", "r.xml", 0, 1, "S1_P1", " R&B \n (lacht)", 62_500, 64_000),
        ("a", "r.xml", 1, 0, None, "<b>", 1, 360_000_007),
        ("a", "r.xml", 0, 2, "S1_P1", "x", 5, 5),
        ("a", "r.xml", 0, 3, "S1_P1", "x", -1, 5),
    ]
    schema = "folder string, file_name string, tier_pos int, anno_pos int, speaker_id string, original string, start_ms long, end_ms long"
    recordings = spark.createDataFrame([("a", "r.xml", "r"), ("a", "s.xml", "s")], "folder string, file_name string, recording string")
    found = subtitles.subtitles(recordings, spark.createDataFrame(rows, schema)).orderBy("recording").collect()
    first = "00:00:00.001 --> 100:00:00.007\n<v >&lt;b&gt;\n"
    second = "00:01:02.500 --> 00:01:04.000\n<v S1_P1> R&amp;B (lacht)\n"
    assert [tuple(r) for r in found] == [("a", "r", 2, 2, f"WEBVTT\n\n{first}\n{second}"), ("a", "s", 0, 0, "WEBVTT\n")]


@pytest.mark.parametrize("collection", ["odd", "sf0.001"])
def test_each_recording_has_one_subtitle_file(spark, collection):
    path = data_dir(collection)
    found = {(r.folder, r.recording): r for r in subtitles.subtitle_files(spark, path).collect()}
    sentences = Counter((r.folder, r.recording) for r in layers.sentence_layer(spark, path).collect())
    assert {k: r.n_cues + r.n_left_out for k, r in found.items() if r.n_cues + r.n_left_out} == sentences
    assert set(found) == {(r.folder, r.recording) for r in layers.recording_layer(spark, path).collect()}
    assert all(len(re.findall("^[0-9:.]+ --> [0-9:.]+$", r.vtt, re.M)) == r.n_cues for r in found.values())
    files = spark.read.text(current_version(spark, subtitles.SUBTITLES), wholetext=True)
    assert Counter(r.value for r in files.select("value").collect()) == Counter(r.vtt for r in found.values())


@pytest.mark.parametrize("collection", ["odd", "sf0.001"])
def test_collocations(spark, collection):
    path = data_dir(collection)
    sentences, n, pairs = defaultdict(list), Counter(), Counter()
    kept = F.col("category").isin("-", "lengthening", "proper_name_abbreviation")
    for w in Collection.shared(spark, path).words.where(kept).collect():
        sentences[w.folder, w.file_name, w.tier_pos, w.anno_pos].append((w.word_pos, w.form))
        n[w.form] += 1
    for words in sentences.values():
        for at, form in words:
            pairs.update(tuple(sorted((form, other))) for place, other in words if 0 < place - at <= 5)
    found = {(r[0], r[1]): tuple(r[2:]) for r in analysis.collocations(spark, path).collect()}
    assert found == {(a, b): (k, n[a], n[b], pytest.approx(2 * k / (n[a] + n[b]))) for (a, b), k in pairs.items()}
