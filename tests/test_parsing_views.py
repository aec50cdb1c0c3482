"""Queries over parsed transcripts, compared with the plain-Python reading of the same tables."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from talkframe.functions.text import category, pause_seconds, tokens
from talkframe.plans import analysis, layers
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def path(request):
    return data_dir(request.param)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_pauses_and_overlaps(spark, path):
    speakers = {tuple(r)[:4]: r.speaker_id for r in layers.sentence_layer(spark, path).collect()}
    notes = [w for w in layers.word_times(spark, path).collect() if w.category == "pause"]
    forms = spark.createDataFrame([(w.form,) for w in notes] or [("(.)",)], "form string").distinct()
    seconds = {r[0]: r[1] for r in forms.select("form", pause_seconds(F.col("form"))).collect()}
    expected = [(*tuple(w)[:5], speakers[tuple(w)[:4]], w.form, seconds[w.form]) for w in notes]
    assert rows(analysis.timed_pauses(spark, path)) == sorted(expected, key=repr)

    recordings, totals = defaultdict(list), {}
    for s in layers.sentence_layer(spark, path).collect():
        recordings[s.folder, s.recording].append(s)
    for (folder, recording), said in recordings.items():
        said.sort(key=lambda s: s.frame_start)
        for k, a in enumerate(said):
            for b in said[k + 1 :]:
                if b.frame_start >= max(a.frame_end, a.frame_start):
                    break
                shared = min(a.frame_end, b.frame_end) - b.frame_start
                if shared > 0 and None not in (a.speaker_id, b.speaker_id) and a.speaker_id != b.speaker_id:
                    total = totals.setdefault((folder, *sorted((a.speaker_id, b.speaker_id))), [0, 0, set()])
                    total[0] += 1
                    total[1] += shared
                    total[2].add(recording)
    expected = [(*key, n, frames, len(where)) for key, (n, frames, where) in totals.items()]
    assert rows(analysis.speaker_overlap_totals(spark, path)) == sorted(expected, key=repr)
