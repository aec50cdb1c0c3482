"""Consecutive-recording overlaps compared with a plain-Python scan of the recording layer."""

from __future__ import annotations

import pytest

from talkframe.plans import analysis, layers
from tests.conftest import data_dir


@pytest.mark.parametrize("collection", ["odd", "sf0.01"])
def test_extent_overlaps_match_scan(spark, collection):
    path = data_dir(collection)
    recs = layers.recording_layer(spark, path).collect()
    by_folder: dict[str, list] = {}
    for r in recs:
        by_folder.setdefault(r.folder, []).append(r)
    expected = set()
    for folder, rows in by_folder.items():
        rows.sort(key=lambda r: r.recording_id)
        for a, b in zip(rows, rows[1:]):
            if a.frame_end > b.frame_start:
                shared = min(a.frame_end, b.frame_end) - max(a.frame_start, b.frame_start)
                if shared > 0:
                    expected.add((folder, a.recording, b.recording, a.frame_end, b.frame_start, shared))
    got = {tuple(r) for r in analysis.recording_extent_overlaps(spark, path).collect()}
    assert got == expected


def test_extent_overlaps_on_made_up_recordings(spark):
    # Made-up recordings: an overlap, a touch (no overlap), a reversed extent,
    # a gap in the ids and a second folder with the same ids.
    rows = [
        ("f", "r1", 1, 0, 100),
        ("f", "r2", 2, 90, 200),
        ("f", "r3", 3, 200, 300),
        ("f", "r4", 4, 250, 240),
        ("f", "r5", 5, 260, 400),
        ("f", "r7", 7, 0, 1000),
        ("g", "r1", 1, 0, 50),
        ("g", "r2", 2, -10, 5),
    ]
    df = spark.createDataFrame(rows, "folder string, recording string, recording_id long, frame_start long, frame_end long")
    got = sorted(tuple(r) for r in analysis.extent_overlaps(df).collect())
    assert got == [
        ("f", "r1", "r2", 100, 90, 10),
        ("g", "r1", "r2", 50, -10, 5),
    ]
