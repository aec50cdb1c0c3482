"""The merged corpus and the changes of corrected transcripts against plain Python over the same tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from talkframe.functions.speakers import speaker_id
from talkframe.plans import changes, layers, merge
from talkframe.plans.corpus import Collection
from talkframe.session import current_table
from tests.conftest import data_dir

PLACES = ["frame_start", "frame_end", "char_start", "char_end"]


@pytest.mark.parametrize("collection", ["odd", "sf0.01"])
def test_folders_follow_one_another(spark, collection):
    path = data_dir(collection)
    found = {(r.folder, r.recording): r for r in merge.merged_corpus(spark, path).collect()}
    ends, frames, chars, expected, numbers = defaultdict(int), 0, 0, {}, 0
    for r in layers.corpus_timeline(spark, path).collect():
        ends[r.folder] = max(ends[r.folder], r.offset + r.local_end)
    own = sorted(layers.recording_layer(spark, path).collect(), key=lambda r: (r.folder, r.recording))
    for folder in sorted(ends):
        mine = [r for r in own if r.folder == folder]
        for r in mine:
            numbers += 1
            place = (r.frame_start + frames, r.frame_end + frames, r.char_start + chars, r.char_end + chars)
            expected[folder, r.recording] = (numbers, *place)
        frames, chars = frames + ends[folder], chars + max(r.char_end for r in mine)
    assert {k: (r.recording_id, *(r[c] for c in PLACES)) for k, r in found.items()} == expected

    # Sentences and words lie inside their recording, on the same axes.
    for layer in ("sentences", "words"):
        for r in current_table(spark, merge.MERGED, layer).groupBy("folder", "recording").agg(
            {"char_start": "min", "char_end": "max", "frame_end": "max"}
        ).collect():
            home = found[r.folder, r.recording]
            assert home.char_start <= r["min(char_start)"] and r["max(char_end)"] <= home.char_end
            assert layer == "words" or r["max(frame_end)"] <= home.frame_end  # words may run past their sentence
    speakers = current_table(spark, merge.MERGED, "speakers")
    ids = {r.speaker_id for r in layers.speaker_dimension(spark, path).select("speaker_id").collect()}
    assert Counter(r.speaker_id for r in speakers.select("speaker_id").collect()) == dict.fromkeys(ids, 1)


def test_a_speaker_of_several_folders_is_one(spark):
    # Made-up speakers of three folders; the sheet of b was repaired.
    rows = [
        ("a", "S1", "S1", ["Gender", "Size"], ["", ""], True),
        ("b", "S1", "S1 ", ["gender", "age"], ["f", "16"], False),
        ("c", "S1", "S1", ["Gender", "Size"], ["m", "9"], False),
        ("a", "S2", "S2", ["Gender", "Size"], ["m", "3"], False),
        ("c", "S3", "S3", ["Gender", "Size"], ["", ""], True),
    ]
    schema = "folder string, speaker_id string, person_id string, columns array<string>, values array<string>, placeholder boolean"
    sheets = spark.createDataFrame([("a", False), ("b", True), ("c", False)], "folder string, raw_form boolean")
    found = merge.merged_speakers(spark.createDataFrame(rows, schema), sheets).collect()
    assert {r.speaker_id: (r.folder, r.placeholder, r.attrs) for r in found} == {
        "S1": ("b", False, {"Age": "16", "Gender": "f", "Size": ""}),
        "S2": ("a", False, {"Age": "", "Gender": "m", "Size": "3"}),
        "S3": ("c", True, {"Age": "", "Gender": "", "Size": ""}),
    }


def made_up_deliveries(spark):
    """Made-up transcripts: repeated, reordered, moved and reworded utterances, and an invalid version."""

    def xml(*utterances, slots=(0, 1000, 2000)):
        times = "".join(f'<TIME_SLOT TIME_SLOT_ID="t{k}" TIME_VALUE="{v}"/>' for k, v in enumerate(slots))
        tiers = "".join(
            f'<TIER TIER_ID="{who}"><ANNOTATION><ALIGNABLE_ANNOTATION TIME_SLOT_REF1="t{a}" TIME_SLOT_REF2="t{b}">'
            f"<ANNOTATION_VALUE>{text}</ANNOTATION_VALUE></ALIGNABLE_ANNOTATION></ANNOTATION></TIER>"
            for who, a, b, text in utterances
        )
        return f"<ANNOTATION_DOCUMENT><TIME_ORDER>{times}</TIME_ORDER>{tiers}</ANNOTATION_DOCUMENT>"

    ja, nei = ("A B", 0, 1, "ja"), ("C", 1, 2, "nei")
    versions = [xml(ja, ja, nei), xml(nei, ja, ja), "<broken", xml(ja, nei, nei), xml(ja, nei, nei, slots=(0, 1000, 2040))]
    rows = [("f", "x.xml", f"2031-01-0{k + 1} 00:00:00", v) for k, v in enumerate(versions)]
    rows += [rows[0], ("f", "once.xml", "2031-01-01 00:00:00", xml(ja)), ("f", "x.XML", "2031-01-01 00:00:00", xml(ja))]
    frame = spark.createDataFrame(rows, "folder string, file_name string, landed_at string, xml string")
    return frame.withColumn("landed_at", frame.landed_at.cast("timestamp_ntz"))


def test_words_are_merged_without_writing_each_folders_own(spark):
    c = Collection(spark, data_dir("sf0.001"))
    merge.merge(c)
    assert "numbered_words" not in c.__dict__
