"""A small collection made up for the test: what a build writes, odd speaker sheets, replaced inputs."""

from __future__ import annotations

import csv
import glob
import json
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from talkframe.plans import analysis, ingest, layers
from talkframe.session import current_table

XML = """<ANNOTATION_DOCUMENT><TIME_ORDER><TIME_SLOT TIME_SLOT_ID="a" TIME_VALUE="0"/>
<TIME_SLOT TIME_SLOT_ID="b" TIME_VALUE="2000"/></TIME_ORDER><TIER TIER_ID="{speaker}"><ANNOTATION>
<ALIGNABLE_ANNOTATION TIME_SLOT_REF1="a" TIME_SLOT_REF2="b"><ANNOTATION_VALUE>{text}</ANNOTATION_VALUE>
</ALIGNABLE_ANNOTATION></ANNOTATION></TIER></ANNOTATION_DOCUMENT>"""
SHEET = 'person_id,Gender,Gender,,,id\nP1,f,x,5" tall,"a ""b"", c",9\nP2,"m",y,,Zürich,\n'
META = '{"name": "N", "authors": null, "date": 1.10, "revision": 2.50, "description": ["x", 1]}'
DAY = datetime(2030, 1, 1)


def transcripts(spark, text):
    rows = [(f, f"{f}_1.xml", DAY, XML.format(speaker="P1", text=text)) for f in ("007", "healthy")]
    rows.append(("broken", "broken_1.xml", DAY, "<ANNOTATION_DOCUMENT>"))
    return spark.createDataFrame(rows, "folder string, file_name string, landed_at timestamp, xml string")


@pytest.fixture(scope="module")
def collection(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    audio = os.path.join(path, "audio of 007 (50%)")
    os.mkdir(audio)
    names = ["007_1_A.mp3", "007_1_A.wav"]
    for name in names:
        with open(os.path.join(audio, name), "wb") as fh:
            fh.write(name.encode())
    sheets = [("007", "s.csv", DAY, SHEET), ("healthy", "s.csv", DAY, "person_id,Gender\np-1,f\n"), ("broken", "s.csv", DAY, "x\n1\n")]
    requests = [(1, "007", DAY, True, False, None), (2, "healthy", DAY, False, False, None)]
    tables = {
        "transcripts": transcripts(spark, "one two two"),
        "speaker_sheets": spark.createDataFrame(
            sheets, "folder string, sheet_name string, landed_at timestamp, csv string"
        ),
        "audio_files": spark.createDataFrame(
            [(f"file:{audio}/{n}", "007", n, len(n), DAY) for n in names],
            "path string, folder string, file_name string, length long, modified_at timestamp",
        ),
        "corpus_meta": spark.createDataFrame([("007", META), ("healthy", META), ("broken", "[]")], "folder string, meta_json string"),
        "build_requests": spark.createDataFrame(
            requests,
            "request_id long, folder string, requested_at timestamp, copy_audio boolean, clean_csv boolean, file_limit int",
        ),
    }
    tables["audio_durations"] = tables["audio_files"].select("path", F.lit(1500).cast("long").alias("duration_ms"))
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def read_csv(pattern):
    found = []
    for part in sorted(glob.glob(pattern)):
        with open(part, encoding="utf-8", newline="") as fh:
            found.extend(csv.DictReader(fh))
    return found


def test_odd_sheet_header_and_quotes(spark, collection):
    expected = {
        "P1": {"Gender": "f", "Gender.1": "x", "": '5" tall', ".1": 'a "b", c', "id": "9"},
        "P2": {"Gender": "m", "Gender.1": "y", "": "", ".1": "Zürich", "id": ""},
    }
    rows = ingest.scan_speakers(spark, collection).where("folder = '007'").collect()
    assert {r.person_id: r.attrs for r in rows} == expected
    packed = layers.speaker_json(spark, collection).where("folder = '007'").collect()
    for r in packed:
        speaker = json.loads(r.speaker)
        assert (speaker.pop("id"), speaker.pop("person_id")) == (r.speaker_id, r.speaker_id)
        assert speaker == {("id.1" if k == "id" else k): v for k, v in expected[r.speaker_id].items()}
    assert {(r.folder, r.gender) for r in analysis.demographic_word_counts(spark, collection).collect()} == {
        ("007", "f"),
        ("healthy", ""),
    }


def test_context_and_neighbours(spark, collection):
    hits = analysis.keyword_in_context(spark, collection, "TWO").where("folder = '007'").orderBy("word_pos").collect()
    assert [(h.left, h.form, h.right) for h in hits] == [("one", "two", "two"), ("one two", "two", "")]
    pairs = analysis.form_bigrams(spark, collection).where("folder = '007'").collect()
    assert {(p.first, p.second, p.n) for p in pairs} == {("one", "two", 1), ("two", "two", 1)}


def test_audio_of_one_name_counts_once(spark, collection, tmp_path):
    # Made-up listing: two files of one name in different places.
    for name in ("transcripts", "build_requests"):
        spark.read.parquet(f"{collection}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    rows = [(f"/{k}/007_1_A.mp3", "007", "007_1_A.mp3", 5, DAY) for k in range(2)]
    files = spark.createDataFrame(rows, "path string, folder string, file_name string, length long, modified_at timestamp")
    files.write.parquet(f"{tmp_path}/audio_files.parquet")
    found = {r.folder: tuple(r)[1:] for r in layers.audio_coverage(spark, str(tmp_path)).collect()}
    assert found["007"] == (1, 1, 0, 0, 0, 10)
    assert found["healthy"] == (1, 0, 0, 0, 1, 0)


def test_quarantine(spark, collection):
    for query, table, reason in (
        (ingest.validate_transcripts, "quarantined_transcripts", "malformed"),
        (ingest.validate_speaker_sheets, "quarantined_sheets", "no_person_id"),
        (ingest.meta_validation, "quarantined_metadata", "not_object"),
    ):
        assert query(spark, collection).count() == 3
        assert [(r.folder, r.reason) for r in current_table(spark, table).collect()] == [("broken", reason)]


def test_replaced_input_changes_the_result(spark, collection):
    path = f"{collection}/transcripts.parquet"
    assert analysis.form_frequency(spark, collection).where("form = 'new'").count() == 0
    transcripts(spark, "new words").write.mode("overwrite").parquet(path)
    assert analysis.form_frequency(spark, collection).where("form = 'new'").count() == 2
    ingest.latest_transcripts(spark, collection)
    assert current_table(spark, "current_transcripts").where("contains(xml, 'new words')").count() == 2
