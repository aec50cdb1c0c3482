"""Analyses compared with SQL over the sentence, word and recording layers.

The layers are computed by Spark, written to Parquet and read by DuckDB; each
analysis is then stated independently in SQL over them and the results must
agree row for row (doubles to nine significant digits).
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from talkframe.plans import analysis, layers
from tests.conftest import data_dir

SENTENCE_KEY = "s.folder = w.folder AND s.recording = w.recording AND s.tier_pos = w.tier_pos AND s.anno_pos = w.anno_pos"

COUNTED = f"""
  SELECT s.*, (SELECT count(*) FROM words AS w WHERE {SENTENCE_KEY}) AS n_words
  FROM sentences AS s
"""

SQL = {
    "speech_rate": f"""
        WITH c AS ({COUNTED})
        SELECT folder, speaker_id, sum(n_words) AS words, sum(frame_end - frame_start) AS frames,
               sum(n_words) / (sum(frame_end - frame_start) / 1500.0) AS words_per_minute
        FROM c WHERE frame_start < frame_end AND n_words > 0
        GROUP BY folder, speaker_id""",
    "hesitation_rate": f"""
        SELECT w.folder, s.speaker_id, count(*) AS n_words,
               count(*) FILTER (WHERE w.category = 'hesitation') AS n_hesitation,
               count(*) FILTER (WHERE w.category = 'lengthening') AS n_lengthening,
               (count(*) FILTER (WHERE w.category = 'hesitation')) / count(*) AS hesitation_rate
        FROM words AS w JOIN sentences AS s ON {SENTENCE_KEY}
        GROUP BY w.folder, s.speaker_id""",
    "longest_sentences": f"""
        WITH c AS ({COUNTED}),
        r AS (SELECT *, row_number() OVER (PARTITION BY folder
                         ORDER BY n_words DESC, recording, tier_pos, anno_pos) AS rank FROM c)
        SELECT folder, rank, recording, tier_pos, anno_pos, speaker_id, n_words, frame_start, frame_end
        FROM r WHERE rank <= 10""",
    "top_forms_per_speaker": f"""
        WITH c AS (
          SELECT w.folder, s.speaker_id, w.form, count(*) AS n
          FROM words AS w JOIN sentences AS s ON {SENTENCE_KEY}
          WHERE w.category IN ('-', 'lengthening', 'proper_name_abbreviation')
          GROUP BY w.folder, s.speaker_id, w.form),
        r AS (SELECT *, row_number() OVER (PARTITION BY folder, speaker_id ORDER BY n DESC, form) AS rank FROM c)
        SELECT folder, speaker_id, rank, form, n FROM r WHERE rank <= 5""",
    "speaker_talk_time": f"""
        WITH c AS ({COUNTED})
        SELECT folder, speaker_id, count(*) AS n_sentences, sum(n_words) AS n_words,
               sum(greatest(frame_end - frame_start, 0)) AS frames,
               count(DISTINCT recording) AS n_recordings
        FROM c GROUP BY folder, speaker_id""",
    "speaker_cooccurrence": """
        WITH sp AS (SELECT DISTINCT folder, recording, speaker_id FROM sentences)
        SELECT a.folder, a.speaker_id AS speaker_a, b.speaker_id AS speaker_b, count(*) AS n_recordings
        FROM sp AS a JOIN sp AS b
          ON a.folder = b.folder AND a.recording = b.recording AND a.speaker_id < b.speaker_id
        GROUP BY a.folder, a.speaker_id, b.speaker_id""",
    "category_by_speaker": f"""
        WITH c AS (
          SELECT w.folder, s.speaker_id, w.category, count(*) AS n_words
          FROM words AS w JOIN sentences AS s ON {SENTENCE_KEY}
          GROUP BY w.folder, s.speaker_id, w.category)
        SELECT *, n_words / sum(n_words) OVER (PARTITION BY folder, speaker_id) AS share FROM c""",
    "category_by_recording": """
        WITH c AS (SELECT folder, recording, category, count(*) AS n_words
                   FROM words GROUP BY folder, recording, category)
        SELECT *, n_words / sum(n_words) OVER (PARTITION BY folder, recording) AS share FROM c""",
    "form_frequency": f"""
        SELECT w.folder, w.form, count(*) AS n_words, count(DISTINCT s.speaker_id) AS n_speakers,
               count(DISTINCT w.recording) AS n_recordings
        FROM words AS w JOIN sentences AS s ON {SENTENCE_KEY}
        GROUP BY w.folder, w.form""",
    "form_bigrams": """
        SELECT a.folder, a.form AS first, b.form AS second, count(*) AS n
        FROM words AS a JOIN words AS b
          ON a.folder = b.folder AND a.recording = b.recording AND a.tier_pos = b.tier_pos
         AND a.anno_pos = b.anno_pos AND b.word_pos = a.word_pos + 1
        GROUP BY a.folder, a.form, b.form""",
    "turn_transitions": """
        WITH o AS (
          SELECT folder, speaker_id,
                 lead(speaker_id) OVER w AS next_speaker, lead(tier_pos) OVER w AS next_tier
          FROM sentences
          WINDOW w AS (PARTITION BY folder, recording ORDER BY frame_start, frame_end, tier_pos, anno_pos))
        SELECT folder, speaker_id AS from_speaker, next_speaker AS to_speaker, count(*) AS n
        FROM o WHERE next_tier IS NOT NULL GROUP BY ALL""",
    "turn_gaps": """
        WITH o AS (
          SELECT folder, speaker_id, frame_end,
                 lead(speaker_id) OVER w AS next_speaker, lead(frame_start) OVER w AS next_start,
                 lead(tier_pos) OVER w AS next_tier
          FROM sentences
          WINDOW w AS (PARTITION BY folder, recording ORDER BY frame_start, frame_end, tier_pos, anno_pos)),
        g AS (SELECT folder, next_start - frame_end AS gap FROM o
              WHERE next_tier IS NOT NULL AND speaker_id IS DISTINCT FROM next_speaker)
        SELECT folder, count(*) AS n, count(*) FILTER (WHERE gap < 0) AS n_overlap,
               count(*) FILTER (WHERE gap = 0) AS n_touch, count(*) FILTER (WHERE gap > 0) AS n_silence,
               avg(gap) AS mean_gap, max(gap) AS max_gap
        FROM g GROUP BY folder""",
    "overlapping_speech": """
        WITH s AS (SELECT * FROM sentences WHERE frame_start < frame_end)
        SELECT a.folder, a.recording, a.tier_pos AS a_tier_pos, a.anno_pos AS a_anno_pos,
               b.tier_pos AS b_tier_pos, b.anno_pos AS b_anno_pos,
               a.speaker_id AS a_speaker, b.speaker_id AS b_speaker,
               least(a.frame_end, b.frame_end) - greatest(a.frame_start, b.frame_start) AS overlap
        FROM s AS a JOIN s AS b
          ON a.folder = b.folder AND a.recording = b.recording
         AND (a.tier_pos < b.tier_pos OR (a.tier_pos = b.tier_pos AND a.anno_pos < b.anno_pos))
        WHERE a.speaker_id <> b.speaker_id
          AND least(a.frame_end, b.frame_end) - greatest(a.frame_start, b.frame_start) > 0""",
    "interviewer_share": f"""
        WITH c AS ({COUNTED}),
        per AS (SELECT folder, recording, sum(n_words) AS n_words,
                       sum(n_words) FILTER (WHERE speaker_id = 'Interviewer') AS n_interviewer
                FROM c GROUP BY folder, recording)
        SELECT r.folder, r.recording, coalesce(p.n_words, 0) AS n_words,
               coalesce(p.n_interviewer, 0) AS n_interviewer,
               CASE WHEN coalesce(p.n_words, 0) > 0 THEN coalesce(p.n_interviewer, 0) / p.n_words END AS share
        FROM recordings AS r LEFT JOIN per AS p ON p.folder = r.folder AND p.recording = r.recording""",
    "keyword_in_context": """
        WITH x AS (
          SELECT w.*, s.speaker_id,
                 list(w.form) OVER (PARTITION BY w.folder, w.recording, w.tier_pos, w.anno_pos ORDER BY w.word_pos
                                    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS l,
                 list(w.form) OVER (PARTITION BY w.folder, w.recording, w.tier_pos, w.anno_pos ORDER BY w.word_pos
                                    ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS r
          FROM words AS w JOIN sentences AS s
            ON s.folder = w.folder AND s.recording = w.recording AND s.tier_pos = w.tier_pos
           AND s.anno_pos = w.anno_pos)
        SELECT folder, recording, tier_pos, anno_pos, word_pos, speaker_id, form,
               coalesce(array_to_string(l, ' '), '') AS "left", coalesce(array_to_string(r, ' '), '') AS "right",
               frame_start, frame_end
        FROM x WHERE lower(form) = 'ehm'""",
}

QUERIES = {
    "speech_rate": analysis.speech_rate,
    "hesitation_rate": analysis.hesitation_rate,
    "longest_sentences": analysis.longest_sentences,
    "top_forms_per_speaker": analysis.top_forms_per_speaker,
    "speaker_talk_time": analysis.speaker_talk_time,
    "speaker_cooccurrence": analysis.speaker_cooccurrence,
    "category_by_speaker": analysis.category_by_speaker,
    "category_by_recording": analysis.category_by_recording,
    "form_frequency": analysis.form_frequency,
    "form_bigrams": analysis.form_bigrams,
    "turn_transitions": analysis.turn_transitions,
    "turn_gaps": analysis.turn_gaps,
    "overlapping_speech": analysis.overlapping_speech,
    "interviewer_share": analysis.interviewer_share,
    "keyword_in_context": analysis.keyword_in_context,
}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def layer_db(request, spark):
    path = data_dir(request.param)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    views = {
        "sentences": layers.sentence_layer(spark, path),
        "words": layers.word_times(spark, path),
        "recordings": layers.recording_layer(spark, path),
    }
    con = duckdb.connect()
    for name, df in views.items():
        target = os.path.join(out, name)
        df.write.parquet(target)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{target}/*.parquet')")
    yield spark, path, con
    con.close()


def normal(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    return v


def ordered(rows):
    rows = [tuple(normal(v) for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple((v is None, repr(v)) for v in r))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_analysis_matches_sql(layer_db, name):
    spark, path, con = layer_db
    df = QUERIES[name](spark, path)
    rel = con.execute(SQL[name])
    cols = [d[0] for d in rel.description]
    expected = rel.fetchall()
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert ordered(got) == ordered(expected)
