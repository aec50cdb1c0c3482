"""Queries returning the layers of built corpora: tokens, sentences, words,
recordings, character axis, speakers and media.

Scope is always the folders whose build succeeds, restricted to the files
their request selects.  Each function takes a SparkSession and the directory
of input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkframe.functions.speakers import speaker_id
from talkframe.functions.text import category, clean_form, strip_ws
from talkframe.operators import tokens as tok
from talkframe.operators import utterances as utt
from talkframe.plans.corpus import Collection
from talkframe.sources.sheets import distinct_names

SENTENCE_COLS = ["folder", "recording", "tier_pos", "anno_pos"]


def _valid_utterances(c: Collection) -> DataFrame:
    return utt.nonblank_utterances(utt.tier_annotations(c.valid_parsed))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tokens of every kept utterance of valid current transcripts."""
    t = tok.tokenize(_valid_utterances(Collection.shared(spark, tables_dir)))
    return t.select(*SENTENCE_COLS, "token_pos", "token")


def clean_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word forms of every kept utterance, numbered by word_pos."""
    w = tok.clean_tokens(_valid_utterances(Collection.shared(spark, tables_dir)))
    return w.select(*SENTENCE_COLS, "word_pos", "token_pos", "token", "form")


def classify_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcription category of every word, judged on its raw token."""
    w = tok.classify_tokens(tok.clean_tokens(_valid_utterances(Collection.shared(spark, tables_dir))))
    return w.select(*SENTENCE_COLS, "word_pos", "token", "form", "category")


def normalize_speakers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical speaker id of every tier label and sheet person id."""
    c = Collection.shared(spark, tables_dir)
    tier_labels = utt.tiers(c.valid_parsed).select(F.col("tier_id").alias("label"))
    sheet_labels = c.sheet_rows.select(F.col("person_id").alias("label"))
    labels = tier_labels.unionByName(sheet_labels).where(F.col("label").isNotNull()).distinct()
    return labels.select("label", speaker_id(F.col("label")).alias("speaker_id"))


def corpus_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings of built folders on one frame axis per folder."""
    t = Collection.shared(spark, tables_dir).timeline
    return t.select("folder", "recording", "recording_id", "local_end", "offset")


def sentence_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of built folders with speaker, original text and shared-timeline span."""
    s = Collection.shared(spark, tables_dir).sentences
    return s.select(*SENTENCE_COLS, "speaker_id", "original", "frame_start", "frame_end")


def word_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of built folders with form, category and frame span."""
    w = Collection.shared(spark, tables_dir).words
    return w.select(*SENTENCE_COLS, "word_pos", "form", "category", "frame_start", "frame_end")


def recording_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings of built folders with id, media and extents."""
    r = Collection.shared(spark, tables_dir).recordings
    return r.select(
        "folder", "recording", "recording_id", "media_json", "frame_start", "frame_end", "char_start", "char_end"
    )


def char_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, sentences and recordings of built folders on one character axis."""
    c = Collection.shared(spark, tables_dir)
    minus1 = F.lit(-1).cast("int")
    words = c.words.select(
        "folder", F.lit("word").alias("level"), *SENTENCE_COLS[1:], "word_pos", "char_start", "char_end"
    )
    sentences = c.sentences.select(
        "folder",
        F.lit("sentence").alias("level"),
        *SENTENCE_COLS[1:],
        minus1.alias("word_pos"),
        "char_start",
        "char_end",
    )
    recordings = c.recordings.select(
        "folder",
        F.lit("recording").alias("level"),
        "recording",
        minus1.alias("tier_pos"),
        minus1.alias("anno_pos"),
        minus1.alias("word_pos"),
        "char_start",
        "char_end",
    )
    return words.unionByName(sentences).unionByName(recordings)


def category_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word categories that occur in each built folder, with their counts."""
    w = Collection.shared(spark, tables_dir).words
    return w.groupBy("folder", "category").agg(F.count("*").alias("n_words"))


def unlisted_speakers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier speakers of built folders with no row in the folder's sheet."""
    return Collection.shared(spark, tables_dir).unlisted_speakers


def dedup_speakers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First sheet row of each canonical speaker id of built folders."""
    return Collection.shared(spark, tables_dir).dedup_speakers.select("folder", "speaker_id", "row_pos", "person_id")


def speaker_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speaker table of built folders: sheet speakers plus placeholders."""
    d = Collection.shared(spark, tables_dir).speaker_dimension
    return d.select("folder", "speaker_id", "person_id", "attrs", "placeholder")


def speaker_json_column(d: DataFrame) -> DataFrame:
    """Speaker rows packed as JSON objects: id, person_id, then the sheet columns."""
    names = distinct_names(F.concat(F.array(F.lit("id"), F.lit("person_id")), F.col("columns")))
    members = F.map_from_arrays(names, F.concat(F.array("speaker_id", "person_id"), F.col("values")))
    return d.select("folder", "speaker_id", F.to_json(members).alias("speaker"))


def speaker_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every speaker of built folders as one JSON object."""
    return speaker_json_column(Collection.shared(spark, tables_dir).speaker_dimension)


def silent_speakers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet speakers of built folders who never speak in the selected recordings."""
    c = Collection.shared(spark, tables_dir)
    speaking = c.sentences.select("folder", "speaker_id").distinct()
    return c.dedup_speakers.join(speaking, ["folder", "speaker_id"], "left_anti").select(
        "folder", "speaker_id", "person_id"
    )


def media_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audio file name of every current transcript under its folder's audio option."""
    return Collection.shared(spark, tables_dir).media_names.select("folder", "recording", "media")


def media_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected recordings of requested folders matched to the audio files present."""
    m = Collection.shared(spark, tables_dir).media_manifest
    return m.select("folder", "recording", "media", "present", "bytes", "copy")


def orphan_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audio files that no current transcript of their folder names as media."""
    c = Collection.shared(spark, tables_dir)
    stems = c.media_names.select("folder", "stem").distinct()
    names = stems.select("folder", F.concat("stem", F.lit("_A.mp3")).alias("file_name")).unionByName(
        stems.select("folder", F.concat("stem", F.lit("_A.wav")).alias("file_name"))
    )
    a = c.audio_files.select("path", "folder", "file_name", "length")
    return a.join(names, ["folder", "file_name"], "left_anti").select("path", "folder", "file_name", "length")


def audio_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder, recordings with mp3, wav, both or no audio and the bytes present."""
    c = Collection.shared(spark, tables_dir)
    named = c.audio_files.groupBy("folder", "file_name").agg(F.sum("length").alias("bytes"))
    kinds = {kind: F.concat("stem", F.lit(f"_A.{kind}")).alias("file_name") for kind in ("mp3", "wav")}
    r = c.media_names.select("folder", "recording", "stem")
    for kind, name in kinds.items():
        present = c.media_names.select("folder", "stem", name).distinct().join(named, ["folder", "file_name"])
        r = r.join(present.select("folder", "stem", F.lit(True).alias(kind)), ["folder", "stem"], "left")
    has_mp3, has_wav = F.col("mp3").isNotNull(), F.col("wav").isNotNull()
    per_folder = r.groupBy("folder").agg(
        F.count("*").alias("n_recordings"),
        F.count_if(has_mp3).alias("with_mp3"),
        F.count_if(has_wav).alias("with_wav"),
        F.count_if(has_mp3 & has_wav).alias("with_both"),
        F.count_if(~has_mp3 & ~has_wav).alias("with_none"),
    )
    wanted = c.media_names.select("folder", F.explode(F.array(*kinds.values())).alias("file_name")).distinct()
    matched = named.join(wanted, ["folder", "file_name"]).groupBy("folder").agg(F.sum("bytes").alias("bytes"))
    return per_folder.join(matched, "folder", "left").select(
        "folder",
        "n_recordings",
        "with_mp3",
        "with_wav",
        "with_both",
        "with_none",
        F.coalesce(F.col("bytes"), F.lit(0)).cast("long").alias("bytes"),
    )



# The audio queries stated in SQL (DuckDB dialect); they need no parsing.

MEDIA_NAMES_SQL = r"""
WITH recordings AS (
  SELECT DISTINCT folder, regexp_replace(file_name, '\.xml$', '') AS recording
  FROM transcripts WHERE suffix(file_name, '.xml')),
req AS (
  SELECT folder, copy_audio
  FROM (SELECT folder, copy_audio,
               row_number() OVER (PARTITION BY folder ORDER BY requested_at DESC, request_id DESC) AS rn
        FROM build_requests)
  WHERE rn = 1)
SELECT r.folder, r.recording,
       split_part(r.recording, '_T', 1)
         || CASE WHEN coalesce(q.copy_audio, false) THEN '_A.wav' ELSE '_A.mp3' END AS media
FROM recordings AS r LEFT JOIN req AS q ON q.folder = r.folder
"""

MEDIA_MANIFEST_SQL = r"""
WITH req AS (
  SELECT folder, copy_audio, file_limit
  FROM (SELECT folder, copy_audio, file_limit,
               row_number() OVER (PARTITION BY folder ORDER BY requested_at DESC, request_id DESC) AS rn
        FROM build_requests)
  WHERE rn = 1),
files AS (
  SELECT folder, file_name,
         row_number() OVER (PARTITION BY folder ORDER BY file_name) - 1 AS pos,
         count(*) OVER (PARTITION BY folder) AS n_files
  FROM (SELECT DISTINCT folder, file_name FROM transcripts WHERE suffix(file_name, '.xml'))),
selected AS (
  SELECT f.folder, regexp_replace(f.file_name, '\.xml$', '') AS recording, r.copy_audio
  FROM files AS f JOIN req AS r ON r.folder = f.folder
  WHERE r.file_limit IS NULL
     OR (r.file_limit >= 0 AND f.pos < r.file_limit)
     OR (r.file_limit < 0 AND f.pos < f.n_files + r.file_limit)),
named AS (
  SELECT folder, recording, copy_audio,
         split_part(recording, '_T', 1) || CASE WHEN copy_audio THEN '_A.wav' ELSE '_A.mp3' END AS media
  FROM selected)
SELECT n.folder, n.recording, n.media,
       a.path IS NOT NULL AS present,
       a.length AS bytes,
       a.path IS NOT NULL AND n.copy_audio AS copy
FROM named AS n LEFT JOIN audio_files AS a ON a.folder = n.folder AND a.file_name = n.media
"""

ORPHAN_AUDIO_SQL = r"""
WITH stems AS (
  SELECT DISTINCT folder, split_part(regexp_replace(file_name, '\.xml$', ''), '_T', 1) AS stem
  FROM transcripts WHERE suffix(file_name, '.xml'))
SELECT a.path, a.folder, a.file_name, a.length
FROM audio_files AS a
WHERE NOT EXISTS (
  SELECT 1 FROM stems AS s
  WHERE s.folder = a.folder
    AND (a.file_name = s.stem || '_A.mp3' OR a.file_name = s.stem || '_A.wav'))
"""

AUDIO_COVERAGE_SQL = r"""
WITH recordings AS (
  SELECT DISTINCT folder, file_name,
         split_part(regexp_replace(file_name, '\.xml$', ''), '_T', 1) AS stem
  FROM transcripts WHERE suffix(file_name, '.xml')),
flags AS (
  SELECT r.folder,
         EXISTS (SELECT 1 FROM audio_files AS a
                 WHERE a.folder = r.folder AND a.file_name = r.stem || '_A.mp3') AS has_mp3,
         EXISTS (SELECT 1 FROM audio_files AS a
                 WHERE a.folder = r.folder AND a.file_name = r.stem || '_A.wav') AS has_wav
  FROM recordings AS r),
matched AS (
  SELECT a.folder, sum(a.length) AS bytes
  FROM audio_files AS a
  WHERE EXISTS (SELECT 1 FROM recordings AS r
                WHERE r.folder = a.folder
                  AND (a.file_name = r.stem || '_A.mp3' OR a.file_name = r.stem || '_A.wav'))
  GROUP BY a.folder)
SELECT f.folder,
       count(*) AS n_recordings,
       count(*) FILTER (WHERE has_mp3) AS with_mp3,
       count(*) FILTER (WHERE has_wav) AS with_wav,
       count(*) FILTER (WHERE has_mp3 AND has_wav) AS with_both,
       count(*) FILTER (WHERE NOT has_mp3 AND NOT has_wav) AS with_none,
       CAST(coalesce(any_value(m.bytes), 0) AS BIGINT) AS bytes
FROM flags AS f LEFT JOIN matched AS m ON m.folder = f.folder
GROUP BY f.folder
"""


def token_line_columns(words: DataFrame) -> DataFrame:
    """Token lines of words: position, cut form twice and a note with category and span."""
    cut = strip_ws(clean_form(F.substring_index(F.col("form"), "/", 1)))
    w = words.withColumn("_cut", cut).withColumn("note_category", category(F.col("_cut")))
    line = F.concat_ws(
        "\t",
        (F.col("word_pos") + 1).cast("string"),
        F.col("_cut"),
        F.col("_cut"),
        F.concat(
            F.lit("note="),
            F.col("note_category"),
            F.lit("|start="),
            F.col("frame_start").cast("string"),
            F.lit("|end="),
            F.col("frame_end").cast("string"),
        ),
    )
    return w.withColumn("line", line).drop("_cut")


def token_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of built folders rendered as a tab-separated token line."""
    w = token_line_columns(Collection.shared(spark, tables_dir).words)
    return w.select(*SENTENCE_COLS, "word_pos", "note_category", "line")

