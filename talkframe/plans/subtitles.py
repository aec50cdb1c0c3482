"""Subtitle files, so that audio can be played along with its transcript."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkframe.functions.text import WS
from talkframe.plans.corpus import FILE_KEY, Collection
from talkframe.session import materialize, publish

SUBTITLES = "subtitles"


def _timestamp(ms: Column) -> Column:
    seconds = F.floor(ms / 1000)
    hours, minutes = F.floor(seconds / 3600), F.floor(seconds / 60) % 60
    return F.format_string("%02d:%02d:%02d.%03d", hours, minutes, seconds % 60, ms % 1000)


def _cue_text(text: Column) -> Column:
    """One line of text in which no character has a meaning of its own."""
    line = F.regexp_replace(F.coalesce(text, F.lit("")), f"{WS}+", " ")
    for character, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        line = F.replace(line, F.lit(character), F.lit(name))
    return line


def subtitles(recordings: DataFrame, sentences: DataFrame) -> DataFrame:
    """A WebVTT document for each recording, with a cue for each sentence that takes time.

    Sentences that end before they start, or at once, are counted in ``n_left_out``.  One recording's
    sentences are put together in one task."""
    start, end = F.col("start_ms").cast("long"), F.col("end_ms").cast("long")
    is_cue = F.coalesce((start >= 0) & (start < end), F.lit(False))
    times = F.concat(_timestamp(start), F.lit(" --> "), _timestamp(end))
    text = F.concat(F.lit("<v "), _cue_text(F.col("speaker_id")), F.lit(">"), _cue_text(F.col("original")))
    block = F.concat(F.lit("\n"), times, F.lit("\n"), text, F.lit("\n"))
    cue = F.struct(start.alias("start"), end.alias("end"), "tier_pos", "anno_pos", block.alias("block"))
    cues = sentences.groupBy(*FILE_KEY).agg(
        F.count_if(is_cue).alias("n_cues"),
        F.count_if(~is_cue).alias("n_left_out"),
        F.sort_array(F.collect_list(F.when(is_cue, cue))).alias("cues"),
    )
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return recordings.join(cues, FILE_KEY, "left").select(
        "folder",
        "recording",
        count("n_cues"),
        count("n_left_out"),
        F.concat(F.lit("WEBVTT\n"), F.coalesce(F.array_join("cues.block", ""), F.lit(""))).alias("vtt"),
    )


def subtitle_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one subtitle file for each recording, in ``folder=.../recording=.../`` of the current version of
    ``subtitles``; returns the documents."""
    c = Collection.shared(spark, tables_dir)
    rows = materialize(subtitles(c.recordings.select(*FILE_KEY, "recording"), c.sentences))
    # The writer ends each row with a line feed.
    files = rows.select("folder", "recording", F.regexp_replace("vtt", r"\n\z", "").alias("value"))
    publish(spark, SUBTITLES, lambda path: files.write.partitionBy("folder", "recording").text(path))
    return rows
