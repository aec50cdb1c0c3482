"""All built folders as one corpus, so that they can be imported and searched together.

Positions have two levels.  A recording's place within its folder is known from the folder's own corpus;
here every folder is placed after the ones before it.  Sentences and words are put in their merged place
at once, so they are neither sorted nor grouped, and the folders' own layers needn't be written first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkframe.operators.prefix import running_totals
from talkframe.plans.corpus import Collection, placed_sentences, placed_words
from talkframe.session import materialize, write_tables
from talkframe.sources.sheets import CLEAN_COLUMNS, RAW_COLUMNS

MERGED = "merged_corpus"


def folder_offsets(timeline: DataFrame) -> DataFrame:
    """(folder, recordings, frames, chars): what the folders before each one, in name order, add up to."""
    sizes = timeline.groupBy("folder").agg(
        F.count("*").alias("n"), F.sum("local_end").alias("frames"), F.sum("char_len").alias("chars")
    )
    totals = running_totals(sizes, [], ["folder"], {"n": F.col("n"), "frames": F.col("frames"), "chars": F.col("chars")})
    return materialize(
        totals.select(
            "folder", F.col("n_before").alias("recordings"), F.col("frames_before").alias("frames"), F.col("chars_before").alias("chars")
        )
    )


def shifted(layer: DataFrame, offsets: DataFrame) -> DataFrame:
    """A layer of the folders' corpora on the axes of the merged one."""
    moved = layer.join(offsets, "folder")
    places = {c: F.col(c) + F.col("frames") for c in ("frame_start", "frame_end")}
    places |= {c: F.col(c) + F.col("chars") for c in ("char_start", "char_end")}
    if "recording_id" in layer.columns:
        places["recording_id"] = F.col("recording_id") + F.col("recordings")
    return moved.withColumns(places).select(layer.columns)


def _clean_name(column: Column) -> Column:
    """The clean sheets' name for a column of a repaired sheet."""
    names = F.create_map(*[F.lit(x) for pair in zip(RAW_COLUMNS, CLEAN_COLUMNS, strict=True) for x in pair])
    return F.coalesce(names[column], column)


def merged_speakers(speakers: DataFrame, sheets: DataFrame) -> DataFrame:
    """One row for each speaker id: that of the first folder whose sheet lists it, else a placeholder.

    ``attrs`` has the columns of all sheets, '' where the speaker's own sheet lacks them.  ``sheets``
    (folder, raw_form) tells which sheets were repaired; their columns take the clean sheets' names."""
    named = speakers.join(sheets.select("folder", "raw_form"), "folder", "left").withColumn(
        "columns", F.when(F.col("raw_form"), F.transform("columns", _clean_name)).otherwise(F.col("columns"))
    )
    first = named.groupBy("speaker_id").agg(
        F.min_by(F.struct("folder", "person_id", "columns", "values", "placeholder"), F.struct("placeholder", "folder")).alias("r")
    )
    first = materialize(first.select("speaker_id", "r.*"))
    # The columns of all sheets: as many as a table has, however many speakers there are.
    names = named.select(F.explode("columns").alias("name")).distinct()
    every = materialize(names.agg(F.sort_array(F.collect_set("name")).alias("names")))
    known = F.map_from_arrays("columns", "values")
    attrs = F.transform(F.col("names"), lambda n: F.coalesce(known[n], F.lit("")))
    return first.withColumn("names", every.scalar()).select(
        "speaker_id", "person_id", F.map_from_arrays("names", attrs).alias("attrs"), "placeholder", "folder"
    )


def merge(c: Collection) -> dict[str, DataFrame]:
    """The recordings, sentences, words and speakers of all built folders as one corpus."""
    offsets = folder_offsets(c.timeline)
    starts = {"offset": F.col("offset") + F.col("frames"), "char_offset": F.col("char_offset") + F.col("chars")}
    timeline = c.timeline.join(offsets, "folder").withColumns(starts)
    return {
        "recordings": shifted(c.recordings, offsets),
        "sentences": placed_sentences(c.local_sentences, timeline),
        "words": placed_words(c.local_sentences, timeline),
        "speakers": merged_speakers(c.speaker_dimension, c.sheet_validation),
    }


def merged_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recordings of all built folders on one timeline, character axis and numbering.

    Writes the recordings, sentences, words and speakers together as ``merged_corpus``."""
    written = write_tables(merge(Collection.shared(spark, tables_dir)), MERGED)
    return written["recordings"].select(
        "folder", "recording", "recording_id", "frame_start", "frame_end", "char_start", "char_end"
    )
