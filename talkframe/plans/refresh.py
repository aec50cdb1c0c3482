"""Bring built corpora up to date after corrected transcripts, recording by recording.

Sentences, with their words, are stored relative to their recording.  A small index says where each recording
lies on the timeline of its folder and in which part its sentences are stored.  A correction adds a part with
the recordings that changed and replaces the index; all others only move.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkframe.plans.corpus import (
    FILE_KEY,
    Collection,
    placed_sentences,
    placed_words,
    recording_sentences,
)
from talkframe.session import current_table, materialize, new_run_id, output_dir, write_table
from talkframe.sources.transcripts import delivered_rows, parse_transcripts, with_xml

INDEX = "recording_index"


def _part_path(spark: SparkSession, part: str) -> str:
    return f"{output_dir(spark)}/recording_sentences/{part}"


def _stored(sentences: DataFrame) -> DataFrame:
    """Write sentences as a part of their own, and read them back with its name."""
    spark, part = sentences.sparkSession, new_run_id()
    sentences.write.parquet(_part_path(spark, part))
    return spark.read.schema(sentences.schema).parquet(_part_path(spark, part)).withColumn("part", F.lit(part))


class BuiltBefore(Collection):
    """The folders that ``now`` builds, from the transcripts that had landed at their latest request."""

    def __init__(self, now: Collection):
        super().__init__(now.spark, now.tables_dir)
        self.now = now

    @cached_property
    def requests(self) -> DataFrame:
        return self.now.requests

    @cached_property
    def deliveries(self) -> DataFrame:
        asked = self.requests.select("folder", "requested_at")
        return delivered_rows(self.transcripts).join(asked, "folder").where("landed_at <= requested_at").drop("requested_at")

    @cached_property
    def built_folders(self) -> DataFrame:
        """An invalid transcript had stopped the build of its folder."""
        stopped = self.selected_parsed.where("status <> 'valid'").select("folder").distinct()
        return self.now.built_folders.join(stopped, "folder", "left_anti")

    @cached_property
    def local_sentences(self) -> DataFrame:
        return _stored(recording_sentences(self.scoped_parsed))


class Refreshed(Collection):
    """The current build, which takes over from the one before all recordings whose transcripts are the same."""

    @cached_property
    def before(self) -> BuiltBefore:
        return BuiltBefore(self)

    @cached_property
    def unchanged(self) -> DataFrame:
        """The files selected before and now with equal XML (materialised).

        Only files that were delivered again are read."""
        old, new = (c.current_rows.join(c.selection.select(*FILE_KEY), FILE_KEY, "left_semi") for c in (self.before, self))
        both = new.select(*FILE_KEY, "landed_at", "file", "row").join(
            old.select(*FILE_KEY, *(F.col(c).alias(f"old_{c}") for c in ("landed_at", "file", "row"))), FILE_KEY
        )
        both = materialize(both)
        again = both.where("landed_at <> old_landed_at")
        digest = F.sha2("xml", 256)
        now = with_xml(again.select(*FILE_KEY, "file", "row"), self.transcripts).select(*FILE_KEY, digest.alias("digest"))
        earlier = again.select(*FILE_KEY, F.col("old_file").alias("file"), F.col("old_row").alias("row"))
        then = with_xml(earlier, self.transcripts).select(*FILE_KEY, digest.alias("digest"))
        equal = now.join(then, [*FILE_KEY, "digest"], "left_semi").select(*FILE_KEY)
        return materialize(both.where("landed_at = old_landed_at").select(*FILE_KEY).unionByName(equal))

    @cached_property
    def selected_parsed(self) -> DataFrame:
        rows = self.current_rows.join(self.selection.select(*FILE_KEY), FILE_KEY, "left_semi")
        rows = rows.join(self.requests.select("folder"), "folder", "left_semi").join(self.unchanged, FILE_KEY, "left_anti")
        parsed = materialize(parse_transcripts(with_xml(rows, self.transcripts)))
        return self.before.selected_parsed.join(self.unchanged, FILE_KEY, "left_semi").unionByName(parsed)

    @cached_property
    def local_sentences(self) -> DataFrame:
        kept = self.before.scope.join(self.unchanged, FILE_KEY, "left_semi").select(*FILE_KEY)
        kept = materialize(kept.join(self.scope, FILE_KEY, "left_semi"))
        rebuilt = _stored(recording_sentences(self.scoped_parsed.join(kept, FILE_KEY, "left_anti")))
        return self.before.local_sentences.join(kept, FILE_KEY, "left_semi").unionByName(rebuilt)


def current_layers(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """The sentence and word layers of the last refresh, as a full build would give them."""
    index = current_table(spark, INDEX)
    # One name for each refresh that still has current recordings.
    parts = [r.part for r in index.where("part is not null").select("part").distinct().collect()]
    read = [spark.read.parquet(_part_path(spark, part)).withColumn("part", F.lit(part)) for part in sorted(parts)]
    if not read:
        raise ValueError("no recording has sentences")
    sentences = reduce(DataFrame.unionByName, read).join(index, [*FILE_KEY, "part"], "left_semi").drop("part")
    return placed_sentences(sentences, index), placed_words(sentences, index)


def refresh_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the recordings whose transcripts changed since the latest build requests, and tell where every
    recording was and is: its id, its first frame and its first character.

    ``change`` is added, removed, corrected, moved (the same transcript in another place) or same."""
    now = Refreshed(spark, tables_dir)
    parts = now.local_sentences.select(*FILE_KEY, "part").distinct()
    index = write_table(now.timeline.join(parts, FILE_KEY, "left"), INDEX)
    places = {"recording_id": "id", "offset": "offset", "char_offset": "char_start"}
    old, new = (
        t.select(*FILE_KEY, "recording", *(F.col(c).alias(f"{age}_{name}") for c, name in places.items()))
        for age, t in (("old", now.before.timeline), ("new", index))
    )
    equal = now.unchanged.withColumn("equal", F.lit(True))
    rows = old.join(new, [*FILE_KEY, "recording"], "full").join(equal, FILE_KEY, "left")
    stayed = reduce(lambda a, b: a & b, (F.col(f"old_{name}") == F.col(f"new_{name}") for name in places.values()))
    change = (
        F.when(F.col("old_id").isNull(), "added")
        .when(F.col("new_id").isNull(), "removed")
        .when(F.col("equal").isNull(), "corrected")
        .when(stayed, "same")
        .otherwise("moved")
    )
    numbers = [f"{age}_{name}" for name in places.values() for age in ("old", "new")]
    return rows.select("folder", "recording", change.alias("change"), *numbers)
