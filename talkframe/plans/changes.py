"""What corrected deliveries of transcripts changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkframe.operators.utterances import nonblank_utterances, resolve_times, tier_annotations
from talkframe.plans.corpus import FILE_KEY, Collection
from talkframe.session import materialize
from talkframe.sources.transcripts import (
    delivered_rows,
    is_transcript_name,
    parse_transcripts,
    recording_name,
    with_xml,
)

UTTERANCE = ["speaker_id", "start_ms", "end_ms", "text"]


def delivered_versions(transcripts: DataFrame) -> DataFrame:
    """Every valid version of the transcripts that were delivered more than once, parsed (materialised).

    Copies of a delivery are dropped before their XML is read, and files with one version never parsed."""
    rows = delivered_rows(transcripts).where(is_transcript_name(F.col("file_name")))
    versions = rows.groupBy(*FILE_KEY, "landed_at").agg(F.min(F.struct("file", "row")).alias("_place"))
    versions = materialize(versions.select(*FILE_KEY, "landed_at", "_place.*"))
    repeated = versions.groupBy(*FILE_KEY).count().where("count > 1").select(*FILE_KEY)
    picked = versions.join(repeated, FILE_KEY, "left_semi").withColumn("recording", recording_name(F.col("file_name")))
    parsed = parse_transcripts(with_xml(picked, transcripts))
    return materialize(parsed.where("status = 'valid'").select(*FILE_KEY, "recording", "landed_at", "doc"))


def utterance_changes(versions: DataFrame) -> DataFrame:
    """The multiset difference of utterances between each version and the one before it.

    An utterance counts for its own version and against the next one; what is left after adding up is a
    change.  So no two versions are joined, and equal utterances meet in partial sums."""
    in_order = Window.partitionBy(*FILE_KEY).orderBy("landed_at")
    times = versions.select(
        *FILE_KEY,
        "landed_at",
        F.lag("landed_at").over(in_order).alias("prior_landed_at"),
        F.lead("landed_at").over(in_order).alias("next_landed_at"),
    )
    placed = versions.join(times, [*FILE_KEY, "landed_at"])
    said = resolve_times(nonblank_utterances(tier_annotations(placed, carry=tuple(times.columns[2:]))))
    added = F.struct("landed_at", "prior_landed_at", F.lit(1).alias("change"))
    removed = F.struct(
        F.col("next_landed_at").alias("landed_at"), F.col("landed_at").alias("prior_landed_at"), F.lit(-1).alias("change")
    )
    marks = said.select(*FILE_KEY, *UTTERANCE, F.explode(F.array(added, removed)).alias("m"))
    marks = marks.where("m.landed_at IS NOT NULL AND m.prior_landed_at IS NOT NULL").select(*FILE_KEY, "m.*", *UTTERANCE)
    changes = marks.groupBy(*FILE_KEY, "landed_at", "prior_landed_at", *UTTERANCE).agg(F.sum("change").alias("change"))
    return changes.where("change <> 0")


def transcript_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Utterances that each corrected transcript added (positive) and removed (negative)."""
    return utterance_changes(delivered_versions(Collection.shared(spark, tables_dir).transcripts))
