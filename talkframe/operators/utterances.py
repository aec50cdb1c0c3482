"""Unnesting parsed transcripts into tiers, annotations and timed utterances.

Inputs are parsed files keyed by (folder, file_name); every operator here is
narrow (explode, filter, project), so its output keeps the file partitioning
of the parsed table and later per-file windows need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkframe.functions.speakers import speaker_id
from talkframe.functions.text import is_blank, strip_ws
from talkframe.functions.timing import frame, seconds, span_end

FILE_KEY = ["folder", "file_name", "recording"]


def tiers(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per TIER child of the root, empty tiers included:
    file key, tier_pos, tier_id, speaker_id, n_ref and the annotations array,
    plus the file columns named in ``carry``."""
    t = parsed.select(*FILE_KEY, *carry, F.posexplode("doc.tiers").alias("tier_pos", "tier"))
    return t.select(
        *FILE_KEY,
        *carry,
        F.col("tier_pos").cast("int").alias("tier_pos"),
        F.col("tier.tier_id").alias("tier_id"),
        speaker_id(F.col("tier.tier_id")).alias("speaker_id"),
        F.col("tier.n_ref").cast("long").alias("n_ref"),
        F.col("tier.annotations").alias("annotations"),
    )


def tier_annotations(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per ALIGNABLE_ANNOTATION of every tier, blank ones included,
    with its position among the tier's alignable annotations."""
    t = tiers(parsed, carry)
    a = t.select(
        *FILE_KEY,
        *carry,
        "tier_pos",
        "tier_id",
        "speaker_id",
        F.posexplode("annotations").alias("anno_pos", "a"),
    )
    return a.select(
        *FILE_KEY,
        *carry,
        "tier_pos",
        "tier_id",
        "speaker_id",
        F.col("anno_pos").cast("int").alias("anno_pos"),
        F.col("a.ref1").alias("ref1"),
        F.col("a.ref2").alias("ref2"),
        F.col("a.text").alias("text"),
        F.col("a.start_value").alias("start_value"),
        F.col("a.end_value").alias("end_value"),
        F.col("a.resolved").alias("resolved"),
    )


def nonblank_utterances(annotations: DataFrame) -> DataFrame:
    """Annotations with real text; text becomes the text stripped of white space."""
    return annotations.where(~is_blank(F.col("text"))).withColumn("text", strip_ws(F.col("text")))


def resolve_times(utterances: DataFrame) -> DataFrame:
    """Start and end of every utterance from its two slot references.

    A reference that names no slot in its file stops the job: only valid files
    reach this step, so such a row means corrupted input."""
    unresolved = F.raise_error(
        F.concat(
            F.lit("unresolved time slot reference in "),
            F.col("folder"),
            F.lit("/"),
            F.col("file_name"),
        )
    )

    def ms(value: str):
        # The check carries its own condition: the optimizer may evaluate this
        # projection before filters written earlier in the plan.
        return (
            F.when(F.col("resolved"), F.col(value).try_cast("long"))
            .when(is_blank(F.col("text")), F.lit(None).cast("long"))
            .otherwise(unresolved.cast("long"))
        )

    out = utterances.withColumn("start_ms", ms("start_value")).withColumn("end_ms", ms("end_value"))
    return out.withColumn("start_s", seconds(F.col("start_ms"))).withColumn(
        "end_s", seconds(F.col("end_ms"))
    )


def frame_spans(timed: DataFrame) -> DataFrame:
    """Half-open span of 25-per-second frames local to the recording."""
    start = frame(F.col("start_ms"))
    end = frame(F.col("end_ms"))
    return timed.withColumn("local_start", start).withColumn("local_end", span_end(start, end))


def time_slots(parsed: DataFrame) -> DataFrame:
    """One row per distinct slot id of a file; a repeated id keeps its last value."""
    s = parsed.select(*FILE_KEY, F.posexplode("doc.slots").alias("pos", "slot"))
    last = s.groupBy(*FILE_KEY, F.col("slot.slot_id").alias("slot_id")).agg(
        F.max_by("slot.value", "pos").alias("value")
    )
    return last.select(
        "folder",
        "recording",
        "slot_id",
        F.col("value").try_cast("long").alias("ms"),
    ).withColumn("seconds", seconds(F.col("ms")))
