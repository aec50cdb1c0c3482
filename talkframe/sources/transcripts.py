"""Transcript deliveries: current versions, per-file parsing and validation.

Transcripts arrive as rows holding a whole annotation XML document.  A file may
be delivered several times; the row with the latest ``landed_at`` is current.

Parsing runs once per current file, a few files at a time, using the
standard library's expat-based ElementTree: well-formedness, the text of an
element before its first child and entity decoding must follow the XML
specification exactly, which Spark's XML reader does not do for mixed content
and empty elements.  It only extracts structure (slots, tiers,
annotations) and resolves each annotation's two slot references inside its own
file, where slots and annotations are already co-located, so no shuffle join
is needed for that lookup.  All rules (validation, tokens, categories, timing)
are Spark expressions applied to the parsed structure.
"""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkframe.functions.text import is_blank
from talkframe.operators.places import fetched, place

ROOT_TAG = "ANNOTATION_DOCUMENT"
XML_SUFFIX = ".xml"

ANNOTATION_TYPE = T.StructType(
    [
        T.StructField("ref1", T.StringType()),
        T.StructField("ref2", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("has_value", T.BooleanType()),
        T.StructField("start_value", T.StringType()),
        T.StructField("end_value", T.StringType()),
        T.StructField("resolved", T.BooleanType()),
    ]
)
TIER_TYPE = T.StructType(
    [
        T.StructField("tier_id", T.StringType()),
        T.StructField("n_ref", T.IntegerType()),
        T.StructField("annotations", T.ArrayType(ANNOTATION_TYPE)),
    ]
)
SLOT_TYPE = T.StructType(
    [T.StructField("slot_id", T.StringType()), T.StructField("value", T.StringType())]
)
PARSED_TYPE = T.StructType(
    [
        T.StructField("well_formed", T.BooleanType()),
        T.StructField("root", T.StringType()),
        T.StructField("has_time_order", T.BooleanType()),
        T.StructField("slots", T.ArrayType(SLOT_TYPE)),
        T.StructField("tiers", T.ArrayType(TIER_TYPE)),
    ]
)
#: The same type for Arrow.
PARSED_ARROW = pa.struct(
    {
        "well_formed": pa.bool_(),
        "root": pa.string(),
        "has_time_order": pa.bool_(),
        "slots": pa.list_(pa.struct({"slot_id": pa.string(), "value": pa.string()})),
        "tiers": pa.list_(
            pa.struct(
                {
                    "tier_id": pa.string(),
                    "n_ref": pa.int32(),
                    "annotations": pa.list_(
                        pa.struct(
                            {
                                "ref1": pa.string(),
                                "ref2": pa.string(),
                                "text": pa.string(),
                                "has_value": pa.bool_(),
                                "start_value": pa.string(),
                                "end_value": pa.string(),
                                "resolved": pa.bool_(),
                            }
                        )
                    ),
                }
            )
        ),
    }
)
#: Documents unpacked at a time.  As Python objects they take many times the room of their XML.
DOCUMENTS = 16

# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _parse_document(xml: str) -> tuple:
    """Structure of one annotation document, in document order."""
    try:
        root = ET.fromstring(xml)
    except (ET.ParseError, ValueError):
        return (False, None, False, [], [])
    time_order = root.find("TIME_ORDER")
    slots = []
    if time_order is not None:
        slots = [(s.get("TIME_SLOT_ID"), s.get("TIME_VALUE")) for s in time_order.findall("TIME_SLOT")]
    values = {}
    for slot_id, value in slots:
        values[slot_id] = value  # a repeated id keeps its last value
    tiers = []
    for tier in root.findall("TIER"):
        annotations = []
        for anno in tier.iter("ALIGNABLE_ANNOTATION"):
            value = anno.find("ANNOTATION_VALUE")
            ref1, ref2 = anno.get("TIME_SLOT_REF1"), anno.get("TIME_SLOT_REF2")
            annotations.append(
                (
                    ref1,
                    ref2,
                    None if value is None else (value.text or None),
                    value is not None,
                    values.get(ref1),
                    values.get(ref2),
                    ref1 in values and ref2 in values,
                )
            )
        n_ref = sum(1 for _ in tier.iter("REF_ANNOTATION"))
        tiers.append((tier.get("TIER_ID"), n_ref, annotations))
    return (True, root.tag, time_order is not None, slots, tiers)


def parsed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches whose last column is XML, cut small, with the parsed documents in its place."""
    for batch in batches:
        for at in range(0, len(batch), DOCUMENTS):
            few = batch.slice(at, DOCUMENTS)
            docs = pa.array([_parse_document(x.as_py()) for x in few.column("xml")], PARSED_ARROW)
            yield pa.RecordBatch.from_arrays([*few.columns[:-1], docs], [*few.schema.names[:-1], "doc"])


def delivered_rows(transcripts: DataFrame) -> DataFrame:
    """(folder, file_name, landed_at, file, row): every delivery and where its row is stored, without its XML."""
    return transcripts.select("folder", "file_name", "landed_at", *place())


def latest_rows(deliveries: DataFrame) -> DataFrame:
    """The stored row of every file's current version among :func:`delivered_rows`, with its number of versions.

    Rows equal in (folder, file_name, landed_at) are copies; one of them is taken.  Partial aggregation
    keeps at most one candidate per file and map task before the shuffle."""
    latest = deliveries.groupBy("folder", "file_name").agg(
        F.max(F.struct("landed_at", "file", "row")).alias("_latest"),
        F.count_distinct("landed_at").alias("versions"),
    )
    return latest.select("folder", "file_name", "_latest.*", "versions")


def with_xml(picked: DataFrame, transcripts: DataFrame) -> DataFrame:
    """``picked`` deliveries (with file and row) and their XML."""
    return fetched(picked, transcripts, "xml")


def is_transcript_name(file_name: Column) -> Column:
    """Transcript files are the names ending in '.xml', case-sensitive."""
    return file_name.endswith(XML_SUFFIX)


def recording_name(file_name: Column) -> Column:
    """A transcript's file name without its suffix."""
    return F.substr(file_name, F.lit(1), F.length(file_name) - len(XML_SUFFIX))


_TIME_VALUE = r"\A[+-]?[0-9]+\z"


def rejection_reason(parsed: Column) -> Column:
    """First reason a corpus build rejects a parsed file, or null if valid."""
    slots = parsed["slots"]
    tiers = parsed["tiers"]
    bad_slot = F.exists(slots, lambda s: s["value"].isNull() | ~s["value"].rlike(_TIME_VALUE))
    no_value = F.exists(tiers, lambda t: F.exists(t["annotations"], lambda a: ~a["has_value"]))
    dangling = F.exists(
        tiers,
        lambda t: F.exists(t["annotations"], lambda a: ~is_blank(a["text"]) & ~a["resolved"]),
    )
    return (
        F.when(~parsed["well_formed"], "malformed")
        .when(parsed["root"] != ROOT_TAG, "root")
        .when(bad_slot, "slot_value")
        .when(no_value, "no_value")
        .when(dangling, "dangling")
    )


def parse_transcripts(deliveries: DataFrame) -> DataFrame:
    """Parse delivered transcripts and attach their validation result.

    Output: folder, file_name, recording, landed_at, doc (parsed structure),
    reason (null when valid), status."""
    rows = deliveries.select("folder", "file_name", "recording", "landed_at", "xml")
    parsed = rows.mapInArrow(parsed_batches, T.StructType([*rows.schema.fields[:-1], T.StructField("doc", PARSED_TYPE)]))
    return parsed.withColumn("reason", rejection_reason(F.col("doc"))).withColumn(
        "status", F.when(F.col("reason").isNull(), "valid").otherwise("invalid")
    )
