"""Corpus metadata documents: one JSON object per folder.

Parsing uses Spark's VARIANT type, which keeps JSON value types, so a build can
tell a missing field from an empty one and a numeric revision from a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED_KEYS = ["name", "authors", "date", "revision", "description"]


def _kind(variant: Column) -> Column:
    """JSON type name of a variant value."""
    t = F.schema_of_variant(variant)
    return (
        F.when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .otherwise("number")
    )


def _member(doc: Column, key: str) -> Column:
    return F.try_variant_get(doc, f"$.{key}", "variant")


def meta_validation(meta: DataFrame) -> DataFrame:
    """folder, status, reason, revision_kind for every metadata row.

    reason: 'unparsable', 'not_object' or 'missing:<key>' for the first of
    name, authors, date, revision, description that is absent."""
    doc = F.try_parse_json(F.col("meta_json"))
    is_object = _kind(doc) == "object"
    reason = F.when(doc.isNull(), "unparsable").when(~is_object, "not_object")
    for key in REQUIRED_KEYS:
        reason = reason.when(_member(doc, key).isNull(), f"missing:{key}")
    revision = _member(doc, "revision")
    return meta.select(
        "folder",
        F.when(reason.isNull(), "valid").otherwise("invalid").alias("status"),
        reason.alias("reason"),
        F.when(is_object & revision.isNotNull(), _kind(revision)).alias("revision_kind"),
    )


def _numbers_as_strings(json: Column) -> Column:
    """JSON text with every number in quotes, so that reading it keeps the digits as written."""
    parts = F.regexp_extract_all(json, F.lit(r'(?s)("(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++)'), 1)
    quoted = F.transform(
        parts, lambda p: F.when(p.rlike(r"\A-?[0-9]"), F.concat(F.lit('"'), p, F.lit('"'))).otherwise(p)
    )
    return F.array_join(quoted, "")


def meta_text(meta: DataFrame) -> DataFrame:
    """Descriptor fields as text: strings as they are, other JSON values as
    their JSON text, just as written (1.10 stays 1.10, null is 'null')."""
    fields = F.from_json("meta_json", ", ".join(f"{k} string" for k in REQUIRED_KEYS))
    numbers = _numbers_as_strings(F.col("meta_json"))
    doc = F.try_parse_json(F.col("meta_json"))

    def text(key: str) -> Column:
        kind = F.when(_member(doc, key).isNotNull(), _kind(_member(doc, key)))
        return (
            F.when(kind == "null", "null")
            .when(kind == "number", F.get_json_object(numbers, f"$.{key}"))
            .otherwise(fields[key])
        )

    return meta.select("folder", *[text(k).alias(k) for k in REQUIRED_KEYS])
