"""Queries over landed deliveries: current versions, validation, parsing views.

Each function takes a SparkSession and the directory holding the input
tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkframe.functions.text import strip_ws
from talkframe.operators import utterances as utt
from talkframe.plans.corpus import Collection
from talkframe.session import write_table
from talkframe.sources import sheets as sheet_src
from talkframe.sources.requests import latest_requests
from talkframe.sources.tables import BUILD_REQUESTS, CORPUS_META, SPEAKER_SHEETS
from talkframe.sources.transcripts import latest_rows, with_xml
from talkframe.sources.meta import meta_validation as _meta_validation


def _with_quarantine(checked: DataFrame, name: str) -> DataFrame:
    """``checked``, whose invalid rows are written as table ``name`` with their reason."""
    write_table(checked.where("status = 'invalid'"), name)
    return checked


def latest_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every delivered file, any suffix, with its version count.

    They are written as table ``current_transcripts``."""
    c = Collection.shared(spark, tables_dir)
    latest = with_xml(latest_rows(c.deliveries), c.transcripts).select(
        "folder", "file_name", "landed_at", "xml", F.col("versions").cast("long")
    )
    return write_table(latest, "current_transcripts")


def validate_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current '.xml' transcript with 'valid'/'invalid' and the first reason."""
    c = Collection.shared(spark, tables_dir)
    return _with_quarantine(
        c.file_status.select("folder", "file_name", "recording", "landed_at", "status", "reason"),
        "quarantined_transcripts",
    )


def latest_build_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder, the request and options its next build applies."""
    return latest_requests(Collection.shared(spark, tables_dir).table(BUILD_REQUESTS))


def limit_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcript files each folder's build covers under its request's file limit."""
    return Collection.shared(spark, tables_dir).selection.select("folder", "file_name", "pos")


def scan_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structure summary of every valid current transcript."""
    p = Collection.shared(spark, tables_dir).valid_parsed
    n_annotations = F.aggregate(
        "doc.tiers", F.lit(0).cast("long"), lambda acc, t: acc + F.size(t["annotations"])
    )
    return p.select(
        "folder",
        "recording",
        "file_name",
        "landed_at",
        F.size("doc.slots").cast("long").alias("n_slots"),
        F.size("doc.tiers").cast("long").alias("n_tiers"),
        n_annotations.alias("n_annotations"),
    )


def time_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct slot id of every valid current transcript."""
    return utt.time_slots(Collection.shared(spark, tables_dir).valid_parsed)


def tier_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every time-aligned annotation of every valid current transcript."""
    a = utt.tier_annotations(Collection.shared(spark, tables_dir).valid_parsed)
    return a.select("folder", "recording", "tier_pos", "tier_id", "anno_pos", "ref1", "ref2", "text")


def _nonblank(c: Collection) -> DataFrame:
    return utt.nonblank_utterances(utt.tier_annotations(c.valid_parsed))


def nonblank_utterances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotations with real text, stripped of surrounding white space."""
    u = _nonblank(Collection.shared(spark, tables_dir))
    return u.select("folder", "recording", "tier_pos", "tier_id", "anno_pos", "ref1", "ref2", "text")


def resolve_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end time of every kept utterance of valid current transcripts."""
    r = utt.resolve_times(_nonblank(Collection.shared(spark, tables_dir)))
    return r.select(
        "folder", "recording", "tier_pos", "anno_pos", "text", "start_ms", "end_ms", "start_s", "end_s"
    )


def frame_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local half-open frame span of every kept utterance."""
    f = utt.frame_spans(utt.resolve_times(_nonblank(Collection.shared(spark, tables_dir))))
    return f.select("folder", "recording", "tier_pos", "anno_pos", "local_start", "local_end")


def span_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept utterances whose time span is reversed or of zero length."""
    r = utt.resolve_times(_nonblank(Collection.shared(spark, tables_dir)))
    r = r.where(F.col("end_ms") <= F.col("start_ms"))
    return r.select(
        "folder",
        "recording",
        "tier_pos",
        "anno_pos",
        "tier_id",
        F.when(F.col("end_ms") < F.col("start_ms"), "reversed").otherwise("zero").alias("kind"),
        "start_ms",
        "end_ms",
    )


def tier_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tier of every valid current transcript with its annotation counts."""
    t = utt.tiers(Collection.shared(spark, tables_dir).valid_parsed)
    kept = F.aggregate(
        "annotations",
        F.lit(0).cast("long"),
        lambda acc, a: acc + F.when(strip_ws(F.coalesce(a["text"], F.lit(""))) != "", 1).otherwise(0),
    )
    n = F.size("annotations").cast("long")
    return t.select(
        "folder",
        "recording",
        "tier_pos",
        "tier_id",
        "speaker_id",
        n.alias("n_annotations"),
        kept.alias("n_kept"),
        (n - kept).alias("n_blank"),
        "n_ref",
    )


def delivery_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated and corrected deliveries of each transcript file."""
    t = Collection.shared(spark, tables_dir).transcripts
    h = t.groupBy("folder", "file_name").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("landed_at").alias("n_versions"),
        F.count_distinct(F.sha2("xml", 256)).alias("n_contents"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return h.select(
        "folder",
        "file_name",
        "n_rows",
        "n_versions",
        "n_contents",
        (F.col("n_rows") - F.col("n_versions")).alias("n_repeats"),
        "first_landed",
        "last_landed",
    )


def landing_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily delivery activity per folder."""
    t = Collection.shared(spark, tables_dir).transcripts
    return t.groupBy("folder", F.to_date("landed_at").alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("file_name", "landed_at").alias("n_distinct"),
        F.count_distinct("file_name").alias("n_files"),
    )


def meta_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every folder's metadata document checked for the fields a build needs."""
    checked = _meta_validation(Collection.shared(spark, tables_dir).table(CORPUS_META))
    return _with_quarantine(checked, "quarantined_metadata")


def validate_speaker_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each folder's latest speaker sheet checked in its declared form."""
    checked = Collection.shared(spark, tables_dir).sheet_validation.drop("header")
    return _with_quarantine(checked, "quarantined_sheets")


def scan_speakers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person records of valid clean-form sheets."""
    r = Collection.shared(spark, tables_dir).sheet_rows.where(~F.col("raw_form"))
    return r.select(
        "folder", "row_pos", "person_id", F.map_from_arrays("columns", "values").alias("attrs")
    )


def repair_speaker_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person records of valid raw-form sheets, in the eleven named columns.

    They are written as table ``repaired_sheets``; the delivered sheets stay as they are."""
    r = Collection.shared(spark, tables_dir).sheet_rows.where(F.col("raw_form"))
    repaired = r.select(
        "folder",
        "row_pos",
        "person_id",
        *[F.col("values")[i].alias(name) for i, name in enumerate(sheet_src.RAW_COLUMNS[1:])],
    )
    return write_table(repaired, "repaired_sheets")


def drop_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each folder's latest sheet text that are not white space only."""
    latest = sheet_src.latest_sheets(Collection.shared(spark, tables_dir).table(SPEAKER_SHEETS))
    lines = latest.select("folder", F.posexplode(sheet_src.split_lines(F.col("csv"))).alias("line_pos", "line"))
    return lines.where(strip_ws(F.col("line")) != "").select(
        "folder", F.col("line_pos").cast("int").alias("line_pos"), "line"
    )


def sheet_form_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folders whose request declares a sheet form the delivered sheet lacks."""
    c = Collection.shared(spark, tables_dir)
    first = (
        c.sheet_records.where(~F.col("blank"))
        .groupBy("folder")
        .agg(F.min_by("fields", "rec_pos").alias("first"))
    )
    latest = sheet_src.latest_sheets(c.table(SPEAKER_SHEETS)).select("folder")
    req = c.requests.select("folder", "request_id", "clean_csv")
    looks_clean = F.coalesce(F.col("first")[0] == sheet_src.PERSON_ID, F.lit(False))
    m = req.join(latest, "folder").join(first, "folder", "left")
    return m.select("folder", "request_id", "clean_csv", looks_clean.alias("looks_clean")).where(
        F.col("clean_csv") == F.col("looks_clean")
    )


def sheet_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate, empty and missing-value problems of each folder's sheet."""
    r = Collection.shared(spark, tables_dir).sheet_rows
    empty_cells = F.size(F.filter("values", lambda v: v == ""))
    q = r.groupBy("folder").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("speaker_id").alias("n_ids"),
        F.count_if(F.col("person_id") == "").alias("n_empty_id"),
        F.count_if(F.col("person_id") != strip_ws(F.col("person_id"))).alias("n_padded_id"),
        F.sum(empty_cells).cast("long").alias("n_empty_cells"),
    )
    return q.select(
        "folder",
        "n_rows",
        "n_ids",
        (F.col("n_rows") - F.col("n_ids")).alias("n_duplicate"),
        "n_empty_id",
        "n_padded_id",
        "n_empty_cells",
    )


# The same results stated in SQL (DuckDB dialect, input tables as views of the same names).
# Each statement states the result of the query of the same name over the
# landed tables; tests run both and compare the rows.

LATEST_TRANSCRIPTS_SQL = r"""
SELECT t.folder, t.file_name, t.landed_at, t.xml, v.versions
FROM (SELECT folder, file_name, max(landed_at) AS landed_at,
             count(DISTINCT landed_at) AS versions
      FROM transcripts GROUP BY folder, file_name) AS v
JOIN (SELECT DISTINCT folder, file_name, landed_at, xml FROM transcripts) AS t
  ON t.folder = v.folder AND t.file_name = v.file_name AND t.landed_at = v.landed_at
"""

DELIVERY_HISTORY_SQL = r"""
SELECT folder, file_name,
       count(*) AS n_rows,
       count(DISTINCT landed_at) AS n_versions,
       count(DISTINCT xml) AS n_contents,
       count(*) - count(DISTINCT landed_at) AS n_repeats,
       min(landed_at) AS first_landed,
       max(landed_at) AS last_landed
FROM transcripts
GROUP BY folder, file_name
"""

LANDING_ACTIVITY_SQL = r"""
WITH per_day AS (
  SELECT folder, CAST(landed_at AS DATE) AS day, count(*) AS n_rows,
         count(DISTINCT file_name) AS n_files
  FROM transcripts GROUP BY ALL),
distinct_rows AS (
  SELECT folder, CAST(landed_at AS DATE) AS day, count(*) AS n_distinct
  FROM (SELECT DISTINCT folder, file_name, landed_at, xml FROM transcripts) GROUP BY ALL)
SELECT p.folder, p.day, p.n_rows, d.n_distinct, p.n_files
FROM per_day AS p JOIN distinct_rows AS d ON d.folder = p.folder AND d.day = p.day
"""

LATEST_BUILD_REQUESTS_SQL = r"""
SELECT folder, request_id, requested_at, copy_audio, coalesce(clean_csv, false) AS clean_csv,
       file_limit, n_requests
FROM (SELECT *,
             row_number() OVER (PARTITION BY folder ORDER BY requested_at DESC, request_id DESC) AS rn,
             count(*) OVER (PARTITION BY folder) AS n_requests
      FROM build_requests)
WHERE rn = 1
"""

LIMIT_RECORDINGS_SQL = r"""
WITH files AS (
  SELECT folder, file_name,
         row_number() OVER (PARTITION BY folder ORDER BY file_name) - 1 AS pos,
         count(*) OVER (PARTITION BY folder) AS n_files
  FROM (SELECT DISTINCT folder, file_name FROM transcripts WHERE suffix(file_name, '.xml'))),
req AS (
  SELECT folder, file_limit
  FROM (SELECT folder, file_limit,
               row_number() OVER (PARTITION BY folder ORDER BY requested_at DESC, request_id DESC) AS rn
        FROM build_requests)
  WHERE rn = 1)
SELECT f.folder, f.file_name, CAST(f.pos AS INTEGER) AS pos
FROM files AS f LEFT JOIN req AS r ON r.folder = f.folder
WHERE r.file_limit IS NULL
   OR (r.file_limit >= 0 AND f.pos < r.file_limit)
   OR (r.file_limit < 0 AND f.pos < f.n_files + r.file_limit)
"""

DROP_BLANK_LINES_SQL = r"""
WITH latest AS (
  SELECT DISTINCT s.folder, s.csv FROM speaker_sheets AS s
  WHERE s.landed_at = (SELECT max(t.landed_at) FROM speaker_sheets AS t WHERE t.folder = s.folder)),
parts AS (
  SELECT folder, string_split_regex(csv, '\r\n|\n|\r') AS lines FROM latest),
numbered AS (
  SELECT folder, generate_subscripts(lines, 1) - 1 AS line_pos, unnest(lines) AS line FROM parts)
SELECT folder, CAST(line_pos AS INTEGER) AS line_pos, line
FROM numbered
WHERE NOT regexp_full_match(line,
  '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
"""

META_VALIDATION_SQL = r"""
WITH docs AS (
  SELECT folder,
         CASE WHEN json_valid(meta_json) THEN CAST(meta_json AS JSON) END AS doc
  FROM corpus_meta),
checked AS (
  SELECT folder, doc,
         CASE
           WHEN doc IS NULL THEN 'unparsable'
           WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
           WHEN NOT json_exists(doc, '$.name') THEN 'missing:name'
           WHEN NOT json_exists(doc, '$.authors') THEN 'missing:authors'
           WHEN NOT json_exists(doc, '$.date') THEN 'missing:date'
           WHEN NOT json_exists(doc, '$.revision') THEN 'missing:revision'
           WHEN NOT json_exists(doc, '$.description') THEN 'missing:description'
         END AS reason
  FROM docs)
SELECT folder,
       CASE WHEN reason IS NULL THEN 'valid' ELSE 'invalid' END AS status,
       reason,
       CASE
         WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' OR NOT json_exists(doc, '$.revision') THEN NULL
         WHEN json_type(doc, '$.revision') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'number'
         WHEN json_type(doc, '$.revision') = 'VARCHAR' THEN 'string'
         ELSE lower(json_type(doc, '$.revision'))
       END AS revision_kind
FROM checked
"""
