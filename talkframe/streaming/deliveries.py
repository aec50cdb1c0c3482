"""Streaming ingestion and checks of transcript and sheet deliveries.

Each job reads a landed table as a stream (available-now trigger, restartable
from its checkpoint), writes idempotent micro-batch output and returns the
current state.  Per-delivery work (parsing, validation, word counts) happens
in the micro-batch; cross-batch resolution (latest version per file, window
totals) is a query over the written batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkframe.operators.tokens import classify_tokens, clean_tokens
from talkframe.operators.utterances import nonblank_utterances, tier_annotations
from talkframe.session import materialize
from talkframe.sources.tables import SPEAKER_SHEETS, TRANSCRIPTS
from talkframe.sources.transcripts import delivered_rows, is_transcript_name, parse_transcripts, recording_name, with_xml
from talkframe.streaming.keyed import KeyedTable
from talkframe.streaming.log import latest_per_key, read_batches, run_available, stream_root, table_stream, write_batch

TRANSCRIPT_KEY = ["folder", "file_name"]
DELIVERY_KEY = ["folder", "file_name", "landed_at"]


def _start(stream: DataFrame, root: str, handler) -> None:
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)


# ------------------------------------------------------------- current files
def _kept_current(spark: SparkSession, tables_dir: str, table: str, job: str, key: list[str]) -> DataFrame:
    """Upsert a landed table, as it streams in, into one with the latest row of each key."""
    root = stream_root(spark, job, tables_dir)
    stream = table_stream(spark, tables_dir, table)
    current = KeyedTable(spark, f"{root}/current", stream.schema, key, "landed_at")
    _start(stream, root, lambda batch, batch_id: current.upsert(batch))
    return current.read()


def transcript_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every transcript file, kept up to date by a stream."""
    latest = _kept_current(spark, tables_dir, TRANSCRIPTS, "current_transcripts", TRANSCRIPT_KEY)
    return latest.select("folder", "file_name", "landed_at", "xml")


def stream_sheet_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current speaker sheet of every folder, kept up to date by a stream."""
    latest = _kept_current(spark, tables_dir, SPEAKER_SHEETS, "current_sheets", ["folder"])
    return latest.select("folder", "sheet_name", "landed_at", "csv")


# ---------------------------------------------------------------- validation
_VALIDATION = T.StructType(
    [
        T.StructField("folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _parsed_deliveries(batch: DataFrame) -> DataFrame:
    """Distinct '.xml' deliveries of a micro-batch, parsed and validated.

    Copies are told by their keys, so the XML is never sorted."""
    given = materialize(batch.where(is_transcript_name(F.col("file_name"))).select(*DELIVERY_KEY, "xml"))
    once = delivered_rows(given).groupBy(*DELIVERY_KEY).agg(F.min(F.struct("file", "row")).alias("_place"))
    once = once.select(*DELIVERY_KEY, "_place.*").withColumn("recording", recording_name(F.col("file_name")))
    return parse_transcripts(with_xml(once, given))


def stream_validate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every '.xml' delivery, checked as it arrives; bad ones quarantined."""
    root = stream_root(spark, "validate_deliveries", tables_dir)
    stream = table_stream(spark, tables_dir, TRANSCRIPTS).select("folder", "file_name", "landed_at", "xml")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = _parsed_deliveries(batch).select(*DELIVERY_KEY, "status", "reason")
        write_batch(checked, root, "checked", batch_id)
        written = batch.sparkSession.read.parquet(f"{root}/checked/batch={batch_id}")
        write_batch(written.where(F.col("status") == "invalid"), root, "quarantine", batch_id)

    _start(stream, root, handle)
    return read_batches(spark, root, "checked", _VALIDATION).dropDuplicates(DELIVERY_KEY)


# -------------------------------------------------------------------- counts
_WINDOW_PARTS = T.StructType(
    [
        T.StructField("folder", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def stream_delivery_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per folder and hour of landing, late rows included."""
    root = stream_root(spark, "delivery_windows", tables_dir)
    stream = table_stream(spark, tables_dir, TRANSCRIPTS).select("folder", "file_name", "landed_at")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(DELIVERY_KEY).select(
            "folder", F.date_trunc("hour", "landed_at").alias("window_start"), "file_name", "landed_at"
        )
        write_batch(rows, root, "deliveries", batch_id)

    _start(stream, root, handle)
    d = read_batches(spark, root, "deliveries", _WINDOW_PARTS).dropDuplicates(DELIVERY_KEY)
    w = d.groupBy("folder", "window_start").agg(
        F.count("*").alias("n_rows"), F.count_distinct("file_name").alias("n_files")
    )
    return w.select(
        "folder",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "n_rows",
        "n_files",
    )


_DELIVERY_COUNTS = T.StructType(
    [
        T.StructField("folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("category", T.StringType()),
        T.StructField("n_words", T.LongType()),
    ]
)


def stream_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per folder and category over the current valid version of
    every file; a later delivery replaces the counts of the earlier one."""
    root = stream_root(spark, "category_counts", tables_dir)
    stream = table_stream(spark, tables_dir, TRANSCRIPTS).select("folder", "file_name", "landed_at", "xml")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(_parsed_deliveries(batch))
        deliveries = parsed.select(*DELIVERY_KEY, (F.col("status") == "valid").alias("valid"))
        valid = parsed.where(F.col("status") == "valid")
        utterances = nonblank_utterances(tier_annotations(valid, carry=("landed_at",)))
        words = classify_tokens(clean_tokens(utterances, carry=("landed_at",)))
        counts = words.groupBy(*DELIVERY_KEY, "category").agg(F.count("*").alias("n_words"))
        marker = deliveries.select(
            *DELIVERY_KEY, "valid", F.lit(None).cast("string").alias("category"), F.lit(0).cast("long").alias("n_words")
        )
        rows = marker.unionByName(counts.withColumn("valid", F.lit(True)))
        write_batch(rows, root, "delivery_counts", batch_id)

    _start(stream, root, handle)
    log = read_batches(spark, root, "delivery_counts", _DELIVERY_COUNTS)
    current = latest_per_key(log.select(*DELIVERY_KEY, "valid").distinct(), TRANSCRIPT_KEY, "landed_at")
    current = current.where(F.col("valid")).select(*DELIVERY_KEY)
    counted = log.where(F.col("category").isNotNull()).join(current, DELIVERY_KEY, "left_semi")
    # A delivery that arrived again in a later batch was counted in both.
    counted = counted.dropDuplicates([*DELIVERY_KEY, "category"])
    return counted.groupBy("folder", "category").agg(F.sum("n_words").cast("long").alias("n_words"))


# The final state of each stream after the whole table has streamed, stated
# in SQL (DuckDB dialect) over the landed tables.

TRANSCRIPT_STREAM_INGEST_SQL = r"""
SELECT DISTINCT t.folder, t.file_name, t.landed_at, t.xml
FROM transcripts AS t
WHERE t.landed_at = (SELECT max(u.landed_at) FROM transcripts AS u
                     WHERE u.folder = t.folder AND u.file_name = t.file_name)
"""

STREAM_SHEET_INGEST_SQL = r"""
SELECT DISTINCT s.folder, s.sheet_name, s.landed_at, s.csv
FROM speaker_sheets AS s
WHERE s.landed_at = (SELECT max(t.landed_at) FROM speaker_sheets AS t WHERE t.folder = s.folder)
"""

STREAM_DELIVERY_WINDOWS_SQL = r"""
SELECT folder,
       date_trunc('hour', landed_at) AS window_start,
       date_trunc('hour', landed_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_rows,
       count(DISTINCT file_name) AS n_files
FROM (SELECT DISTINCT folder, file_name, landed_at, xml FROM transcripts)
GROUP BY folder, date_trunc('hour', landed_at)
"""
