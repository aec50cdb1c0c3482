"""Access to the landed input tables of a corpus collection.

A collection directory holds one Parquet dataset per input table.  Readers
select only the columns they need so that Parquet column pruning applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRANSCRIPTS = "transcripts"
SPEAKER_SHEETS = "speaker_sheets"
AUDIO_FILES = "audio_files"
CORPUS_META = "corpus_meta"
BUILD_REQUESTS = "build_requests"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table `name` from `tables_dir`.

    Landing and request times are stored without a time zone; they are read as
    session-local timestamps so that every table and result uses one type."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return as_session_timestamps(df)


def as_session_timestamps(df: DataFrame) -> DataFrame:
    """Cast zone-less timestamp columns to session-local timestamps (same wall clock)."""
    ntz = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    if not ntz:
        return df
    return df.select(*[F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c) for c in df.columns])
