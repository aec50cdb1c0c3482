"""Session helpers: shared working directory and materialisation of reused results."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "talkframe.output.dir"
#: Readers unpack up to a row group of a column at once.  Text packs so well that the usual 128 MB can
#: hold gigabytes of it; small groups also spread a file over more tasks.
SMALL_ROW_GROUPS = {"parquet.block.size": 8 << 20}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get(CHECKPOINT_CONF, None) or None


def output_dir(spark: SparkSession) -> str:
    """Folder where builds publish their corpus output.

    Taken from the session setting ``talkframe.output.dir``, else a folder
    inside the shared checkpoint folder."""
    out = spark.conf.get(OUTPUT_CONF, None)
    if out:
        return out.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(f"set {OUTPUT_CONF} or {CHECKPOINT_CONF} to a shared folder")
    return f"{base.rstrip('/')}/talkframe-output"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path for intermediate tables of this run."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder")
    return f"{base.rstrip('/')}/talkframe-scratch/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers.

    With a checkpoint folder the rows are written there as Parquet: a lost
    executor costs no recomputation, and each reader fetches only the columns it
    needs.  Otherwise they are persisted to memory and disk."""
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = scratch_path(spark, "table")
    df.write.options(**SMALL_ROW_GROUPS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_run_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, name: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder and make it the current version of ``name``; returns the folder.

    A version is recorded once it is complete, so readers see all or none of it."""
    run, out = new_run_id(), output_dir(spark)
    path = f"{out}/tables/{name}/{run}"
    write(path)
    version = spark.range(1, numPartitions=1).select(F.lit(run).alias("run"), F.current_timestamp().alias("written_at"))
    version.write.parquet(f"{out}/table_versions/{name}/{run}")
    return path


def current_version(spark: SparkSession, name: str) -> str:
    """The folder of the last complete version of ``name``."""
    out = output_dir(spark)
    run = spark.read.parquet(f"{out}/table_versions/{name}/*").agg(F.max_by("run", "written_at")).first()[0]
    return f"{out}/tables/{name}/{run}"


def write_tables(tables: dict[str, DataFrame], name: str) -> dict[str, DataFrame]:
    """Write some tables that belong together as the current version of ``name``; returns the written rows."""

    def write(path: str) -> None:
        for part, df in tables.items():
            df.write.options(**SMALL_ROW_GROUPS).parquet(f"{path}/{part}")

    spark = next(iter(tables.values())).sparkSession
    path = publish(spark, name, write)
    return {part: spark.read.schema(df.schema).parquet(f"{path}/{part}") for part, df in tables.items()}


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the current version of table ``name`` in the output folder; returns the written rows."""
    return write_tables({"rows": df}, name)["rows"]


def current_table(spark: SparkSession, name: str, part: str = "rows") -> DataFrame:
    """The last complete version of a table that :func:`write_table` wrote, or of one of those written together."""
    return spark.read.parquet(f"{current_version(spark, name)}/{part}")
