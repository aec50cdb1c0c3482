"""Cut documents into contiguous shards of nearly equal size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkframe.operators.prefix import running_totals

#: Bytes that a document takes besides its text.
OVERHEAD = 16


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and the overhead of a document; null counts as empty."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long")


def balanced_shards(rows: DataFrame, order: Sequence[str], size: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (position in the shard, from 0).

    In the given order, shards follow each other and each takes the rows whose middle byte lies in
    its equal part of all bytes, so no shard is off by more than one row's size.  Rows that are
    equal in ``order`` may swap places; null keys come first.  A row larger than a shard's part
    leaves neighbouring shards empty.  ``rows`` must not have columns named shard or slot."""
    running = running_totals(rows, [], order, {"_size": F.col(size), "_row": F.lit(1).cast("long")})
    middle = 2 * F.col("_size_before") + F.col(size)
    cut = running.withColumn("shard", F.floor(middle * shards / (2 * F.col("_size_total"))).cast("int"))
    cut = cut.withColumn("shard", F.least("shard", F.lit(shards - 1)))
    firsts = cut.groupBy("shard").agg(F.min("_row_before").alias("_first"))  # one row per shard
    return cut.join(firsts, "shard").select(
        *rows.columns, "shard", (F.col("_row_before") - F.col("_first")).alias("slot")
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards by text size, in document order."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sizes = documents.select(
        "doc_id",
        text_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return balanced_shards(sizes, ["doc_id", "text_crc32"], "size", 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
