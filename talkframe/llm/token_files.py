"""Huffman-coded token files: write a corpus as token ids in key order, and read it back.

A file set is a folder with two Parquet tables that any engine can open:

- ``codebook``: id, length.  The canonical code follows from the lengths.
- ``blocks``: one row per independent block, in key order over (part, block): the keys and token
  counts of its documents, the bit stream, and the bit offset of every 256th id.

Ids are counted over the whole corpus first, so all blocks share one code.  A block holds whole
documents and closes at about a million ids; a longer document is a block of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkframe.llm import huffman, pieces, token_ids
from talkframe.session import scratch_path

BLOCK_IDS = 1 << 20
BLOCKS = (
    "part int, block int, first long, doc_ids array<long>, sizes array<long>, "
    "stream binary, checkpoints array<long>"
)


def id_counts(texts: DataFrame, tokenizer: str, runs: list, end_id: int | None) -> DataFrame:
    """(id, n) over all texts; each task sends one row for each id it saw."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = token_ids.encoder(tokenizer, runs), np.zeros(0, np.int64)
        for batch in batches:
            found = encoder.encode(batch.column("text").to_pylist())
            ends = [np.full(len(found), end_id, np.int32)] if end_id is not None else []
            seen = np.bincount(np.concatenate([*found, *ends, np.zeros(0, np.int32)]), minlength=len(total))
            seen[: len(total)] += total
            total = seen
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    return texts.select("text").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, end_id: int | None = 0, block_ids: int = BLOCK_IDS
) -> None:
    """Encode column ``text`` of all documents and write the file set to the new folder ``path``.

    Documents are written in ascending ``doc_id`` order, null keys first, repeated keys in text
    order.  A null or empty text has no ids but the end id.  Other columns are ignored."""
    runs = pieces.class_runs()
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # At most one row for each id of the vocabulary.
    counted = id_counts(texts, tokenizer, runs, end_id).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    lengths = huffman.code_lengths(counts)
    used = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark = documents.sparkSession
    spark.createDataFrame(used, "id int, length int").coalesce(1).write.parquet(f"{path}/codebook")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, code = token_ids.encoder(tokenizer, runs), huffman.Code(lengths)
        end = np.full(0 if end_id is None else 1, end_id or 0, np.int32)
        part, block, first, keys, held = TaskContext.get().partitionId(), 0, 0, [], []
        size = 0

        def close() -> pa.RecordBatch:
            stream, checkpoints = code.pack(np.concatenate(held))
            row = [part, block, first, keys, [len(x) for x in held], stream, checkpoints.tolist()]
            types = [pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 2, pa.binary(), pa.list_(pa.int64())]
            names = ["part", "block", "first", "doc_ids", "sizes", "stream", "checkpoints"]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names)

        for batch in batches:
            found = encoder.encode(batch.column("text").to_pylist())
            for key, ids in zip(batch.column("doc_id").to_pylist(), found, strict=True):
                if held and size + len(ids) > block_ids:
                    yield close()
                    block, first, keys, held, size = block + 1, first + size, [], [], 0
                keys.append(key)
                held.append(np.concatenate([ids, end]))
                size += len(held[-1])
        if held:
            yield close()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(parts, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, BLOCKS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a file set: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it.  ``ids_crc32`` is the unsigned CRC-32 of
    its ids as little-endian unsigned 32-bit integers."""
    book = spark.read.parquet(f"{path}/codebook").toPandas()  # one row for each id of the vocabulary
    lengths = np.zeros(int(book["id"].max()) + 1 if len(book) else 1, np.uint8)
    lengths[book["id"].to_numpy(np.int64)] = book["length"].to_numpy()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = huffman.Code(lengths)
        for batch in batches:
            for b in batch.to_pylist():
                sizes = np.asarray(b["sizes"], np.int64)
                ids = code.unpack(b["stream"], np.asarray(b["checkpoints"], np.int64), int(sizes.sum())).astype("<u4")
                ends = np.cumsum(sizes)
                crcs = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([b["part"]] * len(sizes), pa.int32()),
                        pa.array(b["doc_ids"], pa.int64()),
                        pa.array(b["first"] + ends - sizes),
                        pa.array(sizes),
                        pa.array(crcs, pa.int64()),
                    ],
                    ["part", "doc_id", "within", "n_tokens", "ids_crc32"],
                )

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (  # one row per file
        blocks.groupBy("part")
        .agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
        .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    rows = blocks.mapInArrow(decode, "part int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return rows.join(parts, "part").select(
        "doc_id", (F.col("within") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def encoded_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as a token file set and report what reading it back gives."""
    path = scratch_path(spark, "token-files")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    write_token_files(documents, path, token_ids.vocabulary_file("byte_bpe_50k.json"))
    return read_token_files(spark, path)
