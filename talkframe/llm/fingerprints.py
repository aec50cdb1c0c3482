"""Bottom-k fingerprints of documents: the smallest hashes of their word shingles.

Fingerprints of parts merge into the fingerprint of the whole.  Two fingerprints estimate how much
two documents resemble each other and how far one contains the other; one fingerprint estimates the
number of distinct shingles.  All of it is built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkframe.operators.prefix import dense_positions
from talkframe.session import materialize

SIZE = 64
WORDS = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column, size: int = SIZE, words: int = WORDS) -> Column:
    """The ``size`` smallest distinct hashes of the lower-cased text's shingles of ``words`` words.

    A shorter text is one shingle.  A null text or one without words has an empty fingerprint."""
    return _let(
        F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != ""),
        lambda found: F.when(F.size(found) == 0, F.array().cast("array<long>")).otherwise(
            F.slice(
                F.sort_array(
                    F.array_distinct(
                        F.transform(
                            F.sequence(F.lit(1), F.greatest(F.size(found) - (words - 1), F.lit(1))),
                            lambda k: F.xxhash64(F.slice(found, k, words)),
                        )
                    )
                ),
                1,
                size,
            )
        ),
    )


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of all shingles behind two fingerprints."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated shared part of all shingles of two texts, 0 to 1; exact below ``size`` shingles.

    Two empty fingerprints give 1, an empty and another one 0."""
    return _let(
        merge(a, b, size),
        lambda both: F.when(F.size(both) == 0, 1.0).otherwise(
            F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)
        ),
    )


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.element_at(a, size).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated part of the first text's shingles that the second one has, 0 to 1."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(shared / distinct_shingles(a, size), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """A fingerprint as hexadecimal numbers."""
    return F.array_join(F.transform(a, F.hex), ",")


def edited_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fingerprints see an edit: each document against itself with its last quarter replaced by
    the beginning of the next document, and against that next document.

    The next document is the one with the next higher doc_id; the first follows the last.  Rows
    that repeat a doc_id and text count as one document in that order."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        F.coalesce("doc_id", F.lit(-1)).cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    documents = documents.withColumn("text_hash", F.xxhash64("text"))
    key = ["doc_id", "text_hash"]
    keys = documents.select(*key, (F.char_length("text") / 4).cast("long").alias("room")).distinct()
    order = materialize(dense_positions(keys, [], key))
    follower = order.select(
        *key, ((F.col("pos") + F.col("group_size") - 1) % F.col("group_size")).alias("pos")
    )
    previous = order.select("pos", "room", *[F.col(k).alias(f"of_{k}") for k in key])
    links = follower.join(previous, "pos").drop("pos")

    printed = documents.withColumn("print", fingerprint(F.col("text")))
    heads = (
        printed.join(links, key)
        .select(
            *[F.col(f"of_{k}").alias(k) for k in key],
            F.expr("left(text, cast(room as int))").alias("head"),
            F.col("print").alias("next_print"),
        )
        .dropDuplicates(key)
    )
    n = F.char_length("text")
    edited = printed.join(heads, key).select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        "print",
        "next_print",
        F.concat(F.expr("left(text, char_length(text) - cast(char_length(text) / 4 as int))"), "head").alias("edited"),
    )
    return edited.withColumn("edited_print", fingerprint(F.col("edited"))).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        resemblance(F.col("print"), F.col("edited_print")).alias("near_edited"),
        resemblance(F.col("print"), F.col("next_print")).alias("near_next"),
    )
