"""Stupid-backoff language model scores of documents, from n-gram counts of the whole corpus.

The count tables are partitioned by ranges of the n-grams' hashes.  Documents are grouped into blocks of
bounded size.  A block asks each partition for the counts of its own distinct n-grams, so that a very
frequent n-gram is asked for once per block and no partition is larger than the others.  The answers
are joined to the n-grams of each document and summed.

A document is scored by the other documents: its own occurrences are taken off the counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkframe.llm import words
from talkframe.llm.near_duplicates import word_letters

#: Words in the longest n-grams.
ORDER = 3
#: Weight of the shorter history where the longer one never occurred.
BACKOFF = 0.4
BLOCK_BYTES = 16 << 20
#: The key under which the number of all words is counted.
ALL_WORDS = np.uint64(0)


def _documents(texts: list[str | None]) -> list[np.ndarray]:
    return [x for group in words.word_hashes(texts, *word_letters()) for x in group]


def _grams(found: np.ndarray) -> list[np.ndarray]:
    """The hashes of a document's n-grams, from single words to ``ORDER`` words."""
    out = [found]
    for n in range(1, ORDER):
        out.append(words.mixed(words.mixed(out[-1][:-1], 1) ^ found[n:], 2))
    return out


def _counted(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of some documents in order, and their counts."""
    total = np.full(sum(map(len, documents)), ALL_WORDS)
    return np.unique(np.concatenate([total, *(g for x in documents for g in _grams(x))]), return_counts=True)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers in few bytes: their first bytes together, then their second bytes, and so on, compressed."""
    planes = numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.uint64).reshape(n)


def scores(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) of every row of ``documents`` (doc_id, text).

    Each word is scored after the two words before it, after one where those three words occur in no
    other document, and by itself where that pair doesn't either.  A word that occurs nowhere else counts as half an occurrence.  Texts that are null
    or have no words have no score.  Copies of a document count as other documents."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // block_bytes) + 1
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))

    def ask(rows: pa.Table) -> pa.Table:
        grams, n = _counted(_documents(rows.column("text").to_pylist()))
        heads = np.searchsorted(grams, np.array([(k << 64) // parts for k in range(parts)], np.uint64))
        spans = [slice(a, b) for a, b in zip(heads, [*heads[1:], len(grams)], strict=True)]
        return pa.table(
            {
                "block": pa.array([rows.column("block")[0].as_py()] * parts, pa.int32()),
                "part": pa.array(range(parts), pa.int32()),
                "grams": pa.array([_packed(np.diff(grams[s], prepend=np.uint64(0))) for s in spans], pa.binary()),
                "counts": pa.array([_packed(n[s]) for s in spans], pa.binary()),
            }
        )

    def count(rows: pa.Table) -> pa.Table:
        asked = [np.cumsum(_unpacked(x.as_py()), dtype=np.uint64) for x in rows.column("grams")]
        n = np.concatenate([_unpacked(x.as_py()) for x in rows.column("counts")])
        _, which = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.bincount(which, n).astype(np.int64)[which]
        answers = np.split(totals, np.cumsum([len(x) for x in asked])[:-1])
        return pa.table(
            {
                "block": rows.column("block"),
                "part": rows.column("part"),
                "totals": pa.array([_packed(x) for x in answers], pa.binary()),
            }
        )

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        found = _documents(rows.column("text").to_pylist())
        grams, _ = _counted(found)
        answers = answers.sort_by("part")
        totals = np.concatenate([_unpacked(x.as_py()) for x in answers.column("totals")]).astype(np.int64)
        everywhere = int(totals[0]) if len(grams) and grams[0] == ALL_WORDS else 0

        def elsewhere(x: np.ndarray) -> np.ndarray:
            own, which, n = np.unique(x, return_inverse=True, return_counts=True)
            return (totals[np.searchsorted(grams, own)] - n)[which]

        sums = []
        for x in found:
            if not len(x):
                sums.append(None)
                continue
            history = elsewhere(x)
            value = np.log(np.maximum(history, 0.5) / max(everywhere - len(x), 1))
            for n, grams_of_n in enumerate(_grams(x)[1:], 1):
                count = elsewhere(grams_of_n)
                seen = count > 0
                value[n:] = np.where(seen, np.log(np.maximum(count, 1) / np.maximum(history[:-1], 1)), value[n:] + np.log(BACKOFF))
                history = count
            sums.append(float(value.sum()))
        return pa.table(
            {
                "doc_id": rows.column("doc_id"),
                "n_words": pa.array([len(x) for x in found], pa.int64()),
                "log_score": pa.array(sums, pa.float64()),
            }
        )

    asked = blocks.groupBy("block").applyInArrow(ask, "block int, part int, grams binary, counts binary")
    answered = asked.groupBy("part").applyInArrow(count, "block int, part int, totals binary")
    scored = (
        blocks.groupBy("block")
        .cogroup(answered.groupBy("block"))
        .applyInArrow(score, "doc_id long, n_words long, log_score double")
    )
    return scored.withColumn("mean_log_score", F.col("log_score") / F.nullif("n_words", F.lit(0)))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return scores(spark.read.parquet(f"{tables_dir}/documents.parquet"))
