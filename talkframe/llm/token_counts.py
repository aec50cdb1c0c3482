"""Count the tokens of whole texts with compiled transducers, without making the tokens."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkframe.llm import pieces, token_ids, transducer

LIMIT = 512


class TextCounter:
    """Token counts of texts for one vocabulary; a worker keeps it from task to task."""

    def __init__(self, path: str, runs: list[tuple[int, int, int]]):
        self.specials = token_ids.special_strings(token_ids.load(path))
        self.symbols = transducer.piece_symbols(pieces.class_table(runs))
        self.counter = transducer.TokenCounter(path)
        self.table = pieces.PieceTable(self._learn, self._forget)
        self._forget()

    def _forget(self) -> None:
        self.sizes = np.zeros(0, np.int64)

    def _learn(self, new: list[str]) -> None:
        one = self.counter.count
        found = [1 if x in self.specials else one(x.encode("utf-8", "replace")) for x in new]
        self.sizes = np.concatenate([self.sizes, np.array(found, np.int64)])

    def _add(self, group: list[str], rows: list[int], totals: np.ndarray) -> None:
        text = "\0".join(group) + "\0"
        codes = pieces.code_points(text)
        sizes = np.fromiter(map(len, group), np.int64, len(group)) + 1
        ends = np.cumsum(sizes) - 1
        symbols = self.symbols[codes]
        symbols[ends] = transducer.END
        starts = transducer.piece_starts(symbols)
        for k, part in enumerate(group):
            if part in self.specials:
                starts[ends[k] - len(part) + 1 : ends[k]] = False
        at = np.flatnonzero(starts)
        begin, end = at[:-1], at[1:]
        kept = symbols[begin] != transducer.END
        begin, end = begin[kept], end[kept]
        at = self.table.positions(text, codes, begin, end)
        row = np.asarray(rows)[np.searchsorted(ends, begin)]
        totals += np.bincount(row, self.sizes[at], len(totals)).astype(np.int64)

    def count(self, texts: list[str | None]) -> np.ndarray:
        totals = np.zeros(len(texts), np.int64)
        group, rows, held = [], [], 0
        for row, part in pieces.segments(texts, self.specials):
            group.append(part)
            rows.append(row)
            held += len(part)
            if held >= pieces.SLICE:
                self._add(group, rows, totals)
                group, rows, held = [], [], 0
        if group:
            self._add(group, rows, totals)
        return totals


_COUNTERS: dict[str, TextCounter] = {}


def n_tokens(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text; 0 for null and empty texts.

    ``tokenizer`` is a byte-level vocabulary file that every executor can read."""
    runs = pieces.class_runs()

    def count(texts: pa.Array) -> pa.Array:
        if tokenizer not in _COUNTERS:
            _COUNTERS[tokenizer] = TextCounter(tokenizer, runs)
        return pa.array(_COUNTERS[tokenizer].count(texts.to_pylist()))

    return F.arrow_udf(count, "long")(text.cast("string"))


def counted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    counts = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens(F.col("text"), token_ids.vocabulary_file("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
