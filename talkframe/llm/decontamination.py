"""Find benchmark passages in documents, words replaced here and there included.

1. Spaced seeds look at windows of words but ignore some positions, each mask others.  The seeds of the
   benchmark form a table: hash, the words around it, and the item.
2. Documents are read once.  A bit table of fixed size, made from the hashes of the benchmark, tells which
   of their seeds can have a partner.  Only these are joined to the benchmark's seeds on the hash.
3. The words around both seeds are compared.  Windows with enough equal words are put together to passages.

Repeated seeds with the same surroundings are joined once for each text, so a text that repeats a word
costs no more than others.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkframe.llm import pieces, words
from talkframe.session import materialize

#: 1: the word counts, 0: it is ignored.  Wherever the words that may differ lie in a window of 11
#: to 13 words, one of the masks avoids them all.
MASKS = ("11000100101", "1010000111", "100010111", "1111001")
#: A window of so many words (or the whole item, if shorter) matches if this share of them agrees.
LENGTH, SHARE = 13, 0.75
#: Passages with fewer words that agree are reported, but are too common to drop a document for.
LEAST_EQUAL = 5
#: Bits of the table that tells which seeds occur in the benchmark: 4 MB, however large the benchmark is.
BITS = 1 << 25
#: Words kept before and from a seed: every window that holds the seed lies within them.
BEFORE = LENGTH - min(map(len, MASKS))
AROUND = np.arange(-BEFORE, LENGTH)
#: Items below this size have seeds of their own.
SHORT = max(map(len, MASKS))


def _letters(runs: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Words are runs of letters and numbers, in lower case."""
    fold = np.arange(pieces.CODE_POINTS, dtype=np.uint32)
    for a, b, kind in runs:
        if kind == pieces.LETTER:
            fold[a:b] = [ord(x) if len(x := chr(c).lower()) == 1 else c for c in range(a, b)]
    return np.isin(pieces.class_table(runs), (pieces.LETTER, pieces.NUMBER)), fold


def _shapes() -> list[tuple[list[int], int]]:
    """Offsets of the words that count, and for short items the size of the items they are made for (else 0).

    The words of a short item are dealt into two groups more than words may differ, and each shape
    leaves out as many groups as words may differ.  So one shape avoids all words that do."""
    shapes = [([k for k, c in enumerate(m) if c == "1"], 0) for m in MASKS]
    for n in range(1, SHORT):
        differ = n - math.ceil(SHARE * n)
        for out in itertools.combinations(range(differ + 2), differ):
            shapes.append(([k for k in range(n) if k % (differ + 2) not in out], n))
    return shapes


class Words:
    """The word hashes of some texts, one after the other."""

    def __init__(self, texts: list[np.ndarray]) -> None:
        self.flat = np.concatenate([*texts, np.zeros(0, np.uint64)])
        self.sizes = np.array([len(x) for x in texts], np.int64)
        self.heads = np.cumsum(self.sizes) - self.sizes
        self.text = np.repeat(np.arange(len(texts)), self.sizes)
        self.place = np.arange(len(self.flat)) - self.heads[self.text]

    def seeds(self, offsets: list[int], number: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the shape of this number fits into a text, and the hashes there."""
        at = np.flatnonzero(self.place + offsets[-1] < self.sizes[self.text])
        total = np.full(len(at), number, np.uint64)
        for offset in offsets:
            total = words.mixed(total ^ self.flat[at + offset], number)
        return at, total

    def around(self, at: np.ndarray) -> np.ndarray:
        """The words around some positions, one row for each; 0 outside the text."""
        place = self.place[at][:, None] + AROUND
        inside = (place >= 0) & (place < self.sizes[self.text[at]][:, None])
        return np.where(inside, self.flat[np.clip(at[:, None] + AROUND, 0, len(self.flat) - 1)], np.uint64(0))


def _binary(rows: np.ndarray) -> pa.Array:
    """Rows of numbers as an Arrow column of bytes."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (8 * rows.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _numbers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, len(AROUND))


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """(hash, around, width, item_id, shape): the distinct seeds of a benchmark (item_id, text) with the
    words around them.  Items that share a passage share its seeds; the smallest id stands for them."""
    runs = pieces.class_runs()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letters(runs)
        for batch in batches:
            first, ids = 0, batch.column("item_id")
            for group in words.word_hashes(batch.column("text").to_pylist(), *letters):
                found = Words(group)
                for number, (offsets, size) in enumerate(_shapes()):
                    at, hashes = found.seeds(offsets, number)
                    length = found.sizes[found.text[at]]
                    own = (length == size) & (found.place[at] == 0) if size else length >= SHORT
                    at, hashes, length = at[own], hashes[own], length[own]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "hash": hashes.view(np.int64),
                            "around": _binary(found.around(at)),
                            "width": np.minimum(length, LENGTH).astype(np.int32),
                            "item_id": ids.take(pa.array(first + found.text[at])),
                            "shape": np.full(len(at), number, np.int32),
                        }
                    )
                first += len(group)

    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    seeds = items.mapInArrow(find, "hash long, around binary, width int, item_id long, shape int")
    return seeds.groupBy("hash", "around", "width", "shape").agg(F.min("item_id").alias("item_id"))


def _occurring(seeds: DataFrame) -> tuple[np.ndarray, set[int]]:
    """A table of ``BITS`` bits, two of them set for each hash, and the shapes that have seeds."""
    bits = F.array(*(F.shiftrightunsigned("hash", k).bitwiseAND(F.lit(BITS - 1)) + 1 for k in (0, 32)))
    rows = seeds.select("shape", F.explode(bits).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
    found = rows.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")), F.collect_set("shape")).collect()
    table, shapes = np.zeros(BITS // 8, np.uint8), set()
    for part, some, numbers in found:
        table[(part - 1) * len(some) : part * len(some)] = np.frombuffer(some, np.uint8)
        shapes.update(numbers)
    return table, shapes


def _document_seeds(texts: DataFrame, table: np.ndarray, shapes: set[int]) -> DataFrame:
    """(text_key, hash, around, places): the seeds of texts (text_key, text) that can occur in the
    benchmark.  Seeds with the same words around them are one row for each text."""
    runs = pieces.class_runs()

    def occurs(hashes: np.ndarray, shift: int) -> np.ndarray:
        bit = (hashes >> np.uint64(shift)) & np.uint64(BITS - 1)
        return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letters(runs)
        for batch in words.few(batches):
            first, keys = 0, batch.column("text_key")
            for group in words.word_hashes(batch.column("text").to_pylist(), *letters):
                found = Words(group)
                for number, (offsets, _) in enumerate(_shapes()):
                    if number not in shapes:
                        continue
                    at, hashes = found.seeds(offsets, number)
                    for shift in (0, 32):
                        kept = occurs(hashes, shift)
                        at, hashes = at[kept], hashes[kept]
                    if not len(at):
                        continue
                    around = found.around(at)
                    # Seeds of one text with the same surroundings come together; their places stay in order.
                    alike = np.full(len(at), 1, np.uint64)
                    for k in range(len(AROUND)):
                        alike = words.mixed(alike ^ around[:, k], k)
                    order = np.lexsort((alike, found.text[at]))
                    at, hashes, around = at[order], hashes[order], around[order]
                    new = np.any(around[1:] != around[:-1], axis=1) | (np.diff(found.text[at]) > 0)
                    heads = np.append(0, np.flatnonzero(new) + 1)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "text_key": keys.take(pa.array(first + found.text[at[heads]])),
                            "hash": hashes[heads].view(np.int64),
                            "around": _binary(around[heads]),
                            "places": pa.ListArray.from_arrays(
                                np.append(heads, len(at)).astype(np.int32), found.place[at].astype(np.int32)
                            ),
                        }
                    )
                first += len(group)

    return texts.mapInArrow(find, "text_key binary, hash long, around binary, places array<int>")


def _matching_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lay the words around joined seeds over each other: the windows in which enough words agree."""
    for batch in batches:
        a, b = _numbers(batch.column("around")), _numbers(batch.column("item_around"))
        running = lambda x: np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0)))
        equal, inside = running((a == b) & (a > 0)), running((a > 0) & (b > 0))
        width = batch.column("width").to_numpy()
        row, start = np.arange(len(a))[:, None], np.arange(BEFORE + 1)
        end = start + width[:, None]
        n_equal = equal[row, end] - equal[:, : BEFORE + 1]
        whole = inside[row, end] - inside[:, : BEFORE + 1] == width[:, None]
        row, start = np.nonzero(whole & (n_equal >= SHARE * width[:, None]))
        item = batch.column("item_id").dictionary_encode(null_encoding="encode").indices.to_numpy()
        keys = batch.column("text_key").dictionary_encode()
        places = batch.column("places")
        heads, sizes = places.offsets.to_numpy(), places.value_lengths().to_numpy()
        flat = places.values.to_numpy()
        text = keys.indices.to_numpy()

        # Many seeds of a text meet the same window, so windows are reduced before and after they get their places.
        found = np.stack([text[row], flat[heads[row]], start, width[row], n_equal[row, start], row])
        _, kept = np.unique(np.vstack([found[:5], item[row]]), axis=1, return_index=True)
        found = found[:, kept]
        count = sizes[found[5]]
        entry = np.repeat(heads[found[5]] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        found = np.repeat(found, count, axis=1)
        found[1] = flat[entry] + found[2] - BEFORE
        _, kept = np.unique(np.vstack([found[[0, 1, 3, 4]], item[found[5]]]), axis=1, return_index=True)
        found = found[:, kept]
        yield pa.RecordBatch.from_pydict(
            {
                "text_key": keys.dictionary.take(pa.array(found[0])),
                "first_word": found[1].astype(np.int32),
                "width": found[3].astype(np.int32),
                "n_equal": found[4].astype(np.int32),
                "item_id": batch.column("item_id").take(pa.array(found[5])),
            }
        )


def text_key(text: Column) -> Column:
    """What :func:`passages` calls a text by: its SHA-256."""
    return F.unhex(F.sha2(text.cast("string"), 256))


def passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(text_key, item_id, first_word, n_words, n_equal): the passages of ``benchmark`` (item_id, text) in
    the texts of ``documents`` (text).

    A window of 13 words matches if an item has 13 words in a row of which 75 % agree with it in their
    places; an item with fewer words matches as a whole.  A window belongs to the item with the most
    words that agree, and of these to the one with the smallest id.  Windows of an item that overlap or
    touch are one passage; ``n_equal`` is the most words that agree in one of its windows.

    Null and empty texts and items have no passages; items without an id are found and reported as null.
    Equal texts are reported once."""
    seeds = materialize(benchmark_seeds(benchmark))
    texts = documents.select(text_key(F.col("text")).alias("text_key"), F.col("text").cast("string")).where("text is not null")
    hits = _document_seeds(texts, *_occurring(seeds))
    items = seeds.select("hash", F.col("around").alias("item_around"), "width", "item_id")
    windows = (
        hits.join(items, "hash")
        .drop("hash")
        .mapInArrow(_matching_windows, "text_key binary, first_word int, width int, n_equal int, item_id long")
        .groupBy("text_key", "first_word")
        .agg(F.max(F.struct("n_equal", F.bitwise_not("item_id").alias("item"), "width")).alias("best"))
        .select("text_key", "first_word", "best.n_equal", F.bitwise_not("best.item").alias("item_id"), "best.width")
    )
    in_order = Window.partitionBy("text_key", "item_id").orderBy("first_word")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("first_word") + F.col("width")
    runs = windows.withColumn("apart", F.coalesce(F.col("first_word") > F.max(end).over(before), F.lit(True)))
    runs = runs.withColumn("run", F.sum(F.col("apart").cast("int")).over(in_order))
    return (
        runs.groupBy("text_key", "item_id", "run")
        .agg(F.min("first_word").alias("first_word"), F.max(end).alias("end"), F.max("n_equal").alias("n_equal"))
        .select("text_key", "item_id", "first_word", (F.col("end") - F.col("first_word")).alias("n_words"), "n_equal")
    )


def decontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage of at least five words that agree, all columns kept."""
    found = materialize(passages(documents, benchmark).where(F.col("n_equal") >= LEAST_EQUAL).select("text_key").distinct())
    return documents.join(found, text_key(documents["text"]) == found["text_key"], "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each benchmark passage found in a document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = materialize(passages(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))
    rows = documents.select("doc_id", text_key(F.col("text")).alias("text_key"))
    return rows.join(found, "text_key").select("doc_id", "item_id", "first_word", "n_words", "n_equal")
