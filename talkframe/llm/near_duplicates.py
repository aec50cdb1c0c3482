"""Near-duplicate documents by fast similarity sketches, banding and an exact check.

1. Each document's set of word shingles is sketched.  In each round every shingle falls into a
   random place of the sketch; rounds go on until all places are filled, and a place keeps its
   least value.  Equal places estimate the shared part of two sets, with concentration bounds.
2. Documents with equal sets are one class.  From here on only the first document of a class counts.
3. Classes that agree in a band of places are candidates, if their sketches are close.  Each is
   compared with the first class of its band.  Links are confirmed on the full sets and grouped.
4. Only classes of a band that are still in different groups are then compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkframe.llm import words
from talkframe.llm.pieces import CODE_POINTS
from talkframe.operators.graph import connected_components
from talkframe.session import materialize

WIDTH = 5
PERCENT = 75
#: At a similarity of 0.75 a pair shares no band with a probability of 2 in 100,000.
BANDS, ROWS = 40, 5
#: Places of a sketch.  The bands take the first of them; all of them are compared before texts are.
PLACES = 512
#: Bits that are kept of each place to compare sketches, and the 64-bit numbers that hold one bit of all.
BITS, NUMBERS = 4, PLACES // 64
#: Of a pair at 0.75, more than MOST_DIFFERENT of the places differ in these bits in 5 of 100,000 cases.
MOST_DIFFERENT = 158
#: Ids that may be broadcast to pick rows of a table: 8 bytes each.
MOST_BROADCAST = 4_000_000


@lru_cache(maxsize=1)
def word_letters() -> tuple[np.ndarray, np.ndarray]:
    """Words end at blanks and the control characters 9 to 13; A-Z count as a-z."""
    inside = np.ones(CODE_POINTS, bool)
    inside[[32, *range(9, 14)]] = False
    fold = np.arange(CODE_POINTS, dtype=np.uint32)
    fold[65:91] += 32
    return inside, fold


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles."""
    for group in words.word_hashes(texts, *word_letters()):
        yield from (words.shingles(x, WIDTH) for x in group)


def sketches(sets: list[np.ndarray], places: int) -> np.ndarray:
    """One row of ``places`` values for each set; sets must not be empty."""
    empty = np.iinfo(np.uint64).max
    shingle = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    least = np.full((len(sets), places), empty, np.uint64)
    is_open, open_sets = np.ones(len(sets), bool), np.arange(len(sets))
    for turn in range(2 * places):
        hashed = words.mixed(shingle, turn)
        # After as many rounds as places, round places + k puts every shingle into place k.
        place = hashed % np.uint64(places) if turn < places else np.full(len(hashed), turn - places)
        at = owner * places + place.astype(np.int64)
        free = least.ravel()[at] == empty  # later rounds have greater values
        value = (np.uint64(turn) << np.uint64(48)) | (hashed[free] >> np.uint64(16))
        np.minimum.at(least.ravel(), at[free], value)
        filled = (least[open_sets] != empty).all(axis=1)
        if filled.any():
            is_open[open_sets[filled]] = False
            open_sets = open_sets[~filled]
            shingle, owner = shingle[is_open[owner]], owner[is_open[owner]]
        if not len(open_sets):
            break
    return least


def sketch_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_hash, bands, marks) of every document; no bands without shingles."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.few(batches):
            keys, at = batch.column("doc_id"), 0
            for group in words.word_hashes(batch.column("text").to_pylist(), *word_letters()):
                sets = [words.shingles(x, WIDTH) for x in group]
                filled = [k for k, x in enumerate(sets) if len(x)]
                bands: list[np.ndarray] = [np.zeros(0, np.int64)] * len(sets)
                marks = list(bands)
                if filled:
                    places = sketches([sets[k] for k in filled], PLACES)
                    bits = np.zeros((len(filled), BITS, PLACES), np.uint8)
                    for k in range(BITS):
                        bits[:, k] = (places >> np.uint64(k)) & np.uint64(1)
                    bits = np.packbits(bits.reshape(len(filled), -1), axis=1)
                    found = places[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS)
                    key = np.zeros(found.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
                    for k in range(ROWS):
                        key = words.mixed(key ^ found[:, :, k], k)
                    for k, row, mark in zip(filled, key.view(np.int64), bits.view(np.int64), strict=True):
                        bands[k], marks[k] = row, mark
                whole = np.array([words.mixed(x).sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64)
                columns = [keys.slice(at, len(group)), pa.array([len(x) for x in sets], pa.int64()), pa.array(whole)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, words.array_of(bands, "int64"), words.array_of(marks, "int64")],
                    ["doc_id", "n_shingles", "set_hash", "bands", "marks"],
                )
                at += len(group)

    schema = "doc_id long, n_shingles long, set_hash long, bands array<long>, marks array<long>"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sketch, schema)


def full_sets(documents: DataFrame) -> DataFrame:
    """(doc_id, shingles): the distinct hashes of each text."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.few(batches):
            sets = [x.view(np.int64) for x in shingle_sets(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), words.array_of(sets, "int64")], ["doc_id", "shingles"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        collect, "doc_id long, shingles array<long>"
    )


def _similar(a: str, b: str) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= PERCENT * (F.size(a) + F.size(b) - shared)


def _picked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows with one of the ids; these are broadcast only if they are few enough."""
    few = ids.count() <= MOST_BROADCAST
    return rows.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")


def confirmed(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    first, second = (pairs.select(F.col(side).alias("doc_id")).distinct() for side in "ab")
    ids = materialize(first.union(second).distinct())
    sets = materialize(full_sets(_picked(documents, ids)).dropDuplicates(["doc_id"]))
    first, second = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    return pairs.join(first, "a").join(second, "b").where(_similar("set_a", "set_b")).select("a", "b")


def _may_link(a: str, b: str) -> Column:
    """Whether two different components' classes can be similar enough, by set size and sketch bits."""
    one, two = F.col(a), F.col(b)
    sizes = 100 * F.least(one["n"], two["n"]) >= PERCENT * F.greatest(one["n"], two["n"])
    different = F.lit(0)
    for k in range(NUMBERS):
        places = [one["marks"][at].bitwiseXOR(two["marks"][at]) for at in range(k, BITS * NUMBERS, NUMBERS)]
        different += F.bit_count(reduce(Column.bitwiseOR, places))
    return (one["component"] != two["component"]) & sizes & (different <= MOST_DIFFERENT)


def _pairs(rows: DataFrame) -> DataFrame:
    return rows.select(F.least("one.id", "two.id").alias("a"), F.greatest("one.id", "two.id").alias("b")).distinct()


def linked_classes(classes: DataFrame, documents: DataFrame) -> DataFrame:
    """(node, component) of the classes that are linked with others.

    First every class is compared with the first class of each of its bands: a band of n classes
    gives n pairs, and large groups grow together.  Then the classes of a band that are still in
    different components are compared pair by pair."""
    members = materialize(classes.select(F.explode("bands").alias("band"), F.col("first").alias("id")))
    repeated = members.groupBy("band").count().where("count > 1").select("band")
    members = materialize(members.join(repeated, "band"))
    known = classes.select(F.col("first").alias("id"), F.col("n_shingles").alias("n"), "marks", "bands")
    spark = classes.sparkSession
    links = tried = spark.createDataFrame([], "a long, b long")
    groups = spark.createDataFrame([], "node long, component long")
    for every_pair in (False, True):
        placed = known.join(groups, F.col("id") == F.col("node"), "left")
        group = F.coalesce("component", "id").alias("component")
        placed = placed.select("id", F.struct("id", "n", "marks", "bands", group).alias("one"))
        now = members.join(placed, "id").select("band", "one")
        mixed = now.groupBy("band").agg(F.min("one.component").alias("low"), F.max("one.component").alias("high"))
        apart = materialize(now.join(mixed.where("low < high").select("band"), "band"))
        if every_pair:
            other = apart.withColumnRenamed("one", "two")
            ordered = F.col("one.id") < F.col("two.id")
            once = F.array_intersect("one.bands", "two.bands")[0] == F.col("band")  # in the first band they share
        else:
            other, ordered, once = apart.groupBy("band").agg(F.min_by("one", "one.id").alias("two")), F.lit(True), F.lit(True)
        candidates = _pairs(apart.join(other, "band").where(ordered & _may_link("one", "two") & once))
        candidates = materialize(candidates.join(tried, ["a", "b"], "left_anti"))
        found = materialize(confirmed(candidates, documents))
        if not found.isEmpty():
            links = links.unionByName(found)
            groups = materialize(connected_components(links, "a", "b"))
        tried = candidates
    return groups


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents``.

    Documents are linked when their sets of 5-word shingles share at least 75 % of their union.
    ``component_id`` is the least doc_id that can be reached over links; ``kept`` marks that
    document.  A text without words, or null, is linked with nothing.  Rows that repeat a doc_id
    count as one document.  Rows without a doc_id get no component and are kept."""
    documents = documents.select("doc_id", "text")
    rows = materialize(sketch_documents(documents))
    classes = materialize(
        rows.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        .groupBy("set_hash", "n_shingles")
        .agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"), F.first("marks").alias("marks"))
    )
    groups = linked_classes(classes, documents)
    found = classes.join(groups, F.col("first") == F.col("node"), "left").select(
        "set_hash", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )
    linked = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.drop("bands", "marks").join(found, ["set_hash", "n_shingles"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), linked).alias("component_id"),
        (F.col("doc_id").isNull() | (linked == F.col("doc_id"))).alias("kept"),
    )


def deduplicated(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each group of near-duplicates, all columns kept.

    Of rows that repeat a doc_id and have words, one stays.  Rows without a doc_id stay."""
    found = materialize(near_duplicates(documents))
    dropped = found.where("not kept").select("doc_id").distinct()
    repeated = materialize(
        found.where("kept and n_shingles > 0").groupBy("doc_id").count().where("count > 1").select("doc_id").dropna()
    )
    columns = [F.col("`" + c.replace("`", "``") + "`") for c in documents.columns]
    kept = documents.join(dropped, "doc_id", "left_anti").select(columns)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(columns)


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
