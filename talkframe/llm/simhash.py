"""Near-duplicates by SimHash: fingerprints are linked by a self-join over binary tries.

1. A document's fingerprint is the bitwise majority of the hashes of its word shingles.
2. Fingerprints that differ in few bits agree wholly in some of their blocks.  Each one is sent to a
   trie for every choice of blocks, with the chosen blocks at the top, where no bit may differ.
3. Below that, pairs of trie nodes are followed downwards together.  Their differing bits add up, and a
   pair is given up when they exceed the allowed number.
4. Each trie returns a spanning forest of its links, not all pairs.  Connected components follow.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkframe.operators.graph import connected_components
from talkframe.session import materialize

WIDTH = 4
SEED = 42
#: Fingerprints are linked if at most so many of their 64 bits differ.
MOST_DIFFERENT = 4
#: Bits of the blocks.  MOST_DIFFERENT bits lie in as many blocks at most, so AGREEING blocks are equal.
BLOCKS = (11, 11, 11, 11, 10, 10)
AGREEING = len(BLOCKS) - MOST_DIFFERENT
CHOICES = tuple(itertools.combinations(range(len(BLOCKS)), AGREEING))
#: Fingerprints that share all chosen blocks are split into parts of about this size, joined two by two.
MOST_IN_TRIE = 1 << 17
#: Node pairs followed at once, and hashes counted at once.
PAIRS, HASHES = 1 << 16, 1 << 15

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes | None, width: int = WIDTH) -> int:
    """The SimHash of a UTF-8 text over its runs of ``width`` words, repeated ones included.

    Words end at blanks and the control characters 9 to 13.  A text of fewer words is one run; one
    without words, or null, has fingerprint 0."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    width = min(width, len(words))
    joined, n = b" ".join(words), len(words) - width + 1
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[: n - 1] + 1]).tolist()
    shingles = map(joined.__getitem__, map(slice, begins, ends[width - 1 :].tolist()))
    hashes = map(xxhash.xxh64_digest, shingles, itertools.repeat(SEED))
    ones = np.zeros(64, np.int64)
    while some := b"".join(itertools.islice(hashes, HASHES)):
        bits = np.unpackbits(np.frombuffer(some, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes())


def fingerprints(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint is a signed 64-bit number."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py()) for t in batch.column("text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(
        find, f"doc_id {kind}, fingerprint long"
    )


# -------------------------------------------------------------------- tries
def _arranged(value: np.ndarray, choice: int) -> tuple[np.ndarray, int]:
    """The 64-bit numbers with the chosen blocks first, and how many bits those have."""
    heads = np.cumsum((0, *BLOCKS))
    order = [*CHOICES[choice], *(k for k in range(len(BLOCKS)) if k not in CHOICES[choice])]
    out = np.zeros_like(value)
    for k in order:
        part = (value >> np.uint64(64 - heads[k + 1])) & np.uint64((1 << BLOCKS[k]) - 1)
        out = (out << np.uint64(BLOCKS[k])) | part
    return out, sum(BLOCKS[k] for k in CHOICES[choice])


def _root(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    while (parent[at] != at).any():
        parent[at] = parent[parent[at]]
        at = parent[at]
    return at


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of a[i] and b[i]; the lesser root stays."""
    while len(a):
        a, b = _root(parent, a), _root(parent, b)
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def linked(values: np.ndarray, top: int = 0) -> np.ndarray:
    """For sorted distinct 64-bit numbers, the position of the first one that each can reach over links.

    Follows pairs of nodes of their binary trie downwards.  The upper ``top`` bits may not differ.  A
    node is the run of numbers that share its upper bits, known by where it begins and ends."""
    parent = np.arange(len(values))
    apart = (values[1:] ^ values[:-1]) >> np.uint64(64 - top) != 0
    begins = np.flatnonzero(np.append(True, apart)) if len(values) else parent
    ends = np.append(begins[1:], len(values)) if len(values) else parent
    many = ends - begins > 1
    work = [(top, begins[many], ends[many], begins[many], ends[many], np.zeros(many.sum(), np.int64))]
    while work:
        depth, a, a_end, b, b_end, differ = work.pop()
        if len(a) > PAIRS:  # the pairs that differ less come first: they join most numbers
            half = len(a) // 2
            for part in (slice(half, None), slice(half)):
                work.append((depth, *(x[part] for x in (a, a_end, b, b_end, differ))))
            continue
        # Two nodes whose numbers are all linked already have nothing to add.
        root = _root(parent, np.arange(len(values)))
        changes = np.cumsum(np.append(0, root[1:] != root[:-1]))
        open_pair = (root[a] != root[b]) | (changes[a] != changes[a_end - 1]) | (changes[b] != changes[b_end - 1])
        a, a_end, b, b_end, differ = (x[open_pair] for x in (a, a_end, b, b_end, differ))
        single = (a_end - a == 1) & (b_end - b == 1)
        one, two = a[single], b[single]
        near = (one != two) & (np.bitwise_count(values[one] ^ values[two]) <= MOST_DIFFERENT)
        _unite(parent, one[near], two[near])
        a, a_end, b, b_end, differ = (x[~single] for x in (a, a_end, b, b_end, differ))
        if not len(a):
            continue
        bit = np.uint64(1) << np.uint64(63 - depth)
        a_cut, b_cut = _cut(values, a, a_end, bit), _cut(values, b, b_end, bit)
        other = a != b
        pairs = [
            (a, a_cut, b, b_cut, differ),
            (a_cut, a_end, b_cut, b_end, differ),
            (a, a_cut, b_cut, b_end, differ + 1),
            tuple(x[other] for x in (a_cut, a_end, b, b_cut, differ + 1)),
        ]
        a, a_end, b, b_end, differ = (np.concatenate(x) for x in zip(*pairs, strict=True))
        kept = (a < a_end) & (b < b_end) & (differ <= MOST_DIFFERENT) & ((a != b) | (a_end - a > 1))
        work.append((depth + 1, *(x[kept] for x in (a, a_end, b, b_end, differ))))
    return _root(parent, np.arange(len(values)))


def _cut(values: np.ndarray, begin: np.ndarray, end: np.ndarray, bit: np.uint64) -> np.ndarray:
    """Where the ``bit`` becomes 1 within each run; the bits above it are equal."""
    first = (values[begin] & ~(bit - np.uint64(1))) | bit
    return np.clip(np.searchsorted(values, first), begin, end)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the tries of one task, whose rows come sorted by trie; some whole tries at a time."""
    held: list[pa.RecordBatch] = []
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            if sum(map(len, held)) < MOST_IN_TRIE:
                continue
        if not held:
            return
        rows = pa.Table.from_batches(held)
        choice, trie, part, value = (rows.column(c).to_numpy() for c in ("choice", "trie", "part", "fingerprint"))
        keys = np.stack([choice, trie, part])
        begins = np.append(0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1)
        whole = len(value) if batch is None else begins[-1]  # the last trie may go on
        held = rows.slice(whole).combine_chunks().to_batches()
        for kind in np.unique(choice[:whole]):
            # Tries of one choice that were not split are one trie: no upper bit may differ.
            for piece in np.unique(part[:whole][choice[:whole] == kind]):
                mine = np.flatnonzero((choice[:whole] == kind) & (part[:whole] == piece))
                for group in [mine] if piece < 0 else np.split(mine, np.flatnonzero(np.diff(trie[mine])) + 1):
                    yield _joined(value[group].view(np.uint64), int(kind))


def _joined(value: np.ndarray, choice: int) -> pa.RecordBatch:
    key, top = _arranged(value, choice)
    key, at = np.unique(key, return_index=True)
    first = linked(key, top)
    moved = np.flatnonzero(first != np.arange(len(first)))
    a, b = (value[at[x]].view(np.int64) for x in (first[moved], moved))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def similar_fingerprints(distinct: DataFrame) -> DataFrame:
    """(a, b): links that connect all fingerprints which differ in few bits, directly or over others.

    ``distinct`` has each fingerprint once.  Where so many share the chosen blocks that a trie would
    not fit a task, they are dealt into parts by a hash, and every two parts make a trie."""
    heads = [sum(BLOCKS[:k]) for k in range(len(BLOCKS))]

    def chosen(choice: tuple[int, ...]) -> Column:
        mask = sum(((1 << BLOCKS[k]) - 1) << (64 - heads[k] - BLOCKS[k]) for k in choice)
        return F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))

    tries = F.array(*[F.struct(F.lit(k).alias("choice"), chosen(c).alias("trie")) for k, c in enumerate(CHOICES)])
    placed = distinct.select("fingerprint", F.inline(tries))
    large = placed.groupBy("choice", "trie").count().where(F.col("count") > MOST_IN_TRIE)
    large = materialize(large.select("choice", "trie", F.ceil(2 * F.col("count") / MOST_IN_TRIE).alias("parts")))
    if large.isEmpty():
        dealt = placed.withColumn("part", F.lit(-1).cast("long"))
    else:
        # Part i meets part j in the trie numbered least * parts + greatest.
        mine = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
        met = F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
            lambda other: F.least(mine, other) * F.col("parts") + F.greatest(mine, other),
        )
        parts = F.when(F.col("parts").isNull(), F.array(F.lit(-1).cast("long"))).otherwise(met)
        dealt = placed.join(large, ["choice", "trie"], "left").withColumn("part", F.explode(parts)).drop("parts")
    keys = ["choice", "trie", "part"]
    sorted_tries = dealt.repartition(*keys).sortWithinPartitions(*keys)
    return sorted_tries.mapInArrow(_links, "a long, b long")


def similar_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents``.

    Documents are linked if their fingerprints differ in at most 4 of 64 bits; ``component_id`` is the
    least doc_id that can be reached over links.  Texts without words, and null ones, have
    fingerprint 0 and are linked like any other.  Rows that repeat a doc_id are rows of their own.
    Rows without a doc_id are linked too, and get the least doc_id of those linked with them, or null."""
    rows = materialize(fingerprints(documents))
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    links = materialize(similar_fingerprints(distinct.select("fingerprint")))
    if links.isEmpty():
        return rows.join(distinct.withColumnRenamed("first", "component_id"), "fingerprint").select(
            "doc_id", "fingerprint", "component_id"
        )
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    component = F.coalesce("component", "fingerprint")
    grouped = materialize(distinct.join(groups, "fingerprint", "left").withColumn("component", component))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, as 16 hex digits, and the group of documents close to it."""
    found = similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
