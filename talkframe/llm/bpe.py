"""Byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs.

For vocabularies that lower-case text, drop white space and mark word ends with ``</w>``.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkframe.llm import pieces, token_ids, words
from talkframe.llm.transducer import byte_symbols

WORD_END = "</w>"


class Merges:
    """Merge rules over ids: the rank of a pair, and the id that a rank makes."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.rank = {(vocabulary[a], vocabulary[b]): k for k, (a, b) in enumerate(pairs)}
        self.made = [vocabulary[a + b] for a, b in pairs]

    def apply(self, ids: list[int]) -> list[int]:
        """Merge until no pair has a rank, the lowest rank first and the leftmost of equal ones.

        Leaf k of the tree holds the rank of the pair that starts at k, so the root names the next
        merge.  A merge changes three leaves, each in logarithmic time."""
        n = len(ids)
        if n < 2:
            return ids
        none = len(self.made) * n
        rank = lambda k, j: self.rank.get((ids[k], ids[j]), len(self.made)) * n + k if j < n else none
        leaves = 1 << (n - 1).bit_length()
        tree = [none] * leaves + [min(rank(k, k + 1), none) for k in range(n)] + [none] * (leaves - n)
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        after, before = list(range(1, n + 1)), list(range(-1, n))

        def put(leaf: int, value: int) -> None:
            node = leaf + leaves
            tree[node] = value
            while node > 1:
                lower = min(tree[node], tree[node ^ 1])
                node >>= 1
                if tree[node] == lower:
                    return
                tree[node] = lower

        while tree[1] < none:
            made, left = divmod(tree[1], n)
            right = after[left]
            ids[left], ids[right] = self.made[made], -1
            after[left] = after[right]
            before[after[left]] = left
            put(right, none)
            put(left, min(rank(left, after[left]), none))
            if before[left] >= 0:
                put(before[left], min(rank(before[left], left), none))
        return [x for x in ids if x >= 0]


def _normalized(text: str) -> str:
    # Each letter is lowered by itself: a final capital sigma gets no form of its own.
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class WordEncoder(token_ids.Encoder):
    """Encodes and decodes texts; each distinct word is merged once."""

    def __init__(self, path: str, runs: list[tuple[int, int, int]]):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.merges = Merges(model["vocab"], model["merges"])
        symbol = {b: c for c, b in byte_symbols().items()}
        self.inner = [model["vocab"][symbol[b]] for b in range(256)]
        self.final = [model["vocab"][symbol[b] + WORD_END] for b in range(256)]
        super().__init__(path, runs)
        self.special_ids = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.strings = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}

    def rules_of(self, runs: list[tuple[int, int, int]], specials: tuple[str, ...]) -> pieces.Rules:
        return pieces.Rules(runs, specials, False, True, False, _normalized)

    def ids_of(self, new: list[str]) -> list[list[int]]:
        found = []
        for word in new:
            if word in self.special_ids:
                found.append([self.special_ids[word]])
                continue
            data = word.encode("utf-8", "replace")
            found.append(self.merges.apply([self.inner[b] for b in data[:-1]] + [self.final[data[-1]]]))
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The tokens joined by blanks, as the vocabulary names no decoder."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


def coded_texts(batches: Iterator[pa.Array], encoder: WordEncoder) -> Iterator[pa.Array]:
    """Structs of each text's ids and what these decode to, for a few hundred texts at a time.

    A worker keeps the room that they took, also for its later work."""
    for texts in batches:
        for at in range(0, len(texts), words.TEXTS):
            found = encoder.encode(texts.slice(at, words.TEXTS).to_pylist())
            decoded = pa.array(map(encoder.decode, found), pa.string())
            yield pa.StructArray.from_arrays([words.array_of(found, "int32"), decoded], ["ids", "decoded"])


_ENCODERS: dict[str, WordEncoder] = {}


def encoded_and_decoded(text: Column, tokenizer: str) -> Column:
    """Struct of ``ids`` (array of int) and ``decoded`` (their text).

    Null and empty texts have no ids and decode to the empty text.  ``tokenizer`` is a vocabulary
    file that every executor can read."""
    runs = pieces.class_runs()

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if tokenizer not in _ENCODERS:
            _ENCODERS[tokenizer] = WordEncoder(tokenizer, runs)
        yield from coded_texts(batches, _ENCODERS[tokenizer])

    return F.arrow_udf(encode, "ids array<int>, decoded string")(text.cast("string"))


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """All rows and columns of ``documents`` with ``ids`` and ``decoded`` of column ``text``.

    Columns of these names that are there already are replaced."""
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("ids", "decoded")]
    coded = documents.select(*kept, encoded_and_decoded(F.col("text"), tokenizer).alias("_coded"))
    return coded.select(*kept, "_coded.ids", "_coded.decoded")


def round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(documents, token_ids.vocabulary_file("word_bpe_49k.json")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
