"""Token files, token counts and byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from talkframe.llm import bpe, huffman, pieces, token_counts, token_files, token_ids, words
from talkframe.session import scratch_path

# Made-up texts: contractions, odd white space, scripts, marks, special strings and long runs.
PARTS = [
    "'s", "'", "S", "RE", "'ll", "ve", " ", "  ", "\n", "\t", "É", "漢", "1", "٣", "²", "!", "-", "Σ", "ΑΣ", "İ", "ß",
    "\x1c", "\x85", " ", "🙂", "é", "<|endoftext|>", "<|startoftext|>", "<|", "the", "house", "\0", "ab" * 40,
]


# Two different words whose polynomial hashes are equal, whatever the factor.
ALIKE = ["".join("ab"[k.bit_count() % 2 ^ turn] for k in range(2048)) for turn in (0, 1)]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    made = ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 14))) for _ in range(1500)]
    return [*made, None, "", " ", "'", "thin" * 5000, *["the same text"] * 20, *ALIKE]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)


def expected_ids(texts, name):
    library = token_ids.load(token_ids.vocabulary_file(name))
    return [x.ids for x in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_code_lengths_are_complete_and_limited():
    counts = np.random.default_rng(1).zipf(1.2, 3000) % 10**9
    lengths = huffman.code_lengths(counts, 13)
    assert lengths.max() <= 13
    assert sum(2.0 ** -lengths[counts > 0].astype(float)) == pytest.approx(1)
    assert huffman.code_lengths(np.array([0, 7])).tolist() == [0, 1]
    assert huffman.code_lengths(np.array([1, 1, 2, 4])).tolist() == [3, 3, 2, 1]


def test_token_files_round_trip(spark, documents, texts):
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(documents, path, token_ids.vocabulary_file("byte_bpe_50k.json"), block_ids=500)
    found = sorted(tuple(r) for r in token_files.read_token_files(spark, path).collect())
    expected, start = [], 0
    for k, ids in enumerate(expected_ids(texts, "byte_bpe_50k.json")):
        ids = np.array([*ids, 0], "<u4")
        expected.append((k, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found == expected


def test_token_files_of_an_empty_table(spark, documents):
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(documents.limit(0), path, token_ids.vocabulary_file("byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, path).count() == 0


def test_token_counts(documents, texts):
    counts = documents.select("doc_id", token_counts.n_tokens(F.col("text"), token_ids.vocabulary_file("byte_bpe_50k.json")))
    assert dict(map(tuple, counts.collect())) == {
        k: len(x) for k, x in enumerate(expected_ids(texts, "byte_bpe_50k.json"))
    }


def test_encoding_and_decoding(documents, texts):
    name = "word_bpe_49k.json"
    library = token_ids.load(token_ids.vocabulary_file(name))
    coded = bpe.encode_documents(documents, token_ids.vocabulary_file(name))
    assert coded.columns == ["doc_id", "text", "ids", "decoded"]
    found = {r.doc_id: (r.ids, r.decoded) for r in coded.collect()}
    assert found == {
        k: (ids, library.decode(ids, skip_special_tokens=False)) for k, ids in enumerate(expected_ids(texts, name))
    }


def test_few_texts_are_encoded_at_a_time(texts):
    encoder = bpe.WordEncoder(token_ids.vocabulary_file("word_bpe_49k.json"), pieces.class_runs())
    many = [texts[k % len(texts)] for k in range(3 * words.TEXTS + 1)]
    found = list(bpe.coded_texts(iter([pa.array(many, pa.string()), pa.array([], pa.string())]), encoder))
    assert max(map(len, found)) <= words.TEXTS
    ids = [row["ids"] for part in found for row in part.to_pylist()]
    expected = expected_ids(texts, "word_bpe_49k.json")
    assert ids == [expected[k % len(texts)] for k in range(len(many))]
