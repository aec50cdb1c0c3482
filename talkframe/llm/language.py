"""Language identification with string kernels and kernel ridge regression.

Two texts are as alike as their sets of letter n-grams of lengths 1 to 3 (a blended-spectrum presence
kernel).  Some labelled texts serve as landmarks of a Nyström approximation; one ridge regression for
each language separates it from the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkframe.llm import pieces

LENGTHS = (1, 2, 3)
GRAMS = 1 << 15
#: The model is fitted on at most so many labelled texts of each language, and on so many in all, but
#: on one text of each language at least.
PER_LANGUAGE, MOST_TEXTS = 400, 8000
#: Landmarks of each language, and in all.
LANDMARKS, MOST_LANDMARKS = 60, 600
PENALTY = 1e-3
UNKNOWN = "und"


def presence(texts: list[str | None], kinds: np.ndarray) -> np.ndarray:
    """One row for each text, 1 where it has an n-gram of that hash; all 0 without a letter.

    Case, and which other characters part the words, make no difference."""
    out = np.zeros((len(texts), GRAMS), np.float32)
    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), pieces.SLICE):
            codes = pieces.code_points(text[max(0, at - 2) : at + pieces.SLICE].lower())
            letter = kinds[codes] == pieces.LETTER
            kept = letter | np.append(True, letter[:-1])
            codes = np.where(letter, codes, 32)[kept].astype(np.uint64)
            if not letter.any():
                continue
            for n in LENGTHS:
                gram = np.full(max(0, len(codes) - n + 1), n, np.uint64)
                for k in range(n):
                    gram = gram * np.uint64(0x100000001B3) + codes[k : len(codes) - n + 1 + k]
                out[row, (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)] = 1
    return out


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # GRAMS x languages

    def scores(self, grams: np.ndarray) -> np.ndarray:
        norm = np.sqrt(np.maximum(grams.sum(axis=1, keepdims=True), 1))
        return (grams / norm) @ self.weights


def _normalized(packed: np.ndarray) -> np.ndarray:
    grams = np.unpackbits(packed, axis=1).astype(np.float32)
    return grams / np.sqrt(np.maximum(grams.sum(axis=1, keepdims=True), 1))


def fit(packed: np.ndarray, labels: list[str]) -> Model:
    """Kernel ridge regression, one language against the rest, over Nyström landmarks.

    ``packed`` has the presence rows of the labelled texts, eight n-grams in a byte.  The kernel is a
    product of normalised presence rows, so the landmarks and their weights fold into one matrix
    and a batch of texts is scored by one product."""
    languages = sorted(set(labels))
    names = np.array(labels)
    each = max(1, min(LANDMARKS, MOST_LANDMARKS // len(languages)))
    landmarks = _normalized(packed[np.concatenate([np.flatnonzero(names == x)[:each] for x in languages])])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    project = vectors[:, good] / np.sqrt(values[good])
    kernel = [_normalized(packed[k : k + 128]) @ landmarks.T for k in range(0, len(packed), 128)]
    features = np.concatenate(kernel) @ project
    share = np.array([np.mean(names == x) for x in languages])
    target = np.where(names[:, None] == np.array(languages), 1.0, -1.0)
    # Each language weighs as much as the rest.
    weights = [
        np.linalg.solve(
            (features * (w := np.where(target[:, k] > 0, 0.5 / share[k], 0.5 / max(1 - share[k], 1e-9)))[:, None]).T @ features
            + PENALTY * len(names) * np.eye(features.shape[1]),
            features.T @ (w * target[:, k]),
        )
        for k in range(len(languages))
    ]
    return Model(languages, (landmarks.T @ (project @ np.stack(weights, axis=1))).astype(np.float32))


def train(labelled: DataFrame) -> Model | None:
    """Fit on a bounded sample of ``labelled`` (text, lang); None if no text has a label and letters.

    Copies of a text count once in each language."""
    runs = pieces.class_runs()
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumn("key", F.xxhash64("text"))
    keys = labelled.select("lang", "key").distinct()
    n_languages = labelled.select("lang").distinct().count()
    if not n_languages:
        return None
    # A hash of the text picks the sample: the same one on every run, however the rows are stored.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    each = max(1, min(PER_LANGUAGE, MOST_TEXTS // n_languages))
    picked = keys.withColumn("place", place).where(F.col("place") <= each).drop("place")
    # The picked keys are few, whatever the number of texts.
    sample = labelled.join(F.broadcast(picked), ["lang", "key"]).groupBy("lang", "key").agg(F.first("text").alias("text"))

    def pack(texts: pa.Array) -> pa.Array:
        kinds, packed = pieces.class_table(runs), []
        for at in range(0, len(texts), 128):
            grams = presence(texts.slice(at, 128).to_pylist(), kinds)
            packed += [np.packbits(x > 0).tobytes() for x in grams]
        return pa.array(packed, pa.binary())

    rows = sample.select("lang", "key", F.arrow_udf(pack, "binary")("text").alias("grams")).collect()
    rows = sorted((r for r in rows if any(r["grams"])), key=lambda r: (r["lang"], r["key"]))
    if not rows:
        return None
    return fit(np.stack([np.frombuffer(r["grams"], np.uint8) for r in rows]), [r["lang"] for r in rows])


def language(text: Column, model: Model | None) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1; above 0.5 the language's own regression says yes).

    ``und`` with score 0 for texts that are null or have no letter, or without a model."""
    runs = pieces.class_runs()
    state: dict = {}

    def predict(texts: pa.Array) -> pa.Array:
        if not state:
            state["kinds"] = pieces.class_table(runs)
        found, scores = [], []
        for at in range(0, len(texts), 128):
            grams = presence(texts.slice(at, 128).to_pylist(), state["kinds"])
            known = grams.any(axis=1) & (model is not None)
            result = model.scores(grams) if model else np.zeros((len(grams), 1))
            best = result.argmax(axis=1)
            found += [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            scores.append(np.where(known, np.clip((result.max(axis=1) + 1) / 2, 0, 1), 0.0))
        score = np.concatenate([*scores, np.zeros(0)]).astype(np.float64)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(score)], ["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")(text.cast("string"))


def with_known_language(documents: DataFrame) -> DataFrame:
    """The documents for whose text a language can be told, all columns kept.

    Only texts that are null or have no letter go.  Scores don't decide: those of encoded data and
    random letters lie among those of real texts, so a limit would drop real texts too.  The model learns from the labels of ``documents``;
    without any label nothing is known about languages, and every text with a letter stays."""
    model = train(documents.select("text", "lang")) or Model(["any"], np.zeros((GRAMS, 1), np.float32))
    return documents.where(language(F.col("text"), model)["lang"] != UNKNOWN)


def documents_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them is never learned from."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))
    model = train(documents.where(~held_out).select("text", "lang"))
    found = documents.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
