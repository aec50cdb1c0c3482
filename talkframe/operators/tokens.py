"""Utterances to words: tokens, word forms, categories and frame spans.

All of it runs on the utterance's own row with array functions: word positions are array positions, and
word times come from running sums inside the array.  So words are neither shuffled nor sorted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkframe.functions.text import category, clean_form, tokens

SENTENCE_KEY = ["folder", "file_name", "recording", "tier_pos", "anno_pos"]
BLOCK_BITS = 6
BLOCK = 1 << BLOCK_BITS


def tokenize(utterances: DataFrame) -> DataFrame:
    """One row per raw token: sentence key, token_pos, token."""
    t = utterances.select(*SENTENCE_KEY, F.posexplode(tokens(F.col("text"))).alias("token_pos", "token"))
    return t.withColumn("token_pos", F.col("token_pos").cast("int"))


def _words(text: Column) -> Column:
    """The array of an utterance's kept words (token_pos, token, form)."""
    indexed = F.transform(
        tokens(text), lambda t, i: F.struct(i.alias("token_pos"), t.alias("token"), clean_form(t).alias("form"))
    )
    return F.filter(indexed, lambda w: w["form"] != "")


def word_arrays(utterances: DataFrame) -> DataFrame:
    """Adds ``words``, the array of kept words, to every utterance."""
    return utterances.withColumn("words", _words(F.col("text")))


def clean_tokens(utterances: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per kept word: sentence key, word_pos, token_pos, token, form,
    plus the utterance columns named in ``carry``."""
    # A named array would be worked out twice: also to leave out the empty ones first.
    w = utterances.select(*SENTENCE_KEY, *carry, F.posexplode(_words(F.col("text"))).alias("word_pos", "w"))
    return w.select(
        *SENTENCE_KEY,
        *carry,
        F.col("word_pos").cast("int").alias("word_pos"),
        F.col("w.token_pos").cast("int").alias("token_pos"),
        F.col("w.token").alias("token"),
        F.col("w.form").alias("form"),
    )


def classify_tokens(words: DataFrame) -> DataFrame:
    """Adds the transcription category, judged on the raw token."""
    return words.withColumn("category", category(F.col("token")))


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body or its loops use it."""
    return F.transform(F.array(value), body)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, v: total + v)


def sums_before(values: Column) -> Column:
    """For each number of an array, the sum of those before it.

    Blocks are summed first, so each number adds up its own block only, also in very long arrays."""

    def sums(v: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.shiftright(F.size(v), BLOCK_BITS))
        blocks = F.transform(numbers, lambda k: _total(F.slice(v, k * BLOCK + 1, F.lit(BLOCK))))
        heads = _bound(blocks, lambda b: F.transform(b, lambda _, k: _total(F.slice(b, F.lit(1), k))))

        def before(i: Column, head: Column) -> Column:
            block = F.shiftright(i, BLOCK_BITS)
            return head[block] + _total(F.slice(v, block * BLOCK + 1, i % BLOCK))

        return _bound(heads, lambda head: F.transform(v, lambda _, i: before(i, head)))

    return _bound(values, sums)


def timed_words() -> Column:
    """The array of a sentence's words with their frame spans, shared out from the sentence by form length.

    For a sentence [a, b) whose forms have lengths n_0..n_k totalling N:
    d_i = rint((n_i / N) * (b - a)); c_i = a + d_0 + ... + d_(i-1);
    e_i = c_i + d_i except e_k = b; the word spans [min(c_i, e_i - 1), e_i).
    The sentence has the array ``words`` and its span as local_start and local_end.  Also gives char_len =
    length(form) + 1 and char_before, the characters of the sentence's earlier words."""
    a, b = F.col("local_start"), F.col("local_end")
    lengths = F.transform("words", lambda w: F.length(w["form"]).cast("long"))

    def share(n: Column, total: Column) -> Column:
        return F.rint((n.cast("double") / total.cast("double")) * (b - a).cast("double")).cast("long")

    def timed(x: Column) -> Column:
        def word(w: Column, i: Column) -> Column:
            cursor = a + x["before"][i]
            end = F.when(i == F.size(x["frames"]) - 1, b).otherwise(cursor + x["frames"][i])
            return F.struct(
                i.alias("word_pos"),
                w["token_pos"].cast("int").alias("token_pos"),
                w["token"].alias("token"),
                w["form"].alias("form"),
                F.least(cursor, end - 1).alias("local_start"),
                end.alias("local_end"),
                (x["lengths"][i] + 1).alias("char_len"),
                (x["letters"][i] + i).alias("char_before"),
            )

        return F.transform("words", word)

    shares = _bound(
        lengths,
        lambda n: _bound(
            _total(n),
            lambda total: _bound(
                F.transform(n, lambda one: share(one, total)),
                lambda d: F.struct(
                    n.alias("lengths"), sums_before(n).alias("letters"), d.alias("frames"), sums_before(d).alias("before")
                ),
            ),
        ),
    )
    return _bound(shares, timed)


def word_spans(sentences: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row for each of the :func:`timed_words`, with the sentence columns named in ``carry``."""
    return sentences.select(*SENTENCE_KEY, *carry, F.inline(timed_words()))
