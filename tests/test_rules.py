"""Hand-worked cases for the text, speaker and timing rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from talkframe.functions.speakers import speaker_id
from talkframe.functions.text import category, clean_form, pause_seconds, strip_ws, tokens
from talkframe.functions.timing import frame, span_end
from talkframe.operators.tokens import SENTENCE_KEY, word_spans

TOKEN_CASES = [
    ("ja (lacht laut) gäu?", ["ja", "(lacht laut)", "gäu?"]),
    ("((lacht laut))", ["((lacht laut))"]),
    ("so(a   b)da", ["so(a   b)da"]),
    ("(a b)(c d)", ["(a b)(c", "d)"]),
    ("(a (b c) d)", ["(a", "(b c)", "d)"]),
    ("(a b", ["(a", "b"]),
    ("a [] b[] [c]", ["a", "[]", "b[]", "[c]"]),
    ("[ ]", ["[", "]"]),
    ("x y　z​w", ["x", "y", "z​w"]),
    ("a b\u0085c", ["a", "b", "c"]),
]

FORM_CASES = [
    ("a", "a"),
    ("[]", ""),
    ("b[]", "b"),
    ("[c]", "[c]"),
    ("[[]]", "[]"),
    ("so(a   b)da", "so(a b)da"),
    ("x[ ]y", "xy"),
]

CATEGORY_CASES = {
    "unintelligible": ["(unverständlich)", "(UNVERSTÄNDLICH)", "(?)", "(???)", "(unverständlch)", "(UMVERSTÄNDLICH)"],
    "multiple_variants": ["(ja/jo)"],
    "mimesis": ["(LACHT)", "((HUSTET LAUT))", "(lacht)", "((lacht))", "(Biergeräusch)", "(XXX)", "( )"],
    "assumed_wording": ["(oder so)", "((lachen))", "((gäu)"],
    "pause": ["(.)", "(...)", "(2)", "(1.5s)", "(١٢)"],
    "other_note": ["(????)", "(jä/jo)", "(1,5)", "(Tür zu)", "(-)"],
    "anonymized": ["XX", "XXX", "dXXs", "MAXX,", "XX:"],
    "hesitation": ["ehm", "eh", "mhm", "hm"],
    "lengthening": ["ja::", "JA:", "12:30"],
    "proper_name_abbreviation": ["SBB", "MAXX", "X", "A1", "ÖV", "(LACHT),"],
    "-": ["hallo", "Ehm", "ehm,", "ehm[]", "123", "()", "(lacht),"],
}

SPEAKER_CASES = [
    ("S1 P1 ", "S1_P1"),
    ("a  b", "a__b"),
    ("Notizen", "Notes"),
    ("Interviewer comments", "Notes"),
    ("Hintergrundgeräusche", "Background_noise"),
    ("Freund der Interviewerin", "Interviewer"),
    ("MIMESIS 2", "Mimesis"),
    ("Freundin", "External_person"),
    ("external person", "external_person"),
    ("　T12.1 GP1 ", "T12.1_GP1"),
]

FRAME_CASES = [
    (0, 1000, 0, 26),
    (400, 400, 10, 11),
    (1160, 2000, 28, 51),
    (430, 410, 10, 11),
    (400, 200, 10, 5),
]

WORD_TIME_CASES = [
    ([2, 4, 2], (0, 26), [(0, 6), (6, 19), (19, 26)]),
    ([1, 1], (0, 5), [(0, 2), (2, 5)]),
    ([7, 3], (0, 45), [(0, 31), (31, 45)]),
    ([1, 20], (0, 3), [(-1, 0), (0, 3)]),
    ([1, 1, 1, 1, 1, 1], (0, 4), [(0, 1), (1, 2), (2, 3), (3, 4), (4, 5), (3, 4)]),
    ([1, 1], (10, 5), [(7, 8), (4, 5)]),
]


def _one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_tokens(spark):
    df = _one_column(spark, [t for t, _ in TOKEN_CASES]).select("v", tokens(F.col("v")).alias("t"))
    got = {r.v: r.t for r in df.collect()}
    for text, expected in TOKEN_CASES:
        assert got[text] == expected, text


def test_forms(spark):
    df = _one_column(spark, [t for t, _ in FORM_CASES]).select("v", clean_form(F.col("v")).alias("f"))
    got = {r.v: r.f for r in df.collect()}
    for token, expected in FORM_CASES:
        assert got[token] == expected, token


@pytest.mark.parametrize("expected", sorted(CATEGORY_CASES))
def test_categories(spark, expected):
    df = _one_column(spark, CATEGORY_CASES[expected]).select("v", category(F.col("v")).alias("c"))
    for r in df.collect():
        assert r.c == expected, r.v


def test_strip_keeps_zero_width_space(spark):
    df = _one_column(spark, ["\u0085  ja 　", "​ja", "\t\n\r\x1c\x1f"])
    got = [r.s for r in df.select(strip_ws(F.col("v")).alias("s")).collect()]
    assert got == ["ja", "​ja", ""]


def test_speaker_ids(spark):
    df = _one_column(spark, [label for label, _ in SPEAKER_CASES]).select("v", speaker_id(F.col("v")).alias("s"))
    got = {r.v: r.s for r in df.collect()}
    for label, expected in SPEAKER_CASES:
        assert got[label] == expected, label


def test_frames(spark):
    df = spark.createDataFrame([(a, b) for a, b, _, _ in FRAME_CASES], "s long, e long")
    rows = df.select(frame(F.col("s")).alias("a"), frame(F.col("e")).alias("b")).select(
        "a", span_end(F.col("a"), F.col("b")).alias("end")
    ).collect()
    assert [(r.a, r.end) for r in rows] == [(a, b) for _, _, a, b in FRAME_CASES]


SENTENCE = (
    "folder string, file_name string, recording string, tier_pos int, anno_pos int, local_start long, local_end long, "
    "words array<struct<token_pos:int,token:string,form:string>>"
)


def spans_of(spark, cases):
    """[(start, end, characters before)] of each sentence's words, given (lengths, (start, end))."""
    rows = [
        ("f", "x.xml", "x", case, 0, a, b, [(pos, "w" * n, "w" * n) for pos, n in enumerate(lengths)])
        for case, (lengths, (a, b)) in enumerate(cases)
    ]
    out = word_spans(spark.createDataFrame(rows, SENTENCE))
    assert set(SENTENCE_KEY) <= set(out.columns)
    got = {}
    for r in sorted(out.collect(), key=lambda r: (r.tier_pos, r.word_pos)):
        got.setdefault(r.tier_pos, []).append((r.local_start, r.local_end, r.char_before))
    return got


def test_word_times(spark):
    got = spans_of(spark, [(lengths, span) for lengths, span, _ in WORD_TIME_CASES])
    for case, (_, _, expected) in enumerate(WORD_TIME_CASES):
        assert [(a, b) for a, b, _ in got.get(case, [])] == expected, case


@pytest.mark.parametrize("n", [1, 63, 64, 65, 128, 10_000])
def test_word_times_of_long_sentences(spark, n):
    lengths, (a, b) = [k * 7 % 11 + 1 for k in range(n)], (100, 100 + 3 * n)
    expected, cursor, chars = [], a, 0
    for k, length in enumerate(lengths):
        frames = round(length / sum(lengths) * (b - a))
        end = b if k == n - 1 else cursor + frames
        expected.append((min(cursor, end - 1), end, chars))
        cursor, chars = cursor + frames, chars + length + 1
    assert spans_of(spark, [(lengths, (a, b))]) == {0: expected}


def test_pause_seconds(spark):
    df = _one_column(spark, ["(1.5s)", "(2)", "(.)", "(١.٥s)", "(x)"])
    got = [r.s for r in df.select(pause_seconds(F.col("v")).alias("s")).collect()]
    assert got == [1.5, 2.0, None, 1.5, None]
