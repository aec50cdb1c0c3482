"""Column expressions for utterance text: white space, tokens, word forms, categories.

Everything here is a built-in Spark expression (Java regular expressions), so it
runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 Unicode white-space characters (those for which Python's str.isspace()
# is true): U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.  Java's \s knows only six of them.
WS_CHARS = (
    r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
# Java tries the parts of a class in turn: printable ASCII comes first, as most characters are.
WS = f"[[^!-~]&&[{WS_CHARS}]]"
NON_WS = f"[!-~[^{WS_CHARS}]]"

# A token is a parenthesised note with whatever non-space text touches it,
# or else a plain run of non-space characters (first alternative preferred).
# The first one is tried only where a parenthesis is ahead in the same run.
TOKEN_PATTERN = f"(?=[!-')-~[^({WS_CHARS}]]*+\\(){NON_WS}*\\([^()]*\\){NON_WS}*+|{NON_WS}++"

# Word categories, in the order in which their rules are tried.
CATEGORIES = (
    "unintelligible",
    "multiple_variants",
    "mimesis",
    "assumed_wording",
    "pause",
    "other_note",
    "anonymized",
    "hesitation",
    "lengthening",
    "proper_name_abbreviation",
    "-",
)

# Misspelt notes for unintelligible speech that the transcribers used.
UNINTELLIGIBLE_SPELLINGS = ["(unverständlcih)", "(UMVERSTÄNDLICH)", "(unverständlch)"]

# Mimesis notes written in lower or mixed case.
MIMESIS_NOTES = [
    "(gelächter)",
    "(lacht)",
    "(Biergeräusch)",
    "(lachen)",
    "((lacht))",
    "(weinen)",
    "(singend)",
    "((schmunzelt))",
    "(lippenflattern)",
    "(ha)",
]

# Hesitation sounds.
HESITATIONS = ["ehm", "eh", "mhm", "hm"]

# Whole-token patterns; (?d) makes '.' exclude only the line feed.
_UNINTELLIGIBLE = r"(?d)\A\((?:UNV.*ICH|unv.*ich|\?{1,3})\)\z"
_VARIANTS = r"\A\([a-z]+/[a-z]+\)\z"
_MIMESIS = f"\\A\\(+[A-ZÄÖÜ{WS_CHARS}]+\\)+\\z"
_ASSUMED = f"\\A\\(+[a-zäöü{WS_CHARS}]+\\)+\\z"
_DOT_PAUSE = r"\A\(\.+\)\z"
_TIMED_PAUSE = r"\A\(\p{Nd}+(?:\.\p{Nd}+)?s?\)\z"
_OTHER_NOTE = r"(?d)\A\(.+\)\z"


def strip_ws(col: Column) -> Column:
    """Remove the 29 white-space characters from both ends."""
    return F.regexp_replace(col, f"\\A{WS}+|{WS}+\\z", "")


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return col.isNull() | ~col.rlike(NON_WS)


def tokens(col: Column) -> Column:
    """Array of raw tokens of an utterance, left to right."""
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def clean_form(col: Column) -> Column:
    """Word form of a raw token: empty square brackets removed in one pass,
    then each white-space run turned into one space."""
    no_brackets = F.when(col.contains("["), F.regexp_replace(col, f"\\[{WS}*\\]", "")).otherwise(col)
    return F.regexp_replace(no_brackets, f"{WS}+", " ")


def category(token: Column) -> Column:
    """Transcription category of a raw token; the first matching rule wins.

    Only tokens that begin with a parenthesis are matched against the rules for notes."""
    note = token.startswith("(")
    return (
        F.when(note & (token.rlike(_UNINTELLIGIBLE) | token.isin(UNINTELLIGIBLE_SPELLINGS)), "unintelligible")
        .when(note & token.rlike(_VARIANTS), "multiple_variants")
        .when(note & (token.rlike(_MIMESIS) | token.isin(MIMESIS_NOTES)), "mimesis")
        .when(note & token.rlike(_ASSUMED), "assumed_wording")
        .when(note & (token.rlike(_DOT_PAUSE) | token.rlike(_TIMED_PAUSE)), "pause")
        .when(note & token.rlike(_OTHER_NOTE), "other_note")
        .when(token.contains("XX") & ~token.contains("\n") & (token != "MAXX"), "anonymized")
        .when(token.isin(HESITATIONS), "hesitation")
        .when(token.contains(":"), "lengthening")
        .when(is_upper(token), "proper_name_abbreviation")
        .otherwise("-")
    )


def is_upper(col: Column) -> Column:
    """At least one upper-case letter and no lower- or title-case one."""
    return col.rlike(r"\A[^\p{IsLowercase}\p{Lt}]++\z") & col.rlike(r"\p{IsUppercase}")


def pause_seconds(form: Column) -> Column:
    """Seconds written in a timed pause note such as '(1.5s)'; null otherwise.

    Digits of any script count by their decimal value."""
    body = F.regexp_extract(form, r"\A\((\p{Nd}+(?:\.\p{Nd}+)?)s?\)\z", 1)
    return F.when(body != "", ascii_digits(body).try_cast("double"))


def ascii_digits(col: Column) -> Column:
    """Replace decimal digits of other scripts by the ASCII digit of equal value."""
    return F.translate(col, _OTHER_DIGITS, _OTHER_DIGIT_VALUES)


def _decimal_digit_zeros() -> list[int]:
    # Every decimal digit script is a run of ten code points from its zero.
    return [
        cp
        for cp in range(0x80, sys.maxunicode + 1)
        if unicodedata.category(chr(cp)) == "Nd" and unicodedata.decimal(chr(cp)) == 0
    ]


_OTHER_DIGITS = "".join(chr(z + i) for z in _decimal_digit_zeros() for i in range(10))
_OTHER_DIGIT_VALUES = "0123456789" * (len(_OTHER_DIGITS) // 10)
