"""Column expressions that turn free-form speaker labels into canonical ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from talkframe.functions.text import strip_ws

# Label keywords (tested on the lower-cased label, first match wins) and the
# canonical id each group maps to.
ROLE_KEYWORDS = [
    (("notes", "notiz", "comment"), "Notes"),
    (("background", "hintergrund"), "Background_noise"),
    (("interviewer",), "Interviewer"),
    (("mimesis",), "Mimesis"),
    (("external_person", "freund"), "External_person"),
]

# Values that a spreadsheet reader treats as missing; such cells become ''.
MISSING_TOKENS = [
    "NA", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]


def speaker_id(label: Column) -> Column:
    """Canonical speaker id of a tier label or sheet person id.

    Role labels (notes, background noise, interviewer, mimesis, external
    persons) collapse to one id each; any other label is stripped of white
    space at both ends and its spaces become underscores, case kept."""
    lowered = F.lower(label)
    expr = None
    for keywords, role in ROLE_KEYWORDS:
        cond = None
        for kw in keywords:
            hit = lowered.contains(kw)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, role) if expr is None else expr.when(cond, role)
    return expr.otherwise(F.replace(strip_ws(label), F.lit(" "), F.lit("_")))


def cell_value(col: Column) -> Column:
    """Spreadsheet cell as text: missing cells and missing-value tokens give ''."""
    return F.when(col.isNull() | col.isin(MISSING_TOKENS), F.lit("")).otherwise(col)
