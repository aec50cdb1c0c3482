"""Speaker sheets: CSV text delivered per folder, in clean or raw form.

A sheet is one row holding the whole CSV text.  Records and fields are split
with quote-aware regular expressions on the JVM: a record ends at an unquoted
``\\n``, ``\\r\\n`` or ``\\r``; double quotes enclose fields that may hold commas,
line breaks and doubled quotes.  A leading byte-order mark is ignored.

Clean form: the first non-blank record is the header and must contain a
``person_id`` field; later records may not be wider than the header.  Raw
form: four preamble records (a blank one counts), then records of exactly
eleven fields and no header.  A build request says which form to expect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkframe.functions.speakers import cell_value

# Column names given to the eleven fields of a raw sheet, in field order.
RAW_COLUMNS = [
    "person_id",
    "gender",
    "age",
    "place_of_birth",
    "residence",
    "living_in_bern_since",
    "nationality",
    "education",
    "origin_of_parents",
    "mother_tongue_of_parents",
    "notes",
]
# The same columns as the header of a clean sheet names them.
CLEAN_COLUMNS = [
    "person_id",
    "Gender",
    "Age",
    "Place of birth",
    "Residence",
    "Living in Bern since",
    "Nationality",
    "Education",
    "Origin of parents",
    "Mother tongue of parents",
    "notes",
]
RAW_PREAMBLE = 4
PERSON_ID = "person_id"

# A field is quoted only if it begins with a quote; a quote further in is plain text.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+(?:"|\z)'
_CELL = rf'(?:{_QUOTED})?+[^,\r\n]*+'
_RECORD = rf'({_CELL}(?:,{_CELL})*+)(?:\r\n|\n|\r|\z)'
_FIELD = rf',((?:{_QUOTED})?+[^,]*+)'
_QUOTED_PARTS = r'(?s)\A"([^"]*+(?:""[^"]*+)*+)(?:"(.*))?\z'
_LINE = r"([^\r\n]*+)(?:\r\n|\n|\r|\z)"


def latest_sheets(sheets: DataFrame) -> DataFrame:
    """The latest-landed sheet of every folder."""
    return (
        sheets.groupBy("folder")
        .agg(F.max(F.struct("landed_at", "sheet_name", "csv")).alias("_s"))
        .select("folder", "_s.sheet_name", "_s.landed_at", "_s.csv")
    )


def without_bom(csv: Column) -> Column:
    return F.regexp_replace(csv, "\\A\ufeff", "")


def _drop_end_match(parts: Column) -> Column:
    # The record and line patterns also match once, empty, at the very end.
    return F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))


def split_records(csv: Column) -> Column:
    """Array of CSV records, each without its line ending."""
    return _drop_end_match(F.regexp_extract_all(without_bom(csv), F.lit(_RECORD), 1))


def split_lines(text: Column) -> Column:
    """Array of physical lines, quotes not considered; a final line ending does
    not start a new line."""
    return _drop_end_match(F.regexp_extract_all(text, F.lit(_LINE), 1))


def _unquoted(field: Column) -> Column:
    """Text of a quoted field: doubled quotes become one, text after the closing quote stays."""
    inner = F.replace(F.regexp_extract(field, _QUOTED_PARTS, 1), F.lit('""'), F.lit('"'))
    return F.concat(inner, F.regexp_extract(field, _QUOTED_PARTS, 2))


def split_fields(record: Column) -> Column:
    """Array of the unquoted field values of one record."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)
    return F.transform(raw, lambda f: F.when(f.startswith('"'), _unquoted(f)).otherwise(f))


def distinct_names(names: Column) -> Column:
    """The names with repeated ones told apart by the least free number: a, a becomes a, a.1."""

    def add(done: Column, name: Column) -> Column:
        numbers = F.sequence(F.lit(1), F.size(done) + F.size(names) + 1)
        numbered = F.transform(numbers, lambda k: F.concat(name, F.lit("."), k.cast("string")))
        free = F.filter(numbered, lambda n: ~F.array_contains(done, n) & ~F.array_contains(names, n))
        return F.concat(done, F.array(F.when(F.array_contains(done, name), free[0]).otherwise(name)))

    return F.aggregate(names, F.array().cast("array<string>"), add)


def sheet_records(sheets: DataFrame) -> DataFrame:
    """One row per record of every sheet: folder, rec_pos (0-based over all
    records, blank ones included), blank flag and the parsed fields."""
    exploded = sheets.select(
        "folder", F.posexplode(split_records(F.col("csv"))).alias("rec_pos", "record")
    )
    blank = F.col("record") == ""
    return exploded.select(
        "folder",
        "rec_pos",
        blank.alias("blank"),
        F.when(blank, F.array().cast("array<string>")).otherwise(split_fields(F.col("record"))).alias("fields"),
    )


def sheet_forms(latest: DataFrame, requests: DataFrame) -> DataFrame:
    """Latest sheet per folder with the form its build request declares:
    raw_form is true when the folder's latest request has clean_csv true."""
    flags = requests.select("folder", F.col("clean_csv").alias("raw_form"))
    return latest.join(flags, "folder", "left").withColumn(
        "raw_form", F.coalesce(F.col("raw_form"), F.lit(False))
    )


def clean_headers(records: DataFrame, forms: DataFrame) -> DataFrame:
    """First non-blank record of every clean-form sheet: folder, header, header_pos.

    Spreadsheets often repeat a column name or leave several empty; the header has them told apart."""
    clean = forms.where(~F.col("raw_form")).select("folder")
    first = (
        records.where(~F.col("blank"))
        .join(clean, "folder", "left_semi")
        .groupBy("folder")
        .agg(F.min_by("fields", "rec_pos").alias("header"), F.min("rec_pos").alias("header_pos"))
    )
    return first.withColumn("header", distinct_names(F.col("header")))


def sheet_body(records: DataFrame, forms: DataFrame, headers: DataFrame) -> DataFrame:
    """Person records of every sheet in its declared form.

    Output: folder, raw_form, row_pos (0-based among the body's non-blank
    records) and fields.  Raw sheets skip their first four records (a blank
    one counts); clean sheets skip everything up to their header."""
    rec = records.where(~F.col("blank")).join(forms.select("folder", "raw_form"), "folder")
    body = rec.join(headers.select("folder", "header_pos"), "folder", "left").where(
        F.when(F.col("raw_form"), F.col("rec_pos") >= RAW_PREAMBLE).otherwise(
            F.col("rec_pos") > F.col("header_pos")
        )
    )
    w = Window.partitionBy("folder").orderBy("rec_pos")
    return body.select(
        "folder",
        "raw_form",
        (F.row_number().over(w) - 1).cast("int").alias("row_pos"),
        "fields",
    )


def sheet_validation(forms: DataFrame, headers: DataFrame, body: DataFrame) -> DataFrame:
    """Status of every folder's latest sheet in its declared form.

    Raw: every body record must have exactly 11 fields.  Clean: the header
    must have a field 'person_id' and no record may be wider than it."""
    per_sheet = body.groupBy("folder").agg(
        F.count("*").alias("n_records"),
        F.max(F.size("fields")).alias("max_width"),
        F.min(F.size("fields")).alias("min_width"),
    )
    v = forms.join(per_sheet, "folder", "left").join(
        headers.select("folder", "header"), "folder", "left"
    )
    n = F.coalesce(F.col("n_records"), F.lit(0)).cast("long")
    width = len(RAW_COLUMNS)
    raw_bad = (F.col("max_width") != width) | (F.col("min_width") != width)
    clean_no_id = F.col("header").isNull() | ~F.array_contains(F.col("header"), PERSON_ID)
    clean_wide = F.col("max_width") > F.size(F.col("header"))
    reason = F.when(F.col("raw_form"), F.when(raw_bad, "width")).otherwise(
        F.when(clean_no_id, "no_person_id").when(clean_wide, "width")
    )
    return v.select(
        "folder",
        "sheet_name",
        "raw_form",
        F.when(reason.isNull(), "valid").otherwise("invalid").alias("status"),
        reason.alias("reason"),
        n.alias("n_records"),
        "header",
    )


def sheet_rows(body: DataFrame, validation: DataFrame) -> DataFrame:
    """Person rows of valid sheets in either form.

    Output: folder, raw_form, row_pos, person_id (raw), columns (the sheet's
    other column names in order) and values (cell text, '' when missing)."""
    valid = validation.where(F.col("status") == "valid").select("folder", "header")
    rows = body.join(valid, "folder")
    raw_names = F.array(*[F.lit(c) for c in RAW_COLUMNS])
    names = F.when(F.col("raw_form"), raw_names).otherwise(F.col("header"))
    cells = F.transform(
        F.sequence(F.lit(1), F.size(names)),
        lambda i: cell_value(F.try_element_at(F.col("fields"), i)),
    )
    id_index = F.array_position(names, PERSON_ID).cast("int")
    pairs = F.filter(
        F.arrays_zip(names.alias("n"), cells.alias("v")), lambda z: z["n"] != PERSON_ID
    )
    return rows.select(
        "folder",
        "raw_form",
        "row_pos",
        F.element_at(cells, id_index).alias("person_id"),
        F.transform(pairs, lambda z: z["n"]).alias("columns"),
        F.transform(pairs, lambda z: z["v"]).alias("values"),
    )
