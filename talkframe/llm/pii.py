"""Find and mask personal data: patterns propose spans, checksums and nearby words decide.

All of it is built-in column expressions.  The patterns are written so that a text is scanned in
linear time: repetitions never give characters back, and a run that failed is not tried again from
its middle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"
#: Spans with a lower score are dropped.
THRESHOLD = 0.5
#: Nearby words are looked for in so many characters before a span, and in so many after it.
NEARBY = 60
_BLOCK = 256


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, its score, and what nearby words add to that."""

    name: str
    pattern: str
    score: float
    nearby: str  # a regular expression for words that raise the score
    bonus: float
    entry: str = ""  # where the pattern takes a whole list, the pattern of each entry


LOCAL = "A-Za-z0-9._%+-"
SSN = r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])"
KINDS = (
    Kind("email", rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact", 0.1),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.7, r"\b(ip|host|server|address)\b", 0.2),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.8, "card|visa|master|amex|credit|pay", 0.2),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|call|mobile|tel|fax|contact", 0.2),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", 0.8, "iban|account|bank|konto", 0.2),
    # The words around a list of numbers, with no letters between them, hold for all of its entries.
    Kind("ssn", rf"{SSN}(?:[^A-Za-z]{{1,{NEARBY}}}?{SSN})*+", 0.3, r"\bssn\b|social security", 0.5, SSN),
)
BASE = ("email", "ip", "card", "phone")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of at most 19 digits passes the Luhn check."""
    padded = F.lpad(digits, 19, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")  # digit sum of twice each digit
    total = sum(
        (F.substring(padded if k % 2 == 0 else doubled, 19 - k, 1).cast("int") for k in range(19)), F.lit(0)
    )
    return total % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an international bank account number has the remainder 1 modulo 97."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    value = lambda c: F.when(c < "A", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: (rest * F.when(c < "A", 10).otherwise(100) + value(c)) % 97
    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), step) == 1


def _holds(kind: str, found: Column) -> Column:
    """The checks that a proposed span must pass."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda p: p.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(16, 19) & luhn_valid(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "iban":
        return mod97_valid(found)
    return F.lit(True)


def _sums_before(sizes: Column) -> Column:
    """For each number of an array the sum of those before it, block by block."""
    total = lambda x: F.aggregate(x, F.lit(0), lambda a, b: a + b)
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / _BLOCK).cast("int")),
        lambda k: F.slice(sizes, k * _BLOCK + 1, _BLOCK),
    )
    with_totals = F.struct(blocks.alias("blocks"), F.transform(blocks, total).alias("totals"))
    return F.transform(
        F.array(with_totals),
        lambda x: F.flatten(
            F.transform(
                x["blocks"],
                lambda block, k: F.aggregate(
                    block,
                    F.struct(F.array().cast("array<int>").alias("out"), total(F.slice(x["totals"], 1, k)).alias("sum")),
                    lambda a, b: F.struct(F.concat(a["out"], F.array(a["sum"])).alias("out"), (a["sum"] + b).alias("sum")),
                    lambda a: a["out"],
                ),
            )
        ),
    )[0]


def spans_of(text: Column, kind: Kind) -> Column:
    """Spans of one kind in a text, in order; offsets are code points, the end is exclusive.

    The pieces between the matches give the offsets."""
    parts = F.struct(
        F.split(text, kind.pattern, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"),
    )

    def place(x: Column) -> Column:
        steps = F.zip_with(
            F.slice(x["between"], 1, F.size(x["found"])), x["found"], lambda b, f: F.length(b) + F.length(f)
        )
        return F.zip_with(
            F.arrays_zip(_sums_before(steps).alias("at"), F.slice(x["between"], 1, F.size(x["found"])).alias("between")),
            x["found"],
            lambda p, f: F.struct((p["at"] + F.length(p["between"])).alias("start"), f.alias("found")),
        )

    def scored(s: Column) -> Column:
        begin = F.greatest(s["start"] - NEARBY, F.lit(0))
        after = F.substr(text, s["start"] + F.length(s["found"]) + 1, F.lit(NEARBY))
        context = F.lower(F.concat_ws(" ", F.substr(text, begin + 1, s["start"] - begin), after))
        score = F.lit(kind.score) + F.when(context.rlike(kind.nearby), kind.bonus).otherwise(0.0)
        return F.struct(
            F.lit(kind.name).alias("kind"),
            s["start"].alias("start"),
            (s["start"] + F.length(s["found"])).alias("end"),
            score.alias("score"),
        )

    placed = F.transform(
        F.array(parts), lambda x: F.when(F.size(x["found"]) == 0, F.array().cast("array<struct<start:int,found:string>>")).otherwise(place(x))
    )[0]
    kept = F.filter(placed, lambda s: _holds(kind.name, s["found"]))
    good = F.filter(F.transform(kept, scored), lambda s: s["score"] >= THRESHOLD)
    if not kind.entry:
        return good
    entry = replace(kind, pattern=kind.entry, score=1.0, entry="")

    def entries(whole: Column) -> Column:
        inside = spans_of(F.substr(text, whole["start"] + 1, whole["end"] - whole["start"]), entry)
        return F.transform(
            inside,
            lambda s: F.struct(
                s["kind"].alias("kind"),
                (whole["start"] + s["start"]).alias("start"),
                (whole["start"] + s["end"]).alias("end"),
                whole["score"].alias("score"),
            ),
        )

    return F.flatten(F.transform(good, entries))


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the column ``personal_data``: all spans, by kind and then start.

    Null and empty texts have none.  Spans of different kinds can overlap."""
    none = F.array().cast(SPAN)
    value = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    needed = {"email": value.contains("@"), "phone": value.rlike(r"\+[0-9]"), "ip": value.rlike(r"[0-9]\.[0-9]")}
    found = [F.when(needed.get(k.name, value.rlike("[0-9]{2}|[0-9][ -][0-9]")), spans_of(value, k)).otherwise(none) for k in KINDS]
    return documents.withColumn("personal_data", F.concat(*found))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Replace every span of column ``text`` by its kind in angle brackets, e.g. ``<EMAIL>``.

    Overlapping spans become one, named for the first.  All rows and columns stay."""
    found = find_personal_data(documents)
    ordered = F.array_sort(
        F.transform("personal_data", lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind")))
    )
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def replace(a: Column, s: Column) -> Column:
        end = -s["end"]
        new = F.concat(a["out"], F.substr(F.col("text"), a["at"] + 1, s["start"] - a["at"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        return F.struct(
            F.when(s["start"] >= a["at"], new).otherwise(a["out"]).alias("out"), F.greatest(a["at"], end).alias("at")
        )

    masked = F.aggregate(ordered, start, replace, lambda a: F.concat(a["out"], F.substr(F.col("text"), a["at"] + 1)))
    text = F.when(F.size("personal_data") > 0, masked).otherwise(F.col("text"))
    return found.select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns])


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, offsets and a digest of the personal data in every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(documents)
    count = lambda k: F.size(F.filter("personal_data", lambda s: s["kind"] == k)).cast("long")
    as_text = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    base = F.filter("personal_data", lambda s: s["kind"].isin(*BASE))
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in BASE],
        F.sha2(as_text(base), 256).alias("base_sha256"),
        as_text(F.col("personal_data")).alias("spans"),
    )
