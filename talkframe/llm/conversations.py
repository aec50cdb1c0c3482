"""Repair the turn structure of conversations at the least cost.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn.  Turns may be kept, given another role, deleted, or inserted without text.

The repairs of a span of turns are parsed bottom-up with a weighted grammar in Chomsky normal form.  Its
symbols are pairs of states (p, q): "a span that leads from p to q".  The rules (p, q) -> (p, r) (r, q)
join neighbouring spans, and a cell keeps the cheapest repair for each symbol.  As every p, q and r have
a rule, each span needs one split only, so span lengths double from step to step.  A last step closes the
cells under insertion, which may happen anywhere.

Of repairs with equal cost the one with the least audit counts.  Parts with equal cost never begin with
one another (the longer would have further insertions, which cost), so the least parts make the least whole.

Long conversations are cut into blocks, which are parsed apart and then joined.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkframe.operators.prefix import dense_positions
from talkframe.session import materialize

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: An unfinished turn that stays costs so much more.
TRUNCATED_COST = 1
#: States: nothing yet, after a system, a user and an assistant turn; and where each role leads.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
#: Turns of a block, which is parsed in one task.
BLOCK = 4096
#: Symbols of turns: the initial of the role, in upper case for an unfinished turn.
OTHER_ROLE, FAULTY = "o", "-"
SPACES = " \t\n\v\f\r"

Cells = dict[tuple[int, int], tuple[int, str]]


# ------------------------------------------------------------------- parsing
def joined(left: Cells, right: Cells) -> Cells:
    """The cheapest repairs of two neighbouring spans together."""
    best: Cells = {}
    for (p, r), (cost, audit) in left.items():
        for (s, q), (more, rest) in right.items():
            if r == s:
                found = (cost + more, audit + rest)
                if (p, q) not in best or found < best[p, q]:
                    best[p, q] = found
    return best


@lru_cache(maxsize=1)
def insertions() -> Cells:
    """The cheapest inserted turns that lead from one state to another."""
    cells = {(p, p): (0, "") for p in range(4)} | {
        (p, q): (COST[INSERT], INSERT) for (p, role), q in NEXT.items() if role in ROLES
    }
    while (longer := joined(cells, cells)) != cells:
        cells = longer
    return cells


@lru_cache(maxsize=64)
def turn_cells(symbol: str) -> Cells:
    """The cheapest edits of one turn, with turns inserted around it."""
    edits = {(p, p): (COST[DELETE], DELETE) for p in range(4)}
    if symbol != FAULTY:
        stays = TRUNCATED_COST if symbol.isupper() else 0
        for (p, role), q in NEXT.items():
            for edit, fits in ((KEEP, role == symbol.lower()), (REROLE, role in ROLES)):
                if fits:
                    found = (COST[edit] + stays, edit)
                    edits[p, q] = min(found, edits.get((p, q), found))
    return joined(joined(insertions(), edits), insertions())


@lru_cache(maxsize=1 << 16)
def _short_span(symbols: str) -> Cells:
    return spans(symbols)


def spans(symbols: str) -> Cells:
    """The cells of a whole span, from those of ever longer parts."""
    cells = [_short_span(symbols[k : k + 8]) for k in range(0, len(symbols), 8)] if len(symbols) > 8 else [
        turn_cells(s) for s in symbols
    ]
    return combined(cells)


def combined(cells: list[Cells]) -> Cells:
    while len(cells) > 1:
        last = cells[len(cells) & ~1 :]
        cells = [joined(a, b) for a, b in zip(cells[::2], cells[1::2], strict=False)] + last
    return cells[0] if cells else insertions()


def repair(cells: Cells) -> tuple[int, str]:
    """(cost, audit) of the cheapest whole repair."""
    return min(cells[START, q] for q in COMPLETE if (START, q) in cells)


def replay(audit: str, symbols: str, state: int) -> tuple[list[tuple[int | None, str | None]], int]:
    """The turns that a repair leaves: (position of the turn or None if inserted, new role or None), and
    the state after them."""
    turns, at = [], 0
    for edit in audit:
        if edit != DELETE:
            role = symbols[at].lower() if edit == KEEP else "a" if state == USER else "u"
            turns.append((None if edit == INSERT else at, None if edit == KEEP else ROLES[role]))
            state = NEXT[state, role]
        at += edit != INSERT
    return turns, state


# -------------------------------------------------------------------- tables
CELLS = "array<struct<p:int,q:int,cost:long,audit:string>>"
PARTS = "struct<cost:long,audit:string,parts:array<struct<block:long,state:int,audit:string>>>"
TURNS = "array<struct<at:int,role:string>>"


def _parse(symbols):
    return [(p, q, cost, audit) for (p, q), (cost, audit) in spans(symbols).items()]


def _choose(blocks):
    """The repair of a conversation, cut at the ends of its blocks."""
    cells = [{(c["p"], c["q"]): (c["cost"], c["audit"]) for c in b["cells"]} for b in blocks]
    cost, audit = repair(combined(cells))
    parts, begin, state = [], 0, START
    for b in blocks:
        end, left = begin, len(b["symbols"])
        while left:
            left -= audit[end] != INSERT
            end += 1
        end = len(audit) if b is blocks[-1] else end
        parts.append((b["block"], state, audit[begin:end]))
        _, state = replay(audit[begin:end], b["symbols"], state)
        begin = end
    return cost, audit, parts


def _replay(audit, symbols, state):
    return replay(audit, symbols, state)[0]


def faults(turns: DataFrame) -> DataFrame:
    """The turns in order, each with its position and first fault (written once).

    Turns are ordered by turn (null first), role and text.  A turn is ``blank`` if its text has only white
    space, ``duplicate`` if its role and text occurred before in the conversation, ``truncated`` if its
    text does not end with a full stop, exclamation or question mark."""
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    placed = materialize(dense_positions(rows, ["conv_id"], ["turn", "role", "text"]))
    said = placed.withColumn("said", F.sha2("text", 256))
    first = said.groupBy("conv_id", "role", "said").agg(F.min("pos").alias("first"))
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("pos") > F.col("first"), "duplicate")
    fault = fault.when(~end.isin(".", "!", "?"), "truncated")
    marked = said.join(first, ["conv_id", "role", "said"])
    return materialize(marked.select("conv_id", "turn", "pos", "role", "text", fault.alias("fault")))


def repaired_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text; other columns are ignored).

    Returns two tables.  The first has a row per conversation: gaps (turn numbers missing between the
    least and the greatest), the number of blank, duplicate and truncated turns, of neighbours with roles
    that may not follow each other (illegal), and the cost and audit of the repair.  The second has the
    turns of the repaired conversations: conv_id, block and place (their order), role, text.

    Blank and duplicate turns are always deleted.  A null role or text counts as an empty one.  Turns
    without a conv_id are left out.  Repeated rows are turns of their own."""
    marked = faults(turns)
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE)
    symbol = (
        F.when(F.col("fault").isin("blank", "duplicate"), FAULTY).when(F.col("fault") == "truncated", F.upper(known))
    ).otherwise(known)
    block = F.floor(F.col("pos") / BLOCK).alias("block")

    def in_order(field: str) -> str:
        return f"array_join(transform(array_sort(collect_list(struct(pos, {field}))), x -> x.{field}), '')"

    blocks = (
        marked.select("conv_id", block, "pos", "turn", "fault", known.alias("initial"), symbol.alias("symbol"))
        .groupBy("conv_id", "block")
        .agg(
            F.expr(in_order("symbol")).alias("symbols"),
            F.expr(in_order("initial")).alias("initials"),
            *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
            F.min("turn").alias("least"),
            F.max("turn").alias("most"),
        )
    )
    blocks = materialize(blocks.withColumn("cells", F.udf(_parse, CELLS, useArrow=True)("symbols")))
    whole = blocks.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("block", "symbols", "initials", "cells"))).alias("blocks"),
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")],
        (F.max("most") - F.min("least") + 1).alias("span"),
    )
    initials = F.array_join(F.transform("blocks", lambda b: b["initials"]), "")
    pairs = F.length(initials) - 1 - F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    whole = whole.select("*", pairs.cast("long").alias("illegal"), F.udf(_choose, PARTS, useArrow=True)("blocks").alias("repair"))
    whole = materialize(whole.drop("blocks"))
    numbers = marked.select("conv_id", "turn").where("turn IS NOT NULL").distinct().groupBy("conv_id").count()
    reports = whole.join(numbers, "conv_id", "left").select(
        "conv_id",
        F.coalesce(F.col("span") - F.col("count"), F.lit(0)).cast("long").alias("gaps"),
        "blank",
        "duplicate",
        "truncated",
        "illegal",
        "repair.cost",
        "repair.audit",
    )
    replayed = F.udf(_replay, TURNS, useArrow=True)("audit", "symbols", "state")
    parts = whole.select("conv_id", F.inline("repair.parts")).join(
        blocks.select("conv_id", "block", "symbols"), ["conv_id", "block"]
    )
    left = parts.select("conv_id", "block", F.posexplode(replayed).alias("place", "t"))
    left = left.select("conv_id", "block", "place", (F.col("block") * BLOCK + F.col("t.at")).alias("pos"), "t.role")
    old = marked.select("conv_id", "pos", F.col("role").alias("old_role"), "text")
    repaired = left.join(old, ["conv_id", "pos"], "left").select(
        "conv_id", "block", "place", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return reports, repaired


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256): the digest of each conversation's ``role:text`` lines.

    A digest needs its lines in order, so a conversation goes through one task, a batch at a time."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashed(lines: Iterator[tuple]) -> str:
            state = hashlib.sha256(next(lines)[1].as_py())
            for _, line in lines:
                state.update(b"\n" + line.as_py())
            return state.hexdigest()

        for first in batches:
            kind = first.schema.field("conv_id").type
            rows = (
                row
                for batch in itertools.chain([first], batches)
                for row in zip(batch.column("conv_id").to_pylist(), batch.column("line"), strict=True)
            )
            found = ((conv_id, hashed(lines)) for conv_id, lines in itertools.groupby(rows, key=lambda row: row[0]))
            for some in itertools.batched(found, 1000):
                ids, hashes = zip(*some, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(hashes)], ["conv_id", "sha256"])

    line = F.concat("role", F.lit(":"), "text").cast("binary").alias("line")
    lines = repaired.select("conv_id", "block", "place", line).repartition("conv_id")
    ordered = lines.sortWithinPartitions("conv_id", "block", "place").select("conv_id", "line")
    return ordered.mapInArrow(digest, f"conv_id {ordered.schema['conv_id'].dataType.simpleString()}, sha256 string")
