"""A Merkle tree over a dataset, proofs for its rows, and roots folded from changed rows.

Rows are leaves, grouped into parts.  In each part, and then over the parts, every two neighbouring nodes
are hashed together until one is left; the last node of a level may be alone.

A tree is built in blocks: complete subtrees of bounded size, one task each, whose roots are the leaves of
the next blocks.  On the way down every block is given the path from its root to the root of all.

Parents retain a copy of their hash state from before each child.  To put another digest into a child's
place, the matching state is resumed with that digest and the siblings on its right only.
"""

from __future__ import annotations

import hashlib
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from talkframe.operators.prefix import dense_positions
from talkframe.session import materialize

CHILDREN = 2
#: Levels of a block.  A block has CHILDREN ** HEIGHT nodes at most.
HEIGHT = 10
WIDTH = CHILDREN**HEIGHT
#: One entry for each parent on the way up: its children, and the slot that the way comes from.
PATH = "array<struct<children:array<string>,slot:int>>"


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of the values in order, each as its length in bytes, a colon and its text; null is '-'."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    sized = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(s, F.lit("-")) for s in sized]), 256)


# Functions that run in tasks are sent with the values of this session.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# ------------------------------------------------------------------- blocks
class Parent:
    """A node that retains its hash state from before each child."""

    def __init__(self, children: list[str]):
        self.children, self.before = children, []
        state = hashlib.sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def folded(self, slot: int, child: str) -> str:
        """The digest with another child in one place."""
        state = self.before[slot].copy()
        state.update("".join([child, *self.children[slot + 1 :]]).encode())
        return state.hexdigest()


def block_levels(size: int) -> int:
    """Levels that a block adds in a part which has ``size`` nodes at its foot."""
    levels = 0
    while levels < HEIGHT and CHILDREN**levels < size:
        levels += 1
    return levels


def build(digests: list[str], levels: int) -> list[list[Parent]]:
    """The parents of each level of a block."""
    tree = []
    for _ in range(levels):
        tree.append([Parent(digests[k : k + CHILDREN]) for k in range(0, len(digests), CHILDREN)])
        digests = [p.digest for p in tree[-1]]
    return tree


def _ordered(block: pa.Table) -> tuple[pa.Table, list[list[Parent]]]:
    block = block.sort_by("pos")
    return block, build(block.column("digest").to_pylist(), block_levels(block.column("size")[0].as_py()))


def _block_root(block: pa.Table) -> pa.Table:
    """The root of a block, as a node of the next blocks."""
    block, tree = _ordered(block)
    first = block.slice(0, 1)
    root = tree[-1][0].digest if tree else first.column("digest")[0].as_py()
    pos, size = first.column("pos")[0].as_py() // WIDTH, -(-first.column("size")[0].as_py() // WIDTH)
    return pa.table({"part": first.column("part"), "pos": [pos], "size": [size], "digest": [root]})


def _above(tree: list[list[Parent]], place: int) -> list[tuple[Parent, int]]:
    """The parents above a node of a block, and the slot that the way up takes in each."""
    found = []
    for parents in tree:
        found.append((parents[place // CHILDREN], place % CHILDREN))
        place //= CHILDREN
    return found


def _paths(block: pa.Table, outer: pa.Table) -> pa.Table:
    """The way from every node of a block up to the root of all."""
    block, tree = _ordered(block)
    rest = outer.column("path")[0].as_py()
    ways = [_above(tree, k) for k in range(len(block))]
    paths = [[{"children": parent.children, "slot": slot} for parent, slot in way] + rest for way in ways]
    kind = outer.schema.field("path").type
    return pa.table({"part": block.column("part"), "pos": block.column("pos"), "path": pa.array(paths, kind)})


def _proofs(block: pa.Table, outer: pa.Table) -> pa.Table:
    """The siblings of every leaf up to the root of all, and the root with ``shown`` in the leaf's place."""
    block, tree = _ordered(block)
    upper = [(Parent(step["children"]), step["slot"]) for step in outer.column("path")[0].as_py()]
    proofs, folded = [], []
    for k, digest in enumerate(block.column("shown").to_pylist()):
        way, proof = _above(tree, k) + upper, []
        for parent, slot in way:
            digest = parent.folded(slot, digest)
            proof += parent.children[:slot] + parent.children[slot + 1 :]
        folded.append(digest)
        proofs.append(proof)
    # All leaves of a block share its part's root and the root of all.
    levels, size = 0, block.column("size")[0].as_py()
    while CHILDREN**levels < size:
        levels += 1
    roots = [block.column("digest")[0].as_py(), *(parent.digest for parent, _ in way)]
    same = {"subroot": [roots[levels]] * len(block), "root": [roots[-1]] * len(block)}
    kept = {c: block.column(c) for c in ("part", "key", "digest", "shown")}
    return pa.table(kept | same | {"proof": pa.array(proofs, pa.list_(pa.string())), "folded_root": folded})


# -------------------------------------------------------------------- trees
NODE = "part string, pos long, size long, digest string"


def _blocks(nodes: DataFrame) -> GroupedData:
    return nodes.groupBy("part", F.floor(F.col("pos") / WIDTH).alias("block"))


def _tree(leaves: DataFrame) -> list[DataFrame]:
    """The nodes at the foot of every row of blocks, from the leaves up to one root for each part."""
    rows = [leaves]
    while not rows[-1].where("size > 1").isEmpty():
        foot = rows[-1].select("part", "pos", "size", "digest")
        rows.append(materialize(_blocks(foot).applyInArrow(_block_root, NODE)))
    return rows


def _ways(rows: list[DataFrame], top: DataFrame) -> DataFrame:
    """(part, pos, path) of the nodes in the lowest of ``rows``, from the paths of those above the highest."""
    for nodes in reversed(rows):
        below = _blocks(nodes.select("part", "pos", "size", "digest")).cogroup(top.groupBy("part", "pos"))
        top = materialize(below.applyInArrow(_paths, f"part string, pos long, path {PATH}"))
    return top


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """The Merkle tree over ``leaves``: part, key, leaf (a digest) and shown (the digest presented for it).

    Returns these columns with the part's subroot, the root of all, the proof (the digests of all siblings
    on the way up, from left to right) and folded_root, which equals root only if ``shown`` is the leaf.

    The leaves of a part are ordered by key (null first), then by digest, so repeated rows are leaves of
    their own.  Parts are ordered by name in UTF-8, null first.  A null ``shown`` stands for the leaf."""
    key = leaves.schema["key"].dataType.simpleString()
    name = F.coalesce(F.concat(F.lit("+"), F.col("part").cast("string")), F.lit(""))
    given = leaves.select(
        name.alias("part"), "key", F.col("leaf").alias("digest"), F.coalesce("shown", "leaf").alias("shown")
    )
    placed = dense_positions(given, ["part"], ["key", "digest", "shown"]).withColumnRenamed("group_size", "size")
    rows = _tree(materialize(placed))
    # The parts' roots are the leaves of one more tree.
    subroots = rows[-1].select(F.lit("").alias("part"), F.col("part").alias("name"), "digest")
    placed = dense_positions(subroots, ["part"], ["name"]).withColumnRenamed("group_size", "size")
    parts = _tree(materialize(placed))
    top = _ways(parts[:-1], parts[-1].select("part", "pos", F.array().cast(PATH).alias("path")))
    named = parts[0].select("pos", "name").join(top.select("pos", "path"), "pos")
    top = _ways(rows[1:-1], named.select(F.col("name").alias("part"), F.lit(0).cast("long").alias("pos"), "path"))
    found = _blocks(rows[0]).cogroup(top.groupBy("part", "pos")).applyInArrow(
        _proofs,
        f"part string, key {key}, digest string, shown string, subroot string, root string, proof array<string>, folded_root string",
    )
    part = F.when(F.col("part") != "", F.substr("part", F.lit(2))).alias("part")
    return found.select(part, "key", F.col("digest").alias("leaf"), "shown", "subroot", "root", "proof", "folded_root")
