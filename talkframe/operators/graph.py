"""Connected components of links between nodes, and of members that share containers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkframe.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of the links between columns ``a`` and ``b``; the component
    is its least node.

    Alternates two steps.  First every node hands its least neighbour to its larger neighbours,
    then to its smaller ones.  Both keep the components whole, and the links become stars around the
    least nodes after a number of rounds that grows with the logarithm of the longest chain."""
    u, v = F.col("u"), F.col("v")
    stars = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    state = None
    while True:
        both = stars.unionByName(stars.select(v.alias("u"), u.alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
        outward = both.join(least, "u").where(v > u).select(v.alias("u"), F.col("least").alias("v")).distinct()
        least = outward.groupBy("u").agg(F.min("v").alias("least"))
        inward = outward.join(least, "u").where(v != F.col("least")).select(v.alias("u"), F.col("least").alias("v"))
        stars = materialize(inward.unionByName(least.select("u", F.col("least").alias("v"))).distinct())
        before, state = state, stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
    roots = stars.select(v.alias("node"), v.alias("component")).distinct()
    return stars.select(u.alias("node"), v.alias("component")).unionByName(roots)


def member_components(
    edges: DataFrame, scope: Sequence[str], container: str, member: str
) -> DataFrame:
    """Per (scope, member): label = least member of its connected component,
    size = number of members in it.  ``edges`` holds (scope, container, member),
    none of them null.

    Every member is linked with the least member of its container, so a
    container of n members gives n links."""
    e = materialize(edges.select(*scope, container, member).distinct())
    least = e.groupBy(*scope, container).agg(F.min(member).alias("_least"))
    links = e.join(least, [*scope, container]).select(
        F.struct(*scope, F.col(member).alias("member")).alias("a"),
        F.struct(*scope, F.col("_least").alias("member")).alias("b"),
    )
    found = connected_components(links, "a", "b")
    nodes = e.select(F.struct(*scope, F.col(member).alias("member")).alias("node")).distinct()
    labels = materialize(
        nodes.join(found, "node", "left").select(
            *[F.col(f"node.{c}").alias(c) for c in scope],
            F.col("node.member").alias(member),
            F.coalesce("component.member", "node.member").alias("label"),
        )
    )
    sizes = labels.groupBy(*scope, "label").agg(F.count("*").alias("size"))
    return labels.join(sizes, [*scope, "label"])
