"""Running sums over many blocks against a plain window."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from talkframe.operators.graph import connected_components
from talkframe.operators.prefix import running_totals


def test_running_totals_match_a_window_on_a_hot_folder(spark):
    rows = spark.range(0, 30_000, numPartitions=7).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("f"), F.col("id") % 400)).alias("folder"),
        F.sha1(F.col("id").cast("string")).alias("name"),
        (F.xxhash64("id") % 1000).alias("size"),
    )
    order = Window.partitionBy("folder").orderBy("name")
    earlier = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("size").over(Window.partitionBy("folder"))
    expected = rows.select("folder", "name", earlier.alias("size_before"), total.alias("size_total"))
    found = running_totals(rows, ["folder"], ["name"], {"size": F.col("size")}, 16).drop("size")
    assert found.count() == 30_000
    assert found.exceptAll(expected).isEmpty()


def test_components_of_a_long_chain_and_a_ring(spark):
    chain = [(k, k + 1) for k in range(300)]
    ring = [(1000 + k, 1000 + (k + 1) % 7) for k in range(7)] + [(5000, 5000)]
    links = spark.createDataFrame(chain + ring, "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {k: 0 for k in range(301)} | {1000 + k: 1000 for k in range(7)}
