"""Running sums within ordered groups that stay parallel when one group is huge.

A window ``partitionBy(group).orderBy(order)`` sends a whole group to one task.
When one folder holds a third of all recordings that task becomes the job.
Instead the rows are range-partitioned on (group, order) into contiguous
blocks; each block computes local running sums, the per-block totals (one row
per block and group, so at most blocks + groups rows) get their own running
sum, and that block offset is joined back.  Every step is bounded by the block
size, not by the group size.

The bounds of a range partitioning come from a sample, so two partitionings of
the same rows may cut them differently.  The blocks are therefore written once,
each row with its block number, and both branches read that table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkframe.session import materialize


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    values: dict[str, Column],
    num_blocks: int | None = None,
) -> DataFrame:
    """Add, for every name in ``values``, a column ``<name>_before`` holding the
    sum of that value over the rows of the same group that sort strictly before
    this row by ``order``, and ``<name>_total`` holding the group total.

    (group, order) must identify rows; an empty ``group`` makes one group of all
    rows.  The result does not depend on how the rows are cut into blocks."""
    spark = df.sparkSession
    if num_blocks is None:
        num_blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = list(values)
    with_values = df.select("*", *[v.alias(f"_v_{n}") for n, v in values.items()])
    blocked = materialize(
        with_values.repartitionByRange(num_blocks, *_cols(group), *_cols(order)).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    earlier = (
        Window.partitionBy("_block", *group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = blocked.select(
        "*", *[F.coalesce(F.sum(f"_v_{n}").over(earlier), F.lit(0)).alias(f"_loc_{n}") for n in names]
    )
    block_totals = blocked.groupBy("_block", *group).agg(
        *[F.sum(f"_v_{n}").alias(f"_blk_{n}") for n in names]
    )
    earlier_blocks = (
        Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    whole_group = Window.partitionBy(*group)
    block_offsets = block_totals.select(
        "_block",
        *group,
        *[F.coalesce(F.sum(f"_blk_{n}").over(earlier_blocks), F.lit(0)).alias(f"_off_{n}") for n in names],
        *[F.sum(f"_blk_{n}").over(whole_group).alias(f"_tot_{n}") for n in names],
    )
    same = [local[c].eqNullSafe(block_offsets[c]) for c in group]
    joined = local.join(block_offsets, [local["_block"] == block_offsets["_block"], *same])
    out = joined.select(
        *[local[c] for c in df.columns],
        *[(F.col(f"_loc_{n}") + F.col(f"_off_{n}")).alias(f"{n}_before") for n in names],
        *[F.col(f"_tot_{n}").alias(f"{n}_total") for n in names],
    )
    return out


def dense_positions(
    df: DataFrame, group: Sequence[str], order: Sequence[str], num_blocks: int | None = None
) -> DataFrame:
    """0-based position ``pos`` of each row within its group by ``order`` and the
    group size ``group_size``; (group, order) must identify rows."""
    out = running_totals(df, group, order, {"_n": F.lit(1).cast("long")}, num_blocks)
    return out.withColumnRenamed("_n_before", "pos").withColumnRenamed("_n_total", "group_size")
