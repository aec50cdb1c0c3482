"""Choose rows by their narrow columns, then fetch the wide ones from where the rows are stored.

Documents are then moved once at most, and never sorted or compared to find the ones that count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACE = ["file", "row"]


def place() -> tuple[Column, Column]:
    """The file of a row of a stored table, and its position there."""
    return F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")


def fetched(picked: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """``picked`` rows, which have a place in the stored ``table``, with more columns of it."""
    stored = table.select(*columns, *place())
    kept = [c for c in picked.columns if c not in PLACE]
    return stored.join(picked.hint("shuffle_hash"), PLACE).select(*kept, *columns)
