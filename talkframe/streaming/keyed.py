"""A table with the current row of each key, kept up to date by upserts.

Rows lie in a fixed number of buckets by a hash of their key.  An upsert rewrites only the buckets in which
a row changes, in a new folder, and then records which folder each bucket is read from.  Readers see the
table before or after an upsert.  Applying the same rows again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkframe.operators.places import fetched, place
from talkframe.session import SMALL_ROW_GROUPS, materialize, new_run_id

STATE = "number long, buckets int, folders map<int,string>"


class KeyedTable:
    """The row with the greatest ``order`` for each ``key``, stored below ``path``.

    ``buckets`` counts for a new table; choose it so that one of them is quickly rewritten.  Rows with equal
    key and order are taken for copies.  Only one job may write at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str], order: str, buckets: int = 32):
        self.spark, self.path, self.schema, self.key, self.order, self.buckets = spark, path, schema, list(key), order, buckets

    def state(self) -> tuple[int, int, dict[int, str]]:
        """(number of the last upsert, number of buckets, the folder of each bucket)."""
        try:
            states = self.spark.read.schema(STATE).parquet(f"{self.path}/states/*")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return 0, self.buckets, {}
        last = states.agg(F.max_by(F.struct("number", "buckets", "folders"), "number").alias("s")).first().s
        return last.number, last.buckets, last.folders

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """The current rows, or those of some buckets."""
        folders = self.state()[2]
        paths = [f"{self.path}/rows/{folders[b]}/bucket={b}" for b in sorted(folders) if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def upsert(self, rows: DataFrame) -> list[int]:
        """Put in the rows that are newer than the stored ones; returns the buckets rewritten."""
        number, n_buckets, folders = self.state()
        given = materialize(rows.select(self.schema.names))
        newest = given.select(*self.key, self.order, *place()).groupBy(*self.key)
        newest = newest.agg(F.max(F.struct(self.order, "file", "row")).alias("_n")).select(*self.key, "_n.*")
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(n_buckets)).cast("int")
        newest = materialize(newest.withColumn("bucket", bucket))
        # At most as many numbers as there are buckets.
        met = [r.bucket for r in newest.select("bucket").distinct().collect()]
        stored = self.read(met).select(*self.key, F.col(self.order).alias("_stored"))
        newer = F.col("_stored").isNull() | (F.col(self.order) > F.col("_stored"))
        changed = materialize(newest.join(stored, self.key, "left").where(newer).drop("_stored"))
        touched = sorted(r.bucket for r in changed.select("bucket").distinct().collect())
        if not touched:
            return []
        replaced = changed.select(*self.key).hint("shuffle_hash")
        kept = self.read(touched).join(replaced, self.key, "left_anti").withColumn("bucket", bucket)
        wide = [c for c in self.schema.names if c not in (*self.key, self.order)]
        new = fetched(changed, given, *wide)
        run = new_run_id()
        both = kept.unionByName(new).hint("rebalance", "bucket")
        both.write.options(**SMALL_ROW_GROUPS).partitionBy("bucket").parquet(f"{self.path}/rows/{run}")
        now = (number + 1, n_buckets, folders | dict.fromkeys(touched, run))
        self.spark.createDataFrame([now], STATE).coalesce(1).write.parquet(f"{self.path}/states/{run}")
        return touched
