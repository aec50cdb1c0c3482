"""Build requests: which options the next build of a folder applies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_requests(requests: DataFrame) -> DataFrame:
    """The request each folder's next build applies: the greatest requested_at,
    ties broken by the greater request_id.  A null clean_csv means false."""
    latest = requests.groupBy("folder").agg(
        F.max_by(
            F.struct("request_id", "requested_at", "copy_audio", "clean_csv", "file_limit"),
            F.struct("requested_at", "request_id"),
        ).alias("_r"),
        F.count("*").alias("n_requests"),
    )
    return latest.select(
        "folder",
        "_r.request_id",
        "_r.requested_at",
        "_r.copy_audio",
        F.coalesce(F.col("_r.clean_csv"), F.lit(False)).alias("clean_csv"),
        F.col("_r.file_limit").cast("int").alias("file_limit"),
        "n_requests",
    )
