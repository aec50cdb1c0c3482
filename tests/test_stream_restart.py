"""Streams stopped and restarted while deliveries keep landing give the same
final state as one uninterrupted run and as the batch queries."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from talkframe.plans import ingest
from talkframe.streaming import deliveries
from tests.conftest import data_dir

STREAMS = {
    "transcript_stream_ingest": deliveries.transcript_stream_ingest,
    "stream_validate_deliveries": deliveries.stream_validate_deliveries,
    "stream_delivery_windows": deliveries.stream_delivery_windows,
    "stream_category_counts": deliveries.stream_category_counts,
}


def ordered(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def landed(spark):
    """The odd transcripts cut into three drops in an order unrelated to landing
    time, so corrected versions may land before the versions they replace."""
    rows = spark.read.parquet(os.path.join(data_dir("odd"), "transcripts.parquet"))
    part = F.pmod(F.xxhash64("file_name", "landed_at", F.length("xml")), F.lit(3))
    drops = [rows.where(part == i) for i in range(3)]
    assert all(d.count() > 0 for d in drops)
    drops[2] = drops[2].unionByName(drops[0])  # the first drop arrives again in a later batch
    return rows, drops


def test_restart_matches_single_run(spark, landed):
    rows, drops = landed
    restarted = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    single = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = os.path.join(restarted, "transcripts.parquet")

    drops[0].write.mode("append").parquet(target)
    for run in STREAMS.values():
        run(spark, restarted).collect()
    for d in drops[1:]:
        d.write.mode("append").parquet(target)
    after_restart = {name: ordered(run(spark, restarted)) for name, run in STREAMS.items()}

    rows.write.parquet(os.path.join(single, "transcripts.parquet"))
    once = {name: ordered(run(spark, single)) for name, run in STREAMS.items()}
    assert after_restart == once

    # A rerun with nothing new changes nothing.
    assert {name: ordered(run(spark, restarted)) for name, run in STREAMS.items()} == after_restart

    # The current-version table equals the batch reduction.
    batch = ingest.latest_transcripts(spark, single).drop("versions")
    assert after_restart["transcript_stream_ingest"] == ordered(batch)
