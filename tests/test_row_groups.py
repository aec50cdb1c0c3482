"""Stored tables can be read in small pieces."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from talkframe.session import materialize


def test_stored_text_is_read_in_small_groups(spark):
    # 600 made-up texts of 64,000 letters that hardly shrink when packed.
    letters = F.transform(F.sequence(F.lit(1), F.lit(1000)), lambda i: F.sha2(F.concat_ws("-", "id", i), 256))
    texts = materialize(spark.range(600, numPartitions=1).select(F.array_join(letters, "").alias("text")))
    sizes = []
    for path in texts.inputFiles():
        for part in glob.glob(path.removeprefix("file://")):
            meta = pq.ParquetFile(part).metadata
            sizes += [meta.row_group(i).total_byte_size for i in range(meta.num_row_groups)]
    assert sum(sizes) > 38e6
    assert max(sizes) < 25e6
