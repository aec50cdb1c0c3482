"""Upserts into a keyed table: what they keep, and how little they rewrite."""

from __future__ import annotations

import random

from talkframe.operators.places import PLACE, place
from talkframe.session import scratch_path
from talkframe.streaming.keyed import KeyedTable

SCHEMA = "name string, part long, landed_at long, text string"


def test_upserts_keep_the_latest_row(spark):
    pick, latest = random.Random(1), {}
    schema = spark.createDataFrame([], SCHEMA).schema
    table = KeyedTable(spark, scratch_path(spark, "keyed"), schema, ["name", "part"], "landed_at", buckets=5)
    assert table.read().collect() == []
    for size in (60, 40, 1):
        rows = []
        for _ in range(size):
            name, part, at = pick.choice("abcdefgh"), pick.randrange(5), pick.randrange(50)
            rows.append((name, part, at, f"{name} {part} {at}"))
        rows += rows[:3]  # deliveries that arrive twice
        for row in rows:
            latest[row[:2]] = max(latest.get(row[:2], row), row)
        before = table.state()[2]
        touched = table.upsert(spark.createDataFrame(rows, SCHEMA))
        after = table.state()[2]
        assert {b for b in after if before.get(b) != after[b]} == set(touched)
        assert sorted(map(tuple, table.read().collect())) == sorted(latest.values())
        assert size > 1 or len(touched) <= 1
        # The same rows again, as after a restart, rewrite nothing.
        assert table.upsert(spark.createDataFrame(rows, SCHEMA)) == []
    again = KeyedTable(spark, table.path, schema, ["name", "part"], "landed_at", buckets=9)
    assert again.state()[1] == 5
    assert again.upsert(spark.createDataFrame([("new", 1, 1, "")], SCHEMA))
    assert again.read().count() == len(latest) + 1


def test_rows_have_places(spark):
    path = scratch_path(spark, "places")
    spark.range(10).coalesce(1).write.parquet(path)
    found = spark.read.parquet(path).select("id", *place()).collect()
    assert [r["row"] for r in found] == [r["id"] for r in found]
    assert len({r[PLACE[0]] for r in found}) == 1
