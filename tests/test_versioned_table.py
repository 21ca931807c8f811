"""The table in parts that streaming jobs keep."""

from __future__ import annotations

from pyspark.sql import functions as F

from larder.streaming.versioned import merge_batch, read_current

SCHEMA = "day string, n long"


def _add(current, changes):
    return current.unionByName(changes).groupBy("day").agg(F.sum("n").alias("n"))


def test_a_batch_rewrites_only_the_parts_it_touches(spark, tmp_path):
    root = str(tmp_path / "table")
    assert read_current(spark, root, SCHEMA).isEmpty()

    def merge(rows, batch_id):
        merge_batch(spark.createDataFrame(rows, SCHEMA), root, batch_id, SCHEMA, F.col("day"), _add)

    merge([("monday", 1), ("tuesday", 2)], 0)
    first = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    for _ in range(2):  # the second run replays the batch after a failure
        merge([("tuesday", 10)], 1)
        rows = {r.day: r.n for r in read_current(spark, root, SCHEMA).collect()}
        assert rows == {"monday": 1, "tuesday": 12}
    assert {p: p.stat().st_mtime_ns for p in first} == first
    assert [p.name for p in (tmp_path / "table" / "version=000000000001").glob("part=*")] == ["part=tuesday"]
    merge([], 2)
    assert read_current(spark, root, SCHEMA).count() == 2
