"""Joins that broadcast a side only when its measured size allows."""

from __future__ import annotations

from pyspark.sql import functions as F

from larder.operators.joins import bounded, join_bounded, value_bytes


def test_sizes_of_values_of_any_type(spark):
    schema = "a long, b string, c array<string>, d struct<x:int,y:string>, e map<string,int>, `f.g` double"
    df = spark.createDataFrame(
        [(1, "é" * 10, ["ab", None], (1, "xyz"), {"k": 1}, 0.5), (None, None, None, None, None, None)], schema
    )
    got = [tuple(r) for r in df.select(*[value_bytes(df[f"`{f.name}`"], f.dataType) for f in df.schema.fields]).collect()]
    assert got[0] == (16, 36, 50, 51, 65, 16)
    assert got[1] == (16, 16, 16, 48, 32, 16)


def test_a_side_beyond_the_bound_is_not_broadcast(spark):
    big = spark.range(50).select((F.col("id") % 7).alias("k"), "id")
    small = spark.range(5).select(F.col("id").alias("k"), F.repeat(F.lit("x"), 1000).alias("text"))
    assert [bounded(small, size)[1] for size in (4_000, 6_000)] == [False, True]
    assert bounded(small.limit(0))[1]
    both = [sorted(map(tuple, join_bounded(big, small, ["k"], max_bytes=size).collect()), key=str) for size in (4_000, 6_000)]
    assert both[0] == both[1] and len(both[0]) == 50
