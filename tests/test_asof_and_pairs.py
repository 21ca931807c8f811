"""The as-of join, pair counts and the price index on small rows, against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from larder.operators.asof import join_as_of
from larder.plans.ingredients import ingredient_price_index
from larder.plans.matching import count_pairs

from .compare import normalise

START = dt.datetime(2024, 1, 30, 23, 0, tzinfo=dt.timezone.utc)


def _moment(rng: random.Random, days: int) -> dt.datetime | None:
    return None if rng.random() < 0.05 else START + dt.timedelta(hours=rng.randrange(24 * days))


def test_as_of_join_equals_brute_force(spark):
    rng = random.Random(3)
    keys = ["salt"] * 6 + ["dill", "rice", None]
    versions = [(rng.choice(keys[:7]), _moment(rng, 9), rng.choice([None, 1.0, 2.0, 3.0])) for _ in range(300)]
    rows = [(k % 90, rng.choice(keys), _moment(rng, 12), 9.5) for k in range(400)]
    left = spark.createDataFrame(rows, "id int, name string, at timestamp, price double").withColumnRenamed("price", "paid")
    right = spark.createDataFrame(versions, "name string, at timestamp, price double")

    def expected(row):
        _, name, at, _ = row
        known = [(t, p if p is not None else -1) for n, t, p in versions if n == name and t is not None and at is not None and t <= at]
        time, price = max(known, default=(None, None))
        return (*row, time, None if price == -1 else price)

    got = join_as_of(left, right, ["name"], "at", "at", ["price"], found_time="since")
    assert got.columns == ["id", "name", "at", "paid", "since", "price"]
    assert normalise(got.collect()) == normalise(map(expected, rows))

    # Versions after the last row change nothing, and without versions every row stays.
    later = right.union(spark.createDataFrame([("salt", START + dt.timedelta(days=99), 7.0)], right.schema))
    assert normalise(join_as_of(left, later, ["name"], "at", "at", ["price"], "since").collect()) == normalise(got.collect())
    assert join_as_of(left, right.limit(0), ["name"], "at", "at", ["price"], "since").where("since IS NULL").count() == 400


def test_as_of_join_deals_out_all_rows_once(spark):
    rows = spark.range(90).selectExpr("concat('herb ', id % 30) AS name", "timestamp_seconds(id * 40000) AS at", "id AS price")
    plan = join_as_of(rows, rows, ["name"], "at", "at", ["price"], "since")._jdf.queryExecution().executedPlan().toString()
    # Once all rows, and twice the days of common keys: to sum them up and to put them in order.
    assert plan.count("Exchange hashpartitioning") == 3


def test_pairs_of_large_and_repeated_sets(spark):
    rng = random.Random(5)
    sets = [(sorted(rng.sample(range(400), size)), times) for size, times in [(0, 3), (1, 2), (2, 5), (64, 1), (65, 2), (300, 7), (300, 1)]]
    expected = Counter()
    for members, times in sets:
        for pair in itertools.combinations(members, 2):
            expected[pair] += times
    got = count_pairs(spark.createDataFrame(sets, "members array<int>, times long"), "members", "times").collect()
    assert {(r.a, r.b): r.together for r in got} == expected


def test_price_index_ignores_copies_and_a_common_factor(spark, odd, tmp_path):
    index = normalise(ingredient_price_index(spark, odd).collect())
    rows = spark.read.parquet(f"{odd}/ingredient.parquet")
    rows.union(rows).withColumn("price", F.col("price") * 4).write.parquet(str(tmp_path / "ingredient.parquet"))
    assert normalise(ingredient_price_index(spark, str(tmp_path)).collect()) == index


def test_price_index_carries_prices_over_gaps(spark, tmp_path):
    # Made-up prices: dill has none in February, rice appears in March.
    rows = [("salt", 1, 1.0), ("dill", 1, 2.0), ("salt", 2, 2.0), ("dill", 3, 8.0), ("rice", 3, 5.0), ("rice", 5, 10.0)]
    rows = [(k, name, price, dt.datetime(2024, month, 15, tzinfo=dt.timezone.utc), 0) for k, (name, month, price) in enumerate(rows)]
    table = spark.createDataFrame(rows, "id_ingredient long, ingredient_name string, price double, timestamp1 timestamp, deleted int")
    table.write.parquet(str(tmp_path / "ingredient.parquet"))
    got = {r.month.month: (r.names, round(r.price_index, 6)) for r in ingredient_price_index(spark, str(tmp_path)).collect()}
    second, third = 100 * 2**0.5, 100 * 2**0.5 * 4**0.5
    assert got == {1: (2, 100.0), 2: (2, round(second, 6)), 3: (3, round(third, 6)), 5: (3, round(third * 2 ** (1 / 3), 6))}
