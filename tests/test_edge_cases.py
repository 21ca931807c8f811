"""Lines, tables and prices at the edges of what the jobs accept."""

from __future__ import annotations

import json
import os
import time

import pytest
from pyspark.sql import functions as F
from larder.plans.catalog import register_table
from larder.plans.ingredients import ingredient_price_anomalies
from larder.sources.recipe_feed import parse_feed_lines, typed_records

# Made-up lines: one good record, and lines that only begin like one.
GOOD = '{"_id": {"$oid": "a1"}, "ts": {"$date": 1000}, "name": "Stew", "ingredients": "beef"}'
NOT_ONE_OBJECT = [GOOD + " junk", GOOD + GOOD, GOOD + ', "end"', "{'name': 'Stew'}", "[]", "null", "", "{not json"]


def test_values_that_are_no_strings_keep_their_json_text(spark):
    line = GOOD.replace('"beef"', '["a", null]').replace('"Stew"', '{"z": 1, "a": [true]}')
    row = parse_feed_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert (row["name"], row.ingredients) == ('{"z":1,"a":[true]}', '["a",null]')


def test_a_line_is_parsed_once(spark):
    lines = spark.createDataFrame([("f", 1, GOOD, None)], "file_name string, line_no int, line string, arrived_at timestamp")
    plan = typed_records(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(") == 1 and plan.count("from_json(") == 1


def test_a_time_out_of_range_is_no_time(spark):
    line = GOOD.replace("1000", "9223372036854775807")
    row = parse_feed_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert (row.valid, row.reason) == (False, "missing_ts")


def test_equal_prices_are_no_anomalies(spark, tmp_path):
    rows = spark.range(10).select(
        F.col("id").alias("id_ingredient"), F.lit("dill").alias("ingredient_name"), F.lit(0.1).alias("price"),
        F.current_timestamp().alias("timestamp1"), F.lit(0).alias("deleted"), F.current_timestamp().alias("loaded_at"),
    )
    rows.write.parquet(str(tmp_path / "ingredient.parquet"))
    assert ingredient_price_anomalies(spark, str(tmp_path)).count() == 0


def test_a_table_made_elsewhere_is_left_alone(spark, tmp_path):
    spark.range(3).write.mode("overwrite").saveAsTable("somebodys_prices")
    with pytest.raises(ValueError, match="made elsewhere"):
        register_table(spark, "somebodys_prices", str(tmp_path))
    assert spark.table("somebodys_prices").count() == 3
