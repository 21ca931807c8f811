"""Duration readings and difficulty labels on hand-traced inputs."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.functions.difficulty import difficulty
from larder.functions.durations import duration_shape, positional_hours, unit_minutes
from larder.functions.sql_functions import register_functions

# (text, unit minutes, positional hours)
DURATIONS = [
    ("PT10M", 10, 0.17),
    ("PT90M", 90, 1.5),
    ("PT2H", 120, 2),
    ("PT1H10M", 70, 1.17),
    ("PT1H5M", 65, 1.08),
    ("P1D", 1440, 24),
    ("P1DT2H", 1560, 26),
    ("P1DT30M", 1470, 24.5),
    ("P1DT2H30M", 1590, 26.5),
    ("P1DT12H30M", 2190, 25.5),
    ("P10D", 14400, 24),
    ("PT100H5M", 6005, 10.08),
    ("PT1H120M", 180, 1.33),
    ("PT0D0H40M", 40, None),
    ("P0Y0M0DT0H35M0.000S", 35, 0),
    ("PT10M30S", 10, None),
    ("PT45S", 0, None),
    ("PT", 0, None),
    ("", 0, None),
    ("pt10m", 0, None),
    ("P1W", 0, None),
    ("PT10M ", 10, None),
    (None, None, None),
    ("PTM", None, None),
    ("PT1HM", None, 1.02),
    ("PT1.5H", 900, 15),
    ("PT10-15M", 1015, 16.92),
    ("-PT10M", 10, 0.17),
    ("P1M", 1, 0.02),
    ("P1Y2M3D", 177120, 24),
    # Full-width digits are not ASCII digits.
    ("PT１０M", None, None),
]

# (cookTime, prepTime, unit label, positional label)
PAIRS = [
    ("PT10M", "PT10M", "Easy", "Easy"),
    ("PT1H10M", "PT10M", "Hard", "Hard"),
    ("PT0H10M", "PT10M", "Easy", "Easy"),
    ("PT30M", "PT30M", "Medium", "Medium"),
    ("PT0D0H40M", "PT10M", "Medium", "Unknown"),
    ("PT19M", "PT10M", "Easy", "Easy"),
    ("PT20M", "PT10M", "Medium", "Medium"),
    ("PT1H", "PT1M", "Hard", "Hard"),
    ("PT2H", None, "Unknown", "Unknown"),
    ("PT2H", "", "Hard", "Unknown"),
    ("", "", "Easy", "Unknown"),
    ("PTM", "PT10M", "Unknown", "Unknown"),
]


def test_duration_readings(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DURATIONS], "t string")
    rows = df.select("t", unit_minutes("t").alias("u"), positional_hours("t").alias("p")).collect()
    for (text, unit, positional), row in zip(DURATIONS, rows):
        assert row.t == text
        assert row.u == (None if unit is None else float(unit)), text
        if positional is None:
            assert row.p is None, text
        else:
            assert row.p == pytest.approx(positional, abs=1e-9), text


def test_sql_function_matches_dataframe_api(spark):
    register_functions(spark)
    df = spark.createDataFrame([p[:2] for p in PAIRS], "cookTime string, prepTime string")
    df.createOrReplaceTempView("pairs")
    by_sql = spark.sql("SELECT difficulty(cookTime, prepTime) AS d, difficulty(prepTime, cookTime) AS s FROM pairs")
    for pair, row in zip(PAIRS, by_sql.collect()):
        assert row.d == pair[2]
        assert row.s == pair[2]


def test_shape_values(spark):
    df = spark.createDataFrame([("PT1H10M",), ("P0Y0M0DT0H35M0.000S",), (None,)], "t string")
    got = [r.s for r in df.select(duration_shape("t").alias("s")).collect()]
    assert got == ["PT9H9M", "P9Y9M9DT9H9M9.9S", None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 400), st.integers(0, 99), st.integers(0, 999)), min_size=1, max_size=20))
def test_unit_reading_is_linear(spark, parts):
    # For non-negative integers, PdDThHmM reads as 1440 d + 60 h + m minutes.
    texts = [(f"P{d}DT{h}H{m}M", 1440 * d + 60 * h + m) for d, h, m in parts]
    df = spark.createDataFrame(texts, "t string, expected long")
    bad = df.where(unit_minutes("t") != F.col("expected").cast("double")).count()
    assert bad == 0


def test_label_is_never_null(spark):
    df = spark.createDataFrame([(t, u) for t, _, _ in DURATIONS for u, _, _ in DURATIONS], "c string, p string")
    for grammar in ("unit", "positional"):
        assert df.where(difficulty("c", "p", grammar).isNull()).count() == 0
