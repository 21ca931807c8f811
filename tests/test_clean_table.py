"""The analysts' recipe table against SQL, and its dates on every accepted and odd form."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.plans.clean_table import CLEAN_RECIPES_SQL, published_date, recipe_clean_table

from .compare import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, tmp_path, scale):
    folder, target = f"{data_dir}/{scale}", str(tmp_path / "clean")
    recipe_clean_table(spark, folder, target)
    assert_same_rows(recipe_clean_table(spark, folder, target), CLEAN_RECIPES_SQL, folder)


def test_dates(spark):
    day = dt.date(2019, 7, 7)
    dates = {
        "2019-07-07": day, " 2019-07-07T18:30:00\n": day, "07/12/2019": dt.date(2019, 12, 7), "July 07, 2019": day, "2020-02-29": dt.date(2020, 2, 29),
        "2019-02-29": None, "2019-07-07T24:00:00": None, "2019-07-07 18:30:00": None, "31/04/2019": None, "12/13/2019": None, "Jul 07, 2019": None,
        "July 7, 2019": None, "july 07, 2019": None, "July 32, 2019": None, "2019": None, "": None, "7 July 2019": None, "2019-7-7": None, None: None,
    }
    rows = spark.createDataFrame([(t,) for t in dates], "t string").select("t", published_date(F.col("t")).alias("d")).collect()
    assert {r.t: r.d for r in rows} == dates
