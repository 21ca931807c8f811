"""Next month's price of every ingredient, from its live price history.

Prices are read on a logarithmic scale as a level that changes slowly plus a part
that returns every year.  The yearly part is what all ingredients have in common in
a calendar month, and as much of an ingredient's own deviation as its years of
history support.  Everything is an aggregation over one row for each name and month,
so a name with very many versions costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import utc_date
from larder.operators.joins import join_bounded, materialise
from larder.operators.versions import KEY, TIME, live_rows
from larder.sources.tables import read_table

HALF_LIFE = 12.0  # months after which a price counts half as much for the level
OWN_SEASON_FROM = 4.0  # years of history at which half of a name's own yearly pattern is believed


def monthly_prices(versions: DataFrame) -> DataFrame:
    """Mean logarithmic price (``log_price``) and last ``price`` of each name and month with live prices above 0."""
    rows = live_rows(versions).where(F.col(KEY).isNotNull() & F.col(TIME).isNotNull() & (F.col("price") > 0))
    return rows.groupBy(KEY, F.trunc(utc_date(TIME), "month").alias("month")).agg(
        F.avg(F.ln("price")).alias("log_price"), F.max(F.struct(TIME, "price"))["price"].alias("price")
    )


def forecast_prices(months: DataFrame, month: Column, half_life: float = HALF_LIFE) -> DataFrame:
    """The expected price of each name in ``month``, from the ``months`` before it.

    Columns: the name, ``month``, ``expected_price``, ``last_price`` and ``months``
    (how many have prices).  Names without an earlier price have no row.
    """
    past = months.where(F.col("month") < month).withColumn("season", F.month("month"))
    usual = past.groupBy(KEY).agg(F.avg("log_price").alias("usual"))
    past = materialise(join_bounded(past, usual, [KEY], how="inner").withColumn("off", F.col("log_price") - F.col("usual")))
    common = past.groupBy("season").agg(F.avg("off").alias("common"))  # twelve rows
    past = past.join(F.broadcast(common), "season")
    own = past.groupBy(KEY, "season").agg((F.sum(F.col("off") - F.col("common")) / (F.count(F.lit(1)) + F.lit(OWN_SEASON_FROM))).alias("own"))
    past = past.join(own, [KEY, "season"])

    yearly = F.col("common") + F.col("own")
    weight = F.pow(F.lit(0.5), F.months_between(month, "month") / half_life)
    levels = past.groupBy(KEY).agg(
        (F.sum(weight * (F.col("log_price") - yearly)) / F.sum(weight)).alias("level"),
        F.coalesce(F.max(F.when(F.col("season") == F.month(month), yearly)), F.lit(0.0)).alias("yearly"),
        F.max_by("price", "month").alias("last_price"),
        F.count(F.lit(1)).alias("months"),
    )
    expected = F.exp(F.col("level") + F.col("yearly"))
    return levels.select(KEY, month.alias("month"), expected.alias("expected_price"), "last_price", "months")


def ingredient_price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The price that each ingredient is expected to have in the month after the newest one on record."""
    months = materialise(monthly_prices(read_table(spark, folder, "ingredient")))
    newest = months.agg(F.max("month")).first()[0]
    return forecast_prices(months, F.add_months(F.lit(newest).cast("date"), 1))
