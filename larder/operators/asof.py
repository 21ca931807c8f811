"""As-of join: each row with the newest version that was known at its time.

Rows and versions of one key are sorted together.  Only common keys, which would fill
a task, are split by UTC day: what was known before a day began is worked out from one
version a day and joins the day as its first version, so every day is complete by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.common_keys import split_common_keys


def join_as_of(
    rows: DataFrame, versions: DataFrame, on: list[str], time: str, version_time: str, values: list[str], found_time: str | None = None
) -> DataFrame:
    """``rows`` with the ``values`` of the newest version whose time is not after theirs.

    ``found_time`` names the version's time in the result (default ``version_time``).
    Of versions at the same time the one with the greatest ``values`` counts, in which
    NULL is least.  Every row stays, repeated ones too: without a version by then, or
    without a time, the added columns are NULL.  NULL keys match each other.  Both
    inputs are read several times, so ``rows`` that are costly to make should be materialised.
    """
    found = F.struct(F.col(version_time).alias("__time"), F.struct(*values).alias("__values"))
    known = versions.where(F.col(version_time).isNotNull()).select(*on, F.col(version_time).alias("__time"), found.alias("__found"))
    asked = rows.select("*", F.col(time).alias("__time"), F.lit(True).alias("__asked"))
    together = split_common_keys(asked.unionByName(known, allowMissingColumns=True), on, "__time")

    days = together.where(F.col("__common")).groupBy(*on, "__day").agg(F.max("__found").alias("__found"))
    earlier = Window.partitionBy(*on).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(*on, "__day", F.last("__found", ignorenulls=True).over(earlier).alias("__found"))
    before = before.where(F.col("__found").isNotNull()).withColumn("__time", F.col("__found.__time"))

    together = together.unionByName(before, allowMissingColumns=True)
    so_far = Window.partitionBy(*on, "__day").orderBy("__time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    newest = together.withColumn("__found", F.max("__found").over(so_far)).where(F.col("__asked"))
    return newest.select(
        *rows.columns,
        F.col("__found.__time").alias(found_time or version_time),
        *[F.col("__found.__values")[value].alias(value) for value in values],
    )
