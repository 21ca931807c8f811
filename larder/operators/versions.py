"""Operators over a versioned table with soft deletes.

The ingredient price table holds one row per version of a key
(``ingredient_name``): a time (``timestamp1``), a price, and a ``deleted``
flag where 0 means live.  Keys group as stored (case and spaces matter) and
a NULL key is one group of its own.

Scale notes.  A single key may hold a large share of all rows (``salt``).
Operators that only need per-key summaries are plain aggregations, which
Spark combines inside each task before the shuffle, so a hot key costs one
partial row per task.  Top-1-per-key uses ``rank() = 1``, for which Spark
places a ``WindowGroupLimit`` on both sides of the shuffle: only each task's
newest rows of a key travel.  Ranks and next times, which every row needs,
take the rows through one shuffle: a window sees most keys whole and only
common ones day by day, with one row a day that carries what the other days
add.  Price changes are worked out on the distinct (key, time) pairs, split by
UTC day: windows run per (key, day), and a small per-(key, day) table carries
what crosses day boundaries.  A hot key is so spread over as many tasks as it
has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.times import utc_date
from larder.operators.common_keys import split_common_keys
from larder.operators.joins import join_bounded

KEY = "ingredient_name"
TIME = "timestamp1"
FLAG = "deleted"


def live_rows(df: DataFrame, flag: str = FLAG) -> DataFrame:
    """Rows whose delete flag is 0; NULL and 1 are not live."""
    return df.where(F.col(flag) == 0)


def _newest_first(key: str, time: str) -> Window:
    return Window.partitionBy(key).orderBy(F.col(time).desc_nulls_last())


def latest_versions(df: DataFrame, key: str = KEY, time: str = TIME) -> DataFrame:
    """Every row whose time equals its key's greatest time, ties included.

    NULL times sort after every time, so they are kept only for keys whose
    rows all have a NULL time.  Planned as ``rank() = 1``; Spark limits each
    key to its top rows before and after the shuffle.
    """
    ranked = df.withColumn("__rank", F.rank().over(_newest_first(key, time)))
    return ranked.where(F.col("__rank") == 1).drop("__rank")


def latest_live_versions(df: DataFrame, key: str = KEY, time: str = TIME, flag: str = FLAG) -> DataFrame:
    """The latest-ingredients rule: drop deleted rows, then the newest per key.

    Output columns: id, key, price, the time renamed ``timestamp``, flag.
    """
    latest = latest_versions(live_rows(df, flag), key, time)
    return latest.select("id_ingredient", key, "price", F.col(time).alias("timestamp"), flag)


def latest_as_of(df: DataFrame, moment: Column, key: str = KEY, time: str = TIME, flag: str = FLAG) -> DataFrame:
    """The newest live rows per key among those with a time at or before ``moment``."""
    past = live_rows(df, flag).where(F.col(time).isNotNull() & (F.col(time) <= moment))
    latest = latest_versions(past, key, time)
    return latest.select("id_ingredient", key, "price", F.col(time).alias("timestamp"), flag)


def with_version_rank(df: DataFrame, key: str = KEY, time: str = TIME, name: str = "version_rank") -> DataFrame:
    """Append ``1 + rows of the same key with a strictly greater time``.

    Ties share a rank and leave a gap (1, 1, 3); NULL times are older than
    every time and tie with each other.  Days of a common key are ranked one by
    one; each gets one row more, which brings the number of rows on later days.
    """
    rows = split_common_keys(df, [key], time)
    days = rows.where(F.col("__common")).groupBy(key, "__day").agg(F.count(F.lit(1)).alias("__on_day"))
    later_days = Window.partitionBy(key).orderBy(F.col("__day").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later = days.select(key, "__day", F.coalesce(F.sum("__on_day").over(later_days), F.lit(0)).alias("__later"))

    newest_first = Window.partitionBy(key, "__day").orderBy(F.col(time).desc_nulls_last())
    whole_day = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The added rows have no time, so they come last and raise no other row's rank.
    rank = F.rank().over(newest_first) + F.coalesce(F.max("__later").over(whole_day), F.lit(0))
    ranked = rows.unionByName(later, allowMissingColumns=True).withColumn(name, rank.cast("int"))
    return ranked.where(F.col("__later").isNull()).drop("__common", "__day", "__later")


def with_next_time(df: DataFrame, key: str = KEY, time: str = TIME, name: str = "next_time") -> DataFrame:
    """Append the smallest time of the same key strictly greater than the row's.

    Rows with a NULL time get NULL.  Days of a common key are looked through one
    by one; each gets one row more, at the first time of the key's next day.
    """
    rows = split_common_keys(df, [key], time)
    days = rows.where(F.col("__common") & F.col("__day").isNotNull()).groupBy(key, "__day").agg(F.min(time).alias(time))
    next_day = F.lead(time).over(Window.partitionBy(key).orderBy("__day"))
    following = days.withColumn(time, next_day).where(F.col(time).isNotNull()).withColumn("__added", F.lit(True))

    # Newest first, so that all later times have been seen when a row's turn comes.
    later = Window.partitionBy(key, "__day").orderBy(F.unix_micros(time).desc()).rangeBetween(Window.unboundedPreceding, -1)
    next_time = F.when(F.col(time).isNotNull(), F.min(time).over(later))
    found = rows.unionByName(following, allowMissingColumns=True).withColumn(name, next_time)
    return found.where(F.col("__added").isNull()).drop("__common", "__day", "__added")


def price_changes(df: DataFrame, key: str = KEY, time: str = TIME, price: str = "price") -> DataFrame:
    """Consecutive distinct times of a key whose price differs.

    The price at a time is the greatest price among the key's rows at it.
    Split by UTC day: the previous price is the one before within the day,
    else the last price of the key's previous day with rows.
    """
    at_time = df.groupBy(key, time).agg(F.max(price).alias("new_price")).withColumn("__day", utc_date(time))
    in_day = Window.partitionBy(key, "__day").orderBy(F.col(time))
    with_previous = at_time.withColumn("__prev_in_day", F.lag("new_price").over(in_day)).withColumn(
        "__has_prev_in_day", F.lag(time).over(in_day).isNotNull()
    )
    lasts = at_time.groupBy(key, "__day").agg(F.max_by("new_price", time).alias("__last"))
    previous_day = Window.partitionBy(key).orderBy("__day")
    lasts = lasts.select(
        key,
        "__day",
        F.lag("__last").over(previous_day).alias("__prev_day_price"),
        F.lag("__day").over(previous_day).isNotNull().alias("__has_prev_day"),
    )
    steps = join_bounded(with_previous, lasts, [key, "__day"], how="inner", null_safe=True)
    steps = steps.withColumn(
        "old_price", F.when(F.col("__has_prev_in_day"), F.col("__prev_in_day")).otherwise(F.col("__prev_day_price"))
    ).withColumn("__first", ~F.col("__has_prev_in_day") & ~F.col("__has_prev_day"))
    changed = steps.where(~F.col("__first") & (F.col("old_price") != F.col("new_price")))
    return changed.select(
        key,
        F.col(time).alias("changed_at"),
        "old_price",
        "new_price",
        (F.col("new_price") - F.col("old_price")).alias("change"),
    )
