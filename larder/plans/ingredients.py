"""Reports over the versioned ingredient price table.

Every function takes ``(spark, folder)``, reads ``ingredient`` from the
folder of Parquet tables and returns a DataFrame.  Live rows have
``deleted = 0``; names group as stored (case and spaces matter) and a NULL
name is one group.  Per-name summaries are aggregations combined inside each
task before the shuffle, so a name holding a large share of all rows costs
one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.text import strip_space
from larder.functions.times import days_since_epoch, hours_between, utc_date, utc_moment
from larder.operators.joins import join_bounded
from larder.operators.versions import (
    KEY,
    TIME,
    latest_as_of,
    latest_live_versions,
    live_rows,
    price_changes,
    with_next_time,
    with_version_rank,
)
from larder.plans.catalog import CASE_FOLDED_VIEW_SQL, create_latest_ingredients_view, refresh_materialized, register_table
from larder.session import scratch_path
from larder.sources.tables import read_table, table_path

# Default moment of the as-of view: 2023-01-01 00:00 UTC.
DEFAULT_AS_OF = (2023, 1, 1)
# Moments compared by the snapshot difference: 2024-01-01 and 2024-07-01, 00:00 UTC.
SNAPSHOT_MOMENTS = ((2024, 1, 1), (2024, 7, 1))


def _ingredient(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ingredient")


def latest_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    """The newest live versions per name, through the persistent view
    ``latest_ingredients`` over a catalog table of the folder's files."""
    register_table(spark, "larder_ingredient", table_path(folder, "ingredient"))
    return create_latest_ingredients_view(spark, source="larder_ingredient", name="latest_ingredients")


def latest_ingredients_case_folded(spark: SparkSession, folder: str) -> DataFrame:
    """The newest live versions with case and outer white space of names ignored,
    through the persistent view ``latest_ingredients_case_folded``."""
    register_table(spark, "larder_ingredient", table_path(folder, "ingredient"))
    name = "latest_ingredients_case_folded"
    return create_latest_ingredients_view(spark, "larder_ingredient", name, definition=CASE_FOLDED_VIEW_SQL)


def latest_ingredients_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The same rows as ``latest_ingredients`` through the DataFrame API."""
    return latest_live_versions(_ingredient(spark, folder))


def latest_ingredients_materialized(spark: SparkSession, folder: str) -> DataFrame:
    """The latest versions stored as a table, replaced whole and atomically on refresh."""
    root = scratch_path(spark, "latest-ingredients-stored")
    return refresh_materialized(
        spark, latest_live_versions(_ingredient(spark, folder)), root, "latest_ingredients_stored"
    )


def ingredient_version_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every live version with its rank per name, newest first, ties sharing a rank."""
    return with_version_rank(live_rows(_ingredient(spark, folder)))


def latest_ingredients_asof(spark: SparkSession, folder: str, moment=None) -> DataFrame:
    """The newest live versions per name as of ``moment`` (default 2023-01-01 UTC)."""
    return latest_as_of(_ingredient(spark, folder), moment if moment is not None else utc_moment(*DEFAULT_AS_OF))


def ingredient_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Live versions as validity intervals: valid until the name's next time."""
    rows = live_rows(_ingredient(spark, folder)).where(F.col(TIME).isNotNull())
    rows = rows.select(KEY, "id_ingredient", "price", TIME)
    with_next = with_next_time(rows, name="valid_to")
    return with_next.select(
        KEY,
        "id_ingredient",
        "price",
        F.col(TIME).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def ingredient_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Price changes between consecutive live times of each name."""
    rows = live_rows(_ingredient(spark, folder)).where(F.col(TIME).isNotNull() & F.col("price").isNotNull())
    return price_changes(rows.select(KEY, TIME, "price"))


def ingredient_deleted_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Names whose newest version is a deletion while an older live one shows."""
    rows = _ingredient(spark, folder).where(F.col(TIME).isNotNull())
    per_name = rows.groupBy(KEY).agg(
        F.max(F.when(F.col("deleted") == 0, F.col(TIME))).alias("last_live_at"),
        F.max(F.when(F.col("deleted") == 1, F.col(TIME))).alias("last_deleted_at"),
    )
    return per_name.where(
        F.col("last_live_at").isNotNull() & (F.col("last_deleted_at") > F.col("last_live_at"))
    )


def ingredient_vanished_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names with rows but no live version."""
    per_name = _ingredient(spark, folder).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(TIME).alias("last_seen"),
        F.count_if(F.col("deleted") == 0).alias("__live"),
    )
    return per_name.where(F.col("__live") == 0).drop("__live")


def ingredient_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per name: live versions with a price, lowest, highest and mean price, first and last time."""
    rows = live_rows(_ingredient(spark, folder)).where(F.col("price").isNotNull())
    return rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.min(TIME).alias("first_at"),
        F.max(TIME).alias("last_at"),
    )


def ingredient_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """A chained monthly index of all prices, 100 in the first month.

    A price holds until the name's next one, so only names with a new price in a
    month move the index; all others that had a price before count as unchanged.
    Nothing is stored for months in which a name has no version, and the chain
    itself runs over one row a month.
    """
    rows = live_rows(_ingredient(spark, folder)).where(F.col(KEY).isNotNull() & F.col(TIME).isNotNull() & (F.col("price") > 0))
    month = F.trunc(utc_date(TIME), "month").alias("month")
    last = rows.groupBy(KEY, month).agg(F.max(F.struct(TIME, "price"))["price"].alias("price"))
    previous = F.lag("price").over(Window.partitionBy(KEY).orderBy("month"))
    steps = last.select("month", F.ln(F.col("price") / previous).alias("step"))
    months = steps.groupBy("month").agg(F.coalesce(F.sum("step"), F.lit(0.0)).alias("moved"), F.count_if(F.col("step").isNull()).alias("new"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = months.withColumn("names", F.sum("new").over(so_far))
    months = months.withColumn("mean", F.coalesce(F.col("moved") / F.nullif(F.col("names") - F.col("new"), F.lit(0)), F.lit(0.0)))
    return months.select("month", "names", (F.exp(F.sum("mean").over(so_far)) * 100).alias("price_index"))


def ingredient_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded more than once (equal in all six columns), with their copies."""
    df = _ingredient(spark, folder)
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select("id_ingredient", KEY, TIME, "copies")


def ingredient_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Name keys (trimmed, lower-cased) that cover two or more stored names."""
    names = (
        _ingredient(spark, folder)
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("name_key", F.lower(strip_space(KEY)))
    )
    keys = names.groupBy("name_key").agg(
        F.sort_array(F.collect_list(KEY)).alias("variants"), F.sum("rows").alias("versions")
    )
    return keys.where(F.size("variants") >= 2)


def ingredient_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Versions loaded more than 24 hours after their time took effect."""
    rows = _ingredient(spark, folder).where(F.col(TIME).isNotNull())
    delay = hours_between("loaded_at", TIME)
    return rows.select("id_ingredient", KEY, TIME, "loaded_at", delay.alias("delay_hours")).where(
        F.col("delay_hours") > 24
    )


def latest_ingredients_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Names whose latest live ids differ between two moments."""
    df = _ingredient(spark, folder)
    first, second = (utc_moment(*m) for m in SNAPSHOT_MOMENTS)

    def ids_at(moment, name):
        latest = latest_as_of(df, moment)
        return latest.groupBy(KEY).agg(F.sort_array(F.collect_set("id_ingredient")).alias(name))

    old, new = ids_at(first, "old_ids"), ids_at(second, "new_ids")
    joined = old.join(new.withColumnRenamed(KEY, "__new_key"), old[KEY].eqNullSafe(F.col("__new_key")), "full")
    empty = F.array().cast("array<bigint>")
    out = joined.select(
        F.when(F.col("old_ids").isNotNull(), F.col(KEY)).otherwise(F.col("__new_key")).alias(KEY),
        F.when(F.col("old_ids").isNull(), F.lit("added"))
        .when(F.col("new_ids").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
        .alias("change"),
        F.coalesce("old_ids", empty).alias("old_ids"),
        F.coalesce("new_ids", empty).alias("new_ids"),
    )
    return out.where(F.col("old_ids") != F.col("new_ids"))


def ingredient_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares price line over time (days since 1970) per name."""
    rows = live_rows(_ingredient(spark, folder)).where(F.col("price").isNotNull() & F.col(TIME).isNotNull())
    points = rows.select(KEY, days_since_epoch(TIME).alias("x"), F.col("price").alias("y"))
    fits = points.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.regr_slope("y", "x").alias("slope_per_day"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.min("x").alias("__lo"),
        F.max("x").alias("__hi"),
    )
    return fits.where(F.col("__lo") < F.col("__hi")).drop("__lo", "__hi")


def ingredient_price_anomalies(spark: SparkSession, folder: str, min_versions: int = 10) -> DataFrame:
    """Live prices more than three population standard deviations from their name's mean."""
    rows = live_rows(_ingredient(spark, folder)).where(F.col("price").isNotNull())
    rows = rows.select("id_ingredient", KEY, "price")
    stats = rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("__n"), F.avg("price").alias("name_mean"), F.stddev_pop("price").alias("name_stddev"),
        (F.min("price") < F.max("price")).alias("__varied"),
    )
    # The mean of equal prices can be off by a rounding error, with a deviation of 0.
    stats = stats.where((F.col("__n") >= min_versions) & F.col("__varied")).drop("__n", "__varied")
    joined = join_bounded(rows, stats, [KEY], how="inner", null_safe=True)
    return joined.where(F.abs(F.col("price") - F.col("name_mean")) > 3 * F.col("name_stddev"))


def approx_price_median_by_name(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Exact live-version count and an approximate median price per name.

    ``percentile_approx`` keeps a mergeable quantile summary per name inside
    each task, so a hot name is summarised where it lies instead of being
    sorted in one place; its rank error is at most ``1 / accuracy``.
    """
    rows = live_rows(_ingredient(spark, folder)).where(F.col("price").isNotNull())
    return rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
    )


def approx_distinct_ingredient_names(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct names and ids, exact when a count is small."""
    from larder.operators.sketches import distinct_estimates

    return distinct_estimates(_ingredient(spark, folder), {"names": KEY, "ids": "id_ingredient"})


# ---------------------------------------------------------------------------
# The same reports as DuckDB SQL over the tables registered as views under
# their names; tests compare both.  Where a window form is used above, the SQL
# states the rule another way where it can (NOT EXISTS, correlated minimum).

_SAME_NAME = "b.ingredient_name IS NOT DISTINCT FROM a.ingredient_name"

NEWEST_LIVE_VERSIONS_SQL = f"""
SELECT id_ingredient, ingredient_name, price, timestamp1 AS "timestamp", deleted
FROM ingredient a
WHERE deleted = 0 AND NOT EXISTS (
  SELECT 1 FROM ingredient b
  WHERE b.deleted = 0 AND {_SAME_NAME}
    AND (b.timestamp1 > a.timestamp1 OR (a.timestamp1 IS NULL AND b.timestamp1 IS NOT NULL)))
"""

CASE_FOLDED_VERSIONS_SQL = r"""
SELECT name_key, id_ingredient, ingredient_name, price, timestamp1 AS "timestamp", deleted FROM (
  SELECT *, rank() OVER (PARTITION BY name_key ORDER BY timestamp1 DESC NULLS LAST) AS k
  FROM (SELECT *, lower(regexp_replace(ingredient_name, '^\s+|\s+$', '', 'g')) AS name_key FROM ingredient WHERE deleted = 0))
WHERE k = 1
"""

LIVE_VERSION_RANKS_SQL = f"""
SELECT a.*, CAST(1 + (SELECT count(*) FROM ingredient b WHERE b.deleted = 0 AND {_SAME_NAME}
    AND (b.timestamp1 > a.timestamp1 OR (a.timestamp1 IS NULL AND b.timestamp1 IS NOT NULL))) AS INTEGER) AS version_rank
FROM ingredient a WHERE deleted = 0
"""

NEWEST_LIVE_VERSIONS_AT_2023_SQL = """
SELECT id_ingredient, ingredient_name, price, timestamp1 AS "timestamp", deleted FROM (
  SELECT *, rank() OVER (PARTITION BY ingredient_name ORDER BY timestamp1 DESC) AS r
  FROM ingredient
  WHERE deleted = 0 AND timestamp1 IS NOT NULL AND timestamp1 <= TIMESTAMPTZ '2023-01-01 00:00:00+00')
WHERE r = 1
"""

PRICE_VALIDITY_INTERVALS_SQL = f"""
WITH a AS (SELECT * FROM ingredient WHERE deleted = 0 AND timestamp1 IS NOT NULL)
SELECT ingredient_name, id_ingredient, price, valid_from, valid_to, valid_to IS NULL AS is_current FROM (
  SELECT ingredient_name, id_ingredient, price, timestamp1 AS valid_from,
    (SELECT min(b.timestamp1) FROM a b WHERE {_SAME_NAME} AND b.timestamp1 > a.timestamp1) AS valid_to
  FROM a)
"""

PRICE_CHANGES_SQL = """
WITH t AS (
  SELECT ingredient_name, timestamp1, max(price) AS p FROM ingredient
  WHERE deleted = 0 AND timestamp1 IS NOT NULL AND price IS NOT NULL GROUP BY ingredient_name, timestamp1),
s AS (
  SELECT *, lag(p) OVER w AS old, row_number() OVER w AS k FROM t
  WINDOW w AS (PARTITION BY ingredient_name ORDER BY timestamp1))
SELECT ingredient_name, timestamp1 AS changed_at, old AS old_price, p AS new_price, p - old AS change
FROM s WHERE k > 1 AND p <> old
"""

DELETED_TAIL_NAMES_SQL = """
SELECT ingredient_name,
  max(timestamp1) FILTER (WHERE deleted = 0) AS last_live_at,
  max(timestamp1) FILTER (WHERE deleted = 1) AS last_deleted_at
FROM ingredient WHERE timestamp1 IS NOT NULL GROUP BY ingredient_name
HAVING max(timestamp1) FILTER (WHERE deleted = 0) IS NOT NULL
   AND max(timestamp1) FILTER (WHERE deleted = 1) > max(timestamp1) FILTER (WHERE deleted = 0)
"""

NAMES_WITHOUT_LIVE_VERSION_SQL = """
SELECT ingredient_name, count(*) AS versions, max(timestamp1) AS last_seen
FROM ingredient GROUP BY ingredient_name HAVING count(*) FILTER (WHERE deleted = 0) = 0
"""

LIVE_PRICE_SUMMARY_SQL = """
SELECT ingredient_name, count(*) AS versions, min(price) AS min_price, max(price) AS max_price,
  avg(price) AS avg_price, min(timestamp1) AS first_at, max(timestamp1) AS last_at
FROM ingredient WHERE deleted = 0 AND price IS NOT NULL GROUP BY ingredient_name
"""

REPEATED_ROWS_SQL = """
SELECT id_ingredient, ingredient_name, timestamp1, count(*) AS copies FROM ingredient
GROUP BY id_ingredient, ingredient_name, price, timestamp1, deleted, loaded_at HAVING count(*) > 1
"""

NAME_CASE_SPACE_VARIANTS_SQL = r"""
SELECT name_key, list_sort(list(DISTINCT ingredient_name)) AS variants, count(*) AS versions FROM (
  SELECT *, lower(regexp_replace(ingredient_name, '^\s+|\s+$', '', 'g')) AS name_key
  FROM ingredient WHERE ingredient_name IS NOT NULL)
GROUP BY name_key HAVING count(DISTINCT ingredient_name) >= 2
"""

LATE_LOADED_ROWS_SQL = """
SELECT id_ingredient, ingredient_name, timestamp1, loaded_at,
  (epoch_us(loaded_at) - epoch_us(timestamp1)) / 3600000000.0 AS delay_hours
FROM ingredient WHERE timestamp1 IS NOT NULL AND loaded_at > timestamp1 + INTERVAL 24 HOUR
"""


def _duck_ids_at(moment: str) -> str:
    return f"""(SELECT ingredient_name, list_sort(list(DISTINCT id_ingredient)) AS ids FROM (
      SELECT *, rank() OVER (PARTITION BY ingredient_name ORDER BY timestamp1 DESC) AS r FROM ingredient
      WHERE deleted = 0 AND timestamp1 IS NOT NULL AND timestamp1 <= TIMESTAMPTZ '{moment}')
    WHERE r = 1 GROUP BY ingredient_name)"""


LATEST_IDS_2024_DIFF_SQL = f"""
SELECT CASE WHEN o.ids IS NOT NULL THEN o.ingredient_name ELSE n.ingredient_name END AS ingredient_name,
  CASE WHEN o.ids IS NULL THEN 'added' WHEN n.ids IS NULL THEN 'removed' ELSE 'changed' END AS change,
  coalesce(o.ids, []::BIGINT[]) AS old_ids, coalesce(n.ids, []::BIGINT[]) AS new_ids
FROM {_duck_ids_at('2024-01-01 00:00:00+00')} o
FULL OUTER JOIN {_duck_ids_at('2024-07-01 00:00:00+00')} n
  ON o.ingredient_name IS NOT DISTINCT FROM n.ingredient_name
WHERE coalesce(o.ids, []::BIGINT[]) <> coalesce(n.ids, []::BIGINT[])
"""

PRICE_TREND_LINES_SQL = """
SELECT ingredient_name, count(*) AS versions, regr_slope(price, x) AS slope_per_day,
  regr_intercept(price, x) AS intercept
FROM (SELECT *, epoch_us(timestamp1) / 86400000000.0 AS x FROM ingredient
      WHERE deleted = 0 AND price IS NOT NULL AND timestamp1 IS NOT NULL)
GROUP BY ingredient_name HAVING min(x) < max(x)
"""

PRICE_OUTLIERS_SQL = """
WITH r AS (SELECT id_ingredient, ingredient_name, price FROM ingredient WHERE deleted = 0 AND price IS NOT NULL),
s AS (SELECT ingredient_name, avg(price) AS m, stddev_pop(price) AS sd FROM r
      GROUP BY ingredient_name HAVING count(*) >= 10)
SELECT r.id_ingredient, r.ingredient_name, r.price, s.m AS name_mean, s.sd AS name_stddev
FROM r JOIN s ON r.ingredient_name IS NOT DISTINCT FROM s.ingredient_name
WHERE abs(r.price - s.m) > 3 * s.sd
"""

CHAINED_PRICE_INDEX_SQL = """
WITH versions AS (SELECT ingredient_name AS name, timezone('UTC', timestamp1) AS since, max(price) AS price FROM ingredient
  WHERE deleted = 0 AND ingredient_name IS NOT NULL AND timestamp1 IS NOT NULL AND price > 0 GROUP BY ALL),
months AS (SELECT month, lag(month) OVER (ORDER BY month) AS before
  FROM (SELECT DISTINCT CAST(date_trunc('month', since) AS DATE) AS month FROM versions)),
held AS (SELECT month, name, arg_max(price, since) AS price FROM months JOIN versions ON since < month + INTERVAL 1 MONTH GROUP BY month, name),
steps AS (SELECT m.month, avg(ln(now.price / was.price)) AS step FROM months m
  JOIN held was ON was.month = m.before JOIN held now ON now.month = m.month AND now.name = was.name GROUP BY m.month)
SELECT m.month, (SELECT count(*) FROM held h WHERE h.month = m.month) AS names,
  100 * exp(coalesce(sum(s.step) OVER (ORDER BY m.month), 0)) AS price_index
FROM months m LEFT JOIN steps s ON s.month = m.month
"""
