"""Jobs over the raw recipe drops (``recipe_feed``: one row per received line).

Loading: ``ingest_feed`` types valid lines against the declared record schema
and appends them to a Parquet recipe table, and appends invalid lines with a
reason to a quarantine table.  Both appends skip files already present in
their target, so rerunning over the same drops adds nothing twice (a drop
file's lines arrive together).

Merging: ``upsert_recipes`` keeps one current record per recipe id from the
stored table and the typed drops, stored as a new table version that a view
is switched to atomically.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from larder.functions.difficulty import difficulty
from larder.functions.times import utc_date, utc_date_start
from larder.operators.upsert import ARRIVAL, merge_records, newest_per_key
from larder.plans.catalog import refresh_materialized
from larder.session import scratch_path
from larder.sources.recipe_feed import (
    FEED_RECORD_SCHEMA,
    quarantined_lines,
    top_level_fields,
    typed_records,
)
from larder.sources.tables import append_parquet, read_table

RECORD_FIELDS = list(FEED_RECORD_SCHEMA.fieldNames())  # recipe_id, ten text fields, ts
MERGE_FIELDS = [f for f in RECORD_FIELDS if f != "recipe_id"]


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "recipe_feed")


def _files_in(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path).select("file_name").distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _append_new_files(spark: SparkSession, rows: DataFrame, path: str) -> None:
    done = _files_in(spark, path)
    if done is not None:
        rows = rows.join(done, "file_name", "left_anti")
    append_parquet(rows, path)


def ingest_feed(spark: SparkSession, lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Append valid drop lines to ``table`` and invalid ones to ``quarantine``.

    Files already in a target are skipped, so a rerun adds nothing twice.
    Returns the recipe table read back.
    """
    _append_new_files(spark, typed_records(lines), table)
    _append_new_files(spark, quarantined_lines(lines), quarantine)
    return spark.read.parquet(table)


def recipe_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed recipe rows from the valid drop lines, appended to a Parquet table."""
    root = scratch_path(spark, "recipe-feed-ingest")
    table, quarantine = posixpath.join(root, "recipes"), posixpath.join(root, "quarantine")
    return ingest_feed(spark, _feed(spark, folder), table, quarantine)


def recipe_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that cannot be loaded, with the first reason that applies."""
    return quarantined_lines(_feed(spark, folder))


def recipe_feed_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per top-level field and JSON value type, over lines that are JSON objects."""
    fields = top_level_fields(_feed(spark, folder))
    return fields.groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("lines"))


def recipe_feed_replay_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The first delivery of each distinct line text (by arrival, file, line)."""
    feed = _feed(spark, folder)
    first = newest_per_key(
        feed,
        key="line",
        order=["arrived_at", "file_name", "line_no"],
        columns=["file_name", "line_no", "arrived_at"],
        first=True,
    )
    return first.select("file_name", "line_no", "line", "arrived_at")


def loaded_records(recipes: DataFrame) -> DataFrame:
    """The stored recipe table as merge candidates; the merge keeps one of identical copies."""
    return recipes.select(*RECORD_FIELDS).withColumn("origin", F.lit("loaded"))


def upsert_recipes(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Current record per recipe id from stored rows and the typed drops."""
    return merge_records(stored, typed_records(lines), key="recipe_id", fields=MERGE_FIELDS)


def recipe_feed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The recipe table with the drops merged in, stored as a new version."""
    merged = upsert_recipes(loaded_records(read_table(spark, folder, "recipes")), _feed(spark, folder))
    stored = refresh_materialized(spark, merged, scratch_path(spark, "recipe-feed-upsert"), "recipes_current")
    return stored.drop(*ARRIVAL)


def upsert_changes(recipes: DataFrame, lines: DataFrame) -> DataFrame:
    """What merging the drops line by line, in order of arrival, changes: one row per change.

    A record replaces its id's current one unless that has a greater ``ts``.
    The current record is thus the greatest by time, then arrival, of all
    earlier ones: a running maximum.  Records equal to the current one change
    nothing.
    """
    loaded = newest_per_key(loaded_records(recipes), "recipe_id", ["ts"], [*MERGE_FIELDS, "origin"])
    records = loaded.unionByName(typed_records(lines).withColumn("origin", F.lit("feed")), allowMissingColumns=True)
    arrival = Window.partitionBy("recipe_id").orderBy(*[F.col(c).asc_nulls_first() for c in ARRIVAL])
    record = F.struct(*MERGE_FIELDS)
    ranked = F.struct("ts", *ARRIVAL, record.alias("record"))
    earlier = arrival.rowsBetween(Window.unboundedPreceding, -1)
    merged = records.select("*", record.alias("new"), F.max(ranked).over(earlier)["record"].alias("old"))
    replaces = F.col("old").isNull() | (F.col("new.ts") >= F.col("old.ts"))
    changes = merged.where((F.col("origin") == "feed") & replaces & ~F.col("new").eqNullSafe(F.col("old")))
    sides = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("ts", "prepTime", "cookTime") for side in ("old", "new")]
    flat = changes.select("recipe_id", "file_name", "line_no", "arrived_at", *sides)
    old = F.when(F.col("old_ts").isNotNull(), difficulty("old_cookTime", "old_prepTime"))
    return flat.withColumns({"old_difficulty": old, "new_difficulty": difficulty("new_cookTime", "new_prepTime")})


def record_upsert_changes(spark: SparkSession, recipes: DataFrame, lines: DataFrame, trail: str) -> DataFrame:
    """Add the changes that ``trail`` lacks to it; merging the same drops again adds none."""
    _append_new_files(spark, upsert_changes(recipes, lines), trail)
    return spark.read.parquet(trail)


def feed_upsert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every change a recipe went through as the drops were merged, with old and new values."""
    recipes, lines = read_table(spark, folder, "recipes"), _feed(spark, folder)
    return record_upsert_changes(spark, recipes, lines, scratch_path(spark, "upsert-history"))


def recipe_difficulty_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Recipes whose unit-reading label changes when the drops are merged in."""
    recipes = read_table(spark, folder, "recipes")
    stored = loaded_records(recipes)
    old = newest_per_key(stored, "recipe_id", ["ts"], columns=["prepTime", "cookTime"])
    new = upsert_recipes(stored, _feed(spark, folder)).select("recipe_id", "prepTime", "cookTime")
    old = old.select("recipe_id", difficulty("cookTime", "prepTime").alias("old_difficulty"))
    new = new.select("recipe_id", difficulty("cookTime", "prepTime").alias("new_difficulty"))
    both = old.join(new, "recipe_id", "inner")
    return both.where(F.col("old_difficulty") != F.col("new_difficulty"))


def recipe_feed_late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Drop files first seen two or more days after the day their folder names."""
    feed = _feed(spark, folder)
    files = feed.groupBy("file_name").agg(
        F.min("arrived_at").alias("first_arrival"), F.count(F.lit(1)).alias("lines")
    )
    segment = F.split_part(F.col("file_name"), F.lit("/"), F.lit(2))
    day = F.when(segment.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(segment, "yyyy-MM-dd"))
    files = files.withColumn("folder_day", day).where(F.col("folder_day").isNotNull())
    late = files.where(F.col("first_arrival") >= utc_date_start(F.date_add("folder_day", 2)))
    return late.select(
        "file_name",
        "folder_day",
        "first_arrival",
        "lines",
        F.datediff(utc_date("first_arrival"), F.col("folder_day")).alias("delay_days"),
    )


# ---------------------------------------------------------------------------
# DuckDB SQL for the reports whose rows SQL can state, over the tables
# registered as views under their names; tests compare both.

_DUCK_REASON = """CASE
  WHEN NOT coalesce(json_valid(line), false) OR json_type(line) <> 'OBJECT' THEN 'malformed'
  WHEN coalesce(json_type(line, '$._id') <> 'OBJECT', true)
    OR coalesce(json_type(line, '$._id."$oid"') <> 'VARCHAR', true)
    OR json_extract_string(line, '$._id."$oid"') = '' THEN 'missing_id'
  WHEN coalesce(json_type(line, '$.ts."$date"') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'missing_ts'
END"""

UNLOADABLE_LINES_SQL = f"""
SELECT file_name, line_no, line, reason FROM (SELECT *, {_DUCK_REASON} AS reason FROM recipe_feed)
WHERE reason IS NOT NULL
"""

FIRST_DELIVERY_PER_LINE_SQL = """
SELECT file_name, line_no, line, arrived_at FROM (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY arrived_at, file_name, line_no) AS k FROM recipe_feed)
WHERE k = 1
"""

LATE_DROP_FILES_SQL = """
WITH f AS (
  SELECT file_name, min(arrived_at) AS first_arrival, count(*) AS lines,
    CASE WHEN regexp_matches(split_part(file_name, '/', 2), '^\\d{4}-\\d{2}-\\d{2}$')
      THEN TRY_CAST(split_part(file_name, '/', 2) AS DATE) END AS folder_day
  FROM recipe_feed GROUP BY file_name)
SELECT file_name, folder_day, first_arrival, lines,
  CAST(CAST(timezone('UTC', first_arrival) AS DATE) - folder_day AS INTEGER) AS delay_days
FROM f WHERE folder_day IS NOT NULL AND first_arrival >= CAST(folder_day + 2 AS TIMESTAMP) AT TIME ZONE 'UTC'
"""
