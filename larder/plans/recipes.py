"""Reports over the loaded recipe table: duplicates, validation, time profiles.

Every function takes ``(spark, folder)`` and reads ``recipes`` from the
folder of Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.difficulty import total_minutes
from larder.functions.durations import duration_shape, unit_minutes
from larder.functions.text import ingredient_lines, strip_space, words
from larder.operators.components import connected_components, star_edges
from larder.operators.joins import join_bounded, materialise
from larder.operators.similarity import similar_pairs
from larder.operators.sketches import grouped_distinct_estimates
from larder.operators.upsert import newest_per_key
from larder.sources.tables import read_table

# Width of a total-time histogram bucket, in minutes.
BUCKET_MINUTES = 15
# Number of recipes in the longest-recipes report.
TOP_K = 100


def _recipes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "recipes")


def recipe_latest_record(spark: SparkSession, folder: str) -> DataFrame:
    """The newest crawl of each page url (greatest ts, then greatest recipe_id)."""
    rows = _recipes(spark, folder).where(F.col("url").isNotNull())
    latest = newest_per_key(rows, "url", ["ts", "recipe_id"], columns=["recipe_id", "ts", "prepTime", "cookTime"])
    return latest.select("url", "recipe_id", "ts", "prepTime", "cookTime")


def recipe_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each record loaded more than once (all columns equal)."""
    return _recipes(spark, folder).distinct()


# Validation rules, in report order.
VALIDATION_RULES = ("ingredients_missing", "name_missing", "prep_unreadable", "cook_unreadable")


def recipe_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Records failing any rule the difficulty job depends on, with the rules failed."""
    recipes = _recipes(spark, folder).select("recipe_id", "name", "ingredients", "prepTime", "cookTime")
    checks = {
        "ingredients_missing": F.coalesce(strip_space("ingredients") == "", F.lit(True)),
        "name_missing": F.coalesce(strip_space("name") == "", F.lit(True)),
        "prep_unreadable": unit_minutes("prepTime").isNull(),
        "cook_unreadable": unit_minutes("cookTime").isNull(),
    }
    failures = F.filter(
        F.array(*[F.when(checks[rule], F.lit(rule)) for rule in VALIDATION_RULES]), lambda r: r.isNotNull()
    )
    return recipes.select("recipe_id", failures.alias("failures")).where(F.size("failures") > 0)


def recipe_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the same dish: components of ids linked by a shared url or image."""
    recipes = _recipes(spark, folder).select("recipe_id", "url", "image")
    edges = star_edges(recipes, "recipe_id", "url").unionByName(star_edges(recipes, "recipe_id", "image"))
    labels = connected_components(recipes.select("recipe_id"), edges, node="recipe_id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    out = join_bounded(labels, sizes, ["component"], how="inner")
    return out.select("recipe_id", F.col("component").alias("group_id"), "group_size")


def duration_shape_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per duration column and text shape (digit runs shown as 9)."""
    recipes = _recipes(spark, folder).select("prepTime", "cookTime")
    shapes = recipes.select(
        F.inline(
            F.array(
                F.struct(F.lit("prepTime").alias("column_name"), duration_shape("prepTime").alias("shape")),
                F.struct(F.lit("cookTime").alias("column_name"), duration_shape("cookTime").alias("shape")),
            )
        )
    )
    return shapes.groupBy("column_name", "shape").agg(F.count(F.lit(1)).alias("rows"))


def longest_recipes_top_k(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Recipes ranked by total minutes, every row with rank <= ``k`` (ties at the cut included).

    The cut is found with a bounded top-k (each task keeps its ``k``
    largest), then only rows at or above it are ranked.
    """
    rows = (
        _recipes(spark, folder)
        .select("recipe_id", "name", "prepTime", "cookTime")
        .distinct()
        .select("recipe_id", "name", total_minutes().alias("total_minutes"))
        .where(F.col("total_minutes").isNotNull())
    )
    rows = materialise(rows)
    top = rows.select("total_minutes").orderBy(F.col("total_minutes").desc()).limit(k).agg(F.min("total_minutes"))
    cut = top.first()[0]
    if cut is None:
        return rows.limit(0).withColumn("rank", F.lit(None).cast("int"))
    head = rows.where(F.col("total_minutes") >= F.lit(cut))
    ranked = head.withColumn("rank", F.rank().over(Window.orderBy(F.col("total_minutes").desc())).cast("int"))
    return ranked.where(F.col("rank") <= k)


def total_time_histogram(spark: SparkSession, folder: str, width: int = BUCKET_MINUTES) -> DataFrame:
    """Rows per 15-minute bucket of total time; unreadable totals in a NULL bucket."""
    totals = _recipes(spark, folder).select(total_minutes().alias("t"))
    bucket = (F.floor(F.col("t") / F.lit(width)) * F.lit(width)).cast("double")
    return totals.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("recipes"))


def approx_total_time_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of total minutes (rank error 1/accuracy)."""
    totals = _recipes(spark, folder).select(total_minutes().alias("t")).where(F.col("t").isNotNull())
    q = F.percentile_approx("t", [0.5, 0.9, 0.99], accuracy)
    return totals.agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_distinct_recipes_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct recipe ids and page urls per source, exact for small sources."""
    recipes = _recipes(spark, folder).select("source", "recipe_id", "url")
    return grouped_distinct_estimates(recipes, "source", {"recipes": "recipe_id", "pages": "url"})


def approx_top_ingredient_words(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Words of ingredient text occurring in more than ``share`` of all word occurrences.

    Counts are combined inside each task before the shuffle, so frequent
    words cost one partial count per task; the counts reported are exact,
    which is within any tolerance asked of them.
    """
    recipes = _recipes(spark, folder).where(F.col("ingredients").isNotNull())
    counts = recipes.select(F.explode(words("ingredients")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = materialise(counts)
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") > F.lit(share * total)).select("word", F.col("n").cast("double").alias("approx_count"))


def near_duplicate_recipes(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Pairs of recipe ids whose sets of ingredient lines have Jaccard >= ``threshold``.

    Lines are split at line feeds, trimmed and lower-cased, blanks dropped;
    recipes with no lines are skipped.  Candidates come from MinHash banding
    and are verified exactly, so every pair reported is truly similar.
    """
    texts = _recipes(spark, folder).select("recipe_id", "ingredients").distinct()
    sets = texts.groupBy("recipe_id").agg(
        F.array_distinct(F.flatten(F.collect_list(ingredient_lines("ingredients")))).alias("lines")
    )
    return similar_pairs(sets, "recipe_id", "lines", threshold)


# ---------------------------------------------------------------------------
# DuckDB SQL for the reports whose rows SQL can state, over the tables
# registered as views under their names; tests compare both.


def _duck_minutes(text: str) -> str:
    from larder.plans.difficulty import _duck_unit_minutes

    return _duck_unit_minutes(text)


NEWEST_CRAWL_PER_URL_SQL = """
SELECT url, recipe_id, ts, prepTime, cookTime FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY ts DESC, recipe_id DESC) AS k
  FROM recipes WHERE url IS NOT NULL)
WHERE k = 1
"""

DISTINCT_RECIPE_ROWS_SQL = "SELECT DISTINCT * FROM recipes"

RECIPE_RULE_FAILURES_SQL = rf"""
SELECT recipe_id, failures FROM (
  SELECT recipe_id, list_filter([
      CASE WHEN ingredients IS NULL OR regexp_replace(ingredients, '^\s+|\s+$', '', 'g') = '' THEN 'ingredients_missing' END,
      CASE WHEN name IS NULL OR regexp_replace(name, '^\s+|\s+$', '', 'g') = '' THEN 'name_missing' END,
      CASE WHEN {_duck_minutes('prepTime')} IS NULL THEN 'prep_unreadable' END,
      CASE WHEN {_duck_minutes('cookTime')} IS NULL THEN 'cook_unreadable' END], lambda x: x IS NOT NULL) AS failures
  FROM recipes)
WHERE len(failures) > 0
"""

DURATION_SHAPES_SQL = """
SELECT column_name, shape, count(*) AS "rows" FROM (
  SELECT 'prepTime' AS column_name, regexp_replace(prepTime, '[0-9]+', '9', 'g') AS shape FROM recipes
  UNION ALL
  SELECT 'cookTime', regexp_replace(cookTime, '[0-9]+', '9', 'g') FROM recipes)
GROUP BY column_name, shape
"""

LONGEST_100_RECIPES_SQL = f"""
SELECT recipe_id, name, total_minutes, rank FROM (
  SELECT *, CAST(rank() OVER (ORDER BY total_minutes DESC) AS INTEGER) AS rank FROM (
    SELECT recipe_id, name, {_duck_minutes('prepTime')} + {_duck_minutes('cookTime')} AS total_minutes
    FROM (SELECT DISTINCT recipe_id, name, prepTime, cookTime FROM recipes))
  WHERE total_minutes IS NOT NULL)
WHERE rank <= 100
"""

TOTAL_TIME_BUCKETS_SQL = f"""
SELECT CAST(floor(t / 15) * 15 AS DOUBLE) AS bucket_start, count(*) AS recipes FROM (
  SELECT {_duck_minutes('prepTime')} + {_duck_minutes('cookTime')} AS t FROM recipes)
GROUP BY 1
"""
