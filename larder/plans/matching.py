"""Reports that match recipe ingredient text against keyword and catalogue tables.

The beef filter of the difficulty job generalised: search keywords from
``search_terms`` and ingredient names from the latest catalogue prices are
matched against every recipe's ingredient text (lower-cased substring, no
word boundary).  The few keywords are looked for next to the scan, the growing
catalogue with the joins of ``larder.operators.text_match``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.difficulty import difficulty
from larder.functions.ingredient_lines import with_line_parts
from larder.functions.text import strip_space
from larder.operators.asof import join_as_of
from larder.operators.joins import join_bounded, materialise
from larder.operators.text_link import MIN_COVERED, link_texts
from larder.operators.text_match import substring_matches, text_keys, with_text_key
from larder.operators.versions import KEY, TIME, latest_live_versions, live_rows
from larder.sources.tables import read_table

# Members of a set that are paired with as many others at once.
_RUN = 64


def _terms(spark: SparkSession, folder: str) -> DataFrame:
    terms = read_table(spark, folder, "search_terms")
    return terms.where(F.col("term").isNotNull() & (F.col("term") != ""))


def _with_terms(recipes: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per recipe row and keyword that its ingredient text mentions.

    The keyword table is a short, fixed list that every task looks through next
    to the scan, so no recipe text is shuffled.
    """
    lowered = recipes.withColumn("ingredients", F.lower("ingredients"))
    return lowered.join(F.broadcast(terms), F.col("ingredients").contains(F.lower("term")))


def term_difficulty_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Recipe rows per search keyword and unit-reading difficulty label."""
    recipes = read_table(spark, folder, "recipes")
    labelled = recipes.select("ingredients", difficulty("cookTime", "prepTime").alias("difficulty"))
    matches = _with_terms(labelled, _terms(spark, folder).select("term_id", "term"))
    return matches.groupBy("term_id", "term", "difficulty").agg(F.count(F.lit(1)).alias("recipes"))


def recipe_term_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Each (recipe id, search keyword) where some row of the recipe mentions the keyword."""
    recipes = read_table(spark, folder, "recipes").select("recipe_id", "ingredients")
    matches = _with_terms(recipes, _terms(spark, folder).select("term_id", "term", "category"))
    return matches.select("recipe_id", "term_id", "category").distinct()


def _catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Latest live catalogue names with a price: the greatest among a name's latest rows."""
    latest = latest_live_versions(read_table(spark, folder, "ingredient"))
    named = latest.where(F.col("ingredient_name").isNotNull() & F.col("price").isNotNull())
    return named.groupBy("ingredient_name").agg(F.max("price").alias("price"))


def _recipe_name_pairs(spark: SparkSession, folder: str, names: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Each recipe id (with its ``carried`` columns) and catalogue name that its text mentions, once."""
    recipes = read_table(spark, folder, "recipes").select("recipe_id", "ingredients", *carried)
    ids = with_text_key(recipes, "ingredients").where(F.col("t").isNotNull()).select("recipe_id", *carried, "h").distinct()
    matches = substring_matches(text_keys(recipes, "ingredients"), names, "ingredient_name", "ingredient_name")
    return ids.join(matches.select("h", "ingredient_name"), "h").select("recipe_id", "ingredient_name", *carried).distinct()


def recipe_cost_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Per recipe id: catalogue names its text mentions and the sum of their latest prices."""
    catalogue = materialise(_catalogue(spark, folder))
    pairs = _recipe_name_pairs(spark, folder, catalogue.select("ingredient_name"))
    priced = join_bounded(pairs, catalogue, ["ingredient_name"], how="inner")
    per_recipe = priced.groupBy("recipe_id").agg(
        F.count(F.lit(1)).cast("int").alias("matched_names"), F.sum("price").alias("estimated_cost")
    )
    ids = read_table(spark, folder, "recipes").select("recipe_id").distinct()
    out = ids.join(per_recipe, "recipe_id", "left")
    return out.select(
        "recipe_id",
        F.coalesce("matched_names", F.lit(0)).alias("matched_names"),
        F.coalesce("estimated_cost", F.lit(0.0)).alias("estimated_cost"),
    )


def ingredient_recipe_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Per current catalogue name: distinct recipe ids whose text mentions it (0 if none)."""
    latest = latest_live_versions(read_table(spark, folder, "ingredient"))
    names = materialise(latest.where(F.col("ingredient_name").isNotNull()).select("ingredient_name").distinct())
    pairs = _recipe_name_pairs(spark, folder, names)
    counts = pairs.groupBy("ingredient_name").agg(F.count(F.lit(1)).alias("recipes"))
    out = join_bounded(names, counts, ["ingredient_name"], how="left")
    return out.select("ingredient_name", F.coalesce("recipes", F.lit(0)).cast("bigint").alias("recipes"))


def ingredient_price_at_recipe_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalogue name that a recipe mentions, with its price when the recipe was crawled.

    The names are all that ever had a live version; one first priced after the
    crawl keeps its row, without a price.
    """
    versions = live_rows(read_table(spark, folder, "ingredient")).where(F.col(KEY).isNotNull() & F.col(TIME).isNotNull())
    names = materialise(versions.select(KEY).distinct())
    mentioned = materialise(_recipe_name_pairs(spark, folder, names, carried=("ts",)))
    return join_as_of(mentioned, versions, [KEY], "ts", TIME, ["price"], found_time="priced_at")


def count_pairs(sets: DataFrame, members: str, times: str) -> DataFrame:
    """How often two members share a set: columns ``a``, ``b`` (``a`` before ``b``) and ``together``.

    ``members`` is a sorted array without repeats, ``times`` how often the set occurs.
    Sets are cut into tiles of two short runs of members each, which are dealt out
    anew, so a set with very many members is spread over all tasks.
    """
    runs = F.ceil(F.size(members) / _RUN).cast("int")
    first = sets.select(members, times, runs.alias("runs"), F.explode(F.sequence(F.lit(1), runs)).alias("i"))
    tiles = first.select("*", F.explode(F.sequence("i", "runs")).alias("j"))
    run = {side: F.slice(members, (F.col(side) - 1) * _RUN + 1, _RUN).alias(f"run_{side}") for side in ("i", "j")}
    tiles = tiles.select("i", "j", times, *run.values()).repartition("run_i", "run_j")
    pairs = tiles.select(times, "run_j", F.explode("run_i").alias("a")).select(times, "a", F.explode("run_j").alias("b"))
    return pairs.where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.sum(times).alias("together"))


def ingredient_pairings(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue names that recipes use together, and how much more often than by chance (``lift``).

    Names are compared in lower case and without outer white space.
    """
    latest = latest_live_versions(read_table(spark, folder, "ingredient"))
    names = latest.select(F.lower(strip_space(KEY)).alias(KEY)).where(F.col(KEY) != "").distinct()
    # Numbers in the names' order stand for them while pairs are counted.
    names = materialise(names.orderBy(KEY).withColumn("name_id", F.monotonically_increasing_id()))
    mentions = join_bounded(_recipe_name_pairs(spark, folder, names.select(KEY)), names, [KEY], how="inner")
    sets = mentions.groupBy("recipe_id").agg(F.sort_array(F.collect_list("name_id")).alias("names"))
    sets = materialise(sets.groupBy("names").agg(F.count(F.lit(1)).alias("recipes")))

    single = sets.select("recipes", F.explode("names").alias("name_id")).groupBy("name_id").agg(F.sum("recipes").alias("recipes"))
    single = materialise(names.join(single, "name_id"))
    total = read_table(spark, folder, "recipes").select("recipe_id").distinct().count()
    pairs = count_pairs(sets, "names", "recipes")
    for side in ("a", "b"):
        named = single.select(F.col("name_id").alias(side), F.col(KEY).alias(f"name_{side}"), F.col("recipes").alias(f"recipes_{side}"))
        pairs = join_bounded(pairs, named, [side], how="inner")
    lift = F.col("together") * F.lit(float(total)) / (F.col("recipes_a").cast("double") * F.col("recipes_b"))
    return pairs.select("name_a", "name_b", F.col("together").alias("recipes"), "recipes_a", "recipes_b", lift.alias("lift"))


def link_ingredient_lines(lines: DataFrame, names: DataFrame, min_covered: float = MIN_COVERED) -> DataFrame:
    """``lines`` with ``quantity``, ``unit`` and ``item`` of each ``line``, and the catalogue name that the item means.

    Catalogue names tell varieties apart after a comma; items are compared with what
    stands before it, and the shortest variety stands for all.  A line without a
    likely name keeps its row with NULL.
    """
    kind = F.lower(strip_space(F.split_part(KEY, F.lit(","), F.lit(1))))
    kinds = names.where(F.col(KEY).isNotNull()).groupBy(kind.alias("kind")).agg(F.min(F.struct(F.length(KEY), KEY))[KEY].alias(KEY))
    kinds = materialise(kinds)
    parts = with_line_parts(lines)
    links = link_texts(parts, "item", kinds, "kind", min_covered)
    links = join_bounded(links, kinds, ["kind"], how="inner").select("item", KEY, F.round("covered", 6).alias("covered"))
    return join_bounded(parts, links, ["item"]).select(*parts.columns, KEY, "covered")


def ingredient_line_linking(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every recipe with its amount and the current catalogue ingredient that it most likely means."""
    recipes = read_table(spark, folder, "recipes").select("recipe_id", "ingredients").where(F.col("ingredients").isNotNull()).distinct()
    lines = recipes.select("recipe_id", F.posexplode(F.split(F.lower("ingredients"), r"\r?\n|; ")).alias("at", "line"))
    lines = lines.select("recipe_id", (F.col("at") + 1).alias("line_no"), strip_space("line").alias("line")).where(F.col("line") != "")
    return link_ingredient_lines(lines, latest_live_versions(read_table(spark, folder, "ingredient")))


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same rows with a plain nested-loop match, over the
# tables registered as views under their names; tests compare both.


def _duck_label() -> str:
    from larder.plans.difficulty import _duck_unit_label

    return _duck_unit_label("cookTime", "prepTime")


def _duck_latest() -> str:
    from larder.plans.ingredients import NEWEST_LIVE_VERSIONS_SQL

    return NEWEST_LIVE_VERSIONS_SQL


KEYWORD_LABEL_COUNTS_SQL = f"""
SELECT s.term_id, s.term, r.difficulty, count(*) AS recipes
FROM (SELECT *, {_duck_label()} AS difficulty FROM recipes WHERE ingredients IS NOT NULL) r
JOIN search_terms s ON s.term IS NOT NULL AND s.term <> '' AND contains(lower(r.ingredients), lower(s.term))
GROUP BY s.term_id, s.term, r.difficulty
"""

RECIPE_KEYWORDS_SQL = """
SELECT DISTINCT r.recipe_id, s.term_id, s.category
FROM recipes r JOIN search_terms s
  ON s.term IS NOT NULL AND s.term <> '' AND contains(lower(r.ingredients), lower(s.term))
"""

RECIPE_CATALOGUE_COST_SQL = f"""
WITH latest AS ({_duck_latest()}),
cat AS (SELECT ingredient_name, max(price) AS p FROM latest
        WHERE ingredient_name IS NOT NULL AND price IS NOT NULL GROUP BY ingredient_name),
m AS (SELECT DISTINCT r.recipe_id, c.ingredient_name, c.p FROM recipes r
      JOIN cat c ON contains(lower(r.ingredients), lower(c.ingredient_name)))
SELECT i.recipe_id, CAST(count(m.ingredient_name) AS INTEGER) AS matched_names,
  coalesce(sum(m.p), 0.0) AS estimated_cost
FROM (SELECT DISTINCT recipe_id FROM recipes) i LEFT JOIN m USING (recipe_id) GROUP BY i.recipe_id
"""

CATALOGUE_NAME_MENTIONS_SQL = f"""
WITH latest AS ({_duck_latest()}),
names AS (SELECT DISTINCT ingredient_name FROM latest WHERE ingredient_name IS NOT NULL)
SELECT n.ingredient_name, count(DISTINCT r.recipe_id) AS recipes
FROM names n LEFT JOIN recipes r ON contains(lower(r.ingredients), lower(n.ingredient_name))
GROUP BY n.ingredient_name
"""

MENTIONED_PRICES_AT_CRAWL_SQL = """
WITH versions AS (SELECT ingredient_name, timestamp1, max(price) AS price FROM ingredient
  WHERE deleted = 0 AND ingredient_name IS NOT NULL AND timestamp1 IS NOT NULL GROUP BY ALL),
mentions AS (SELECT DISTINCT r.recipe_id, n.ingredient_name, r.ts
  FROM recipes r JOIN (SELECT DISTINCT ingredient_name FROM versions) n
    ON contains(lower(r.ingredients), lower(n.ingredient_name)))
SELECT m.recipe_id, m.ingredient_name, m.ts, v.timestamp1 AS priced_at, v.price
FROM mentions m ASOF LEFT JOIN versions v ON m.ingredient_name = v.ingredient_name AND m.ts >= v.timestamp1
"""

NAMES_USED_TOGETHER_SQL = f"""
WITH latest AS ({_duck_latest()}),
names AS (SELECT DISTINCT lower(regexp_replace(ingredient_name, '^\\s+|\\s+$', '', 'g')) AS name FROM latest WHERE ingredient_name IS NOT NULL),
mentions AS (SELECT DISTINCT r.recipe_id, n.name FROM recipes r JOIN names n ON n.name <> '' AND contains(lower(r.ingredients), n.name)),
single AS (SELECT name, count(*) AS recipes FROM mentions GROUP BY name)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS recipes, any_value(sa.recipes) AS recipes_a, any_value(sb.recipes) AS recipes_b,
  count(*) * (SELECT count(DISTINCT recipe_id) FROM recipes) / (any_value(sa.recipes)::DOUBLE * any_value(sb.recipes)) AS lift
FROM mentions a JOIN mentions b ON a.recipe_id = b.recipe_id AND a.name < b.name
JOIN single sa ON sa.name = a.name JOIN single sb ON sb.name = b.name
GROUP BY a.name, b.name
"""
