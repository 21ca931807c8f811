"""The recipe table that analysts read: one typed row for each recipe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.difficulty import label_minutes, total_minutes
from larder.functions.text import strip_space
from larder.plans.difficulty import _duck_unit_label, _duck_unit_minutes
from larder.session import scratch_path
from larder.sources.tables import overwrite_parquet, read_table

MONTHS = (
    "January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December",
)

_TIME = r"(?:T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_YEAR_FIRST = rf"^(\d{{4}})-(\d\d)-(\d\d){_TIME}$"
_DAY_FIRST = r"^(\d\d)/(\d\d)/(\d{4})$"
_MONTH_NAME = rf"^({'|'.join(MONTHS)}) (\d\d), (\d{{4}})$"


def published_date(text: Column) -> Column:
    """The date of ``2019-07-07`` (a time may follow), ``07/12/2019`` (day first) or ``July 07, 2019``.

    Any other text, and a date or time that does not exist, is NULL.
    """
    text = strip_space(text)

    def parts(pattern: str, *groups: int) -> list[Column]:
        return [F.regexp_extract(text, pattern, group) for group in groups]

    year, month, day = parts(_MONTH_NAME, 3, 1, 2)
    number = F.lpad(F.array_position(F.array(*map(F.lit, MONTHS)), month).cast("string"), 2, "0")
    iso = (
        F.when(text.rlike(_YEAR_FIRST), F.concat_ws("-", *parts(_YEAR_FIRST, 1, 2, 3)))
        .when(text.rlike(_DAY_FIRST), F.concat_ws("-", *parts(_DAY_FIRST, 3, 2, 1)))
        .when(text.rlike(_MONTH_NAME), F.concat_ws("-", year, number, day))
    )
    return iso.try_cast("date")


def clean_recipes(recipes: DataFrame) -> DataFrame:
    """One row for each ``recipe_id``, with tidy names and sources and with dates, yields and times as values.

    Rows with the same id are copies.  What cannot be read is NULL and drops nothing.
    """
    name = F.nullif(F.regexp_replace(strip_space("name"), r"(?U)\s+", " "), F.lit(""))
    source = F.nullif(F.lower(strip_space("source")), F.lit(""))
    first, last = (F.regexp_extract("recipeYield", pattern, 1).try_cast("double") for pattern in (r"([0-9]+)", r"([0-9]+)[^0-9]*$"))
    typed = recipes.select(
        "recipe_id", name.alias("name"), source.alias("source"), published_date(F.col("datePublished")).alias("published_on"),
        first.alias("yield_min"), last.alias("yield_max"), total_minutes().alias("total_minutes"), "ts",
    )
    return typed.dropDuplicates(["recipe_id"]).select(*typed.columns[:-1], label_minutes("total_minutes").alias("difficulty"), "ts")


def recipe_clean_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Clean the ``recipes`` table into the Parquet folder ``target``, which is replaced whole."""
    target = target or scratch_path(spark, "clean-recipes")
    overwrite_parquet(clean_recipes(read_table(spark, folder, "recipes")), target)
    return spark.read.parquet(target)


# The same rows as DuckDB SQL.
CLEAN_RECIPES_SQL = f"""
WITH once AS (SELECT recipe_id, any_value(r) AS r FROM recipes r GROUP BY recipe_id),
texts AS (SELECT recipe_id, r.*, regexp_replace(r.datePublished, '^\\s+|\\s+$', '', 'g') AS published,
  regexp_extract_all(r.recipeYield, '[0-9]+') AS yields FROM once)
SELECT recipe_id,
  nullif(regexp_replace(regexp_replace(name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'), '') AS name,
  nullif(lower(regexp_replace(source, '^\\s+|\\s+$', '', 'g')), '') AS source,
  CAST(CASE
    WHEN regexp_full_match(published, '\\d{{4}}-\\d\\d-\\d\\d') THEN try_strptime(published, '%Y-%m-%d')
    WHEN regexp_full_match(published, '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d') THEN try_strptime(published, '%Y-%m-%dT%H:%M:%S')
    WHEN regexp_full_match(published, '\\d\\d/\\d\\d/\\d{{4}}') THEN try_strptime(published, '%d/%m/%Y')
    WHEN regexp_full_match(published, '[A-Z][a-z]+ \\d\\d, \\d{{4}}') THEN try_strptime(published, '%B %d, %Y')
  END AS DATE) AS published_on,
  TRY_CAST(yields[1] AS DOUBLE) AS yield_min, TRY_CAST(yields[-1] AS DOUBLE) AS yield_max,
  {_duck_unit_minutes("prepTime")} + {_duck_unit_minutes("cookTime")} AS total_minutes,
  {_duck_unit_label("cookTime", "prepTime")} AS difficulty, ts
FROM texts
"""
