"""The recipe difficulty job and the reports built around it.

The job reads recipes, keeps those whose ingredient text mentions a keyword
(``beef`` by default), labels each kept row Easy, Medium, Hard or Unknown
from its preparation and cooking times, and replaces a Parquet dataset with
the labelled rows.  Its plan is a scan, a filter and a projection in one
generated stage: no shuffle and no Python worker, so it scales linearly with
the number of input files.

The reports below reuse the same expressions over the ``recipes`` table of a
folder of Parquet tables; each takes ``(spark, folder)`` and returns a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from larder.functions.difficulty import GRAMMARS, LABELS
from larder.functions.durations import ident
from larder.functions.sql_functions import DIFFICULTY_FUNCTION, register_functions
from larder.functions.times import utc_date
from larder.operators.labels import (
    DEFAULT_KEYWORD,
    filter_keyword,
    label_keyword_recipes,
    with_difficulty,
    with_hours_positional,
    with_minutes,
)
from larder.session import scratch_path
from larder.sources.json_lines import case_sensitive_session, read_json_lines
from larder.sources.tables import overwrite_parquet, read_table


# Columns that the job reads, as text.
TEXT_COLUMN = "ingredients"
DURATION_COLUMNS = ("prepTime", "cookTime")


def run_difficulty_job(
    spark: SparkSession,
    source: str | list[str] | DataFrame,
    target: str,
    grammar: str = "unit",
    keyword: str = DEFAULT_KEYWORD,
    schema: StructType | str | None = None,
    source_format: str = "json",
) -> DataFrame:
    """Label the keyword recipes of ``source`` and overwrite ``target`` with them.

    ``source`` is a DataFrame or a path of JSON Lines files (or any format
    Spark reads, with ``source_format``).  Every source column is kept in
    order and ``difficulty`` appended; a missing or unreadable duration gives
    ``Unknown`` instead of failing.  Returns the written dataset read back.

    The fields of JSON files need not be known: all that occur are kept, nested
    ones too.  Their names are case-sensitive, and so is the session of the
    returned dataset.  A source that already has a field ``difficulty`` is an error.
    """
    if isinstance(source, DataFrame):
        recipes = source
    elif source_format == "json":
        spark = case_sensitive_session(spark)
        recipes = read_json_lines(spark, source, schema, text_fields=(TEXT_COLUMN, *DURATION_COLUMNS))
    else:
        reader = spark.read.format(source_format)
        if schema is not None:
            reader = reader.schema(schema)
        recipes = reader.load(source)
    overwrite_parquet(label_keyword_recipes(recipes, keyword, grammar), target)
    return spark.read.parquet(target)


def _inner_value(df: DataFrame, column: str, field: str) -> Column:
    """A field of an object column as text, whatever type the files gave the column; NULL if there is none."""
    kind = df.schema[column].dataType if column in df.columns else None
    if isinstance(kind, StructType) and field in kind.names:
        return F.col(ident(column)).getField(field).cast("string")
    if isinstance(kind, StringType):
        return F.get_json_object(ident(column), f"$['{field}']")
    return F.lit(None).cast("string")


def labelled_fields(labelled: DataFrame) -> DataFrame:
    """What each labelled record of unknown fields holds: its id, durations, label, rating and non-null ``fields``."""
    own = sorted(c for c in labelled.columns if c != "difficulty")
    present = F.array_compact(F.array(*[F.when(F.col(ident(c)).isNotNull(), F.lit(c)) for c in own]))
    return labelled.select(
        _inner_value(labelled, "_id", "$oid").alias("recipe_id"),
        *DURATION_COLUMNS,
        "difficulty",
        present.alias("fields"),
        _inner_value(labelled, "rating", "value").try_cast("double").alias("rating_value"),
        _inner_value(labelled, "rating", "count").try_cast("bigint").alias("rating_count"),
    )


def recipe_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Beef recipes of ``recipes`` labelled by the unit reading, written as Parquet."""
    target = scratch_path(spark, "recipe-difficulty")
    return run_difficulty_job(spark, read_table(spark, folder, "recipes"), target, grammar="unit")


def recipe_difficulty_positional(spark: SparkSession, folder: str) -> DataFrame:
    """The beef difficulty job with the positional duration reading."""
    target = scratch_path(spark, "recipe-difficulty-positional")
    return run_difficulty_job(spark, read_table(spark, folder, "recipes"), target, grammar="positional")


def recipe_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Preparation, cooking and total minutes of every recipe row (unit reading)."""
    recipes = read_table(spark, folder, "recipes").select("recipe_id", "prepTime", "cookTime")
    return with_minutes(recipes, {"prep_minutes": "prepTime", "cook_minutes": "cookTime"}).withColumn(
        "total_minutes", F.col("prep_minutes") + F.col("cook_minutes")
    )


def recipe_durations_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Preparation, cooking and total hours of every recipe row (positional reading)."""
    recipes = read_table(spark, folder, "recipes").select("recipe_id", "prepTime", "cookTime")
    hours = with_hours_positional(recipes, {"prep_hours": "prepTime", "cook_hours": "cookTime"})
    return hours.withColumn("total_hours", F.col("prep_hours") + F.col("cook_hours"))


def keyword_recipes(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Recipes whose ingredient text mentions ``keyword`` (any case, no word boundary)."""
    recipes = read_table(spark, folder, "recipes").select("recipe_id", "name", "ingredients")
    return filter_keyword(recipes, keyword)


def _both_labels(recipes: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    kept = filter_keyword(recipes, keyword)
    kept = with_difficulty(kept, grammar="unit", name="unit_difficulty")
    return with_difficulty(kept, grammar="positional", name="positional_difficulty")


def grammar_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Beef recipes whose unit and positional difficulty labels differ."""
    recipes = read_table(spark, folder, "recipes").select("recipe_id", "ingredients", "prepTime", "cookTime")
    both = _both_labels(recipes)
    return both.where(F.col("unit_difficulty") != F.col("positional_difficulty")).select(
        "recipe_id", "prepTime", "cookTime", "unit_difficulty", "positional_difficulty"
    )


def difficulty_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Beef recipes per label under each grammar: always eight rows.

    One pass with conditional counts (a global aggregate whose partial
    results are combined per task), then unpivoted, so every label appears
    even with a count of zero.
    """
    recipes = read_table(spark, folder, "recipes").select("ingredients", "prepTime", "cookTime")
    both = _both_labels(recipes)
    counts = both.agg(
        *[
            F.count_if(F.col(f"{grammar}_difficulty") == F.lit(label)).alias(f"{grammar}|{label}")
            for grammar in GRAMMARS
            for label in LABELS
        ]
    )
    long = counts.unpivot([], counts.columns, "key", "recipes")
    return long.select(
        F.split_part("key", F.lit("|"), F.lit(1)).alias("grammar"),
        F.split_part("key", F.lit("|"), F.lit(2)).alias("difficulty"),
        F.col("recipes").cast("bigint").alias("recipes"),
    )


def difficulty_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Beef recipes per source site (as stored) and unit-reading label."""
    recipes = read_table(spark, folder, "recipes").select("source", "ingredients", "prepTime", "cookTime")
    labelled = label_keyword_recipes(recipes)
    return labelled.groupBy("source", "difficulty").agg(F.count(F.lit(1)).alias("recipes"))


def recipe_difficulty_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Beef recipes per UTC month of their crawl and unit-reading label."""
    recipes = read_table(spark, folder, "recipes").select("ts", "ingredients", "prepTime", "cookTime")
    month = F.trunc(utc_date("ts"), "month").alias("month")
    return label_keyword_recipes(recipes).groupBy(month, "difficulty").agg(F.count(F.lit(1)).alias("recipes"))


def unparseable_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Duration texts that are not NULL but that the unit reading cannot read."""
    recipes = read_table(spark, folder, "recipes").select("recipe_id", "prepTime", "cookTime")
    with_values = with_minutes(recipes, {"prep_m": "prepTime", "cook_m": "cookTime"})
    pairs = with_values.select(
        "recipe_id",
        F.inline(
            F.array(
                F.struct(F.lit("prepTime").alias("column_name"), F.col("prepTime").alias("value"),
                         F.col("prep_m").alias("minutes")),
                F.struct(F.lit("cookTime").alias("column_name"), F.col("cookTime").alias("value"),
                         F.col("cook_m").alias("minutes")),
            )
        ),
    )
    return pairs.where(F.col("value").isNotNull() & F.col("minutes").isNull()).select(
        "recipe_id", "column_name", "value"
    )


def label_view_with_sql(spark: SparkSession, recipes: DataFrame, view: str = "recipes") -> DataFrame:
    """Label every row of ``recipes`` through SQL text calling the session function."""
    register_functions(spark)
    recipes.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT recipe_id, {DIFFICULTY_FUNCTION}(cookTime, prepTime) AS difficulty FROM {view}"
    )


def difficulty_sql_function(spark: SparkSession, folder: str) -> DataFrame:
    """Every recipe labelled by the ``difficulty`` SQL function over a named view."""
    return label_view_with_sql(spark, read_table(spark, folder, "recipes"))


# ---------------------------------------------------------------------------
# The same reports as DuckDB SQL over the tables registered as views under
# their names.  Tests run both and compare the rows; the SQL spells the two
# readings out with DuckDB's own string functions.


def _duck_number(sql: str) -> str:
    return f"TRY_CAST(regexp_replace({sql}, '[^0-9]', '', 'g') AS DOUBLE)"


def _duck_unit_minutes(text: str) -> str:
    remaining, terms = text, []
    for letter, minutes in (("D", 1440), ("H", 60), ("M", 1)):
        head = _duck_number(f"split_part({remaining}, '{letter}', 1)")
        terms.append(f"(CASE WHEN strpos({remaining}, '{letter}') > 0 THEN {head} * {minutes} ELSE 0 END)")
        remaining = f"(CASE WHEN strpos({remaining}, '{letter}') > 0 THEN split_part({remaining}, '{letter}', 2) ELSE {remaining} END)"
    return f"(CASE WHEN {text} IS NULL THEN NULL ELSE {' + '.join(terms)} END)"


def _duck_positional_hours(s: str) -> str:
    def n(x: str) -> str:
        return _duck_number(x)

    def m(x: str) -> str:
        return f"round({n(x)} / 60.0, 2)"

    tail = f"right({s}, 3)"
    day = f"{n(f'substring({s}, 2, 1)')} * 24"
    return (
        f"(CASE WHEN {s} LIKE '%D%' THEN (CASE"
        f" WHEN suffix({s}, 'M') AND {s} LIKE '%H%' THEN {day} + {n(f'substring({s}, 4, 2)')} + {m(tail)}"
        f" WHEN suffix({s}, 'M') THEN {day} + {m(tail)}"
        f" WHEN suffix({s}, 'H') THEN {day} + {n(tail)}"
        f" ELSE {day} END)"
        f" WHEN suffix({s}, 'M') AND {s} LIKE '%H%' THEN {n(f'substring({s}, 3, 2)')} + {m(tail)}"
        f" WHEN suffix({s}, 'M') THEN {m(s)}"
        f" WHEN suffix({s}, 'H') THEN {n(s)}"
        " END)"
    )


def _duck_unit_label(cook: str, prep: str) -> str:
    total = f"({_duck_unit_minutes(prep)} + {_duck_unit_minutes(cook)})"
    return (
        f"(CASE WHEN {total} > 60 THEN 'Hard' WHEN {total} >= 30 THEN 'Medium'"
        f" WHEN {total} < 30 THEN 'Easy' ELSE 'Unknown' END)"
    )


def _duck_positional_label(cook: str, prep: str) -> str:
    total = f"round(({_duck_positional_hours(prep)} + {_duck_positional_hours(cook)}) * 100)"
    return (
        f"(CASE WHEN {total} > 100 THEN 'Hard' WHEN {total} >= 50 THEN 'Medium'"
        f" WHEN {total} < 50 THEN 'Easy' ELSE 'Unknown' END)"
    )


_BEEF = "contains(lower(ingredients), 'beef')"

BEEF_RECIPES_UNIT_LABEL_SQL = (
    f"SELECT *, {_duck_unit_label('cookTime', 'prepTime')} AS difficulty FROM recipes WHERE {_BEEF}"
)

BEEF_RECIPES_POSITIONAL_LABEL_SQL = (
    f"SELECT *, {_duck_positional_label('cookTime', 'prepTime')} AS difficulty FROM recipes WHERE {_BEEF}"
)

RECIPE_MINUTES_SQL = (
    "SELECT recipe_id, prepTime, cookTime, prep_minutes, cook_minutes, prep_minutes + cook_minutes AS total_minutes "
    f"FROM (SELECT *, {_duck_unit_minutes('prepTime')} AS prep_minutes, "
    f"{_duck_unit_minutes('cookTime')} AS cook_minutes FROM recipes)"
)

RECIPE_POSITIONAL_HOURS_SQL = (
    "SELECT recipe_id, prepTime, cookTime, prep_hours, cook_hours, prep_hours + cook_hours AS total_hours "
    f"FROM (SELECT *, {_duck_positional_hours('prepTime')} AS prep_hours, "
    f"{_duck_positional_hours('cookTime')} AS cook_hours FROM recipes)"
)

BEEF_KEYWORD_RECIPES_SQL = f"SELECT recipe_id, name, ingredients FROM recipes WHERE {_BEEF}"

LABEL_DISAGREEMENTS_SQL = (
    "SELECT recipe_id, prepTime, cookTime, unit_difficulty, positional_difficulty FROM ("
    f"SELECT *, {_duck_unit_label('cookTime', 'prepTime')} AS unit_difficulty, "
    f"{_duck_positional_label('cookTime', 'prepTime')} AS positional_difficulty "
    f"FROM recipes WHERE {_BEEF}) WHERE unit_difficulty <> positional_difficulty"
)

LABEL_COUNTS_SQL = (
    "WITH labels(difficulty) AS (VALUES ('Easy'), ('Medium'), ('Hard'), ('Unknown')), "
    "grammars(grammar) AS (VALUES ('unit'), ('positional')), "
    f"kept AS (SELECT {_duck_unit_label('cookTime', 'prepTime')} AS u, "
    f"{_duck_positional_label('cookTime', 'prepTime')} AS p FROM recipes WHERE {_BEEF}) "
    "SELECT g.grammar, l.difficulty, "
    "(SELECT count(*) FROM kept WHERE (CASE WHEN g.grammar = 'unit' THEN u ELSE p END) = l.difficulty)::BIGINT "
    "AS recipes FROM grammars g CROSS JOIN labels l"
)

SOURCE_LABEL_COUNTS_SQL = (
    f"SELECT source, {_duck_unit_label('cookTime', 'prepTime')} AS difficulty, count(*)::BIGINT AS recipes "
    f"FROM recipes WHERE {_BEEF} GROUP BY ALL"
)

MONTH_LABEL_COUNTS_SQL = (
    "SELECT CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month, "
    f"{_duck_unit_label('cookTime', 'prepTime')} AS difficulty, count(*)::BIGINT AS recipes "
    f"FROM recipes WHERE {_BEEF} GROUP BY ALL"
)

UNREADABLE_DURATIONS_SQL = (
    "SELECT recipe_id, column_name, value FROM ("
    f"SELECT recipe_id, 'prepTime' AS column_name, prepTime AS value, {_duck_unit_minutes('prepTime')} AS m FROM recipes "
    "UNION ALL "
    f"SELECT recipe_id, 'cookTime', cookTime, {_duck_unit_minutes('cookTime')} FROM recipes"
    ") WHERE value IS NOT NULL AND m IS NULL"
)

ALL_RECIPES_LABEL_SQL = f"SELECT recipe_id, {_duck_unit_label('cookTime', 'prepTime')} AS difficulty FROM recipes"
