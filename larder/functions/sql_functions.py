"""Session SQL functions, so SQL users can call the readings by name.

``register_functions(spark)`` creates temporary SQL functions whose bodies
are the same native expressions the DataFrame API uses; Catalyst inlines
them into the calling query, so ``SELECT difficulty(cookTime, prepTime)``
runs in generated code with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from larder.functions.difficulty import difficulty_sql
from larder.functions.durations import positional_hundredths_sql, unit_minutes_sql

# Name of the session function returning the difficulty label.
DIFFICULTY_FUNCTION = "difficulty"


def register_functions(spark: SparkSession, difficulty_name: str = DIFFICULTY_FUNCTION) -> None:
    """Create the session functions ``unit_minutes(text)``,
    ``positional_hours(text)`` and ``<difficulty_name>(cookTime, prepTime)``."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION unit_minutes(text STRING) RETURNS DOUBLE "
        f"RETURN {unit_minutes_sql('text')}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION positional_hours(text STRING) RETURNS DOUBLE "
        f"RETURN ({positional_hundredths_sql('text')}) / 100.0"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {difficulty_name}(cook STRING, prep STRING) "
        f"RETURNS STRING RETURN {difficulty_sql('cook', 'prep')}"
    )
