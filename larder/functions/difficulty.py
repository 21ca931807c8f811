"""Difficulty labels from preparation plus cooking time.

A recipe whose two durations add up to more than an hour is ``Hard``, from
half an hour to an hour (both ends included) ``Medium``, under half an hour
``Easy``.  When either duration is missing or unreadable the label is
``Unknown``; labelling never fails and never gives NULL.

Totals are compared as whole numbers (minutes for the unit reading,
hundredths of an hour for the positional one), which gives exactly the labels
of comparing fractional hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.durations import ident, positional_hundredths_sql, unit_minutes_sql

# The four labels, in the order reports list them.
LABELS = ("Easy", "Medium", "Hard", "Unknown")

# Thresholds of the labels in minutes: Medium covers LOWER..UPPER inclusive.
LOWER_MINUTES = 30
UPPER_MINUTES = 60

GRAMMARS = ("unit", "positional")


def label_total_sql(total: str, lower: float, upper: float) -> str:
    """SQL text labelling a total already in the unit of ``lower``/``upper``."""
    return (
        f"CASE WHEN {total} > {float(upper)!r} THEN 'Hard'"
        f" WHEN {total} >= {float(lower)!r} THEN 'Medium'"
        f" WHEN {total} < {float(lower)!r} THEN 'Easy'"
        " ELSE 'Unknown' END"
    )


def total_sql(cook: str, prep: str, grammar: str = "unit") -> str:
    """SQL text of prep + cook in minutes (unit) or hundredths of an hour (positional)."""
    if grammar == "unit":
        return f"({unit_minutes_sql(prep)} + {unit_minutes_sql(cook)})"
    if grammar == "positional":
        return f"({positional_hundredths_sql(prep)} + {positional_hundredths_sql(cook)})"
    raise ValueError(f"unknown duration grammar {grammar!r}; expected one of {GRAMMARS}")


def difficulty_sql(
    cook: str,
    prep: str,
    grammar: str = "unit",
    lower_minutes: int = LOWER_MINUTES,
    upper_minutes: int = UPPER_MINUTES,
) -> str:
    """SQL text of the difficulty label of two SQL duration-text expressions."""
    total = total_sql(cook, prep, grammar)
    if grammar == "positional":
        # Hundredths of an hour: 30 minutes is 50, 60 minutes is 100.
        return label_total_sql(total, lower_minutes * 100 / 60, upper_minutes * 100 / 60)
    return label_total_sql(total, lower_minutes, upper_minutes)


def difficulty(
    cook: str = "cookTime",
    prep: str = "prepTime",
    grammar: str = "unit",
    lower_minutes: int = LOWER_MINUTES,
    upper_minutes: int = UPPER_MINUTES,
) -> Column:
    """Difficulty label of the (cook, prep) duration-text columns."""
    return F.expr(difficulty_sql(ident(cook), ident(prep), grammar, lower_minutes, upper_minutes))


def total_minutes(cook: str = "cookTime", prep: str = "prepTime") -> Column:
    """Unit-reading total in minutes; NULL when either duration is NULL."""
    return F.expr(total_sql(ident(cook), ident(prep), "unit"))


def label_minutes(minutes: Column | str) -> Column:
    """Label a unit-reading total given in minutes."""
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    return (
        F.when(m > F.lit(float(UPPER_MINUTES)), F.lit("Hard"))
        .when(m >= F.lit(float(LOWER_MINUTES)), F.lit("Medium"))
        .when(m < F.lit(float(LOWER_MINUTES)), F.lit("Easy"))
        .otherwise(F.lit("Unknown"))
    )
