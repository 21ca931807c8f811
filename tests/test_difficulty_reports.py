"""The difficulty job and its reports against DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from larder.plans import difficulty as plans

from .compare import assert_same_rows

CASES = [
    (plans.recipe_difficulty, plans.BEEF_RECIPES_UNIT_LABEL_SQL),
    (plans.recipe_difficulty_positional, plans.BEEF_RECIPES_POSITIONAL_LABEL_SQL),
    (plans.recipe_durations, plans.RECIPE_MINUTES_SQL),
    (plans.recipe_durations_positional, plans.RECIPE_POSITIONAL_HOURS_SQL),
    (plans.keyword_recipes, plans.BEEF_KEYWORD_RECIPES_SQL),
    (plans.grammar_disagreements, plans.LABEL_DISAGREEMENTS_SQL),
    (plans.difficulty_counts, plans.LABEL_COUNTS_SQL),
    (plans.difficulty_by_source, plans.SOURCE_LABEL_COUNTS_SQL),
    (plans.recipe_difficulty_by_month, plans.MONTH_LABEL_COUNTS_SQL),
    (plans.unparseable_durations, plans.UNREADABLE_DURATIONS_SQL),
    (plans.difficulty_sql_function, plans.ALL_RECIPES_LABEL_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, scale, query, sql):
    folder = f"{data_dir}/{scale}"
    assert_same_rows(query(spark, folder), sql, folder)
