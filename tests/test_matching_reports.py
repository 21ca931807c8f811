"""Keyword and catalogue matching against a plain nested-loop match in DuckDB."""

from __future__ import annotations

import pytest

from larder.operators.text_match import _places, pattern_index, substring_matches, text_keys
from larder.plans import matching as plans

from .compare import assert_same_rows

CASES = [
    (plans.term_difficulty_matrix, plans.KEYWORD_LABEL_COUNTS_SQL),
    (plans.recipe_term_matches, plans.RECIPE_KEYWORDS_SQL),
    (plans.recipe_cost_estimate, plans.RECIPE_CATALOGUE_COST_SQL),
    (plans.ingredient_recipe_mentions, plans.CATALOGUE_NAME_MENTIONS_SQL),
    (plans.ingredient_price_at_recipe_time, plans.MENTIONED_PRICES_AT_CRAWL_SQL),
    (plans.ingredient_pairings, plans.NAMES_USED_TOGETHER_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, scale, query, sql):
    folder = f"{data_dir}/{scale}"
    assert_same_rows(query(spark, folder), sql, folder)


def test_short_and_odd_patterns(spark):
    # Made-up texts and patterns: short patterns, overlaps, case, accents, spaces.
    texts = spark.createDataFrame(
        [("Beefsteak tomato",), ("BEEF stock",), ("Bœuf bourguignon",), ("salt\nunsalted butter",), ("",), (None,)],
        "ingredients string",
    )
    patterns = spark.createDataFrame(
        [(1, "beef"), (2, "b"), (3, "ef s"), (4, "salt"), (5, "Bœuf"), (6, ""), (7, None), (8, "oo")],
        "id int, p string",
    )
    got = substring_matches(text_keys(texts, "ingredients"), patterns, "id", "p").collect()
    found = sorted((r.t, r.id) for r in got)
    expected = sorted(
        (t.lower(), i)
        for (t,) in [("Beefsteak tomato",), ("BEEF stock",), ("Bœuf bourguignon",), ("salt\nunsalted butter",), ("",)]
        for i, p in [(1, "beef"), (2, "b"), (3, "ef s"), (4, "salt"), (5, "Bœuf"), (6, ""), (8, "oo")]
        if p.lower() in t.lower()
    )
    assert found == expected


def test_names_that_begin_alike_cost_one_lookup(spark):
    # Made-up names: all begin with the same words and end in a number.
    texts = text_keys(spark.createDataFrame([("1 cup organic tomatoes, size 1007; garlic",)], "ingredients string"), "ingredients")

    def lookups(count):
        names = spark.range(1000, 1000 + count).selectExpr("'Organic tomatoes, size ' || id AS name")
        found = [r.name for r in substring_matches(texts, names, "name", "name").collect()]
        return _places(texts, pattern_index(names, "name", "name")).count(), found

    assert lookups(10) == lookups(2000) == (1, ["Organic tomatoes, size 1007"])
