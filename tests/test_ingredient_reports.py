"""Ingredient version reports against DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder.plans import ingredients as plans

from .compare import assert_same_rows, duck_rows

CASES = [
    (plans.latest_ingredients, plans.NEWEST_LIVE_VERSIONS_SQL),
    (plans.latest_ingredients_frame, plans.NEWEST_LIVE_VERSIONS_SQL),
    (plans.latest_ingredients_case_folded, plans.CASE_FOLDED_VERSIONS_SQL),
    (plans.latest_ingredients_materialized, plans.NEWEST_LIVE_VERSIONS_SQL),
    (plans.ingredient_version_rank, plans.LIVE_VERSION_RANKS_SQL),
    (plans.latest_ingredients_asof, plans.NEWEST_LIVE_VERSIONS_AT_2023_SQL),
    (plans.ingredient_price_history, plans.PRICE_VALIDITY_INTERVALS_SQL),
    (plans.ingredient_price_changes, plans.PRICE_CHANGES_SQL),
    (plans.ingredient_deleted_tail, plans.DELETED_TAIL_NAMES_SQL),
    (plans.ingredient_vanished_names, plans.NAMES_WITHOUT_LIVE_VERSION_SQL),
    (plans.ingredient_price_stats, plans.LIVE_PRICE_SUMMARY_SQL),
    (plans.ingredient_duplicate_rows, plans.REPEATED_ROWS_SQL),
    (plans.ingredient_name_variants, plans.NAME_CASE_SPACE_VARIANTS_SQL),
    (plans.ingredient_late_rows, plans.LATE_LOADED_ROWS_SQL),
    (plans.latest_ingredients_snapshot_diff, plans.LATEST_IDS_2024_DIFF_SQL),
    (plans.ingredient_price_trend, plans.PRICE_TREND_LINES_SQL),
    (plans.ingredient_price_anomalies, plans.PRICE_OUTLIERS_SQL),
    (plans.ingredient_price_index, plans.CHAINED_PRICE_INDEX_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, scale, query, sql):
    folder = f"{data_dir}/{scale}"
    assert_same_rows(query(spark, folder), sql, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_median_is_within_rank_bounds(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = {r[0]: (r[1], r[2]) for r in plans.approx_price_median_by_name(spark, folder).collect()}
    _, rows = duck_rows(
        "SELECT ingredient_name, list_sort(list(price)) FROM ingredient "
        "WHERE deleted = 0 AND price IS NOT NULL GROUP BY ingredient_name",
        folder,
    )
    assert len(got) == len(rows)
    import math

    for name, prices in rows:
        versions, median = got[name]
        assert versions == len(prices)
        lo = min(max(math.ceil(0.49 * versions), 1), versions)
        hi = min(max(math.ceil(0.51 * versions), 1), versions)
        assert prices[lo - 1] <= median <= prices[hi - 1], name


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_bounds(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    row = plans.approx_distinct_ingredient_names(spark, folder).first()
    _, exact = duck_rows("SELECT count(DISTINCT ingredient_name), count(DISTINCT id_ingredient) FROM ingredient", folder)
    for estimate, truth in zip((row.names, row.ids), exact[0]):
        if truth < 1000:
            assert estimate == truth
        else:
            assert abs(estimate - truth) <= 0.05 * truth


def test_version_rank_one_is_latest(spark, sf001):
    ranked = plans.ingredient_version_rank(spark, sf001).where(F.col("version_rank") == 1)
    latest = plans.latest_ingredients_frame(spark, sf001)
    cols = ["id_ingredient", "ingredient_name", "price", "deleted"]
    assert sorted(ranked.select(cols).collect()) == sorted(latest.select(cols).collect())
