"""Recipe-table reports: SQL checks, brute-force checks and tolerance checks."""

from __future__ import annotations

import math
import re

import pytest

from larder.plans import recipes as plans

from .compare import assert_same_rows, duck_rows

CASES = [
    (plans.recipe_latest_record, plans.NEWEST_CRAWL_PER_URL_SQL),
    (plans.recipe_exact_dedup, plans.DISTINCT_RECIPE_ROWS_SQL),
    (plans.recipe_validation, plans.RECIPE_RULE_FAILURES_SQL),
    (plans.duration_shape_profile, plans.DURATION_SHAPES_SQL),
    (plans.longest_recipes_top_k, plans.LONGEST_100_RECIPES_SQL),
    (plans.total_time_histogram, plans.TOTAL_TIME_BUCKETS_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, scale, query, sql):
    folder = f"{data_dir}/{scale}"
    assert_same_rows(query(spark, folder), sql, folder)


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_duplicate_groups_match_union_find(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    _, rows = duck_rows("SELECT recipe_id, url, image FROM recipes", folder)
    ids = {r[0] for r in rows}
    links = []
    for column in (1, 2):
        first = {}
        for r in rows:
            if r[column] is not None:
                first.setdefault(r[column], []).append(r[0])
        for members in first.values():
            links += [(members[0], m) for m in members[1:]]
    find = _components(links)
    for i in ids:
        find(i)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    expected = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {r.recipe_id: (r.group_id, r.group_size) for r in plans.recipe_duplicate_groups(spark, folder).collect()}
    assert got == expected


def _exact_totals(folder):
    sql = f"SELECT {plans._duck_minutes('prepTime')} + {plans._duck_minutes('cookTime')} FROM recipes"
    _, rows = duck_rows(sql, folder)
    return sorted(r[0] for r in rows if r[0] is not None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_bounds(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    values = _exact_totals(folder)
    n = len(values)
    row = plans.approx_total_time_quantiles(spark, folder).first()
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        lo = min(max(math.ceil((q - 0.01) * n), 1), n)
        hi = min(max(math.ceil((q + 0.01) * n), 1), n)
        assert values[lo - 1] <= got <= values[hi - 1]
        assert got in values


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_by_source_within_bounds(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    _, exact = duck_rows(
        "SELECT source, count(DISTINCT recipe_id), count(DISTINCT url) FROM recipes GROUP BY source", folder
    )
    got = {r.source: (r.recipes, r.pages) for r in plans.approx_distinct_recipes_by_source(spark, folder).collect()}
    assert len(got) == len(exact)
    for source, recipes, pages in exact:
        for estimate, truth in zip(got[source], (recipes, pages)):
            if truth < 1000:
                assert estimate == truth
            else:
                assert abs(estimate - truth) <= 0.05 * truth


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_top_words_match_brute_force(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    _, rows = duck_rows("SELECT ingredients FROM recipes WHERE ingredients IS NOT NULL", folder)
    counts = {}
    for (text,) in rows:
        for w in re.findall(r"[^\W\d_]+", text.lower()):
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    got = {r.word: r.approx_count for r in plans.approx_top_ingredient_words(spark, folder).collect()}
    for w, c in counts.items():
        if c > 0.01 * total:
            assert w in got
    for w, c in got.items():
        assert counts.get(w, 0) >= 0.009 * total
        assert abs(c - counts[w]) <= 0.001 * total


def _line_sets(folder):
    _, rows = duck_rows("SELECT DISTINCT recipe_id, ingredients FROM recipes", folder)
    sets = {}
    for rid, text in rows:
        lines = set()
        if text is not None:
            for line in re.split(r"\r?\n", text.lower()):
                line = line.strip()
                if line:
                    lines.add(line)
        sets.setdefault(rid, set()).update(lines)
    return {k: v for k, v in sets.items() if v}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_near_duplicates_against_all_pairs(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    sets = _line_sets(folder)
    ids = sorted(sets)
    truth = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            inter = len(sets[a] & sets[b])
            if inter:
                j = inter / len(sets[a] | sets[b])
                if j >= 0.7:
                    truth[(a, b)] = j
    got = {(r.recipe_id_a, r.recipe_id_b): r.jaccard for r in plans.near_duplicate_recipes(spark, folder).collect()}
    for pair, j in got.items():
        assert pair in truth, pair
        assert abs(truth[pair] - j) < 1e-9
    strong = [p for p, j in truth.items() if j >= 0.8]
    if strong:
        assert sum(p in got for p in strong) >= 0.95 * len(strong)
