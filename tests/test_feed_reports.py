"""Drop-line reports: SQL checks and brute-force checks with Python's json module."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from larder.operators.upsert import newest_per_key
from larder.plans import feed as plans

from .compare import assert_same_rows, duck_rows

CASES = [
    (plans.recipe_feed_quarantine, plans.UNLOADABLE_LINES_SQL),
    (plans.recipe_feed_replay_dedup, plans.FIRST_DELIVERY_PER_LINE_SQL),
    (plans.recipe_feed_late_files, plans.LATE_DROP_FILES_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, scale, query, sql):
    folder = f"{data_dir}/{scale}"
    assert_same_rows(query(spark, folder), sql, folder)


def _json_type(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    return "array" if isinstance(value, list) else "object"


def _objects(folder):
    _, rows = duck_rows("SELECT line FROM recipe_feed", folder)
    for (line,) in rows:
        try:
            value = json.loads(line)
        except ValueError:
            continue
        if isinstance(value, dict):
            yield value


def _text(value, join=False):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if join and isinstance(value, list) and all(isinstance(v, str) for v in value):
        return "\n".join(value)
    return None  # JSON text: compared loosely below


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_schema_profile_matches_python_json(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    expected = {}
    for obj in _objects(folder):
        for key, value in obj.items():
            expected[(key, _json_type(value))] = expected.get((key, _json_type(value)), 0) + 1
    got = {(r.field, r.json_type): r.lines for r in plans.recipe_feed_schema_profile(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ingest_and_quarantine_cover_every_line_once(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    ingested = plans.recipe_feed_ingest(spark, folder)
    quarantined = plans.recipe_feed_quarantine(spark, folder)
    keys = ingested.select("file_name", "line_no").unionAll(quarantined.select("file_name", "line_no"))
    total = spark.read.parquet(f"{folder}/recipe_feed.parquet").count()
    assert keys.count() == total
    assert keys.distinct().count() == keys.count()
    # Valid records carry their id and text fields exactly as Python reads them.
    by_key = {(r.file_name, r.line_no): r for r in ingested.collect()}
    _, rows = duck_rows("SELECT file_name, line_no, line FROM recipe_feed", folder)
    for file_name, line_no, line in rows:
        row = by_key.get((file_name, line_no))
        if row is None:
            continue
        obj = json.loads(line)
        assert row.recipe_id == obj["_id"]["$oid"]
        assert int(row.ts.timestamp() * 1000) == obj["ts"]["$date"]
        for name in ("name", "ingredients", "prepTime", "cookTime", "source"):
            want = _text(obj.get(name), join=(name == "ingredients"))
            if want is not None or obj.get(name) is None:
                assert getattr(row, name) == want, (name, line)
            else:
                assert json.loads(getattr(row, name)) == obj[name]


def test_upsert_keeps_newest_and_is_repeatable(spark, sf001):
    merged = plans.recipe_feed_upsert(spark, sf001)
    assert merged.count() == merged.select("recipe_id").distinct().count()
    recipes = spark.read.parquet(f"{sf001}/recipes.parquet")
    # Every stored id survives, and no merged record is older than the stored one.
    joined = recipes.select("recipe_id", F.col("ts").alias("old_ts")).join(merged, "recipe_id", "left")
    assert joined.where(F.col("ts").isNull()).count() == 0
    assert joined.where(F.col("ts") < F.col("old_ts")).count() == 0


def test_difficulty_changes_only_list_changes(spark, sf001):
    changes = plans.recipe_difficulty_changes(spark, sf001)
    assert changes.where(F.col("old_difficulty") == F.col("new_difficulty")).count() == 0
    assert changes.count() == changes.select("recipe_id").distinct().count()


# Made-up drop lines and recipes: (recipe id, milliseconds, cooking time, arrival day, file, line).
def _lines(spark, rows):
    made = [
        (name, number, json.dumps({"_id": {"$oid": key}, "ts": {"$date": ms}, "cookTime": cook}), datetime(2024, 1, day))
        for key, ms, cook, day, name, number in rows
    ]
    return spark.createDataFrame(made, "file_name string, line_no int, line string, arrived_at timestamp")


def _recipes(spark, rows):
    text = {name: None for name in plans.MERGE_FIELDS if name != "ts"}
    made = [{**text, "recipe_id": key, "cookTime": cook, "ts": datetime.fromtimestamp(ms / 1000)} for key, ms, cook in rows]
    schema = ", ".join(f"{name} {'timestamp' if name == 'ts' else 'string'}" for name in plans.RECORD_FIELDS)
    return spark.createDataFrame(made, schema)


DROPS = [
    ("newer", 3000, "PT2H", 1, "a", 1),
    ("older", 1000, "PT2H", 1, "a", 2),
    ("tie-loaded", 2000, "PT2H", 1, "a", 3),
    ("tie-arrival", 2000, "PT1H", 1, "b", 1),
    ("tie-arrival", 2000, "PT2H", 2, "a", 4),
    ("tie-file", 2000, "PT2H", 1, "b", 2),
    ("tie-file", 2000, "PT1H", 1, "a", 5),
    ("tie-line", 2000, "PT1H", 1, "a", 6),
    ("tie-line", 2000, "PT2H", 1, "a", 7),
    ("new", 1000, "PT2H", 1, "a", 8),
]
STORED = [(key, 2000, "PT10M") for key in ("newer", "older", "tie-loaded", "tie-arrival", "tie-file", "tie-line", "alone")]


def test_upsert_winner_of_every_tie_and_replays(spark):
    stored = plans.loaded_records(_recipes(spark, STORED + STORED[:1]))
    merged = plans.upsert_recipes(stored, _lines(spark, DROPS))
    assert {r.recipe_id: r.cookTime for r in merged.collect()} == {
        "older": "PT10M", "alone": "PT10M",
        **dict.fromkeys(["newer", "tie-loaded", "tie-arrival", "tie-file", "tie-line", "new"], "PT2H"),
    }
    for part in (DROPS, DROPS[:4], DROPS[6:8]):  # replaying all drops, or early ones alone, changes nothing
        again = plans.upsert_recipes(merged, _lines(spark, part))
        assert sorted(again.collect(), key=str) == sorted(merged.collect(), key=str)


def test_upsert_history_lists_each_change_once(spark, tmp_path):
    recipes = _recipes(spark, STORED + STORED[:1])
    replay = [("newer", 3000, "PT2H", 3, "c", 1), ("older", 1000, "PT3H", 3, "c", 2)]
    lines = _lines(spark, DROPS + replay)
    for _ in range(2):
        trail = plans.record_upsert_changes(spark, recipes, lines, str(tmp_path / "trail"))
        got = sorted((r.recipe_id, r.file_name, r.line_no, r.old_difficulty, r.new_cookTime) for r in trail.collect())
        assert got == [
            ("new", "a", 8, None, "PT2H"),
            ("newer", "a", 1, "Unknown", "PT2H"),
            ("tie-arrival", "a", 4, "Unknown", "PT2H"),
            ("tie-arrival", "b", 1, "Unknown", "PT1H"),
            ("tie-file", "a", 5, "Unknown", "PT1H"),
            ("tie-file", "b", 2, "Unknown", "PT2H"),
            ("tie-line", "a", 6, "Unknown", "PT1H"),
            ("tie-line", "a", 7, "Unknown", "PT2H"),
            ("tie-loaded", "a", 3, "Unknown", "PT2H"),
        ]


def test_upsert_history_ends_in_the_merged_table(spark, sf001):
    last = newest_per_key(plans.feed_upsert_history(spark, sf001), "recipe_id", ["arrived_at", "file_name", "line_no"])
    both = last.join(plans.recipe_feed_upsert(spark, sf001), "recipe_id", "left")
    same = F.col("ts").eqNullSafe(F.col("new_ts")) & F.col("cookTime").eqNullSafe(F.col("new_cookTime"))
    assert both.count() > 0 and both.where(~same).isEmpty()


def test_ingesting_the_same_files_again_adds_nothing(spark, tmp_path):
    lines = _lines(spark, DROPS)
    for _ in range(2):
        table = plans.ingest_feed(spark, lines, str(tmp_path / "recipes"), str(tmp_path / "quarantine"))
        assert table.count() == len(DROPS)
