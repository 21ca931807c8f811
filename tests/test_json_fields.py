"""The difficulty job on JSON files whose fields nobody listed."""

from __future__ import annotations

import json

import pytest

from larder.plans.difficulty import labelled_fields, run_difficulty_job

# Made-up records: odd names, names that differ in case, values of changing kinds, and lines that are no records.
RECORDS = [
    {"_id": {"$oid": "a"}, "ingredients": "1 lb Beef", "prepTime": "PT10M", "cookTime": "PT5M", "Rating": "high", "rating": {"value": 2.5, "count": 3}},
    {"_id": {"$oid": "b"}, "ingredients": ["beefsteak", 1], "prepTime": "PT1H", "cookTime": 45, "rating": {"value": 4}, "only `here`, once:": {"x y": [1]}},
    {"ingredients": "corned beef", "prepTime": None, "empty": {}, "mixed": 1, "always null": None, "VOID": [], "OBJECT<": True, "big": 10**25},
    {"ingredients": "BEEF", "mixed": {"deep": [{"p": 1}, {"q": "x"}]}, "_id": {"$oid": None}, "rating": {}},
    {"ingredients": "dill", "unseen": 1.5},
    {"_id": {"$oid": "c"}},
]
BAD_LINES = ["{not json", "[]", "null", "", "  ", '[{"ingredients": "beef", "in_a_list": 1}]', '{"ingredients": "beef"} {"ingredients": "beef"}']


@pytest.fixture
def files(tmp_path):
    root = tmp_path / "drops"
    for k, lines in enumerate([[json.dumps(r) for r in RECORDS[:3]] + BAD_LINES, [json.dumps(r) for r in RECORDS[3:]]]):
        folder = root / f"day={k}"
        folder.mkdir(parents=True)
        (folder / "part.jsonl").write_text("\r\n".join(lines) + "\n", encoding="utf-8")
    return str(root)


def test_every_field_of_the_kept_records_is_written(spark, files, tmp_path):
    target = str(tmp_path / "labelled")
    spark.range(3).write.parquet(target)  # replaced as a whole
    labelled = run_difficulty_job(spark, files, target)
    again = run_difficulty_job(spark, files, target)
    assert labelled.columns == again.columns and again.columns[-1] == "difficulty"
    assert set(again.columns[:-1]) == {name for record in RECORDS for name in record}
    kept = [r for r in RECORDS if "beef" in json.dumps(r.get("ingredients")).lower()]
    got = {r.ingredients: r for r in again.collect()}
    assert len(got) == again.count() == len(kept)
    assert got["1 lb Beef"]["Rating"] == "high" and got["1 lb Beef"]["rating"]["value"] == 2.5
    assert got['["beefsteak",1]']["only `here`, once:"]["x y"] == [1]
    assert json.loads(got["BEEF"]["mixed"]) == RECORDS[3]["mixed"]
    assert got["corned beef"]["big"] == 10**25

    rows = {tuple(r.fields): r for r in labelled_fields(again).collect()}
    assert set(rows) == {tuple(sorted(k for k, v in r.items() if v is not None)) for r in kept}
    report = {(r.recipe_id, r.difficulty, r.rating_value, r.rating_count) for r in rows.values()}
    assert report == {("a", "Easy", 2.5, 3), ("b", "Medium", 4.0, None), (None, "Unknown", None, None)}


def test_a_difficulty_field_is_an_error(spark, files, tmp_path):
    (tmp_path / "drops" / "more.jsonl").write_text('{"ingredients": "dill", "difficulty": "mine"}\n')
    with pytest.raises(ValueError, match="already has a column difficulty"):
        run_difficulty_job(spark, files, str(tmp_path / "labelled"))


def test_files_without_records(spark, tmp_path):
    path = tmp_path / "empty.jsonl"
    path.write_text("\n".join(BAD_LINES[:5]))
    labelled = run_difficulty_job(spark, str(path), str(tmp_path / "labelled"))
    assert labelled.columns == ["ingredients", "prepTime", "cookTime", "difficulty"] and labelled.count() == 0
    assert labelled_fields(labelled).count() == 0
