"""Line linking, price forecasts and clusters: labelled rows, held-out months and reruns."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from larder.operators.text_link import link_texts
from larder.plans.forecast import forecast_prices, monthly_prices
from larder.plans.matching import ingredient_line_linking, link_ingredient_lines

# Made-up catalogue names, and ingredient lines with the name, amount and unit that a person reads in them.
NAMES = [
    "smoked paprika, powder, 100 g", "smoked paprika, whole", "salmon fillet", "chicken breast", "chicken stock", "low-fat egg noodles",
    "eggs", "plain flour", "cherry tomatoes", "tomato passata", "Jalapeño", "peanuts", "red lentils", "coconut milk", "sugar", None, "",
]
LINES = [
    ("1 1/2 tsp smoked paprika, to taste", "smoked paprika, whole", 1.5, "tsp"), ("2 salmon fillets", "salmon fillet", 2.0, None),
    ("½ lb chicken breasts (skinless)", "chicken breast", 0.5, "lb"), ("500 ml of chicken stock", "chicken stock", 500.0, "ml"),
    ("egg noodles", "low-fat egg noodles", None, None), ("3 large eggs", "eggs", 3.0, None), ("a egg", "eggs", 1.0, None),
    ("1½ cups plain flower", "plain flour", 1.5, "cup"), ("2-3 cherry tomatos, halved", "cherry tomatoes", 2.0, None),
    ("1 jalapeño", "Jalapeño", 1.0, None), ("handful peanuts", "peanuts", None, "handful"), ("1/0 cup red lentils", "red lentils", None, "cup"),
    ("200 g peas", None, 200.0, "g"), ("1.5 kg beef brisket", None, 1.5, "kg"), ("2 cups", None, 2.0, "cup"), ("1 can coconut mylk", "coconut milk", 1.0, "can"),
    ("100 g sugar", "sugar", 100.0, "g"), ("sugar snaps", None, None, None),
]


def test_labelled_lines_are_linked(spark):
    names = spark.createDataFrame([(n,) for n in NAMES], "ingredient_name string")
    lines = spark.createDataFrame([(line,) for line, *_ in LINES] + [(None,), ("",)], "line string")
    got = {r.line: r for r in link_ingredient_lines(lines, names).collect()}
    assert len(got) == len(LINES) + 2 and got[None].ingredient_name is got[""].ingredient_name is None
    assert {line: (got[line].quantity, got[line].unit) for line, *_ in LINES} == {line: tuple(amount) for line, _, *amount in LINES}
    linked = [(got[line].ingredient_name, name) for line, name, *_ in LINES if got[line].ingredient_name]
    assert sum(a == b for a, b in linked) >= 0.9 * len(linked)  # precision
    assert sum(a == b for a, b in linked) >= 0.8 * sum(name is not None for _, name, *_ in LINES)  # recall


def test_links_equal_a_comparison_with_every_name(spark):
    rng = random.Random(8)
    words = ["red", "lentil", "lentils", "tomato", "tomatoes", "oil", "olive", "olives", "milk", "a", "ñandú"]
    texts = sorted({" ".join(rng.choices(words, k=rng.randrange(1, 4))) for _ in range(80)})
    names = sorted({" ".join(rng.choices(words, k=rng.randrange(1, 5))) for _ in range(60)})

    def runs(text):
        singular = [w[:-1] if len(w) > 2 and w[-1] == "s" else w for w in text.split()]
        return {f" {w} "[k : k + 3] for w in singular for k in range(len(w))}

    weight = {r: math.log((len(names) + 1) / sum(r in runs(n) for n in names)) for n in names for r in runs(n)}
    expected = {}
    for text in texts:
        total = sum(weight.get(r, math.log(len(names) + 1)) for r in runs(text))
        found = []
        for name in names:
            shared = sum(weight[r] for r in runs(text) & runs(name))
            if shared / total >= 0.6:
                found.append((round(-shared / total, 9), round(sum(weight[r] for r in runs(name)) - shared, 9)))
        if found:
            expected[text] = min(found)
    left = spark.createDataFrame([(t,) for t in texts], "text string")
    got = link_texts(left, "text", spark.createDataFrame([(n,) for n in names], "name string"), "name", min_covered=0.6).collect()
    assert {r.text: round(-r.covered, 9) for r in got} == {t: e[0] for t, e in expected.items()}
    for r in got:
        rest = sum(weight[x] for x in runs(r["name"]) - runs(r.text))
        assert abs(rest - expected[r.text][1]) < 1e-6


def test_most_recipe_lines_are_linked(spark, sf001):
    lines = ingredient_line_linking(spark, sf001)
    assert lines.where("covered < 0.65").count() == 0
    assert lines.where("ingredient_name IS NOT NULL").count() > 0.3 * lines.count()


def _mean_error(forecast, actual, column):
    both = forecast.join(actual.select("ingredient_name", F.col("log_price").alias("actual")), "ingredient_name")
    return both.agg(F.avg(F.abs(F.ln(column) - F.col("actual")))).first()[0]


def test_forecast_beats_the_last_price_on_held_out_months(spark, sf01):
    months = monthly_prices(spark.read.parquet(f"{sf01}/ingredient.parquet")).cache()
    for held_out in (dt.date(2024, 6, 1), dt.date(2024, 11, 1)):
        forecast = forecast_prices(months, F.lit(held_out))
        actual = months.where(F.col("month") == F.lit(held_out))
        assert _mean_error(forecast, actual, "expected_price") < 0.95 * _mean_error(forecast, actual, "last_price")


def test_forecast_follows_the_seasons(spark):
    # Made-up prices that double every summer, of names at different levels.
    rows = [
        (f"name {n}", dt.date(2018 + k // 12, k % 12 + 1, 1), math.log((n + 1) * (2.0 if k % 12 in (5, 6, 7) else 1.0)), (n + 1) * 1.0)
        for n in range(5)
        for k in range(12 * 6 + 5)
    ]
    months = spark.createDataFrame(rows, "ingredient_name string, month date, log_price double, price double")
    got = forecast_prices(months, F.lit(dt.date(2024, 6, 1))).collect()
    assert len(got) == 5
    for r in got:
        level = int(r.ingredient_name.split()[1]) + 1
        assert 1.8 < r.expected_price / level < 2.2 and r.months == 77
    assert forecast_prices(months, F.lit(dt.date(2018, 1, 1))).count() == 0
