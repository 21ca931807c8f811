"""Orderings over all versions of a key, against brute force, for common and other keys."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from larder.operators.versions import with_next_time, with_version_rank

from .compare import normalise

START = dt.datetime(2024, 2, 28, 20, tzinfo=dt.timezone.utc)
SCHEMA = "id int, name string, at timestamp"


@pytest.fixture(scope="module")
def rows():
    """Salt and the NULL name are common; times repeat, cross midnight and are missing."""
    rng = random.Random(7)
    names = ["salt"] * 8 + [None] * 4 + [f"herb {k}" for k in range(12)]
    found = [(k, rng.choice(names), None if rng.random() < 0.1 else START + dt.timedelta(hours=rng.randrange(60))) for k in range(400)]
    return found + found[:40] + [(900 + k, "no times", None) for k in range(3)]


def test_ranks_equal_brute_force(spark, rows):
    def rank(name, at):
        return 1 + sum(n == name and t is not None and (at is None or t > at) for _, n, t in rows)

    got = with_version_rank(spark.createDataFrame(rows, SCHEMA), "name", "at")
    assert got.columns == ["id", "name", "at", "version_rank"]
    assert normalise(got.collect()) == normalise((*r, rank(*r[1:])) for r in rows)


def test_next_times_equal_brute_force(spark, rows):
    def following(name, at):
        return min((t for _, n, t in rows if n == name and at and t and t > at), default=None)

    got = with_next_time(spark.createDataFrame(rows, SCHEMA), "name", "at")
    assert got.columns == ["id", "name", "at", "next_time"]
    assert normalise(got.collect()) == normalise((*r, following(*r[1:])) for r in rows)


@pytest.mark.parametrize("order", [with_version_rank, with_next_time])
def test_all_rows_are_dealt_out_once(spark, rows, order):
    plan = order(spark.createDataFrame(rows, SCHEMA), "name", "at")._jdf.queryExecution().executedPlan().toString()
    # Once all rows, and twice the days of common keys: to sum them up and to put them in order.
    assert plan.count("Exchange hashpartitioning") == 3
    assert "SortMergeJoin" not in plan
