"""Only common keys are split by day."""

from __future__ import annotations

import datetime as dt

from larder.operators.common_keys import split_common_keys

NOON = dt.datetime(2024, 2, 28, 12, tzinfo=dt.timezone.utc)


def test_only_common_keys_are_split_by_day(spark):
    # The session has 8 shuffle partitions: over 200 rows, a key with more than 25 is common.
    sizes = {"salt": 100, None: 26, "dill": 25} | {f"herb {k}": 7 for k in range(7)}
    rows = [(name, NOON + dt.timedelta(days=k % 3) if k else None) for name, size in sizes.items() for k in range(size)]
    got = split_common_keys(spark.createDataFrame(rows, "name string, at timestamp"), ["name"], "at").collect()
    assert len(got) == len(rows) == 200
    assert {r.name for r in got if r["__common"]} == {"salt", None}
    for r in got:
        assert r["__day"] == (r.at.date() if r["__common"] and r.at else None)


def test_no_rows(spark):
    assert split_common_keys(spark.createDataFrame([], "name string, at timestamp"), ["name"], "at").collect() == []
