"""Small documents that the tests build, odd rows included."""

from __future__ import annotations

import random

import pytest

WORDS = ["river", "stone", "über", "cloud", "paper", "train", "été", "garden", "window", "music", "silver", "north"]


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing", "er"]) + rng.choice(["", "", ".", ","]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Copies, a near copy, a repeated row, NULL and empty texts and ids, a long word, and a clashing column."""
    near = prose(1, 300).split(" ")
    near[150] = "changed"
    rows = [
        (1, prose(1, 300)), (2, prose(1, 300)), (3, " ".join(near)), (4, prose(2, 300)), (4, prose(2, 300)),
        (5, None), (6, ""), (None, prose(3, 40)), (7, "x" * 5000), (8, prose(4, 30) + "\n" + prose(1, 60)), (9, "?! ..."),
    ]
    return spark.createDataFrame([(*r, "kept as it is") for r in rows], "doc_id long, text string, note string")
