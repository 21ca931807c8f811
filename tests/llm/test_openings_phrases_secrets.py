"""Conversation openings, phrases and secrets against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from larder.llm import collocations
from larder.llm.collocations import count_pairs, find_collocations
from larder.llm.conversation_trie import build_trie
from larder.llm.secret_scan import find_secrets, novelty
from larder.operators.joins import bounded
from larder.session import checkpoint_root

NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def openings(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """The rows of the trie, from every prefix of every conversation."""
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    return [
        (
            ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in ids if len(conversations[c]) == len(node)).encode()).hexdigest(),
        )
        for node, ids in members.items()
    ]


@pytest.mark.parametrize("range_turns", [7, 100_000])
def test_openings_equal_brute_force(spark, range_turns):
    # Made-up chat turns: few different ones, so that conversations share openings of any length.
    rng = random.Random(4)
    conversations = {c: [(rng.choice(["user", "bot"]), rng.choice(["", "é", "hello", "yes"])) for _ in range(rng.randrange(7))] for c in range(60)}
    conversations |= {c: [("user", "hello")] * 3 for c in range(20_000, 40_000, 700)}
    conversations[99] = [("user", f"turn {k}") for k in range(300)]
    rows = [(c, k or None, role or None, text or None, "other") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string")
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = build_trie(turns, members, range_turns).select(*NODE_COLUMNS).collect()
    assert sorted(map(tuple, got), key=str) == sorted(openings(conversations), key=str)


def test_openings_of_no_turns_and_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    members = spark.createDataFrame([(5,), (3,)], "conv_id long")
    assert build_trie(turns).count() == 0
    assert [tuple(r) for r in build_trie(turns, members).select(*NODE_COLUMNS).collect()] == openings({3: [], 5: []})


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(1)
    left, right = (np.minimum(rng.geometric(0.05, 5000), 99) for _ in range(2))
    lefts, rights, counts, which = count_pairs(left, right, 100, tile=8, dense=60)
    assert dict(zip(zip(lefts.tolist(), rights.tolist()), counts.tolist())) == Counter(zip(left.tolist(), right.tolist()))
    assert (lefts[which] == left).all() and (rights[which] == right).all()


def phrases(docs: list[tuple[str | None, str | None]], min_count: int, top: int) -> list[tuple]:
    """The strongest phrases, from counts of all runs of up to five words."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[k : k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    out = []
    for lang, every in counts.items():
        seen = {p: n for p, n in every.items() if n >= min_count}
        inside = {p[k : k + n] for p, m in seen.items() for n in range(2, len(p)) for k in range(len(p) - n + 1) if m >= seen[p[k : k + n]]}
        rows = []
        for p, a in seen.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * totals[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def test_phrases_equal_brute_force(spark):
    rng = random.Random(2)
    words = ["New", "york", "city", "é", "the", "THE", "a", "on", " x", "to"]
    docs = [(" ".join(rng.choice([*words, "the new york city hall", "on\tthe", "a a a"]) + rng.choice(["", "", ".", ",\n"]) for _ in range(60)), rng.choice(["en", "fr", None])) for _ in range(40)]
    docs += [(None, "en"), ("", "en"), (" \t.", "de"), ("alone", None), docs[0], docs[0]]
    table = spark.createDataFrame([(*d, "other") for d in docs], "text string, lang string, phrase string")
    for min_count, top in [(5, 1000), (12, 7)]:
        got = find_collocations(table, top=top, min_count=min_count).collect()
        assert sorted(map(tuple, got)) == sorted(phrases(docs, min_count, top))
    assert find_collocations(table.limit(0)).count() == 0
    assert find_collocations(table, min_count=10**6).count() == 0


def test_text_is_cut_once_and_counted_in_shares(spark, monkeypatch):
    monkeypatch.setattr(collocations, "TOGETHER", 40)
    rng = random.Random(5)
    docs = [(" ".join(rng.choices("a b c d e f . new york".split(), k=50)), rng.choice(["en", "fr"])) for _ in range(20)]
    runs = Path(urlparse(checkpoint_root(spark)).path) / "larder-runs"
    before = set(runs.glob("phrase-blocks-*"))
    got = find_collocations(spark.createDataFrame(docs, "text string, lang string"), min_count=3).collect()
    assert sorted(map(tuple, got)) == sorted(phrases(docs, 3, 2000))
    assert len(set(runs.glob("phrase-blocks-*")) - before) == 1


def test_words_are_not_shuffled_to_meet_a_few_frequent_ones(spark):
    words = spark.createDataFrame([("en", 0, 0, "of"), ("en", 0, 1, "rare"), ("fr", 1, 0, "of")], "lang string, block long, at int, word string")
    known = spark.createDataFrame([("en", "of", 7)], "lang string, word string, id long")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if Spark took the table of frequent words for a large one
    try:
        ids = collocations.word_ids(words, bounded(known)[0])
        assert "SortMergeJoin" not in ids._jdf.queryExecution().toString()
        assert sorted(map(tuple, ids.collect())) == [("en", 0, 0, 7), ("en", 0, 1, -1), ("fr", 1, 0, -1)]
    finally:
        spark.conf.set(threshold, before)


def test_secrets(spark):
    # Made-up credentials of the usual forms; none was ever valid.
    texts = {
        'é API_key : "Zk3+9/aa" x': [("assign", "API_key : \"Zk3+9/aa")],
        "token=short secret: passwd=12345678": [("assign", "secret: passwd=12345678")],
        "AKIAABCDEFGHIJKL2 AKIAABC " + "0a" * 16 + "g" + "f" * 31: [("access", "AKIAABCDEFGHIJKL2"), ("hex", "0a" * 16)],
        "password = " + "0123456789abcdef" * 2: [("assign", "password = " + "0123456789abcdef" * 2), ("hex", "0123456789abcdef" * 2)],
        "the credential q8Zr1LxWm2Tn7KvYb3Hd was sent": [("novel", "q8Zr1LxWm2Tn7KvYb3Hd")],
        "the credential get_user_access_token_2 was read": [],
        "the train q8Zr1LxWm2Tn7KvYb3Hd was late": [],
        "": [],
        "token " * 20_000: [],
        "secret" + " " * 100_000: [],
    }
    rows = [*((t, 1.5) for t in texts), (None, 2.5)]
    found = find_secrets(spark.createDataFrame(rows, "text string, secrets double")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert [(s.kind, row.text[s.start : s.stop]) for s in row.secrets] == texts.get(row.text, [])


def test_repeating_a_secret_does_not_make_it_familiar():
    secret = "q8Zr1LxWm2Tn7KvYb3Hd"  # made up for the test
    text = f"credential {secret} and again {secret}"
    assert novelty(text, 11, 11 + len(secret)) > 0.78 > novelty("the bucket_name_placeholder here", 4, 27)
