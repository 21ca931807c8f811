"""Near duplicates, benchmark items, repeated passages, page text and packing against brute force."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np

from larder.llm.decontamination import find_benchmark_items
from larder.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from larder.llm.packing import TOKENIZER_FILE, pack
from larder.llm.repeated_passages import remove_repeated_passages
from tests.llm.conftest import WORDS, prose


def test_near_duplicates(spark, odd_docs):
    got = sorted(map(tuple, near_duplicate_classes(odd_docs).collect()), key=str)
    assert got == sorted(
        [(1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 4, 1), (4, 4, 1), (5, 5, 0), (6, 6, 0), (None, None, 0), (7, 7, 0), (8, 8, 0), (9, 9, 0)],
        key=str,
    )
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, 5, 6, None, 7, 8, 9])
    assert near_duplicate_classes(odd_docs.limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    # Texts at all distances from each other: words of three base texts are changed one after the other.
    rng = random.Random(3)
    texts = [prose(60 + k % 3, 120).split(" ") for k in range(90)]
    for k, words in enumerate(texts):
        for at in rng.sample(range(len(words)), k % 6):
            words[at] = f"changed{rng.randrange(3)}"
    rows = [(k, " ".join(words)) for k, words in enumerate(texts)]
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)
        sets.append({tuple(words[k : k + 5]) for k in range(len(words) - 4)})
    linked = [[b for b in range(90) if b != a and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])] for a in range(90)]
    smallest = list(range(90))
    for _ in range(90):
        smallest = [min([smallest[a], *(smallest[b] for b in linked[a])]) for a in range(90)]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(k, smallest[k], len(linked[k])) for k in range(90)]
    assert len(set(smallest)) > 3 and max(map(len, linked)) > 5


def test_benchmark_items_are_found_changed_or_not(spark):
    items = [(k, prose(100 + k, 30)) for k in range(5)] + [(9, None), (10, "")]
    changed = items[1][1].split(" ")
    changed[7], changed[15] = "other", "words"
    docs = [(k, prose(200 + k, 200)) for k in range(30)]
    docs[3] = (3, prose(1, 50) + " " + items[0][1].upper() + " " + prose(2, 50))
    docs[4] = (4, prose(3, 77) + "\n" + " ".join(changed))
    docs += [(40, None), (41, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {r.doc_id: [i.item_id for i in r.benchmark_items] for r in found if r.benchmark_items} == {3: [0], 4: [1]}
    assert len(found) == 32


def test_short_changed_items_are_found_among_foreign_words(spark):
    # Made-up words stand for a document's other language; one of them repeats on both sides of the item.
    rng = random.Random(1)
    foreign = ["".join(rng.choice("aeioukzrtl") for _ in range(7)) for _ in range(400)]
    items = [(k, " ".join(f"{rng.choice(WORDS)}{rng.randrange(40)}" for _ in range(25 + k % 12))) for k in range(48)]
    docs = []
    for k, item in items:
        words = item.split(" ")
        for at in rng.sample(range(len(words) - 8), len(words) // 5):
            words[at] = rng.choice(foreign)
        beside = [rng.choice(foreign)] * 24
        docs.append((k, " ".join(rng.choices(foreign, k=60 + k % 12) + beside + words + beside)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {r.doc_id: [i.item_id for i in r.benchmark_items] for r in found} == {k: [k] for k, _ in items}


def test_a_very_long_item_is_compared_once_for_each_place(spark):
    item = prose(11, 6000)
    docs = [(1, prose(12, 500) + " " + item + " " + prose(13, 90)), (2, prose(14, 6000)), (3, item[: len(item) // 2])]
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    start = time.monotonic()
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {r.doc_id: [tuple(i) for i in r.benchmark_items] for r in found} == {1: [(7, 1.0)], 2: [], 3: []}
    assert time.monotonic() - start < 60


def assert_repeats_equal_brute_force(docs, length, **limits):
    got = Counter((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_passages(docs, length=length, **limits).collect())
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    expected = Counter()
    for doc_id, text in texts:
        gone = np.zeros(len(text) + 1, dtype=bool)
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone[k : k + length] = True
        spans = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if text else 0
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        expected[(doc_id, len(text) - len(kept), spans, kept)] += 1
    assert got == expected


def test_repeated_passages_equal_brute_force(spark, odd_docs):
    assert_repeats_equal_brute_force(odd_docs, 60)


def test_a_line_with_many_surroundings_is_compared_in_small_groups(spark):
    line = "This line of more than thirty-two bytes stands in many texts."
    sides = [prose(k, 12) for k in range(12)]
    texts = [(k, f"{sides[k % 12]} {line} {sides[k * 5 % 11]}{k % 7}") for k in range(90)]
    texts += [(k, f"{prose(k, 12)} {line} {prose(k + 1000, 12)}") for k in range(100, 160)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for together in (3, 20):
        assert_repeats_equal_brute_force(docs, 90, together=together)


def test_packing_is_an_exact_round_trip(spark, odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack(odd_docs, path, length=64).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert len(ids) == p.length
        sequences[p.sequence_id].append((p.offset, ids))
        documents[p.doc_id].append((p.start, ids))
    sizes = []
    for key in sorted(sequences):
        at = 0
        for offset, ids in sorted(sequences[key]):
            assert offset == at
            at += len(ids)
        sizes.append(at)
    assert set(sizes[:-1]) == {64}
    tokenizer = Tokenizer.from_file(path)
    for row in odd_docs.where("doc_id != 4 OR doc_id IS NULL").collect():
        ids = [i for _, part in sorted(documents[row.doc_id]) for i in part]
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
