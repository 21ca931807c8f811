"""Stages of the corpus pipeline."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np

from corpus_pipeline import keep_good_documents, run
from larder.llm.packing import TOKENIZER_FILE
from tests.llm.conftest import prose


def test_failed_lines_of_kept_documents_are_dropped(spark):
    first, last = prose(1, 10), prose(2, 60)
    # Made-up notices and symbol lines.
    rows = [
        (1, f"{first}\nClick here to read more\n{first}\n### $$$ ###\n{last}", "en", 0),
        (2, f"{first}\n\n{last}", "en", 0),
        (3, "Click here", "en", 10),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int")
    kept = keep_good_documents(spark, docs, "")
    assert kept.schema == docs.schema
    got = {r.doc_id: (r.text, r.n_chars) for r in kept.collect()}
    texts = {1: f"{first}\n{last}", 2: f"{first}\n\n{last}"}
    assert got == {k: (t, len(t)) for k, t in texts.items()}


def test_what_reaches_the_sequences(spark, tmp_path):
    from tokenizers import Tokenizer

    item = prose(50, 30)
    near = prose(1, 200).split(" ")
    near[100] = "changed"
    # Made-up documents: a near copy, a benchmark item, an address, too short, empty and NULL texts.
    rows = [
        (1, prose(1, 200)), (2, " ".join(near)), (3, prose(2, 80) + " " + item + " " + prose(3, 80)),
        (4, prose(4, 60) + " write to someone@example.org " + prose(5, 60)), (5, "Too short"), (6, ""), (7, None),
    ]
    docs = spark.createDataFrame([(k, t, "en", "made up", len(t or "")) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces = defaultdict(list)
    for p in run(spark, str(tmp_path)).collect():
        pieces[p.doc_id].append((p.start, np.frombuffer(p.ids, dtype="<u4").tolist()))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    kept = {1: rows[0][1], 4: rows[3][1].replace("someone@example.org", "<EMAIL>")}
    got = {k: [i for _, part in sorted(own) for i in part] for k, own in pieces.items()}
    assert got == {k: tokenizer.encode(t, add_special_tokens=False).ids + [2] for k, t in kept.items()}
