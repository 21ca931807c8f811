"""URL rules, licence scans, line quality, personal data and languages."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from larder.llm.language_id import document_languages, identify_language
from larder.llm.license_scan import scan_licences, signatures
from larder.llm.line_quality import measure_lines
from larder.llm.personal_data import find_personal_data, mask_personal_data
from larder.llm.spans import pattern_spans
from larder.llm.url_rules import PAGE_URL_VERDICTS_SQL, judge_urls, page_url_verdicts
from tests import compare
from tests.compare import assert_same_rows
from tests.llm.conftest import prose


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_url_verdicts_equal_sql(spark, folder, request, monkeypatch):
    monkeypatch.setattr(compare, "TABLES", ("pages",))
    path = request.getfixturevalue(folder)
    assert_same_rows(page_url_verdicts(spark, path).drop("host_word"), PAGE_URL_VERDICTS_SQL, path)


def test_the_longest_rule_wins_and_odd_urls_are_allowed(spark):
    rules = spark.createDataFrame([("org/", "allow"), ("a.org/x", "block"), ("a.org/x/y", "allow")], "rule string, verdict string")
    urls = ["http://A.org/x1", "http://b.a.org/x/y?q", "http://ba.org/x", "http://a.org", "no scheme", "", None, "http://casino.net/"]
    pages = spark.createDataFrame([(u, "taken") for u in urls], "url string, rule string")
    got = {r.url: (r.host, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {
        "http://A.org/x1": ("a.org", "a.org/x", "block"), "http://b.a.org/x/y?q": ("b.a.org", "a.org/x/y", "allow"),
        "http://ba.org/x": ("ba.org", "org/", "allow"), "http://a.org": ("a.org", None, "allow"),
        "no scheme": ("", None, "allow"), "": ("", None, "allow"), None: ("", None, "allow"),
        "http://casino.net/": ("casino.net", None, "block"),
    }
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_licences(spark):
    texts = ["Under the Apache License, Version 2.0!", "CC BY-SA 4.0 and cc by; All rights RESERVED", "mit dem Zug", None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: (r.n_words, r.n_base, r.first_word, r.last_word, r.labels) for r in scan_licences(docs).collect()}
    assert got == {
        texts[0]: (7, 0, None, None, "apache-2.0"),
        texts[1]: (11, 3, 0, 8, "cc-by,cc-by-sa-4.0,reserved"),
        texts[2]: (3, 0, None, None, ""), None: (0, 0, None, None, ""), "": (0, 0, None, None, ""),
    }


def test_licence_phrases_and_detections_equal_brute_force(spark, odd_docs):
    rng = random.Random(4)
    parts = ["CC BY", "cc by-sa 4.0", "General Public License", "GNU general public license, version 3", "all rights", "reserved", "MIT license", "x", "Über"]
    texts = [" ".join(rng.choices(parts, k=k)) for k in (1, 5, 40, 400)]
    docs = odd_docs.select("text").union(spark.createDataFrame([(t,) for t in texts], "text string"))
    rules = signatures()
    for row in scan_licences(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        base = []
        for phrase, label in (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")):
            size = phrase.count(" ") + 1
            base += [(k, label) for k in range(len(words)) if " ".join(words[k : k + size]) == phrase]
        assert (row.n_words, row.n_base) == (len(words), len(base))
        assert (row.first_word, row.last_word) == ((min(base)[0], max(base)[0]) if base else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in base}))
        joined, found = f" {' '.join(words)} ", set()
        for rule in rules:
            for m in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", joined) if rule.keyword in joined else []:
                start = joined[: m.start()].count(" ") - 1
                found.add((start, start + m[0].count(" ") + 1, rule.priority, rule.label))
        def outranked(d, found=found):
            return any(o[0] <= d[0] and o[1] >= d[1] and (o[2], o[1] - o[0]) > (d[2], d[1] - d[0]) for o in found)
        assert [(d.start, d.stop, d.priority, d.label) for d in row.detections] == sorted(d for d in found if not outranked(d))


def test_line_quality_measures_equal_brute_force(spark, odd_docs):
    extra = [(20, prose(5, 30) + "\n" + "BUY NOW!! SAVE BIG!! ACT FAST!! " * 9), (21, (prose(6, 12) + "\n") * 5)]
    docs = odd_docs.drop("note").union(spark.createDataFrame(extra, "doc_id long, text string"))
    got = measure_lines(docs, cleaned="clean").collect()
    assert len(got) == 13
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        again = {k + j for k, r in enumerate(runs) if runs.count(r) > 1 for j in range(8)}
        lines = [x for x in (row.text or "").split("\n") if x.strip()]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(again), len(lines) - len(set(lines)))
    by_id = {r.doc_id: r for r in got}
    assert by_id[1].kept and by_id[1].clean == by_id[1].text
    assert not by_id[20].kept and by_id[20].clean == prose(5, 30) + "\n"
    assert not by_id[5].kept and by_id[5].clean is None


def test_menus_and_unbroken_lines_fail_while_lists_headings_and_verse_stay(spark):
    # Made-up pages: two menus, a line of search words, and short lines that belong to a text.
    sections = ["Kettles", "Pans", "Garden Tools", "Bed Linen", "Lamps", "Rugs", "Toys", "Clocks", "Paint", "Books", "Music", "Wine"]
    menu = "\n".join(["Home", "About us", "News", *sections, "Contact", "Sign in", "Sitemap"])
    names = "\n".join(f"{a} {b}" for a in ("Anna", "Bela", "Cleo") for b in ("Stone", "Rivers", "Woods", "Fields"))
    verse = "\n".join(["The night is long", "The river sings", "A lantern burns", "The north wind brings", "Its song to me", "And home"])
    heading = "Contact\n\n" + prose(3, 40) + "\n\nHome\n\n" + prose(4, 40)
    unbroken = " ".join(f"cheap{k} offer" for k in range(40)).translate(str.maketrans("0123456789", "abcdefghij"))
    texts = {menu: False, prose(9, 60) + "\n" + menu: True, names: True, verse: True, heading: True, unbroken: False}
    got = {r.text: r for r in measure_lines(spark.createDataFrame([(t,) for t in texts], "text string"), cleaned="clean").collect()}
    assert {t: r.kept for t, r in got.items()} == texts
    assert all(got[t].clean == t for t in (names, verse, heading))
    assert got[prose(9, 60) + "\n" + menu].clean == prose(9, 60) + "\n"


def test_repeated_words_of_a_licence_end_no_task(spark):
    text = "without " + "prior " * 100_000 + "permission"
    row = scan_licences(spark.createDataFrame([(text,)], "text string")).first()
    assert (row.n_words, row.labels) == (100_002, "no-reuse")


def test_a_text_is_judged_without_its_neighbours(spark):
    # A notice ends the first text, and a longer one would run on into the second.
    texts = [prose(7, 60) + "\nclick here for our privacy", " policy of " + prose(8, 60)]
    alone = [measure_lines(spark.createDataFrame([(t,)], "text string")).first().lost_share for t in texts]
    both = measure_lines(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)).collect()
    assert [r.lost_share for r in both] == alone and alone[0] > 0


def test_personal_data(spark):
    # Made-up addresses and numbers; the card and account numbers only pass their checksums.
    text = "Ünï: mail a.b@c.example.org, 10.0.0.256 10.0.0.25, card 4111 1111 1111 1111 or +1 (555) 010-0199; IBAN GB82 WEST 1234 5698 7654 32"
    docs = spark.createDataFrame([(text,), (None,), ("",), ("a@b.c" + ".c" * 20_000,), ("1" * 20_000,)], "text string")
    found = find_personal_data(docs).collect()
    spans = [(s.kind, text[s.start : s.stop]) for s in found[0].personal]
    assert spans == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-0199"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert [len(r.personal) for r in found[1:]] == [0, 0, 1, 0]
    masked = [r.text for r in mask_personal_data(docs).collect()]
    assert masked[0] == "Ünï: mail <EMAIL>, 10.0.0.256 <IP>, card <CARD> or <PHONE>; IBAN <IBAN>"
    assert masked[1:4] == [None, "", "<EMAIL>"]


def test_spans_of_very_many_matches(spark):
    text = " ".join(f"ü{k}" * (k % 3) for k in range(3000))
    rows = spark.createDataFrame([(text,), ("",), (None,), ("x" * 300,)], "text string")
    got = [r[0] for r in rows.select(pattern_spans(F.col("text"), "[0-9]+|x", context=7)).collect()]
    assert [tuple(s) for s in got[0]] == [(*m.span(), m.group(), text[max(m.start() - 7, 0) : m.start()]) for m in re.finditer("[0-9]+|x", text)]
    assert got[1:3] == [[], None] and [s.start for s in got[3]] == list(range(300))


def test_languages_of_held_out_documents(spark, sf01):
    from larder.sources.tables import read_table

    truth = read_table(spark, sf01, "documents").select("doc_id", "lang")
    rows = document_languages(spark, sf01).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)


def test_languages_of_odd_texts(spark, odd_docs):
    training = spark.createDataFrame([("en", "the house and the tree"), ("fr", "les maisons et les arbres"), (None, "x")], "lang string, text string")
    got = {r.text: r.lang_pred for r in identify_language(odd_docs, training).collect()}
    assert got[None] == got[""] == got["?! ..."] == "und"
    nothing = identify_language(odd_docs, training.limit(0)).collect()
    assert len(nothing) == 11 and {r.lang_pred for r in nothing} == {"und"}
