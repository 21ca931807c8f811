"""Finding licence and rights statements in text by ordered signature rules.

A text is reduced to its words, lower-cased and separated by single spaces, so
that signatures are plain word patterns.  Keywords gate the work twice: a text
without any licence keyword is not searched at all, and a rule runs only on
texts that contain its own keyword.  Each detection is an interval of words
with its rule's priority; a detection that lies within one of higher priority,
or within a longer one of equal priority, is suppressed (the name "apache
license" within "apache license version 2 0").
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.spans import no_spans, pattern_spans
from larder.sources.tables import read_table

# Phrases whose every place is counted, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Signature(NamedTuple):
    """A licence signature; ``pattern`` runs over words separated by single spaces."""

    label: str
    priority: int  # exact licences with a version 90, without 70, general statements 50
    keyword: str
    pattern: str


_LICENSE = "licen[cs]es?"
_UNDER = "(?:licen[cs]ed|released|distributed|available|published|provided|covered|made available) under (?:the )?"

# Licences that come in versions: label, keyword, pattern of the name, versions.
_VERSIONED = [
    ("apache", "apache", f"apache (?:software )?{_LICENSE}", ["1.0", "1.1", "2.0"]),
    ("gpl", "gpl", "(?:gnu )?gpl", ["1.0", "2.0", "3.0"]),
    ("gpl", "general public", f"(?:gnu )?general public {_LICENSE}", ["1.0", "2.0", "3.0"]),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ["2.0", "2.1", "3.0"]),
    ("lgpl", "lesser general public", f"(?:gnu )?lesser general public {_LICENSE}", ["2.1", "3.0"]),
    ("lgpl", "library general public", f"(?:gnu )?library general public {_LICENSE}", ["2.0"]),
    ("agpl", "agpl", "(?:gnu )?agpl", ["1.0", "3.0"]),
    ("agpl", "affero", f"(?:gnu )?affero general public {_LICENSE}", ["1.0", "3.0"]),
    ("gfdl", "free documentation", f"(?:gnu )?free documentation {_LICENSE}", ["1.1", "1.2", "1.3"]),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}", ["1.0", "1.1", "2.0"]),
    ("mpl", "mpl", "mpl", ["1.0", "1.1", "2.0"]),
    ("epl", "eclipse", f"eclipse public {_LICENSE}", ["1.0", "2.0"]),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}", ["1.0"]),
    ("eupl", "eupl", "eupl", ["1.0", "1.1", "1.2"]),
    ("eupl", "european union", f"european union public {_LICENSE}", ["1.0", "1.1", "1.2"]),
    ("cddl", "cddl", "cddl", ["1.0", "1.1"]),
    ("cddl", "common development", f"common development and distribution {_LICENSE}", ["1.0", "1.1"]),
    ("cpl", "common public", f"common public {_LICENSE}", ["1.0"]),
    ("artistic", "artistic", f"artistic {_LICENSE}", ["1.0", "2.0"]),
    ("afl", "academic free", f"academic free {_LICENSE}", ["1.1", "1.2", "2.0", "2.1", "3.0"]),
    ("osl", "open software", f"open software {_LICENSE}", ["1.0", "1.1", "2.0", "2.1", "3.0"]),
    ("ofl", "open font", f"(?:sil )?open font {_LICENSE}", ["1.0", "1.1"]),
    ("bsl", "boost", f"boost software {_LICENSE}", ["1.0"]),
    ("busl", "business source", f"business source {_LICENSE}", ["1.0", "1.1"]),
    ("php", "php", f"php {_LICENSE}", ["3.0", "3.01"]),
    ("psf", "python", f"python (?:software foundation )?{_LICENSE}", ["2.0"]),
    ("zpl", "zope", f"zope public {_LICENSE}", ["1.1", "2.0", "2.1"]),
    ("lppl", "latex", f"latex project public {_LICENSE}", ["1.0", "1.1", "1.2", "1.3"]),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}", ["1.0"]),
    ("odbl", "open database", f"open database {_LICENSE}", ["1.0"]),
    ("odc-by", "open data commons", f"open data commons attribution {_LICENSE}", ["1.0"]),
    ("sspl", "server side", f"server side public {_LICENSE}", ["1.0"]),
    ("elastic", "elastic", f"elastic {_LICENSE}", ["1.0", "2.0"]),
]

# Creative Commons licences: label, short name, full name; each in versions 1.0 to 4.0.
_CREATIVE_COMMONS = [
    ("cc-by", "by", "attribution"),
    ("cc-by-sa", "by sa", "attribution share ?alike"),
    ("cc-by-nd", "by nd", "attribution no ?deriv(?:ative)?s?"),
    ("cc-by-nc", "by nc", "attribution non ?commercial"),
    ("cc-by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?"),
]

# Statements without a version.
_PLAIN = [
    Signature("mit", 70, "mit licen", f"mit {_LICENSE}"),
    Signature("mit", 90, "under mit", f"{_UNDER}mit"),
    Signature("mit", 90, "under the mit", f"{_UNDER}mit"),
    Signature("mit", 90, "free of charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    Signature("x11", 70, "x11", f"x11 {_LICENSE}"),
    Signature("isc", 70, "isc", f"isc {_LICENSE}"),
    Signature("isc", 90, "with or without fee", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    Signature("bsd-2-clause", 90, "bsd", f"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: {_LICENSE})?"),
    Signature("bsd-3-clause", 90, "bsd", f"(?:bsd 3 clause|3 clause bsd|new bsd|revised bsd|modified bsd)(?: {_LICENSE})?"),
    Signature("bsd-4-clause", 90, "bsd", f"(?:bsd 4 clause|4 clause bsd|original bsd)(?: {_LICENSE})?"),
    Signature("bsd", 70, "bsd", f"bsd (?:style )?{_LICENSE}"),
    Signature("bsd", 70, "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    Signature("zlib", 70, "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    Signature("unlicense", 70, "unlicense", "(?:the )?unlicense"),
    Signature("wtfpl", 70, "wtfpl", "wtfpl"),
    Signature("cc0", 90, "cc0", "cc0(?: 1 0(?: universal)?)?"),
    Signature("public-domain", 70, "public domain", "(?:in|into|to) the public domain"),
    Signature("public-domain", 50, "public domain", "public domain(?: dedication| mark| work)?"),
    Signature("creative-commons", 50, "creative commons", f"creative commons(?: {_LICENSE})?"),
    Signature("open-government", 70, "open government", f"open government {_LICENSE}"),
    Signature("spdx", 50, "spdx", "spdx license identifier"),
    Signature("copyright", 50, "copyright", "copyright(?: c)? (?:19|20)[0-9]{2}(?: (?:19|20)[0-9]{2})?"),
    Signature("copyright", 50, "copyrighted", "copyrighted (?:material|work|content)"),
    Signature("no-reuse", 50, "reproduc", "(?:no part|may not be) (?:of this [^ ]+ may be )?reproduced"),
    Signature("no-reuse", 50, "permission", "without (?:the )?(?:prior |express )*+(?:written )?permission"),
    Signature("terms", 50, "terms of", "terms of (?:use|service)"),
    Signature("proprietary", 50, "proprietary", "proprietary and confidential"),
]


def signatures() -> list[Signature]:
    """All rules: the plain statements and each versioned licence with and without its version."""
    rules = list(_PLAIN)
    for label, keyword, name, versions in _VERSIONED:
        rules.append(Signature(label, 70, keyword, name))
        rules += [Signature(f"{label}-{v}", 90, keyword, f"{name} (?:version |v)?{_version(v)}") for v in versions]
    for label, short, full in _CREATIVE_COMMONS:
        for start, name in (("cc", f"cc {short}"), ("creative commons", f"creative commons {full}")):
            rules.append(Signature(label, 70, start, name))
            rules += [
                Signature(f"{label}-{v}", 90, start, f"{name}(?: {_LICENSE})? (?:version |v)?{_version(v)}")
                for v in ("1.0", "2.0", "2.5", "3.0", "4.0")
            ]
    return rules


def _version(number: str) -> str:
    """``2.0`` stands as the words ``2 0``, or ``2`` alone with no further digit word."""
    whole, part = number.split(".")
    return f"{whole}(?: 0|(?! [0-9]))" if part == "0" else f"{whole} {part}"


def licence_words(text: Column) -> Column:
    """The words of ``text`` in lower case, one space before, between and after; NULL is empty.

    Letters beyond A-Z are word characters in either case, so lowering them too
    changes neither word boundaries nor matches with the signatures.
    """
    lower = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, pattern: str | Column) -> Column:
    """Word intervals where ``pattern`` matches whole words."""
    whole = F.concat(F.lit("(?<= )(?:"), F.lit(pattern) if isinstance(pattern, str) else pattern, F.lit(")(?= )"))
    spans = pattern_spans(words, whole, _spaces)  # a match has a space before it that is no gap between words
    return F.transform(
        spans,
        lambda s: F.struct(
            (s["start"] - 1).alias("start"), s["stop"].alias("stop"), s["found"].alias("found"), s["before"].alias("before")
        ),
    )


def _any_of(keywords: set[str]) -> str:
    """A pattern for a word that starts one of ``keywords``, tried by first letter."""
    by_letter: dict[str, list[str]] = {}
    for keyword in sorted(keywords):
        by_letter.setdefault(keyword[0], []).append(keyword[1:])
    return " (?:" + "|".join(f"{letter}(?:{'|'.join(rest)})" for letter, rest in by_letter.items()) + ")"


def _labelled(words: Column, phrase: str, label: str) -> Column:
    places = F.when(words.contains(phrase), _places(words, phrase)).otherwise(no_spans())
    return F.transform(places, lambda s: F.struct(s["start"].alias("start"), F.lit(label).alias("label")))


def _distinct(values: Column) -> Column:
    """``values`` sorted, equal ones once."""
    return F.transform(
        F.array(F.sort_array(values)), lambda all: F.filter(all, lambda v, k: (k == 0) | (v != F.get(all, k - 1)))
    )[0]


def _not_outranked(found: Column, n_words: Column) -> Column:
    """The detections that lie within no other of higher priority, or of equal priority and greater length.

    The text is cut into about as many stretches as the root of the number of
    detections, and each is compared with those that reach into its stretch.
    """
    width = F.greatest(F.ceil(n_words / F.sqrt(F.size(found) + 1)), F.lit(1)).cast("int")

    def near(k: Column) -> Column:
        return F.filter(found, lambda o: (o["start"] < (k + 1) * width) & (o["stop"] >= k * width))

    def outranked(d: Column, stretches: Column) -> Column:
        def within(o: Column) -> Column:
            longer = (o["stop"] - o["start"]) > (d["stop"] - d["start"])
            higher = (o["priority"] > d["priority"]) | ((o["priority"] == d["priority"]) & longer)
            return (o["start"] <= d["start"]) & (o["stop"] >= d["stop"]) & higher

        return F.exists(F.get(stretches, F.floor(d["start"] / width).cast("int")), within)

    # An array of one element gives the stretches a name, so that they are cut only once.
    stretches = F.transform(F.sequence(F.lit(0), F.floor(n_words / width).cast("int")), near)
    return F.transform(F.array(stretches), lambda all: F.filter(found, lambda d: ~outranked(d, all)))[0]


def scan_licences(docs: DataFrame, text: str = "text", rules: list[Signature] | None = None) -> DataFrame:
    """Every row of ``docs`` with what its whole text says about licences and rights.

    Added columns: ``n_words``; ``n_base``, the places of the base phrases, with
    ``first_word`` and ``last_word``, the smallest and largest word index where
    one starts (NULL without any) and ``base_labels``; ``detections``, the
    signature detections that were not suppressed (label, start, stop in words,
    priority); ``labels``, base and detected labels, distinct, sorted and
    comma-joined; ``score``, the highest priority among them as a share of 100.
    NULL or empty text has no words, no labels and score 0.  Repeated rows stay;
    columns of ``docs`` with an added column's name are replaced.
    """
    rules = signatures() if rules is None else rules
    gate = _any_of({r.keyword for r in rules} | set(BASE_PHRASES))
    words = F.col("__words")
    base = F.concat(*[_labelled(words, phrase, label) for phrase, label in BASE_PHRASES.items()])
    nothing = F.array().cast("array<struct<start:int,label:string>>")
    by_keyword: dict[str, list[Column]] = {}
    for r in rules:
        rule = F.struct(
            F.lit(r.label).alias("label"), F.lit(r.priority).alias("priority"), F.lit(r.pattern).alias("pattern")
        )
        by_keyword.setdefault(r.keyword, []).append(rule)
    table = F.array(
        *[F.struct(F.lit(f" {k}").alias("keyword"), F.array(*own).alias("rules")) for k, own in by_keyword.items()]
    )
    awake = F.transform(F.filter(table, lambda k: F.contains(words, k["keyword"])), lambda k: k["rules"])
    found = F.flatten(
        F.transform(
            F.flatten(awake),
            lambda r: F.transform(
                _places(words, r["pattern"]),
                lambda s: F.struct(
                    s["start"].alias("start"), s["stop"].alias("stop"), r["priority"].alias("priority"), r["label"].alias("label")
                ),
            ),
        )
    )
    no_detections = F.array().cast("array<struct<start:int,stop:int,priority:int,label:string>>")

    added = ["n_words", "n_base", "first_word", "last_word", "base_labels", "detections", "labels", "score"]
    kept = [c for c in docs.columns if c not in added or c == text]
    scanned = (
        docs.select(*kept, licence_words(F.col(text)).alias("__words"))
        .withColumn("n_words", F.greatest(_spaces(words) - 1, F.lit(0)).cast("long"))
        .withColumn("__gated", words.rlike(gate))
        .withColumn("__base", F.when(F.col("__gated"), base).otherwise(nothing))
        .withColumn("__found", F.when(F.col("__gated"), _distinct(found)).otherwise(no_detections))
        .drop("__words", "__gated")
    )

    starts = F.transform("__base", lambda b: b["start"])
    base_labels = F.array_distinct(F.transform("__base", lambda b: b["label"]))
    priorities = F.concat(
        F.transform("detections", lambda d: d["priority"]), F.transform("__base", lambda b: F.lit(50))
    )
    return (
        scanned.withColumn("n_base", F.size("__base").cast("long"))
        .withColumn("first_word", F.array_min(starts).cast("long"))
        .withColumn("last_word", F.array_max(starts).cast("long"))
        .withColumn("base_labels", F.array_join(F.array_sort(base_labels), ","))
        .withColumn("detections", _not_outranked(F.col("__found"), F.col("n_words")))
        .withColumn(
            "labels",
            F.array_join(
                F.array_sort(F.array_union(base_labels, F.transform("detections", lambda d: d["label"]))), ","
            ),
        )
        .withColumn("score", F.coalesce(F.array_max(priorities) / 100.0, F.lit(0.0)))
        .drop("__base", "__found")
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every text of the ``documents`` table for licence and rights statements."""
    scanned = scan_licences(read_table(spark, folder, "documents").select("doc_id", "text"))
    return scanned.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )

