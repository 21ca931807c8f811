"""Finding and masking personal data: patterns propose, checksums confirm, context scores.

Every kind has a regular expression that proposes spans of the whole text.
Validators written as column expressions then confirm them: the Luhn sum for
payment cards, the remainder by 97 for bank account numbers, number ranges for
addresses of machines.  Words close before a span ("call", "iban", "ssn") raise
its score.  Kinds whose pattern and validator are strong evidence by themselves
are always reported; the others only when their score reaches ``MIN_SCORE``.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.spans import pattern_spans
from larder.sources.tables import read_table

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40

FOUND_TYPE = "array<struct<start:int,place:int,stop:int,kind:string,score:double>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    size = F.length(digits)

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, size - at, F.lit(1)).cast("int")
        doubled = F.when(at % 2 == 0, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + doubled

    return (size > 0) & (F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), add) % 10 == 0)


def mod_97_valid(account: Column) -> Column:
    """Whether an international bank account number has the right check digits."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.length(plain).between(15, 34) & (F.aggregate(F.split(turned, ""), F.lit(0), add) == 1)


def _ip_valid(found: Column) -> Column:
    small = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return found.rlike(rf"^{small}(?:\.{small}){{3}}$")


def _card_valid(found: Column) -> Column:
    digits = _digits(found)
    return F.length(digits).between(14, 19) & luhn_valid(digits)


def _ssn_valid(found: Column) -> Column:
    return ~found.rlike("^(?:000|666|9)|-00-|-0000$")


class Kind(NamedTuple):
    """A kind of personal data; ``hint`` is a cheap test that a text may hold it."""

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


# A pattern may start where a run of its characters starts, or right after the last match.  Starting inside
# a run gives no other match, only time quadratic in the run.  Possessive groups keep long matches off the stack.
_MAIL = "A-Za-z0-9._%+-"
KINDS = [
    Kind(
        "email", "@", rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True), 0.9, "mail|contact|write|kontakt|correo|courriel",
    ),
    Kind(
        "ip", r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _ip_valid, 0.6, "ip|host|server|address|login",
    ),
    Kind(
        "card", "[0-9](?:[ -]?[0-9]){13}", "[0-9](?:[\\x20-]?[0-9])++",
        _card_valid, 0.8, "card|visa|master|amex|credit|karte|tarjeta|carte",
    ),
    Kind(
        "phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: F.length(_digits(found)).between(10, 15), 0.7, "phone|call|tel|mobile|fax|ruf|llame",
    ),
    Kind(
        "iban", "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}", "(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        mod_97_valid, 0.9, "iban|account|konto|cuenta|compte",
    ),
    Kind(
        "ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}", "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _ssn_valid, 0.3, "ssn|social|security|taxpayer",
    ),
    Kind(
        "secret", "AKIA|[0-9a-fA-F]{32}", "(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![A-Za-z0-9])",
        lambda found: F.lit(True), 0.4, "token|secret|key|password|passwd|api",
    ),
]
BASE_KINDS = ["email", "ip", "card", "phone"]


def find_personal_data(docs: DataFrame, text: str = "text", kinds: list[Kind] | None = None) -> DataFrame:
    """Every row of ``docs`` with the column ``personal``, its spans of personal data.

    A span has ``start`` and ``stop`` in code points (``stop`` exclusive), its
    ``kind``, the kind's ``place`` in the list and its ``score`` from 0 to 1.
    Spans stand in order of start, then place; spans of different kinds may
    overlap.  The whole text is searched; NULL or empty text has no spans.
    Repeated rows stay; a column named ``personal`` is replaced.
    """
    kinds = KINDS if kinds is None else kinds
    whole = F.coalesce(F.col(text), F.lit(""))
    found = [_spans(whole, kind, place) for place, kind in enumerate(kinds)]
    return docs.withColumn("personal", F.array_sort(F.concat(*found)))


def _spans(text: Column, kind: Kind, place: int) -> Column:
    def scored(s: Column) -> Column:
        near = F.lower(s["before"]).rlike(rf"\b(?:{kind.context})")
        score = F.when(near, min(1.0, kind.score + 0.3)).otherwise(kind.score)
        return F.struct(
            s["start"].alias("start"),
            F.lit(place).alias("place"),
            s["stop"].alias("stop"),
            F.lit(kind.name).alias("kind"),
            score.alias("score"),
        )

    confirmed = F.filter(pattern_spans(text, kind.pattern, context=CONTEXT_CHARACTERS), lambda s: kind.valid(s["found"]))
    spans = F.filter(F.transform(confirmed, scored), lambda s: s["score"] >= MIN_SCORE)
    return F.when(text.rlike(kind.hint), spans).otherwise(F.array().cast(FOUND_TYPE))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``<EMAIL>``.

    Overlapping spans become one mask, named by the first of them.  NULL text
    stays NULL.  Columns and rows are otherwise unchanged.
    """
    found = find_personal_data(docs.select("*"), text) if "personal" not in docs.columns else None
    if found is None:
        raise ValueError("the input has a column named personal, which masking needs for itself")
    whole = F.col(text)

    def mask(done: Column, span: Column) -> Column:
        tag = F.concat(F.substring(whole, done["at"] + 1, span["start"] - done["at"]), F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.struct(
            F.greatest(done["at"], span["stop"]).alias("at"),
            F.concat(done["out"], F.when(span["start"] >= done["at"], tag).otherwise("")).alias("out"),
        )

    masked = F.aggregate(
        "personal",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        mask,
        lambda done: F.concat(done["out"], F.substring(whole, done["at"] + 1, F.length(whole))),
    )
    return found.withColumn(text, F.when(F.size("personal") > 0, masked).otherwise(whole)).drop("personal")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ","
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text of the ``documents`` table, with a digest of the four base kinds."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "personal")
    found_kinds = F.transform("personal", lambda s: s["kind"])
    counts = [
        (F.size(found_kinds) - F.size(F.array_remove(found_kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in BASE_KINDS
    ]
    base = F.filter("personal", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("personal")).alias("spans")
    )
