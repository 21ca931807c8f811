"""Passwords, keys and tokens in texts, told from ordinary identifiers by how badly they compress.

Some secrets have a form of their own: an assignment to a name such as ``token``,
a cloud access key, a long hexadecimal string.  Others only stand out because
nothing around them predicts them.  A string of letters and digits that follows a
word like ``credential`` is therefore compressed with zstandard after a dictionary
of common identifiers and the surrounding text.  The bytes that it adds to those,
for each of its own, are its novelty: near 1 for random strings, low for names,
placeholders and anything that the neighbourhood repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.tables import read_table

# Secrets with a form of their own, in the order in which equal starts are listed.
BASE_KINDS = ("assign", "access", "hex")
NOVEL = "novel"

MIN_NOVELTY = 0.78
CONTEXT = 256  # characters on each side that a candidate is measured against
_REACH = 48  # characters before a candidate in which a sensitive word counts
_MIN_VALUE = 8

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_FORMS = {"access": re.compile(r"AKIA[A-Z0-9]{12,}"), "hex": re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")}
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
_SENSITIVE = re.compile(r"pass(?:word|wd|phrase|code)|pwd|secret|token|api.?key|access.?key|private.?key|credential|bearer|authori[sz]ation", re.I | re.A)

# A text that matches none of these has no secrets; they run on whole columns.
_WORTH_READING = rf"(?i:{_SENSITIVE.pattern})|AKIA[A-Z0-9]{{12}}|[0-9a-f]{{32}}"

# Names that code and configuration files use for things that are not secret.
IDENTIFIERS = (
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 1234567890 xxxxxxxxxxxxxxxx XXXXXXXXXXXXXXXX "
    "access account action address admin algorithm application argument array async attribute authentication authorization "
    "backend base64 boolean bucket buffer builder cache callback certificate channel class client client_id cluster column "
    "command component config configuration connection constant container content context controller cookie create_user "
    "credential_provider database dataset datetime debug default delete deployment description development directory domain "
    "download driver element enabled encoding endpoint environment error event example example.com exception expires export "
    "factory false field file_name filter folder format function gateway generator get_token global group handler hash header "
    "hostname html http https identifier image import index initialize input instance integer interface internal iterator "
    "json keyword language length level library listener local location logger login manager message metadata method middleware "
    "model module namespace network node notification null number object operation option organization output package page "
    "parameter parse password_hash path payload permission pipeline placeholder plugin policy pool port prefix private process "
    "production profile project property protocol provider proxy public query queue readonly record redirect refresh_token "
    "region register release remote repository request required reset_password resource response result return role route "
    "schema scope script secret_name select sequence serializer server service session settings signature source staging static "
    "status storage stream string style subscription suffix system table target task template terraform test thread timeout "
    "timestamp title token_type transaction true type undefined update upload user username utf-8 validate value variable "
    "version virtual void volume webhook widget window worker workspace your-api-key-here your_secret_key "
).encode()

SPANS_DDL = "array<struct<kind:string,start:int,stop:int,novelty:double>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("novelty", pa.float64())]))


_COMPRESSOR = zstandard.ZstdCompressor(level=16)


def novelty(text: str, start: int, stop: int, context: int = CONTEXT) -> float:
    """Compressed bytes that ``text[start:stop]`` adds to its surroundings, for each of its own; from 0 to 1.

    Other copies of the string are taken out of the surroundings first: a secret
    does not become harmless by being repeated.
    """
    value = text[start:stop]
    around = (text[max(start - context, 0) : start] + "\n" + text[stop : stop + context]).replace(value, "")
    known = IDENTIFIERS + around.encode()
    raw = value.encode()
    added = len(_COMPRESSOR.compress(known + raw)) - len(_COMPRESSOR.compress(known))
    return min(max(added / len(raw), 0.0), 1.0)


def secret_spans(text: str, min_novelty: float = MIN_NOVELTY) -> list[tuple[str, int, int, float]]:
    """Secrets of one text as (kind, start, stop, novelty), by start and then kind."""
    found = [("assign", m.start(), m.end(), novelty(text, *m.span(1))) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= _MIN_VALUE]
    for kind, form in _FORMS.items():
        found += [(kind, *m.span(), novelty(text, *m.span())) for m in form.finditer(text)]
    found.sort(key=lambda s: (s[1], BASE_KINDS.index(s[0])))

    more, at, reached = [], 0, 0
    for match in _CANDIDATE.finditer(text):
        start, stop = match.span()
        while at < len(found) and found[at][1] < stop:
            reached = max(reached, found[at][2])
            at += 1
        line = text[max(start - _REACH, 0) : start].rpartition("\n")[2]
        if reached <= start and _SENSITIVE.search(line):
            measured = novelty(text, start, stop)
            if measured >= min_novelty:
                more.append((NOVEL, start, stop, measured))
    return sorted(found + more, key=lambda s: s[1]) if more else found


def find_secrets(docs: DataFrame, text: str = "text", min_novelty: float = MIN_NOVELTY) -> DataFrame:
    """``docs`` with ``secrets``: each one's ``kind``, ``start``, ``stop`` (code points, exclusive) and ``novelty``.

    Kinds are ``assign``, ``access`` and ``hex``, kept whatever their novelty, and
    ``novel`` for strings beside a sensitive word that reach ``min_novelty`` and
    overlap none of the others.  NULL and empty texts have none; every row stays,
    repeated ones too.  A column named ``secrets`` is replaced.
    """
    rest = docs.drop("secrets")
    place = rest.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(place)
            worth = pc.fill_null(pc.match_substring_regex(column, _WORTH_READING), False).to_pylist()
            spans = [secret_spans(column[k].as_py(), min_novelty) if read else [] for k, read in enumerate(worth)]
            spans = [[dict(zip(("kind", "start", "stop", "novelty"), s)) for s in row] for row in spans]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, _SPANS)], names=[*batch.schema.names, "secrets"])

    schema = rest.withColumn("secrets", F.lit(None).cast(SPANS_DDL)).schema
    return rest.mapInArrow(run, schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document of the ``documents`` table: counts, positions and the highest novelty."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    secrets = F.col("secrets")
    counts = [(F.size("secrets") - F.size(F.array_remove("secrets.kind", kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter(secrets, lambda s: s["kind"] != NOVEL)
    return found.select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(secrets).alias("spans"),
        F.array_max(secrets["novelty"]).alias("novelty"),
    )
