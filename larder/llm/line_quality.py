"""Line-first quality rules: drop bad lines, then reject texts that lose too much.

Lines are judged one by one: lines full of symbols, shouted lines, lines that
repeat one word, long lines without any punctuation, menus, boilerplate notices
and lines seen before in the same text fail.  A menu is a run of short lines
without closing punctuation among which several are usual menu entries, so
headings, lists and verse stay.  A text that loses more than ``MAX_LOST`` of its characters
with them is rejected as a whole; so is one that is too short or repeats whole
passages.  Everything is computed for all lines of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.llm.text_arrays import NOT_SPACE, Texts, chunks, find_words, hash_runs, hash_words, runs_within, sums
from larder.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEATED_SHARE = 0.30  # of words in repeated windows of WINDOW words
WINDOW = 8
MAX_LOST = 0.50  # of a text's characters, in failed lines

MAX_SYMBOL_SHARE = 0.05  # of a line's characters
MAX_SHOUTED_SHARE = 0.60  # capitals among a line's ASCII letters, in lines of more than SHORT_LINE words
MAX_ECHO_SHARE = 0.30  # words equal to the word before
SHORT_LINE = 3
UNBROKEN_WORDS = 60  # a line of as many words without punctuation is no prose
MENU_LINES = 5  # short lines in a row
MENU_SHARE = 0.25  # usual menu entries among them

# Phrases of notices that aren't part of a text, lower case.
NOTICES = [
    b"accept cookies", b"all cookies", b"back to top", b"click here", b"cookie policy", b"enable javascript",
    b"lorem ipsum", b"privacy policy", b"read more", b"share this", b"sign in to", b"sign up for", b"skip to content",
    b"subscribe to our", b"terms of service", b"terms of use", b"this site uses cookies",
]

# Usual entries of menus in English, German, Spanish and French, lower case.
MENU_ENTRIES = [
    "about", "about us", "account", "archive", "blog", "careers", "cart", "categories", "contact", "contact us", "events",
    "faq", "forum", "gallery", "help", "home", "imprint", "jobs", "log in", "login", "menu", "my account", "news",
    "newsletter", "next", "press", "previous", "privacy", "products", "register", "search", "services", "shop", "sign in",
    "sign up", "sitemap", "store", "support", "terms",
    "anmelden", "datenschutz", "hilfe", "impressum", "kontakt", "produkte", "startseite", "suche", "über uns", "warenkorb",
    "acerca de", "ayuda", "buscar", "carrito", "contacto", "inicio", "iniciar sesión", "noticias", "productos", "tienda",
    "accueil", "actualités", "aide", "boutique", "connexion", "mentions légales", "panier", "produits", "recherche", "à propos",
]

_MENU_ENTRIES = frozenset(entry.encode() for entry in MENU_ENTRIES)
_PUNCTUATION = np.isin(np.arange(256), np.frombuffer(b".,;:!?()\"", dtype=np.uint8))
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_CAPITAL = np.array([65 <= b <= 90 for b in range(256)])
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80  # of a UTF-8 character

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, lost_share double"


def _menus(row: np.ndarray, short: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Which lines belong to menus; ``row`` is each line's text, blank lines left out."""
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (short[1:] != short[:-1])
    edges = np.append(np.flatnonzero(new), len(row))
    size, known = np.diff(edges), sums(entry, edges)
    return np.repeat((size >= MENU_LINES) & (known >= np.maximum(MENU_SHARE * size, 2)), size) & short


def _measure(texts: Texts) -> tuple[dict[str, np.ndarray], list[np.ndarray]]:
    """The measures of each row, and for each row the (start, stop) of its failed lines."""
    data, n = texts.data, len(texts.edges) - 1
    words = find_words(texts, NOT_SPACE)
    hashes = hash_words(data, words.starts, words.stops)
    visible = NOT_SPACE[data] & _FIRST_BYTE[data]
    symbols = _SYMBOL[data]

    # Lines: a break ends one, and so does the end of a row.
    breaks = np.flatnonzero(data == 10)
    lines = np.unique(np.concatenate([texts.edges, breaks + 1]))
    stops = lines[1:]
    starts = lines[:-1]
    row = np.searchsorted(texts.edges, starts, side="right") - 1
    in_line = np.searchsorted(words.starts, lines)
    n_words = np.diff(in_line)
    chars, line_symbols = sums(visible, lines), sums(symbols, lines)
    letters, capitals = sums(_LETTER[data], lines), sums(_CAPITAL[data], lines)
    echo = np.zeros(len(hashes), dtype=bool)
    echo[1:] = hashes[1:] == hashes[:-1]
    echo[in_line[:-1][n_words > 0]] = False
    echoes = sums(echo, in_line)

    repeated = np.zeros(len(starts), dtype=bool)
    notice = np.zeros(len(starts), dtype=bool)
    entry = np.zeros(len(starts), dtype=bool)
    raw, seen, at = data.tobytes(), set(), -1
    lower = raw.lower()
    for k in np.flatnonzero(n_words > 0):
        if row[k] != at:
            seen, at = set(), row[k]
        line = raw[starts[k] : stops[k]].removesuffix(b"\n")
        repeated[k] = line in seen
        seen.add(line)
        entry[k] = n_words[k] <= SHORT_LINE and line.strip().lower() in _MENU_ENTRIES
    for phrase in NOTICES:
        found = lower.find(phrase)
        while found >= 0:
            k = np.searchsorted(starts, found, side="right") - 1
            notice[k] |= n_words[k] <= 25 and found + len(phrase) <= stops[k]
            found = lower.find(phrase, found + 1)

    full = np.flatnonzero(n_words > 0)
    closing = _PUNCTUATION[data[words.stops[in_line[1:][full] - 1] - 1]]
    menu = np.zeros(len(starts), dtype=bool)
    menu[full] = _menus(row[full], (n_words[full] <= SHORT_LINE) & ~closing, entry[full])
    # Only lines in ASCII letters count as unbroken: other scripts have marks of their own.
    unbroken = (n_words >= UNBROKEN_WORDS) & (sums(_PUNCTUATION[data], lines) == 0) & (letters > 0.8 * chars)

    failed = (
        (line_symbols > MAX_SYMBOL_SHARE * chars)
        | ((capitals > MAX_SHOUTED_SHARE * letters) & (n_words > SHORT_LINE))
        | ((echoes > MAX_ECHO_SHARE * n_words) & (n_words > SHORT_LINE))
        | repeated
        | notice
        | menu
        | unbroken
    ) & (n_words > 0)

    first, run_row = runs_within(words.edges, WINDOW)
    again = np.zeros(len(hashes) + 1, dtype=np.int64)
    if len(first):
        runs = hash_runs(hashes, WINDOW)[first]
        order = np.lexsort((runs, run_row))
        same = (runs[order][1:] == runs[order][:-1]) & (run_row[order][1:] == run_row[order][:-1])
        twice = np.zeros(len(first), dtype=bool)
        twice[order[1:]] |= same
        twice[order[:-1]] |= same
        np.add.at(again, first[twice], 1)
        np.add.at(again, first[twice] + WINDOW, -1)
    word_chars = sums(visible, texts.edges)
    lost = np.bincount(row[failed], weights=chars[failed], minlength=n)
    measures = {
        "n_words": np.diff(words.edges),
        "word_chars": word_chars,
        "n_symbols": sums(symbols, texts.edges),
        "n_dup_lines": np.bincount(row[repeated], minlength=n),
        "n_repeat_words": sums(np.cumsum(again[:-1]) > 0, words.edges),
        "lost_share": lost / np.maximum(word_chars, 1),
    }
    bounds = np.searchsorted(row[failed], np.arange(n + 1))
    spans = np.stack([starts[failed], stops[failed]], axis=1)
    return measures, [spans[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _without(text: bytes, spans: np.ndarray) -> str:
    parts, at = [], 0
    for start, stop in spans:
        parts.append(text[at:start])
        at = stop
    return (b"".join(parts) + text[at:]).decode()


def measure_lines(docs: DataFrame, text: str = "text", cleaned: str | None = None) -> DataFrame:
    """Every row of ``docs`` with the measures of its whole text and the verdict.

    Added columns: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (words in windows of
    eight words found twice or more), ``lost_share`` (of the text, in failed
    lines), ``base_failed`` (too short or too repetitive) and ``kept``.  With
    ``cleaned``, a column of that name holds the text without its failed lines.
    NULL text counts as empty: no words, so not kept.  Repeated rows stay;
    columns of ``docs`` with an added column's name are replaced.
    """
    measures = [m.split() for m in MEASURES.split(", ")]
    added = {name for name, _ in measures} | {"base_failed", "kept"} | ({cleaned} if cleaned else set())
    kept = [c for c in docs.columns if c not in added]
    source = docs.select(*kept, F.col(text).alias("__text"))
    extra = f", {cleaned} string" if cleaned else ""
    schema = StructType(source.schema.fields[:-1] + StructType.fromDDL(MEASURES + extra).fields)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for part in chunks(texts):
                found, failed = _measure(part)
                columns = [c.slice(part.first, part.last - part.first) for c in batch.columns[:-1]]
                columns += [pa.array(found[name], type=pa.float64() if kind == "double" else pa.int64()) for name, kind in measures]
                if cleaned:
                    own = texts.slice(part.first, part.last - part.first).to_pylist()
                    edges = part.edges
                    own = [
                        t if t is None or not len(f) else _without(t.encode(), f - edges[k])
                        for k, (t, f) in enumerate(zip(own, failed, strict=True))
                    ]
                    columns.append(pa.array(own, type=pa.string()))
                names = batch.schema.names[:-1] + [name for name, _ in measures] + ([cleaned] if cleaned else [])
                yield pa.RecordBatch.from_arrays(columns, names=names)

    base_failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    return (
        source.mapInArrow(judge, schema)
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= MAX_LOST))
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure and judge every text of the ``documents`` table."""
    measured = measure_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share"
    )
