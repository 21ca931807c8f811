"""Finding benchmark passages in training texts by latent semantic retrieval.

Texts are cut into steps of 12 words; passages are windows of consecutive steps.

1. How many steps hold each term gives the inverse document frequencies.
2. A distributed randomised singular value decomposition finds the directions
   in which the TF-IDF steps of the whole corpus vary most: every task
   multiplies its part A of the matrix with a fixed random matrix W and adds up
   A'(AW); one small decomposition of the sum gives the directions.  They hold
   what texts have in common (their language, their everyday words), not what
   tells one passage from another, so latent vectors are random projections of
   what is left without them.
3. Windows and benchmark items are compared by the cosine of their latent
   vectors.  For each candidate, the longest common subsequence of words, which
   allows for changed, added and missing words, must cover most of the item, and
   the end of the item, its answer, must be there too.

Terms are hashed to a fixed number of columns, so what tasks add up and what is
sent to them has the same size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text_arrays import LETTER_OR_DIGIT, LOWER, Texts, chunks, find_words, hash_words
from larder.sources.tables import read_table

STEP_WORDS = 12
LONG_WINDOW = 4  # steps
TERMS = 1 << 14
DOMINANT = 12  # singular directions taken out
SPARE = 8  # more columns of the random matrix than directions wanted
LATENT = 64  # length of a latent vector
MIN_COSINE = 0.48
MIN_COMMON = 0.7  # of an item's words, in their order
ANSWER_WORDS = 8
MIN_ANSWER = 0.5
ITEMS_AT_ONCE = 5_000
WORDS_AT_ONCE = 1 << 18  # of items compared with texts

_CHUNK = 1 << 20
_SLICE = 1 << 10  # terms in one row of the summed matrix
FOUND_TYPE = "array<struct<item_id:long,common:double>>"


class Steps(NamedTuple):
    """Words of some texts: their hashes and terms, the first word of each step, the steps and words of each row."""

    hashes: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    words: np.ndarray


def _steps(texts: Texts) -> Steps:
    data = LOWER[texts.data]
    words = find_words(texts._replace(data=data), LETTER_OR_DIGIT)
    hashes = hash_words(data, words.starts, words.stops)
    counts = -(-np.diff(words.edges) // STEP_WORDS)
    rows = np.concatenate([[0], np.cumsum(counts)])
    within = np.arange(rows[-1]) - np.repeat(rows[:-1], counts)
    starts = np.repeat(words.edges[:-1], counts) + within * STEP_WORDS
    return Steps(hashes, (hashes >> np.uint64(20)).astype(np.int64) % TERMS, starts, rows, words.edges)


def _add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the arrays of equal ``slice``."""
    sums: dict[int, np.ndarray] = {}
    for batch in parts:
        for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            own = np.frombuffer(value, dtype=np.float32).astype(np.float64)
            sums[key] = sums[key] + own if key in sums else own
    for key, value in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([value.tobytes()], pa.binary())], names=["slice", "part"])


def _summed(docs: DataFrame, text: str, width: int, work) -> np.ndarray:
    """The sum over all texts of ``work``'s (TERMS, width) matrices, added up by slices of terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((TERMS, width))
        for batch in batches:
            for part in chunks(batch.column(0), _CHUNK):
                steps = _steps(part)
                if len(steps.starts):
                    total += work(steps)
        if total.any():
            parts = [total[k : k + _SLICE].astype(np.float32).tobytes() for k in range(0, TERMS, _SLICE)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts))), pa.array(parts, pa.binary())], names=["slice", "part"])

    schema = "slice long, part binary"
    slices = docs.select(F.lower(text)).mapInArrow(run, schema).repartition(TERMS // _SLICE, "slice").mapInArrow(_add, schema)
    out = np.zeros((TERMS, width))
    for row in slices.collect():
        out[row["slice"] * _SLICE : (row["slice"] + 1) * _SLICE] = np.frombuffer(row["part"]).reshape(_SLICE, width)
    return out


def _sizes(steps: Steps) -> np.ndarray:
    """Words in each step."""
    return np.diff(np.append(steps.starts, len(steps.terms)))


def _step_sums(steps: Steps, table: np.ndarray) -> np.ndarray:
    """For each step, the sum of its terms' rows of ``table``, added word by word for all steps at once."""
    sizes = _sizes(steps)
    out = table[steps.terms[steps.starts]]
    for k in range(1, STEP_WORDS):
        longer = np.flatnonzero(sizes > k)
        if len(longer) == len(out):
            out += table[steps.terms[steps.starts + k]]
        else:
            out[longer] += table[steps.terms[steps.starts[longer] + k]]
    return out


def _frequencies(steps: Steps) -> np.ndarray:
    """How many steps hold each term."""
    ordered = np.full((len(steps.starts), STEP_WORDS), TERMS, dtype=np.uint16)
    ordered[np.arange(STEP_WORDS) < _sizes(steps)[:, None]] = steps.terms
    ordered.sort(axis=1)
    new = np.ones(ordered.shape, dtype=bool)
    new[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
    return np.bincount(ordered[new], minlength=TERMS + 1)[:TERMS].reshape(-1, 1)


def latent_terms(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The latent vector of each term, weighted and scaled so that a text's vector is the sum over its words."""
    frequency = _summed(docs, text, 1, _frequencies)[:, 0]
    weight = np.log((1 + frequency.sum() / STEP_WORDS) / (1 + frequency)).clip(0.01)
    random = np.random.default_rng(1)
    probe = random.standard_normal((TERMS, DOMINANT + SPARE))
    weighted = (weight[:, None] * probe).astype(np.float32)

    def image_of(steps: Steps) -> np.ndarray:
        sizes, seen = _sizes(steps), np.ascontiguousarray(_step_sums(steps, weighted).T)  # A W
        return np.stack([np.bincount(steps.terms, np.repeat(column, sizes), TERMS) for column in seen], axis=1)

    image = weight[:, None] * _summed(docs, text, DOMINANT + SPARE, image_of)  # A' A W
    basis, _ = np.linalg.qr(image)
    # The corpus's covariance within the basis follows from its effect on W alone.
    inner = np.linalg.lstsq((basis.T @ probe).T, (basis.T @ image).T, rcond=None)[0].T
    _, turn = np.linalg.eigh((inner + inner.T) / 2)  # by ascending power
    dominant = (basis @ turn)[:, SPARE:]
    latent = random.standard_normal((TERMS, LATENT))
    return (weight[:, None] * (latent - dominant @ (dominant.T @ latent))).astype(np.float32)


class Items(NamedTuple):
    """Benchmark items, and the windows of them that are searched for."""

    ids: list[int]
    words: list[np.ndarray]
    item: np.ndarray  # of each window
    offset: np.ndarray  # of the window in its item, in words
    steps: np.ndarray  # that the window's words fill
    vectors: np.ndarray


def _items(rows: list[tuple[int, str]], terms: np.ndarray) -> Items:
    (texts,) = chunks(pa.array([t for _, t in rows], pa.string()), 1 << 40)
    steps = _steps(texts)
    words = [steps.hashes[a:b] for a, b in zip(steps.words[:-1], steps.words[1:], strict=True)]
    windows, vectors, most = [], [], LONG_WINDOW * STEP_WORDS
    for k, own in enumerate(words):
        for start in range(0, len(own), most):
            start = max(min(start, len(own) - most), 0)  # the last window is a whole one
            part = own[start : start + most]
            windows.append((k, start, -(-len(part) // STEP_WORDS)))
            at = steps.words[k] + start
            vectors.append(terms[steps.terms[at : at + len(part)]].sum(axis=0))
    item, offset, filled = (np.array(x) for x in zip(*windows, strict=True)) if windows else [np.zeros(0, int)] * 3
    return Items([i for i, _ in rows], words, item, offset, filled, _unit(np.array(vectors).reshape(-1, LATENT)))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def common_subsequence(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of each row of ``left`` with the same row of ``right``.

    Rows are padded with 0 in ``left`` and 1 in ``right``.
    """
    best = np.zeros((len(left), right.shape[1] + 1), dtype=np.int32)
    for k in range(left.shape[1]):
        longer = np.where(right == left[:, k : k + 1], best[:, :-1] + 1, best[:, 1:])
        np.maximum.accumulate(longer, axis=1, out=best[:, 1:])
    return best[:, -1]


def _cut(values: np.ndarray, starts: np.ndarray, stops: np.ndarray, pad: int) -> np.ndarray:
    at = starts[:, None] + np.arange(max(int((stops - starts).max()), 1))
    return np.where(at < stops[:, None], values[np.minimum(at, len(values) - 1)], np.uint64(pad))


def _search(steps: Steps, terms: np.ndarray, items: Items) -> dict[int, dict[int, float]]:
    """For each row with benchmark items: their indices and the share of their words found."""
    single = _step_sums(steps, terms)
    last = np.repeat(steps.rows[1:], np.diff(steps.rows))
    row = np.repeat(np.arange(len(steps.rows) - 1), np.diff(steps.rows))
    windows, found = single.copy(), []
    for size in range(1, LONG_WINDOW + 1):
        # An item that doesn't start with a step reaches into one more; a window with one less holds no foreign words,
        # which may outweigh the item's.
        asked = np.flatnonzero(np.abs(items.steps - size) <= 1)
        step, query = np.nonzero(_unit(windows) @ items.vectors[asked].T >= MIN_COSINE)
        found.append((step, asked[query]))
        more = np.flatnonzero(np.arange(len(last)) + size < last)
        windows[more] += single[more + size]
    step, query = np.unique(np.concatenate([np.stack(x, axis=1) for x in found]), axis=0).T
    sizes = np.array([len(w) for w in items.words])
    out: dict[int, dict[int, float]] = {}
    # The windows of a long item name about the same place, which is compared once: places are told apart by a step,
    # or by an eighth of a long item.
    item, at = items.item[query], row[step]
    begin = steps.starts[step] - items.offset[query]
    place = (begin - steps.words[at]) // np.maximum(sizes[item] // 8, STEP_WORDS)
    order = np.lexsort((begin, place, item, at))
    at, item, place, begin = (x[order] for x in (at, item, place, begin))
    new = np.ones(len(at) + 1, dtype=bool)
    new[1:-1] = (at[1:] != at[:-1]) | (item[1:] != item[:-1]) | (place[1:] != place[:-1])
    at, item, first, last = at[new[:-1]], item[new[:-1]], begin[new[:-1]] - STEP_WORDS, begin[new[1:]] + 2 * STEP_WORDS
    length = sizes[item]
    kinds = np.ceil(np.log2(np.maximum(length, 1)))
    # Candidates with items of about the same length are compared together, a bounded number of words at a time.
    for kind in np.unique(kinds):
        chosen = np.flatnonzero(kinds == kind)
        for own in np.array_split(chosen, min(int(length[chosen].sum()) // WORDS_AT_ONCE + 1, len(chosen))):
            size = length[own]
            start = np.maximum(first[own], steps.words[at[own]])
            stop = np.minimum(last[own] + size, steps.words[at[own] + 1])
            near = _cut(steps.hashes, start, stop, 1)
            flat = np.concatenate([items.words[k] for k in item[own]])
            ends = np.cumsum(size)
            common = common_subsequence(_cut(flat, ends - size, ends, 0), near) / size
            tail = np.minimum(size, ANSWER_WORDS)
            answer = common_subsequence(_cut(flat, ends - tail, ends, 0), near) / tail
            for k in np.flatnonzero((common >= MIN_COMMON) & (answer >= MIN_ANSWER)):
                known = out.setdefault(int(at[own[k]]), {})
                known[int(item[own[k]])] = max(known.get(int(item[own[k]]), 0.0), float(common[k]))
    return out


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", found: str = "benchmark_items") -> DataFrame:
    """Every row of ``docs`` with the benchmark items in its text, as a list of (item_id, common).

    ``benchmark`` has ``item_id`` and ``text``; ``common`` is the share of the
    item's words found in order.  Items without words are never found; NULL and
    empty texts hold none; without items or texts the lists are empty.  Repeated
    rows stay.  A column of ``docs`` named like ``found`` is replaced.

    The benchmark is read to the driver and searched for in blocks of 5,000 items.
    """
    docs = docs.drop(found) if found != text else docs
    known = benchmark.where("text IS NOT NULL").select("item_id", F.lower("text").alias("text")).distinct()
    rows = [(r["item_id"], r["text"]) for r in known.toLocalIterator()]
    out = docs.withColumn(found, F.array().cast(FOUND_TYPE))
    if not rows:
        return out
    spark, terms = docs.sparkSession, latent_terms(docs, text)
    for block in batched(rows, ITEMS_AT_ONCE):
        shared = spark.sparkContext.broadcast((terms, _items(list(block), terms)))
        searched = out.withColumn("__text", F.lower(text))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own_terms, items = shared.value
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("common", pa.float64())]))
            for batch in batches:
                hits: list[list[dict]] = [[] for _ in range(batch.num_rows)]
                for part in chunks(batch.column(batch.num_columns - 1), _CHUNK):
                    steps = _steps(part)
                    if len(steps.starts) and len(items.item):
                        for row, known in _search(steps, own_terms, items).items():
                            hits[part.first + row] = [{"item_id": items.ids[i], "common": c} for i, c in sorted(known.items())]
                before = batch.column(batch.num_columns - 2).to_pylist()
                both = pa.array([a + b for a, b in zip(before, hits, strict=True)], kind)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], both], names=batch.schema.names[:-1])

        out = searched.mapInArrow(search, out.schema)
    return out


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which ``documents`` hold which items of the ``benchmark`` table: doc_id, item_id, share of the item found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_items(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("benchmark_items"))
