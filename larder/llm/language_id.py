"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts of up to two bytes, counted over all
labelled training texts.  A byte's probability comes from its longest known
context; a byte that the context has never seen costs an escape and is then
coded in the next shorter one, down to equal odds for all bytes.  A text's
language is the one whose frozen statistics code it in the fewest bits.

Bytes are folded to 128 symbols first: letters in lower case, everything else in
ASCII as a space, continuation bytes as they are, and rare lead bytes together.
All code lengths of a language then fit a table of 8 MB.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text_arrays import Texts, chunks
from larder.sources.tables import read_table

UNKNOWN = "und"
_SYMBOLS = 128


def _fold(byte: int) -> int:
    if byte < 128:
        return ord(chr(byte).lower()) - 96 if chr(byte).isalpha() else 0
    if byte < 0xC0:
        return 27 + byte - 0x80
    return 91 + (byte - 0xC0 if byte < 0xE0 else 31 + min((byte - 0xE0) // 4, 5))


_FOLDED = np.array([_fold(b) for b in range(256)], dtype=np.int32)


def _contexts(texts: Texts) -> np.ndarray:
    """For each byte, itself after its two predecessors, as one number; spaces stand before each text."""
    own = _FOLDED[texts.data]
    starts = texts.edges[:-1][np.diff(texts.edges) > 0]
    one = np.zeros_like(own)
    one[1:] = own[:-1]
    one[starts] = 0
    two = np.zeros_like(own)
    two[1:] = one[:-1]
    two[starts] = 0
    return (two * _SYMBOLS + one) * _SYMBOLS + own


def count_contexts(texts: DataFrame) -> DataFrame:
    """How often each context and byte occurs in each language: (lang, context, n) from (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            codes = langs.indices.to_numpy()
            for part in chunks(batch.column(1), 16 << 20):
                contexts = _contexts(part)
                owner = np.repeat(codes[part.first : part.last], np.diff(part.edges))
                for code in np.unique(codes[part.first : part.last]):
                    counts = np.bincount(contexts[owner == code])
                    seen = np.flatnonzero(counts)
                    lang = pa.array([langs.dictionary[int(code)].as_py()] * len(seen), pa.string())
                    yield pa.RecordBatch.from_arrays([lang, pa.array(seen), pa.array(counts[seen])], names=["lang", "context", "n"])

    counted = texts.select("lang", "text").mapInArrow(count, "lang string, context long, n long")
    return counted.groupBy("lang", "context").agg(F.sum("n").alias("n"))


def code_lengths(contexts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Bits for each byte after each context of two, by the counts of one language."""
    counts = np.zeros(_SYMBOLS**3)
    counts[contexts] = n
    counts = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    bits = np.full(_SYMBOLS, np.log2(_SYMBOLS))
    for order in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        total, kinds = order.sum(axis=-1, keepdims=True), (order > 0).sum(axis=-1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            known = -np.log2(order / (total + kinds))
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
        bits = np.where(order > 0, known, escape + bits)
    return bits.astype(np.float32).ravel()


def identify_language(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``lang_pred`` and ``score``, learnt from ``training`` (lang, text).

    All training rows with a language and a text count.  ``score`` is the
    posterior probability of the predicted language, from 0 to 1.  NULL text and
    text without a letter is ``und`` with score 0, and so is everything when
    there is nothing to learn from.  Equal code lengths go to the first language
    by name.  Repeated rows stay; columns with an added column's name are replaced.

    The counts are read to the driver; a language has at most 128^3 of them, in
    practice some ten thousand.
    """
    learnt = count_contexts(training.where("lang IS NOT NULL AND text IS NOT NULL")).toPandas()
    model = {
        lang: (own["context"].to_numpy(), own["n"].to_numpy()) for lang, own in sorted(learnt.groupby("lang"), key=lambda x: x[0])
    }
    names = list(model)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    source = docs.select(*kept, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("__letters"), F.col(text).alias("__text"))
    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [code_lengths(*counts) for counts in shared.value.values()]
        for batch in batches:
            for part in chunks(batch.column(batch.num_columns - 1)):
                n = part.last - part.first
                letters = batch.column(batch.num_columns - 2).slice(part.first, n).to_numpy(zero_copy_only=False)
                full = np.flatnonzero(np.diff(part.edges) > 0)
                bits = np.zeros((max(len(tables), 1), n))
                contexts = _contexts(part)
                for k, table in enumerate(tables if len(full) else []):
                    bits[k, full] = np.add.reduceat(table[contexts], part.edges[full], dtype=np.float64)
                best = bits.argmin(axis=0)
                score = 1 / np.exp2(-np.minimum(bits - bits.min(axis=0), 1000)).sum(axis=0)
                known = letters & bool(tables)
                columns = [c.slice(part.first, n) for c in batch.columns[:-2]]
                columns.append(pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], pa.string()))
                columns.append(pa.array(np.where(known, score, 0.0)))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(predict, schema)


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every text of the ``documents`` table, learnt from those not held out."""
    docs = read_table(spark, folder, "documents")
    training = docs.where(~held_out("doc_id") & F.col("doc_id").isNotNull()).select("lang", "text")
    rows = docs.select("doc_id", held_out("doc_id").alias("held_out"), "text")
    return identify_language(rows, training).select("doc_id", "held_out", "lang_pred", "score")
