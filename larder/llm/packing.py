"""Packing tokenized documents into sequences of a fixed length: concatenate and cut.

First pass: every task tokenizes its documents, writes the token ids to the
shared scratch folder and numbers them from 0.  The totals of all tasks, one row
each, add up to where each task's tokens start in the whole corpus.  Second
pass: sequence boundaries are then known for every document by itself, so each
is cut into its pieces without moving any tokens between tasks.  Only the last
sequence is shorter than the others.

Texts repeat their words, so each distinct word is given to the tokenizer once
per worker process and looked up afterwards.  This needs a tokenizer that drops
white space and never merges over it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.text_arrays import LOWER, NOT_SPACE, Texts, chunks, find_words, hash_words
from larder.session import scratch_path
from larder.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "word_bpe_49k.json"
_MOST_CACHED = 1 << 21  # words; then the cache starts anew

_LETTER_OR_DIGIT = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_STOP = np.isin(np.arange(256), np.frombuffer(b".,;:!?", dtype=np.uint8))


class WordTokenizer:
    """Token ids of texts, with every distinct word encoded once."""

    _opened: dict[str, WordTokenizer] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._encoder = Tokenizer.from_file(path)
        self._forget()

    @classmethod
    def open(cls, path: str) -> WordTokenizer:
        """The tokenizer of this process for the file ``path``, opened once."""
        if path not in cls._opened:
            cls._opened[path] = cls(path)
        return cls._opened[path]

    def _forget(self) -> None:
        self._hashes = np.zeros(0, dtype=np.uint64)
        self._starts = np.zeros(0, dtype=np.int64)
        self._sizes = np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [e.ids for e in self._encoder.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.array([len(ids) for ids in found], dtype=np.int64)
        starts = len(self._ids) + np.cumsum(sizes) - sizes
        self._ids = np.concatenate([self._ids, np.array([i for ids in found for i in ids], dtype=np.uint32)])
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._starts = np.insert(self._starts, at, starts)
        self._sizes = np.insert(self._sizes, at, sizes)

    def encode(self, texts: Texts, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, each row's followed by ``end``, and the edges between rows."""
        # The tokenizer lowers letters itself; doing so first leaves fewer words.  Names of special tokens keep their case.
        data = texts.data if b"<|" in texts.data.tobytes() else LOWER[texts.data]
        words = find_words(texts._replace(data=data), NOT_SPACE)
        # A stop after a letter or digit is a token of its own: "word," is "word" and ",".
        last = data[words.stops - 1]
        split = (words.stops - words.starts > 1) & _STOP[last] & _LETTER_OR_DIGIT[data[np.maximum(words.stops - 2, 0)]]
        place = np.arange(len(split)) + np.cumsum(split) - split
        starts = np.empty(len(split) + int(split.sum()), dtype=np.int64)
        stops = np.empty_like(starts)
        starts[place], stops[place] = words.starts, words.stops - split
        starts[place[split] + 1], stops[place[split] + 1] = words.stops[split] - 1, words.stops[split]

        hashes, first, which = np.unique(hash_words(data, starts, stops), return_index=True, return_inverse=True)
        if len(self._hashes) > _MOST_CACHED:
            self._forget()
        at = np.searchsorted(self._hashes, hashes)
        new = np.ones(len(hashes), dtype=bool)
        old = at < len(self._hashes)
        new[old] = self._hashes[at[old]] != hashes[old]
        if new.any():
            raw = data.tobytes()
            self._learn(hashes[new], [raw[starts[k] : stops[k]].decode() for k in first[new]])
        at = np.searchsorted(self._hashes, hashes)[which]

        sizes = self._sizes[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        take = np.repeat(self._starts[at] - before[:-1], sizes) + np.arange(before[-1])
        rows = len(texts.edges) - 1
        edges = before[np.searchsorted(starts, texts.edges)] + np.arange(rows + 1)
        ids = np.full(edges[-1], end, dtype=np.uint32)
        inner = np.ones(len(ids), dtype=bool)
        inner[edges[1:] - 1] = False
        ids[inner] = self._ids[take]
        return ids, edges


def tokenize(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end: int = END_OF_DOCUMENT) -> DataFrame:
    """Each row's ``doc_id`` and ``ids`` (little-endian unsigned 32-bit, closed by ``end``), with
    ``doc_tokens``, its task as ``part`` and its place among the task's tokens as ``part_offset``.

    NULL or empty text has the closing id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer.open(tokenizer)
        part, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            for texts in chunks(batch.column(1)):
                ids, edges = words.encode(texts, end)
                n = texts.last - texts.first
                packed = pa.Array.from_buffers(
                    pa.binary(), n, [None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                )
                columns = [
                    batch.column(0).slice(texts.first, n), packed, pa.array(np.diff(edges)),
                    pa.array(np.full(n, part, dtype=np.int32)), pa.array(edges[:-1] + done),
                ]
                done += int(edges[-1])
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "doc_tokens", "part", "part_offset"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), text).mapInArrow(
        run, "doc_id long, ids binary, doc_tokens long, part int, part_offset long"
    )


def pack(
    docs: DataFrame,
    tokenizer: str,
    length: int = SEQUENCE_TOKENS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The pieces of documents that fill sequences of ``length`` tokens.

    One row for each piece: ``doc_id``, ``start`` (the document's tokens before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Every token of every row is
    in exactly one piece; repeated rows are packed each by itself.  An empty
    table has no pieces.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "tokens")
    tokenize(docs, tokenizer, doc_id, text).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    # One row for each task that wrote tokens: few, however large the corpus.
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    placed = tokens.join(F.broadcast(totals.select("part", before.alias("base"))), "part")

    begin = F.col("base") + F.col("part_offset")
    windows = F.sequence(F.floor(begin / length), F.floor((begin + F.col("doc_tokens") - 1) / length))
    cut = placed.select("doc_id", "ids", "doc_tokens", begin.alias("begin"), F.explode(windows).alias("sequence_id"))
    start = F.greatest(F.col("sequence_id") * length - F.col("begin"), F.lit(0))
    stop = F.least((F.col("sequence_id") + 1) * length - F.col("begin"), F.col("doc_tokens"))
    return cut.select(
        "doc_id",
        start.alias("start"),
        (stop - start).alias("length"),
        F.substring("ids", (start * 4 + 1).cast("int"), ((stop - start) * 4).cast("int")).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (F.col("begin") + start - F.col("sequence_id") * length).alias("offset"),
    )


def document_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all texts of the ``documents`` table; a checksum stands for each piece's ids.

    The tokenizer file is looked for in ``tokenizer_dir``, by default the folder
    that the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack(read_table(spark, folder, "documents"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
