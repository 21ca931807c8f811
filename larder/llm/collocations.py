"""Phrases of two to five words that stand together more often than chance.

Frequent words get ids in the order of their frequency, and pairs of neighbouring
ids are counted in square tiles: tiles with many pairs in a dense array that the two
ids address directly, all others as sorted coordinates.  Frequent pairs then get ids
of their own, again by frequency, and are counted with the word that follows in the
same way, and so on.

Texts are cut once into blocks of bounded size, each with a numbered list of its
words.  A block only learns the ids of its own words, by a join, so no task has to
hold the vocabulary of the corpus.  It then deals out the words that follow each
place, packed, by the first two of them.  All occurrences of a phrase thus meet in
one task, and the text is shuffled once however long phrases may be and however many
of them are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.text_arrays import LOWER, chunks, find_words, mix
from larder.operators.joins import bounded
from larder.session import scratch_path
from larder.sources.tables import read_table

MIN_COUNT = 100
MAX_WORDS = 5
TOP_PHRASES = 2000
UNKNOWN_LANGUAGE = "und"

BLOCK_BYTES = 8 << 20  # text of one block, or one longer text
TILE = 1024  # ids along the side of a tile
_DENSE = TILE * TILE // 32  # pairs from which a tile is counted in a dense array
TOGETHER = 1 << 20  # places of a language that are counted together, on average

# Bytes between pieces of text, which no phrase crosses, and bytes between words.
_BREAK = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", dtype=np.uint8))
_IN_WORD = ~_BREAK & ~np.isin(np.arange(256), np.frombuffer(b" \t", dtype=np.uint8))

_NOTHING = -1  # stands between pieces of text and for words that are not frequent

# A block has one row with its places and one for each of its words, numbered by "at".
_BLOCK = "lang string, block long, places binary, at int, word string, n long"
_BLOCK_COLUMNS = ["lang", "block", "places", "at", "word", "n"]
_ROWS_TOGETHER = 1 << 16


def count_pairs(left: np.ndarray, right: np.ndarray, size: int, tile: int = TILE, dense: int = _DENSE) -> tuple[np.ndarray, ...]:
    """Distinct pairs of ids below ``size``: left ids, right ids, counts, and which of them each given pair is."""
    tiles = -(-size // tile)
    where = (left // tile) * tiles + right // tile
    order = np.argsort(where, kind="stable")
    names, starts, sizes = np.unique(where[order], return_index=True, return_counts=True)
    which = np.empty(len(left), dtype=np.int64)
    lefts, rights, counts, known = [], [], [], 0

    for name, start, n in zip(*(part[sizes >= dense] for part in (names, starts, sizes))):
        members = order[start : start + n]
        cell = (left[members] % tile) * tile + right[members] % tile
        counted = np.bincount(cell, minlength=tile * tile)
        full = np.flatnonzero(counted)
        index = np.zeros(tile * tile, dtype=np.int64)
        index[full] = known + np.arange(len(full))
        which[members] = index[cell]
        lefts.append(name // tiles * tile + full // tile)
        rights.append(name % tiles * tile + full % tile)
        counts.append(counted[full])
        known += len(full)

    sparse = order[np.repeat(sizes < dense, sizes)]
    pairs, at, counted = np.unique(left[sparse] * size + right[sparse], return_inverse=True, return_counts=True)
    which[sparse] = known + at
    lefts.append(pairs // size)
    rights.append(pairs % size)
    counts.append(counted)
    return np.concatenate(lefts), np.concatenate(rights), np.concatenate(counts), which


def _pack(values: np.ndarray) -> bytes:
    """Numbers of up to 32 bits in little space: their lowest bytes first, then the next ones, compressed."""
    planes = np.ascontiguousarray(values, dtype="<i4").view(np.uint8).reshape(-1, 4).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 4 * n, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<i4").ravel()


def _rows(lang: str, block: int, words: pa.Array, counts: np.ndarray, places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One block: a row with the word at each place, and a row for each distinct word."""
    start = [pa.array([value]) for value in (lang, block, _pack(places))]
    yield pa.RecordBatch.from_arrays([*start, *[pa.nulls(1, t) for t in (pa.int32(), pa.string(), pa.int64())]], names=_BLOCK_COLUMNS)
    for at in range(0, len(counts), _ROWS_TOGETHER):
        n = len(counts[at : at + _ROWS_TOGETHER])
        columns = [pa.array([lang] * n), pa.array(np.full(n, block)), pa.nulls(n, pa.binary()), pa.array(np.arange(at, at + n, dtype=np.int32))]
        columns += [words.slice(at, n), pa.array(counts[at : at + n].astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, names=_BLOCK_COLUMNS)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts of one language with their words."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for lang in pc.unique(batch.column(0)).to_pylist():
            column = batch.column(1).filter(pc.equal(batch.column(0), lang))
            for texts in chunks(column, BLOCK_BYTES):
                words = find_words(texts, _IN_WORD)
                if not len(words.starts):
                    continue
                ends = np.zeros(len(words.stops) + 1, dtype=np.int64)
                np.cumsum(words.stops - words.starts, out=ends[1:])
                letters = LOWER[texts.data[_IN_WORD[texts.data]]]
                listed = pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(ends), pa.py_buffer(letters)).dictionary_encode()
                places = listed.indices.to_numpy()
                counts = np.bincount(places)
                piece = np.searchsorted(np.flatnonzero(_BREAK[texts.data]), words.starts)
                first = np.flatnonzero(np.diff(piece)) + 1
                first = np.union1d(first, words.edges[(words.edges > 0) & (words.edges < len(places))])
                places = np.insert(places, first, _NOTHING)
                yield from _rows(lang, block, listed.dictionary.cast(pa.string()), counts, places)
                block += 1


def _deal_block(lang: str, places: np.ndarray, ids: np.ndarray, max_words: int, shares: int) -> Iterator[pa.RecordBatch]:
    words = np.append(ids, _NOTHING).astype(np.int32)[places]  # the last entry answers for gaps
    ahead = np.full((max_words, len(words)), _NOTHING, dtype=np.int32)
    ahead[0] = words
    for k in range(1, min(max_words, len(words))):
        ahead[k, :-k] = np.where(ahead[k - 1, :-k] == _NOTHING, _NOTHING, words[k:])
    ahead = ahead[:, ahead[1] != _NOTHING]
    if not ahead.shape[1]:
        return
    pair = (ahead[0].astype(np.uint64) << np.uint64(32)) | ahead[1].astype(np.uint64)
    share = (mix(pair) % np.uint64(shares)).astype(np.int32)
    order = np.lexsort((pair, share))  # neighbours alike take less space
    ahead, share = ahead[:, order], share[order]
    starts = np.flatnonzero(np.diff(share, prepend=-1))
    packed = [_pack(ahead[:, a:b].ravel()) for a, b in zip(starts, np.append(starts[1:], len(share)))]
    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(starts)), pa.array(share[starts]), pa.array(packed, pa.binary())], names=["lang", "share", "ahead"])


def _deal(max_words: int, shares: int):
    """The ids of up to ``max_words`` words from each place on, in ``shares`` by the first two of them.

    A block's rows come together: first its places, then the ids of its words in their order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, block, places, ids = None, None, None, []
        for batch in batches:
            blocks = batch.column(1).to_numpy()
            edges = np.concatenate([[0], np.flatnonzero(np.diff(blocks)) + 1, [len(blocks)]])
            for first, last in zip(edges[:-1], edges[1:]):
                if first == last:
                    continue
                if blocks[first] != block:
                    if ids:
                        yield from _deal_block(lang, places, np.concatenate(ids), max_words, shares)
                    lang, block, ids = batch.column(0)[first].as_py(), int(blocks[first]), []
                    places = _unpack(batch.column(2)[first].as_py())
                    first += 1
                if first < last:
                    ids.append(batch.column(4).slice(first, last - first).to_numpy())
        if ids:
            yield from _deal_block(lang, places, np.concatenate(ids), max_words, shares)

    return run


def _frequent_phrases(ahead: np.ndarray, min_count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word ids (a column for each phrase) and counts of the frequent phrases of two words, then of three, and so on."""
    begins, known = ahead[0].astype(np.int64), None
    for following in range(1, len(ahead)):
        more = ahead[following] != _NOTHING
        ahead, begins = ahead[:, more], begins[more]
        if not len(begins):
            return
        lasts = ahead[following].astype(np.int64)
        lefts, rights, counts, which = count_pairs(begins, lasts, int(max(begins.max(), lasts.max())) + 1)
        frequent = np.flatnonzero(counts >= min_count)
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")]
        known = np.vstack([lefts[frequent] if known is None else known[:, lefts[frequent]], rights[frequent]])
        yield known, counts[frequent]
        ids = np.full(len(counts), _NOTHING)
        ids[frequent] = np.arange(len(frequent))
        begins = ids[which]
        ahead, begins = ahead[:, begins != _NOTHING], begins[begins != _NOTHING]


def _count(max_words: int, min_count: int):
    """The frequent phrases of each share, whose rows come together."""

    def counted(lang: str, parts: list[bytes]) -> Iterator[pa.RecordBatch]:
        ahead = np.concatenate([_unpack(p).reshape(max_words, -1) for p in parts], axis=1)
        for words, counts in _frequent_phrases(ahead, min_count):
            n = len(counts)
            columns = [pa.array(words[k].astype(np.int64)) if k < len(words) else pa.nulls(n, pa.int64()) for k in range(max_words)]
            columns = [pa.array([lang] * n, pa.string()), pa.array(np.full(n, len(words), dtype=np.int32)), pa.array(counts.astype(np.int64)), *columns]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "words", "n", *[f"word{k}" for k in range(max_words)]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, parts = None, []
        for batch in batches:
            for lang, share, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if own != (lang, share):
                    if parts:
                        yield from counted(own[0], parts)
                    own, parts = (lang, share), []
                parts.append(packed)
        if parts:
            yield from counted(own[0], parts)

    return run


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _frequent_words(words: DataFrame, min_count: int) -> DataFrame:
    """Words with at least ``min_count`` occurrences and ids from 0 that grow as frequency falls."""
    counts = words.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    known = _stored(counts.orderBy(F.desc("n"), "lang", "word").withColumn("id", F.monotonically_increasing_id()), "frequent-words")
    # These ids leave gaps between partitions.
    part = F.shiftright("id", 33)
    sizes = {r["part"]: r["count"] for r in known.groupBy(part.alias("part")).count().collect()}
    before = np.cumsum([0, *[sizes.get(k, 0) for k in range(max(sizes, default=0))]]).tolist()
    start = F.get(F.array(*[F.lit(b).cast("long") for b in before]), part.cast("int"))
    return known.withColumn("id", F.col("id").bitwiseAND((1 << 33) - 1) + start)


def word_ids(words: DataFrame, names: DataFrame) -> DataFrame:
    """The id of each word of a block.  Where ``names`` is hinted for broadcast, no words are shuffled to meet it."""
    ids = words.join(names, ["lang", "word"], "left")
    return ids.select("lang", "block", "at", F.coalesce("id", F.lit(_NOTHING)).alias("id"))


def count_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words that occur ``min_count`` times in a language, and the word totals.

    The first table has ``lang``, ``words`` (how many), ``phrase`` (in lower case,
    joined by spaces) and ``n``; the second ``lang`` and ``total``.  Overlapping
    occurrences count.  Phrases end at ``.,;:!?`` and line ends.  A NULL language is
    ``und``; NULL and empty texts and empty tables have no phrases.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    blocks = _stored(rows.mapInArrow(_cut, _BLOCK), "phrase-blocks")
    totals = blocks.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = (totals.agg(F.max("total")).first()[0] or 0) // TOGETHER + 1

    words = blocks.where(F.col("at").isNotNull())
    known = _frequent_words(words, min_count)
    names, fits = bounded(known.select("lang", "word", "id"))
    ids = word_ids(words, names)
    places = blocks.where(F.col("at").isNull()).select("lang", "block", "places")
    ready = places.unionByName(ids, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", "at")
    dealt = ready.mapInArrow(_deal(max_words, shares), "lang string, share int, ahead binary")
    dealt = dealt.repartition("lang", "share").sortWithinPartitions("lang", "share")
    columns = [f"word{k}" for k in range(max_words)]
    found = dealt.mapInArrow(_count(max_words, min_count), "lang string, words int, n long, " + ", ".join(f"{c} long" for c in columns))

    for column in columns:
        name = names.select(F.col("id").alias(column), F.col("word").alias(f"{column}_text"))
        found = found.join(F.broadcast(name) if fits else name, column, "left")
    found = found.select("lang", "words", F.concat_ws(" ", *[f"{c}_text" for c in columns]).alias("phrase"), "n")
    single = known.select("lang", F.lit(1).alias("words"), F.col("word").alias("phrase"), "n")
    return _stored(found.unionByName(single), "phrases"), totals


def _part(words: Column) -> Column:
    """The first words of ``phrase``, or the last for a negative number."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), words)


def _big(value: Column) -> Column:
    return value.cast("decimal(19,0)")


def find_collocations(docs: DataFrame, top: int = TOP_PHRASES, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how far their words attract each other.

    A phrase seen ``a`` times is cut after each of its words into parts seen ``l``
    and ``r`` times; its ``score`` is the lowest ``floor(1000 * a * total / (l * r))``
    of all cuts (then the earliest).  A phrase that never occurs outside one
    longer phrase is left out.  Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (words of the language) and ``score``.
    """
    found, totals = count_phrases(docs, text, lang, min_count, max_words)
    several = found.where(F.col("words") > 1)

    # Where a longer phrase covers all occurrences, so does one that is a single word longer.
    inner = F.explode(F.array(_part(F.col("words") - 1), _part(1 - F.col("words"))))
    covered = several.where(F.col("words") > 2).select("lang", inner.alias("phrase"), F.col("n").alias("longer"))
    covered = covered.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    several = several.join(covered, ["lang", "phrase"], "left").where(F.coalesce("longer", F.lit(0)) < F.col("n"))

    cut = several.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cut = cut.withColumn("begin", _part(F.col("k"))).withColumn("end", _part(F.col("k") - F.col("words")))
    cut = cut.join(found.select("lang", F.col("phrase").alias("begin"), F.col("n").alias("l")), ["lang", "begin"])
    cut = cut.join(found.select("lang", F.col("phrase").alias("end"), F.col("n").alias("r")), ["lang", "end"])
    cut = cut.join(F.broadcast(totals), "lang")  # one row a language
    cut = cut.withColumn("above", F.lit(1000).cast("decimal(4,0)") * _big(F.col("a")) * _big(F.col("total")))
    cut = cut.withColumn("score", F.expr("above div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    best = cut.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
    best = best.select("lang", "phrase", "a", "best.l", "best.r", F.col("total").alias("n"), "best.score")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the ``documents`` table."""
    return find_collocations(read_table(spark, folder, "documents"))
