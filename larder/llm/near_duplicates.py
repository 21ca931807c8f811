"""N-gram Jaccard join: which documents share at least 80% of their five-word shingles.

1. Every text becomes its set of shingles, a digest of that set and a MinHash
   signature.  Texts with equal sets form one class and go on as one.
2. Bands of the signature put classes into buckets.  Within a bucket, pairs are
   compared a few MinHash values at a time; a pair is dropped as soon as the
   posterior probability that its similarity reaches the threshold falls below
   ``TOLERANCE``.  What remains links classes into candidate groups.
3. Within each candidate group the same pruning is followed by the exact
   similarity of the shingle sets, which decides.

Large buckets and groups are cut into tiles, each holding two blocks of bounded
size, so that any number of tasks can share them.  Tasks give back link counts
and one edge for each member, never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text_arrays import (
    LETTER_OR_DIGIT,
    LOWER,
    Texts,
    chunks,
    find_words,
    hash_runs,
    hash_words,
    mix,
    runs_within,
)
from larder.operators.components import component_labels
from larder.operators.joins import materialise
from larder.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_VALUES = 16, 4  # a pair at the threshold shares no band with probability 0.0002
TOLERANCE = 0.001
STEP = 8  # MinHash values compared before pairs are dropped again
BLOCK = 512  # members of a block; a tile holds two

_VALUES = BANDS * BAND_VALUES
_FACTORS = mix(np.arange(1, _VALUES + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, row after row, and the edges between rows.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case.  A text of fewer than five words is one shingle; one without
    words has none.
    """
    data = LOWER[texts.data]
    words = find_words(texts._replace(data=data), LETTER_OR_DIGIT)
    hashes = hash_words(data, words.starts, words.stops)
    first, rows = runs_within(words.edges, SHINGLE_WORDS)
    runs = hash_runs(hashes, SHINGLE_WORDS)[first] if len(first) else np.zeros(0, dtype=np.uint64)
    counts = np.diff(words.edges)
    for row in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        own = hashes[words.edges[row] : words.edges[row + 1]]
        runs = np.append(runs, hash_runs(own, len(own)))
        rows = np.append(rows, row)
    order = np.lexsort((runs, rows))
    runs, rows = runs[order], rows[order]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:] != runs[:-1]) | (rows[1:] != rows[:-1])
    return runs[new], np.searchsorted(rows[new], np.arange(len(counts) + 1))


def _binary(values: np.ndarray) -> pa.Array:
    """Rows of a two-dimensional array as binary values."""
    size = values.shape[1] * values.itemsize
    return pa.array([bytes(v) for v in np.ascontiguousarray(values)] if size else [], type=pa.binary())


def _sign(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row: number of shingles, 16-byte digest of the set, MinHash signature."""
    shingles, edges = shingle_sets(texts)
    full = np.flatnonzero(np.diff(edges) > 0)
    digest = np.zeros((len(edges) - 1, 2), dtype=np.uint64)
    signature = np.zeros((len(edges) - 1, _VALUES), dtype=np.uint32)
    if len(full):
        digest[full, 0] = np.add.reduceat(mix(shingles ^ np.uint64(0xA5A5A5A5)), edges[full])
        digest[full, 1] = np.add.reduceat(mix(shingles + np.uint64(0x5DEECE66D)), edges[full])
        for k, factor in enumerate(_FACTORS):
            signature[full, k] = np.minimum.reduceat(shingles * factor, edges[full]) >> np.uint64(32)
    return np.diff(edges), digest, signature


def _signed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, text_hash, n_shingles, digest, signature) of every row."""
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_hash(text), F.col(text).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(2)):
                count, digest, signature = _sign(part)
                own = [batch.column(k).slice(part.first, part.last - part.first) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(count, type=pa.int64()), _binary(digest), _binary(signature)],
                    names=["doc_id", "text_hash", "n_shingles", "digest", "signature"],
                )

    return source.mapInArrow(sign, "doc_id long, text_hash long, n_shingles long, digest binary, signature binary")


def text_hash(text: str) -> Column:
    """With the id, names a row: rows of one id with different texts stay apart."""
    return F.xxhash64(text).alias("text_hash")


def fewest_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of compared MinHash values, the fewest matches with which a pair may still reach ``threshold``.

    With a uniform prior, the similarity after m matches in n has the posterior
    Beta(m + 1, n - m + 1), integrated here on a fine grid.
    """
    grid = (np.arange(10_000) + 0.5) / 10_000
    fewest = {}
    for n in range(STEP, _VALUES + 1, STEP):
        for m in range(n + 1):
            density = np.exp(m * np.log(grid) + (n - m) * np.log(1 - grid) - n * np.log(n + 1))
            if density[grid >= threshold].sum() >= tolerance * density.sum():
                fewest[n] = m
                break
    return fewest


_FEWEST = fewest_matches()


def may_be_similar(signatures: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which of the pairs (left, right) stay after comparing their MinHash values step by step."""
    alive = np.arange(len(left))
    matches = np.zeros(len(left), dtype=np.int64)
    for n, fewest in _FEWEST.items():
        part = signatures[:, n - STEP : n]
        matches[alive] += (part[left[alive]] == part[right[alive]]).sum(axis=1)
        alive = alive[matches[alive] >= fewest]
    return alive


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest member that each of ``n`` members is linked to, over any number of links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _tiled(members: DataFrame, group: str, size: str) -> DataFrame:
    """Deal the members of each group into tiles: ``tile`` names the tile, ``side`` the block within it.

    A group of up to ``BLOCK`` members is one tile.  A larger one is dealt into
    blocks by digest, and every two blocks meet in one tile.
    """
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    dealt = members.withColumn("__blocks", blocks).withColumn("__own", F.pmod(F.xxhash64("digest", F.lit(7)), "__blocks").cast("int"))
    dealt = dealt.withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1)))
    low, high = F.least("__own", "__other"), F.greatest("__own", "__other")
    side = F.when(low == high, 0).when(F.col("__own") == low, 1).otherwise(2)
    return dealt.withColumn("tile", F.xxhash64(group, low, high)).withColumn("side", side).drop("__blocks", "__own", "__other")


def _by_tile(members: DataFrame, work: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``work`` to tables that hold whole tiles, many small ones or a large one at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            tiles = batch.column("tile").to_numpy(zero_copy_only=False)
            cut = int(np.searchsorted(tiles, tiles[-1]))  # the last tile may go on in the next batch
            if cut or held and held[-1].column("tile")[-1].as_py() != tiles[0]:
                done = work(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
                if done is not None:
                    yield done
            held.append(batch.slice(cut))
        if held and (done := work(pa.Table.from_batches(held))) is not None:
            yield done

    return members.repartition("tile").sortWithinPartitions("tile", "digest").mapInArrow(run, schema)


def _pairs(tiles: np.ndarray, sides: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs to compare within each tile, in runs of a bounded number; members are sorted by tile."""
    edges = np.concatenate([np.flatnonzero(np.r_[True, tiles[1:] != tiles[:-1]]), [len(tiles)]])
    stop = np.repeat(edges[1:], np.diff(edges))
    partners = stop - np.arange(len(tiles)) - 1  # those that come after in the same tile
    total = np.cumsum(partners)
    first = 0
    while first < len(tiles):
        last = max(int(np.searchsorted(total, (total[first - 1] if first else 0) + (1 << 19), side="right")), first + 1)
        own = partners[first:last]
        left = np.repeat(np.arange(first, last), own)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(own) - own, own)
        meets = (sides[left] == 0) | (sides[left] != sides[right])
        yield left[meets], right[meets]
        first = last


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), dtype=np.uint32).reshape(-1, _VALUES)
    return table["tile"].to_numpy(), table["side"].to_numpy(), signatures, table["digest"].to_pylist()


def _links_in_buckets(table: pa.Table) -> pa.RecordBatch:
    """An edge (src, dst) from each member to the smallest one it may be similar to, over any number of links."""
    tiles, sides, signatures, digests = _columns(table)
    found = []
    for left, right in _pairs(tiles, sides):
        alive = may_be_similar(signatures, left, right)
        found.append((left[alive], right[alive]))
    root = _roots(len(tiles), *(np.concatenate(side) for side in zip(*found, strict=True)))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays(
        [pa.array([digests[k] for k in linked], pa.binary()), pa.array([digests[root[k]] for k in linked], pa.binary())],
        names=["src", "dst"],
    )


def _common(shingles: list[np.ndarray]) -> np.ndarray:
    """The number of shingles that every two sets share, by matrix products over bounded runs of columns."""
    n = len(shingles)
    owner = np.repeat(np.arange(n), [len(s) for s in shingles])
    values, column, count = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count > 1)
    place = np.full(len(values), -1)
    place[shared] = np.arange(len(shared))
    column = place[column]
    owner, column = owner[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((n, n), dtype=np.float64)
    for start in range(0, len(shared), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((n, min(4096, len(shared) - start)), dtype=np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        out += held @ held.T
    return out


def _verified(table: pa.Table) -> pa.RecordBatch:
    """For each member of the tiles: documents linked to it there, and the smallest member it is linked to."""
    tiles, sides, signatures, digests = _columns(table)
    copies = table["copies"].to_numpy()
    sets: list[np.ndarray] = []
    for part in chunks(table["text"].combine_chunks()):
        shingles, edges = shingle_sets(part)
        sets += np.split(shingles, edges[1:-1])
    found = []
    links = np.zeros(len(tiles), dtype=np.int64)
    for left, right in _pairs(tiles, sides):
        alive = may_be_similar(signatures, left, right)
        left, right = left[alive], right[alive]
        edges = np.flatnonzero(np.r_[True, tiles[left][1:] != tiles[left][:-1]]) if len(left) else []
        for start, stop in zip(edges, [*edges[1:], len(left)], strict=True):
            own, place = np.unique(np.concatenate([left[start:stop], right[start:stop]]), return_inverse=True)
            a, b = place[: stop - start], place[stop - start :]
            size = np.array([len(sets[k]) for k in own])
            common = _common([sets[k] for k in own])[a, b]
            similar = common >= THRESHOLD * (size[a] + size[b] - common) - 1e-9
            a, b = own[a[similar]], own[b[similar]]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            found.append((a, b))
    none = np.zeros(0, dtype=np.int64)
    root = _roots(len(tiles), *(np.concatenate(side) for side in zip((none, none), *found, strict=True)))
    return pa.RecordBatch.from_arrays(
        [pa.array(digests, pa.binary()), pa.array([digests[k] for k in root], pa.binary()), pa.array(links)],
        names=["digest", "root", "links"],
    )


def _classes(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, DataFrame]:
    """Every row's name and digest; every digest's links, and its group with the name of the row that stands for it."""
    signed = materialise(_signed(docs, doc_id, text))
    name = F.struct("doc_id", "text_hash")
    known = signed.where("n_shingles > 0").groupBy("digest")
    known = materialise(known.agg(F.first("signature").alias("signature"), F.count("*").alias("copies"), F.min(name).alias("name")))

    bands = [
        F.xxhash64(F.lit(k), F.substring("signature", 4 * BAND_VALUES * k + 1, 4 * BAND_VALUES)) for k in range(BANDS)
    ]
    placed = known.select("digest", F.explode(F.array(*bands)).alias("bucket"))
    buckets = placed.groupBy("bucket").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("digest")).alias("who"))
    # Bands often gather the same classes; one of such buckets is enough.
    buckets = buckets.where("size > 1").groupBy("size", "who").agg(F.min("bucket").alias("bucket")).drop("who")
    members = placed.join(buckets, "bucket").join(known.select("digest", "signature"), "digest")
    groups = component_labels(_by_tile(_tiled(members, "bucket", "size"), _links_in_buckets, "src binary, dst binary"))

    groups = materialise(groups.toDF("digest", "group"))
    sizes = groups.groupBy("group").agg(F.count("*").alias("size"))
    wanted = groups.join(sizes, "group").join(known, "digest")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_hash(text), F.col(text).alias("text"))
    same_row = texts["doc_id"].eqNullSafe(wanted["name.doc_id"]) & (texts["text_hash"] == wanted["name.text_hash"])
    members = texts.join(wanted, same_row).dropDuplicates(["doc_id", "text_hash"])
    members = members.select("group", "size", "digest", "signature", "copies", "text")
    verified = materialise(
        _by_tile(_tiled(members, "group", "size"), _verified, "digest binary, root binary, links long")
    )
    labels = component_labels(verified.select(F.col("digest").alias("src"), F.col("root").alias("dst")))
    links = verified.groupBy("digest").agg(F.sum("links").alias("links"))
    classes = (
        known.select("digest", "copies", "name")
        .join(labels.toDF("digest", "group"), "digest", "left")
        .join(links, "digest", "left")
        .select(
            "digest",
            F.coalesce("group", "digest").alias("group"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            "name",
        )
    )
    return signed.select("doc_id", "text_hash", "digest", "n_shingles"), materialise(classes)


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked when the Jaccard similarity of their shingle sets
    is 0.8 or more; ``n_links`` counts the others linked to a document, copies
    included.  Linked documents, over any number of links, have one
    ``class_id``, the smallest ``doc_id`` among them.  A text without words
    (NULL, empty, punctuation) is linked to nothing.  Rows with the same id are
    judged each by its own text; a repeated row is a copy.
    """
    rows, classes = _classes(docs, doc_id, text)
    groups = classes.groupBy("group").agg(F.min("name.doc_id").alias("class_id"))
    judged = classes.select("digest", "group", "n_links").join(groups, "group").drop("group")
    alone = F.col("n_shingles") == 0
    return rows.join(judged, "digest", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with one row of each class of near duplicates, that of the smallest id.

    Of rows equal in id and text one stays.  Texts without words all stay.
    """
    rows, classes = _classes(docs, doc_id, text)
    chosen = classes.groupBy("group").agg(F.min("name").alias("name")).select("name.*")
    wordless = rows.where("n_shingles = 0").select("doc_id", "text_hash").distinct()
    chosen = chosen.unionByName(wordless).toDF("__doc_id", "__text_hash")
    named = docs.withColumn("__hash", text_hash(text))
    same_row = F.col(doc_id).cast("long").eqNullSafe(F.col("__doc_id")) & (F.col("__hash") == F.col("__text_hash"))
    return named.join(chosen, same_row).dropDuplicates([doc_id, "__hash"]).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document of the ``documents`` table."""
    return near_duplicate_classes(read_table(spark, folder, "documents").select("doc_id", "text"))
