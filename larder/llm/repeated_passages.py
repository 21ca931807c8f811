"""Removing passages that repeat anywhere in a corpus, byte for byte.

A byte goes when it lies in a string of ``length`` bytes that also starts
somewhere else.  Sorting the suffixes of a whole corpus would compare every
position; here only positions that could matter meet:

1. Every window of ``length`` bytes has an anchor, the 32-byte string in it with
   the smallest hash.  Equal windows have equal anchors at equal offsets.
   Neighbouring windows with one anchor form a stretch of text.
2. Stretches are gathered by anchor.  Where a whole stretch occurs twice, all of
   it repeats.  Stretches seen before by the same task are settled there, so
   copies and common passages send one row for each task, not for each text.
3. Stretches that share an anchor but differ are sorted by what follows the
   anchor and by what precedes it.  The sort is a mergesort that compares two
   suffixes by their prefix hashes: binary search finds how far they agree, and
   the next byte decides.  Neighbours in sorted order are then compared byte by
   byte; should a hash collision have misled the sort, it is done again with
   another multiplier.  From the common lengths follows which windows repeat.
4. No task holds more than ``TOGETHER`` stretches of one anchor.  The windows of
   larger groups are halved by the anchor's offset: those of one half share a
   longer string around the anchor, whose hash is their new anchor.  Groups still
   too large are halved again, at last to single offsets, where the shared string
   is the whole window and counting is enough.
"""

from __future__ import annotations

from collections.abc import Iterator


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text_arrays import Texts, chunks, hash_words, mix
from larder.operators.joins import materialise
from larder.sources.tables import read_table

LENGTH = 200
ANCHOR = 32
TOGETHER = 1 << 14
_COVERED, _OPEN, _LARGE = 0, 1, 2
# ``span`` holds start and stop, ``more`` the anchor's offset and how often the stretch was seen: narrow rows are
# most of what is shuffled.
_STRETCH = "anchor long, stretch long, key1 long, key2 long, span long, more int"


def _stretches(texts: Texts, length: int, salt: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, row, start, stop and anchor position of every stretch; ``salt`` keeps groups of rows apart."""
    data, edges = texts.data, texts.edges
    n = len(data) - length + 1
    none = np.zeros(0, dtype=np.int64)
    if n <= 0:
        return none.astype(np.uint64), none, none, none, none
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(shape=(len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    grams = len(data) - ANCHOR + 1
    hashes = np.zeros(grams, dtype=np.uint64)
    for k in range(0, ANCHOR, 8):
        hashes = (hashes ^ eight[k : k + grams]) * np.uint64(0x9FB21C651E98DF25)
        hashes ^= hashes >> np.uint64(32)
    # The upper half orders by hash, the lower half by place, so the leftmost of equal ones is the least.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(grams, dtype=np.uint64)
    width, reach = length - ANCHOR + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    anchors = np.minimum(least[:n], least[width - reach : width - reach + n]) & np.uint64(0xFFFFFFFF)
    row = np.searchsorted(edges, np.arange(n), side="right") - 1 if len(edges) > 2 else np.zeros(n, dtype=np.int64)
    inside = np.arange(n) + length <= edges[row + 1]
    new = np.ones(n, dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    ends = np.ones(n, dtype=bool)
    ends[:-1] = new[1:] | ~inside[1:]
    last = np.flatnonzero(ends & inside)
    at = anchors[first].astype(np.int64)
    return mix(hashes[at] ^ salt[row[first]]), row[first], first, last + length, at


def _merge(row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Unite spans that touch or overlap; they are in order and none lies within another."""
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] > stop[:-1])
    first = np.flatnonzero(new)
    return row[first], start[first], stop[np.append(first[1:], len(row))[: len(first)] - 1]


def _batch(columns: list[np.ndarray], names: str) -> pa.RecordBatch:
    fields = [f.split() for f in names.split(", ")]
    kinds = {"long": np.int64, "int": np.int32}
    return pa.RecordBatch.from_arrays([pa.array(c.astype(kinds[t])) for c, (_, t) in zip(columns, fields, strict=True)], names=[f for f, _ in fields])


def _span(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    return (start << 32) | stop


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _find_stretches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(k).to_numpy() for k in (0, 1)]
            salts = batch.column(2).to_numpy().view(np.uint64)
            for texts in chunks(batch.column(3), 8 << 20):
                anchor, row, start, stop, at = _stretches(texts, length, salts[texts.first : texts.last])
                if not len(row):
                    continue
                # The anchor's salted hash is part of the stretch, so groups stay apart here too.
                stretch = mix(hash_words(texts.data, start, stop, long=4 * length) ^ anchor)
                _, first, which, times = np.unique(stretch, return_index=True, return_inverse=True, return_counts=True)
                base = texts.edges[row]
                k1, k2 = (k[texts.first : texts.last] for k in keys)
                yield _batch(
                    [_signed(anchor[first]), _signed(stretch[first]), k1[row[first]], k2[row[first]],
                     _span(start - base, stop - base)[first], (at - start)[first] * 4 + np.minimum(times, 2)],
                    _STRETCH,
                )
                again = times[which] > 1
                if again.any():
                    own, begin, end = _merge(row[again], start[again], stop[again])
                    base = texts.edges[own]
                    yield _batch([k1[own], k2[own], k1[own], k2[own], _span(begin - base, end - base), np.zeros(len(own))], _STRETCH)

    return run


def _settle(together: int):
    """Rows sorted by anchor and stretch: those that repeat as a whole, and those that share only their anchor."""
    names = "state int, " + _STRETCH

    def judged(parts: list[pa.RecordBatch], large: int | None) -> pa.RecordBatch:
        """``large`` is an anchor whose stretches come in several parts."""
        table = pa.Table.from_batches(parts)
        columns = [table[k].to_numpy() for k in range(6)]
        anchor, stretch, times = columns[0], columns[1], columns[5] % 4
        real = times > 0
        same = (anchor[1:] == anchor[:-1]) & (stretch[1:] == stretch[:-1]) & real[1:] & real[:-1]
        first = np.append(True, ~same)
        starts = np.flatnonzero(first)
        total = np.repeat(np.add.reduceat(times, starts), np.diff(np.append(starts, len(times))))
        groups = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        kinds = np.repeat(np.add.reduceat((first & real).astype(np.int64), groups), np.diff(np.append(groups, len(times))))
        if large is not None:
            kinds[anchor == large] = together + 1
        covered = np.flatnonzero(~real | (total > 1))
        unsettled = np.flatnonzero(first & real & (kinds > 1))
        take = np.concatenate([covered, unsettled])
        state = np.append(np.full(len(covered), _COVERED), np.where(kinds[unsettled] > together, _LARGE, _OPEN))
        return _batch([state, *(c[take] for c in columns)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        large = None
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = batch.column(0).to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
            if held and (cut or held[-1].column(0)[-1].as_py() != anchors[0]):
                yield judged([*held, batch.slice(0, cut)], large)
                held = []
            elif cut:
                yield judged([batch.slice(0, cut)], large)
            held.append(batch.slice(cut))
            if sum(b.num_rows for b in held) > together:
                # All of one anchor: only its last stretch has to wait.
                whole = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                stretches = whole.column(1).to_numpy()
                cut = int(np.searchsorted(stretches, stretches[-1]))
                if cut:
                    large = int(anchors[-1])
                    yield judged([whole.slice(0, cut)], large)
                held = [whole.slice(cut)]
        if held:
            yield judged(held, large)

    return run


def sort_suffixes(group: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes within their groups; give the order and how far each agrees with the one before it.

    ``suffixes`` has a suffix in each row, padded with zeros after its ``sizes``
    bytes; ``group`` is ascending.  A suffix that ends is less than one that goes on.
    """
    n, width = suffixes.shape
    signs = suffixes.astype(np.uint16) + 1
    signs[np.arange(width) >= sizes[:, None]] = 0
    for attempt in range(64):
        factor = np.uint64(0x9E3779B97F4A7C15 + 2 * attempt)
        prefix = np.zeros((width + 1, n), dtype=np.uint64)
        for k in range(width):
            prefix[k + 1] = (prefix[k] + signs[:, k] + np.uint64(1)) * factor

        def agree(a: np.ndarray, b: np.ndarray, prefix=prefix) -> np.ndarray:
            low, high = np.zeros(len(a), dtype=np.int64), np.full(len(a), width)
            while (low < high).any():
                middle = (low + high + 1) // 2
                equal = prefix[middle, a] == prefix[middle, b]
                low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
            return low

        def less(a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
            out = group[a] < group[b]
            same = np.flatnonzero(group[a] == group[b])
            x, y = a[same], b[same]
            common = agree(x, y)
            next_byte = np.minimum(common, width - 1)
            out[same] = np.where(common == width, or_equal[same], signs[x, next_byte] < signs[y, next_byte])
            return out

        order, run = np.arange(n), 1
        while run < n:
            place = np.arange(n)
            own = place // run
            low = np.minimum((own ^ 1) * run, n)
            first, end = low.copy(), np.minimum(low + run, n)
            left = own % 2 == 0
            while len(open_ := np.flatnonzero(low < end)):
                middle = (low[open_] + end[open_]) // 2
                # How many of the other run stand before: equal ones do if that run is the left one.
                before = less(order[middle], order[open_], ~left[open_])
                low[open_] = np.where(before, middle + 1, low[open_])
                end[open_] = np.where(before, end[open_], middle)
            merged = np.empty(n, dtype=np.int64)
            merged[(own // 2) * 2 * run + place % run + (low - first)] = order
            order, run = merged, run * 2

        a, b = order[:-1], order[1:]
        common = agree(a, b)
        differs = signs[a] != signs[b]
        true = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
        at = np.minimum(true, width - 1)
        in_order = (group[a] < group[b]) | (true == width) | (signs[a, at] < signs[b, at])
        if (true == common).all() and in_order.all():
            return order, np.append(0, np.where(group[a] == group[b], true, -1))
    raise RuntimeError("hash collisions with every multiplier")


def _compare(length: int):
    reach = length - ANCHOR  # an anchor's largest offset in a window

    def padded(pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.minimum([len(p) for p in pieces], width)
        flat = np.frombuffer(b"".join(p[:width].ljust(width, b"\0") for p in pieces), dtype=np.uint8)
        return flat.reshape(-1, width), sizes

    def repeated(table: pa.Table) -> pa.RecordBatch:
        anchor = table["anchor"].to_numpy()
        start, stop, at = (table[k].to_numpy().astype(np.int64) for k in ("start", "stop", "at"))
        pieces = table["piece"].to_pylist()
        offset = at - start
        group = np.cumsum(np.append(0, anchor[1:] != anchor[:-1]))
        after = sort_suffixes(group, *padded([p[o:] for p, o in zip(pieces, offset, strict=True)], length))
        before = sort_suffixes(group, *padded([p[:o][::-1] for p, o in zip(pieces, offset, strict=True)], reach))
        least = at + length - stop  # offsets of the stretch's windows: from here to ``offset``
        low, high = np.full(len(at), length), np.full(len(at), -1)

        def classes(ranked: tuple[np.ndarray, np.ndarray], depth: int) -> np.ndarray:
            order, common = ranked
            out = np.empty(len(order), dtype=np.int64)
            out[order] = np.cumsum(common < depth)
            return out

        for o in range(reach + 1):
            own = np.flatnonzero((least <= o) & (o <= offset))
            if len(own) < 2:
                continue
            both = classes(after, length - o)[own] * (len(at) + 1) + classes(before, o)[own]
            _, which, times = np.unique(both, return_inverse=True, return_counts=True)
            hit = own[times[which] > 1]
            low[hit], high[hit] = np.minimum(low[hit], o), np.maximum(high[hit], o)
        hit = np.flatnonzero(high >= 0)
        keys = [table[k].to_numpy()[hit] for k in ("key1", "key2")]
        # All windows hold the anchor, so together they are one span.
        return _batch([*keys, (at - high)[hit], (at - low + length)[hit]], "key1 long, key2 long, start int, stop int")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = batch.column(0).to_numpy()
            # Work on about 8,000 stretches at a time, always whole groups.
            edges = np.append(np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])), batch.num_rows)
            done = 0
            for edge in edges[:-1]:
                begins = edge > 0 or not held or held[-1].column(0)[-1].as_py() != anchors[0]
                if begins and rows + edge - done >= 8192:
                    yield repeated(pa.Table.from_batches([*held, batch.slice(done, edge - done)]))
                    held, rows, done = [], 0, edge
            held.append(batch.slice(done))
            rows += batch.num_rows - done
        if rows:
            yield repeated(pa.Table.from_batches(held))

    return run


def _halved(stretches: DataFrame, length: int) -> DataFrame:
    """Each stretch cut to its windows with the anchor in the lower and in the upper half of ``low`` to ``high``."""
    middle = F.shiftright(F.col("low") + F.col("high"), 1)
    lower = F.struct(F.col("low").alias("low"), middle.alias("high"))
    upper = F.struct((middle + 1).alias("low"), F.col("high").alias("high"))
    halves = stretches.withColumn("half", F.explode(F.array(lower, upper))).withColumns({"low": F.col("half.low"), "high": F.col("half.high")})
    start = F.greatest("start", F.col("at") - F.col("high"))
    stop = F.least("stop", F.col("at") + length - F.col("low"))
    cut = halves.withColumns({"from": start, "to": stop}).where(F.col("to") - F.col("from") >= length)
    cut = cut.withColumn("piece", F.substring("piece", F.col("from") - F.col("start") + 1, F.col("to") - F.col("from")))
    shared = F.substring("piece", F.col("at") - F.col("low") - F.col("from") + 1, length - F.col("high") + F.col("low"))
    return cut.select(
        F.xxhash64("anchor", "low", shared).alias("anchor"), "key1", "key2", F.col("from").alias("start"), F.col("to").alias("stop"),
        "at", "piece", "low", "high",
    )


def _split(stretches: DataFrame, length: int, together: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Stretches of large groups in groups of at most ``together``, and windows that were found to repeat."""
    small, repeated = [], []
    large = stretches.withColumns({"low": F.lit(0), "high": F.lit(length - ANCHOR)})
    while not large.isEmpty():
        halves = materialise(_halved(large, length))
        sizes = halves.groupBy("anchor").count().where("count > 1")
        sized = materialise(halves.join(sizes, "anchor"))
        single = F.col("low") == F.col("high")
        repeated.append(sized.where(single).select("key1", "key2", "start", "stop"))
        small.append(sized.where(~single & (F.col("count") <= together)).select(*stretches.columns))
        large = sized.where(~single & (F.col("count") > together)).drop("count")
    return small, repeated


def repeated_spans(texts: DataFrame, length: int = LENGTH, together: int = TOGETHER) -> DataFrame:
    """Spans of bytes that lie in strings of ``length`` bytes which occur again.

    ``texts`` has the columns ``key1`` and ``key2`` (two hashes that name a text),
    ``salt`` (only texts of equal salt are compared) and ``text``.  The result
    has the spans as (key1, key2, start, stop); they may overlap.  At most
    ``together`` different stretches of one anchor are compared in one task.
    """
    found = texts.select("key1", "key2", "salt", "text").mapInArrow(_find_stretches(length), _STRETCH)
    ordered = found.repartition("anchor").sortWithinPartitions("anchor", "stretch")
    settled = materialise(ordered.mapInArrow(_settle(together), "state int, " + _STRETCH))
    start, stop = F.shiftright("span", 32).cast("int"), F.col("span").bitwiseAND(0xFFFFFFFF).cast("int")
    once = texts.groupBy("key1", "key2").agg(F.first("text").alias("text"))
    piece = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("stop") - F.col("start"))

    def pieces_of(state: int) -> DataFrame:
        unsettled = settled.where(F.col("state") == state).select(
            "anchor", "key1", "key2", start.alias("start"), stop.alias("stop"), (start + F.shiftright("more", 2)).cast("int").alias("at")
        )
        return unsettled.join(once, ["key1", "key2"]).withColumn("piece", piece).drop("text")

    pieces, counted = pieces_of(_OPEN), []
    if not settled.where(F.col("state") == _LARGE).isEmpty():
        small, counted = _split(materialise(pieces_of(_LARGE)), length, together)
        for part in small:
            pieces = pieces.unionByName(part)
    compared = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _compare(length), "key1 long, key2 long, start int, stop int"
    )
    whole = settled.where(F.col("state") == _COVERED).select("key1", "key2", start.alias("start"), stop.alias("stop"))
    for part in [compared, *counted]:
        whole = whole.unionByName(part)
    return whole


def text_keys(text: str) -> dict:
    """Two hashes that together name a text."""
    return {"key1": F.xxhash64(text), "key2": F.xxhash64(F.lit(1), F.col(text))}


def remove_repeated_passages(docs: DataFrame, text: str = "text", length: int = LENGTH, together: int = TOGETHER) -> DataFrame:
    """Every row of ``docs`` with ``kept``, its text's bytes outside repeated passages.

    Added columns: ``kept`` (binary, since a passage may begin or end within a
    character), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed
    runs).  Repeats are judged on the input: all copies of a passage go, also
    within one text.  NULL counts as empty text; texts shorter than ``length``
    bytes keep everything.  A repeated row is a repeat.  Columns of ``docs`` with
    an added column's name are replaced.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    rows = docs.withColumns({"__text": F.coalesce(F.col(text), F.lit(""))}).drop(*added)
    rows = rows.withColumns({f"__{k}": v for k, v in text_keys("__text").items()})
    texts = rows.select(F.col("__key1").alias("key1"), F.col("__key2").alias("key2"), F.lit(0).cast("long").alias("salt"), F.col("__text").alias("text"))
    packed = F.shiftleft(F.col("start").cast("long"), 32).bitwiseOR(F.col("stop").cast("long"))
    spans = repeated_spans(texts, length, together).groupBy(F.col("key1").alias("__key1"), F.col("key2").alias("__key2"))
    joined = rows.join(spans.agg(F.collect_set(packed).alias("__spans")), ["__key1", "__key2"], "left")
    source = joined.drop("__key1", "__key2").select(*[c for c in rows.columns if not c.startswith("__")], "__spans", "__text")
    schema = source.drop("__spans", "__text").schema.add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, spans in zip(batch.column(batch.num_columns - 1), batch.column(batch.num_columns - 2), strict=True):
                own = value.as_buffer().to_pybytes()
                parts, at, n_spans = [], 0, 0
                for start, stop in sorted(divmod(s, 1 << 32) for s in spans.as_py() or []):
                    n_spans += start > at or not n_spans
                    parts.append(own[at:start])
                    at = max(at, stop)
                kept = b"".join([*parts, own[at:]])
                out.append((kept, len(own), len(own) - len(kept), n_spans))
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.binary(), *[pa.int64()] * 3), strict=True)] if out else []
            if out:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *columns], names=schema.names)

    return source.mapInArrow(cut, schema)


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text of the ``documents`` table without its repeated passages, as a digest."""
    left = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
