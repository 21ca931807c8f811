"""Texts of an Arrow batch as flat NumPy arrays of bytes, words and word hashes.

Operators that look at every word run inside Spark tasks on Arrow batches.
Here the UTF-8 bytes of many rows are handled at once, without a Python object
for each word: words are (start, stop) positions in one byte array, and a word's
hash is computed from eight bytes at a time.  Batches are cut into chunks of
bounded size, so memory depends on neither the number of rows nor Spark's batch
size, only on the longest single text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
_LONG_WORD = 256  # longer words are hashed one at a time

# Bytes that aren't white space (0x20 and 0x09 to 0x0D).
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# ASCII letters and digits, and every byte of a character beyond ASCII.
LETTER_OR_DIGIT = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

# A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Texts(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a batch: their bytes, and where each row starts and the last ends."""

    first: int
    last: int
    data: np.ndarray
    edges: np.ndarray


class Words(NamedTuple):
    """Words in order: start and stop in the bytes, and for each row the index of its first word (one more at the end)."""

    starts: np.ndarray
    stops: np.ndarray
    edges: np.ndarray


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The column's texts, NULL as empty, in runs of rows of about ``size`` bytes or one longer row."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(edges, edges[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Texts(first, last, data[edges[first] : edges[last]], edges[first : last + 1] - edges[first])
        first = last


def find_words(texts: Texts, is_word: np.ndarray) -> Words:
    """Maximal runs of the bytes marked in ``is_word``; no word reaches over two rows."""
    inside = is_word[texts.data]
    before = np.zeros(len(inside) + 1, dtype=bool)
    before[1:] = inside
    before[texts.edges] = False
    after = np.zeros(len(inside) + 1, dtype=bool)
    after[:-1] = inside
    after[texts.edges] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    stops = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(starts, stops, np.searchsorted(starts, texts.edges))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, long: int = _LONG_WORD) -> np.ndarray:
    """A 64-bit hash of each word's bytes; equal in every task.  Words of over ``long`` bytes take longer."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(shape=(len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    keep = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
    size = stops - starts
    hashes = mix(size.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    short = np.flatnonzero(size <= long)
    at = 0
    while len(short):
        part = eight[starts[short] + at] & keep[np.minimum(size[short] - at, 8)]
        hashes[short] = mix(hashes[short] ^ part) + np.uint64(0x9E3779B97F4A7C15)
        at += 8
        short = short[size[short] > at]
    for k in np.flatnonzero(size > long):
        digest = hashlib.blake2b(data[starts[k] : stops[k]].tobytes(), digest_size=8).digest()
        hashes[k] = int.from_bytes(digest, "little")
    return hashes


# Odd multipliers that make a sum of word hashes depend on their order.
_ORDER = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive words, by its first word."""
    n = max(len(hashes) - length + 1, 0)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        total += hashes[k : k + n] * _ORDER[k]
    return mix(total)


def runs_within(edges: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all runs of ``length`` words that lie within one row, and their rows."""
    counts = np.maximum(np.diff(edges) - length + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) + edges[rows]
    return first, rows


def sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between consecutive ``edges``."""
    out = np.zeros(len(edges) - 1, dtype=np.int64)
    full = np.flatnonzero(np.diff(edges) > 0)
    if len(full):
        out[full] = np.add.reduceat(values, edges[full], dtype=np.int64)
    return out
