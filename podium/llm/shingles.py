"""Word shingles of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; bounds a task's memory whatever the batch size.
SLICE_BYTES = 4 << 20
#: Rows handled at once; a row number fits in the upper bits of a sort key.
SLICE_ROWS, ROW_BITS = 1 << 13, np.uint64(16)

_random = np.random.default_rng(20240501)
BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_CODES[65:91] = BYTE_CODES[97:123]  # A-Z count as a-z
BASE = np.uint64(0x9E3779B97F4A7C15)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` text bytes and SLICE_ROWS rows, one row at least."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0))
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = int(np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right"))
        stop = min(max(stop, start + 1), start + SLICE_ROWS)
        yield start, stop
        start = stop


def byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts joined, and the n + 1 row boundaries; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of every word; words are separated by ASCII white space."""
    inside = ~IS_SPACE[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(raw)]
    first[edges] = inside[edges]  # a word never runs on from one row into the next
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    codes, kept = BYTE_CODES[raw[inside]], np.flatnonzero(first[inside])
    lengths = np.diff(np.append(kept, len(codes)))
    powers = np.full(int(lengths.max()), BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    within = np.arange(len(codes)) - np.repeat(kept, lengths)
    hashes = np.add.reduceat(codes * powers[within], kept)
    return np.searchsorted(bounds, starts, side="right") - 1, mix(hashes + lengths.astype(np.uint64))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: rows in ascending order and their hashes.

    A shingle is ``size`` consecutive words; a text of fewer words, but not of
    none, has its whole word sequence as its one shingle.  Hashes keep 48 bits;
    they are only ever compared within one text or between two.
    """
    raw, bounds = byte_buffer(texts)
    rows, words = word_hashes(raw, bounds)
    counts = np.bincount(rows, minlength=len(texts))
    begins = np.concatenate([[0], np.cumsum(counts)[:-1]])
    shingles = np.zeros(len(words), np.uint64)
    for k in range(size):  # a sum of products, so that the order of words counts
        factor = mix(np.array([k + 1], np.uint64))[0] | np.uint64(1)
        shingles[: len(words) - k] += words[k:] * factor
    left = counts[rows] - (np.arange(len(words)) - begins[rows])
    full = left >= size
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        factor = mix(np.array([k + 1], np.uint64))[0] | np.uint64(1)
        has = counts[short] > k
        whole[has] += words[begins[short[has]] + k] * factor
    whole += counts[short].astype(np.uint64)
    rows = np.concatenate([rows[full], short])
    hashes = mix(np.concatenate([shingles[full], whole]))
    keys = (rows.astype(np.uint64) << (np.uint64(64) - ROW_BITS)) | (hashes >> ROW_BITS)
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return (keys >> (np.uint64(64) - ROW_BITS)).astype(np.int64), keys << ROW_BITS
