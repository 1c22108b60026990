"""Removal of long word passages that occur more than once, by fixed-block anchors.

Every text is cut into blocks of words that don't overlap, and these are indexed
by their hashes.  All runs of as many words, from whatever word they begin, are
probed against the blocks.  A passage of 2 * block - 1 words holds a whole block
wherever it begins, so one of its places always hits the index.  Each hit is then
extended by words on both sides to all windows around it; windows that occur
again are repeated, and together they give the maximal repeats.

Both steps ask which of many hashes occur twice, see ``repeats``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.placed import PLACE, placed
from podium.llm.repeats import ENTRIES, entries, places_again, within_runs
from podium.llm.shingles import byte_buffer, text_slices
from podium.llm.words import EXACT_CODES, RunHashes, bytes_in, find_words
from podium.sources.storage import ship_package

SEPARATORS = bytes_in(" \t\n\x0b\f\r")
SLICE_BYTES = 8 << 20  # of text, handled at once
GROUP_BYTES = 32 << 20  # of text, whose hashes one task compares


def _each_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, RunHashes]]:
    """Slices of (part, row, text, ...) with the first word of each text and hashes of all words."""
    for batch in batches:
        for begin, stop in text_slices(batch.column(2), SLICE_BYTES):
            part = batch.slice(begin, stop - begin)
            raw, bounds = byte_buffer(part.column(2))
            own, starts, ends = find_words(raw, bounds, SEPARATORS)
            firsts = np.searchsorted(own, np.arange(len(part) + 1))
            words = RunHashes(EXACT_CODES[raw]).between(starts, ends)
            yield part, own, firsts, RunHashes(words)


def _probes(block: int, groups: int):
    """All runs of ``block`` words; those that begin at a multiple of it are the indexed ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own, firsts, hashes in _each_slice(batches):
            begins = np.flatnonzero(np.arange(len(own)) + block <= firsts[own + 1])
            if len(begins):
                texts = own[begins]
                starts = begins - firsts[texts]
                names = (part.column(k).to_numpy()[texts] for k in (0, 1))
                probes = hashes.between(begins, begins + block)
                yield from entries(probes, starts % block == 0, starts.astype(np.int32), *names, groups, np.uint32)

    return run


def _extensions(words: int, block: int, groups: int):
    """All windows of ``words`` words around the hits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own, firsts, hashes in _each_slice(batches):
            near = within_runs(part.column(3), firsts, words - block, 0)
            begins = np.flatnonzero(near & (np.arange(len(own)) + words <= firsts[own + 1]))
            if len(begins):
                texts = own[begins]
                starts = (begins - firsts[texts]).astype(np.int32)
                names = (part.column(k).to_numpy()[texts] for k in (0, 1))
                windows = hashes.between(begins, begins + words)
                yield from entries(windows, np.ones(len(begins), bool), starts, *names, groups, np.uint64)

    return run


def _cut(words: int):
    """Drop the words of repeated windows and join the others by one space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop in text_slices(batch.column(1), SLICE_BYTES):
                part = batch.slice(begin, stop - begin)
                raw, bounds = byte_buffer(part.column(1))
                own, starts, ends = find_words(raw, bounds, SEPARATORS)
                firsts = np.searchsorted(own, np.arange(len(part) + 1))
                gone = within_runs(part.column(2), firsts, 0, words - 1)
                removed = np.bincount(own[gone], minlength=len(part))
                counts = np.diff(firsts)
                # Each word that stays takes one more byte, a space, but for the last one of its text.
                edges = np.zeros(len(raw) + 1, np.int8)
                np.add.at(edges, starts[~gone], 1)
                np.add.at(edges, ends[~gone], -1)
                inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
                lengths = (ends - starts)[~gone] + 1
                left = np.full(int(lengths.sum()), 32, np.uint8)
                spaces = np.cumsum(lengths) - 1
                letters = np.ones(len(left), bool)
                letters[spaces] = False
                left[letters] = raw[inside]
                stay = counts - removed
                cuts = np.concatenate([[0], np.cumsum(np.bincount(own[~gone], lengths, len(part)).astype(np.int64))])
                kept = [left[a : b - 1].tobytes() if n else b"" for a, b, n in zip(cuts, cuts[1:], stay, strict=False)]
                columns = [pa.array(counts), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["doc_id", "n_words", "n_removed", "kept"])

    return run


def remove_repeated_passages(docs: DataFrame, words: int = 35) -> DataFrame:
    """Remove every word in a window of ``words`` words that also begins elsewhere.

    Words are what stands between ASCII white space, compared as they are.
    Windows don't run on into the next text, may overlap, and are judged on the
    input, so all copies go.  Returns doc_id, n_words, n_removed and kept (the
    words left, joined by single spaces), a row per input row; rows that repeat a
    doc_id are texts of their own.  Null and blank texts have no words and leave
    an empty text.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    block = (words + 1) // 2
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = placed(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "placed-texts")
    groups = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 1
    probes = texts.select(*PLACE, "text").mapInArrow(_probes(block, groups), ENTRIES)
    hits = places_again(probes, np.uint32, "block-hits")
    around = texts.join(hits, PLACE).select(*PLACE, "text", "runs").mapInArrow(_extensions(words, block, groups), ENTRIES)
    repeated = places_again(around, np.uint64, "repeated-windows")
    runs = F.coalesce("runs", F.array().cast(repeated.schema["runs"].dataType))
    return texts.join(repeated, PLACE, "left").select("doc_id", "text", runs.alias("runs")).mapInArrow(
        _cut(words), f"doc_id {kind}, n_words long, n_removed long, kept string"
    )
