"""Packing of documents into training sequences of a fixed length.

Pieces are placed best fit, longest first.  A local search then empties the
emptiest sequences: it moves documents to others, or exchanges one or two of
them for a shorter one, whenever that fills the fuller sequence up.  Each step
raises the sum of squared fills, so the search ends.

Pieces are dealt at random into groups that are packed on their own, which
bounds a task's memory; a group wastes less than a sequence or so in about ten
thousand.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.common import freeing, saved
from podium.llm.shingles import text_slices
from podium.llm.tokens import TEXT_BYTES, PieceEncoder
from podium.sources.storage import ship_package

#: Pieces packed together.
GROUP_PIECES = 30_000


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each length: the fullest one with room for it, longest lengths first."""
    bins = np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        enough = rooms >> length
        if enough:
            room = length + (enough & -enough).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, opened
            opened += 1
        bins[i] = chosen
        if room > length:
            with_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins


def offers_of(lengths: np.ndarray, own: np.ndarray) -> dict[int, tuple[int, ...]]:
    """One or two of a bin's documents for every total length that they can have.

    Documents of one length are alike, so two of each are enough to find all totals.
    A bin has few different lengths, as their sum is at most its capacity.
    """
    alike: dict[int, list[int]] = {}
    for i in own.tolist():
        alike.setdefault(int(lengths[i]), []).append(i)
    offers: dict[int, tuple[int, ...]] = {length: (same[0],) for length, same in alike.items()}
    for i, j in combinations([i for same in alike.values() for i in same[:2]], 2):
        offers.setdefault(int(lengths[i] + lengths[j]), (i, j))
    return offers


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Move and exchange documents between underfull bins until no bin can be emptied.

    The emptiest bin gives one or two documents and takes a shorter one, or
    none, from the bin that this fills best.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    needed = -(-int(lengths.sum()) // capacity)
    for giver in np.argsort(fill, kind="stable").tolist():
        if np.count_nonzero(fill) <= needed:
            break
        while fill[giver]:
            offers = offers_of(lengths, np.flatnonzero(bins == giver))
            room = capacity - fill
            room[(fill < fill[giver]) | (np.arange(len(fill)) == giver)] = 0
            others = np.flatnonzero(room[bins] > 0)
            takers = np.flatnonzero(room > 0)
            # A bin's last entry is no document: nothing is taken back for the offer.
            back = np.concatenate([lengths[others], np.zeros(len(takers), np.int64)])
            space = np.concatenate([room[bins[others]], room[takers]])
            best, step = 0, None
            for given, documents in offers.items():
                gain = given - back
                gain[gain > space] = 0
                k = int(gain.argmax()) if len(gain) else 0
                if len(gain) and gain[k] > best:
                    best, step = int(gain[k]), (documents, k)
            if step is None:
                break
            documents, k = step
            taker = int(bins[others[k]] if k < len(others) else takers[k - len(others)])
            if k < len(others):
                bins[others[k]] = giver
            bins[list(documents)] = taker
            fill[taker] += best
            fill[giver] -= best
    return bins


def _pieces(tokenizer: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = PieceEncoder(tokenizer).encode
        for batch in batches:
            for begin, stop in text_slices(batch.column(1), TEXT_BYTES):
                ids, bounds = encode(batch.column(1).slice(begin, stop - begin))
                rows = []
                for row in range(stop - begin):
                    own = np.append(ids[bounds[row] : bounds[row + 1]], end_id).astype("<u4")
                    cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append((begin + row, piece, start, end - start, zlib.crc32(own[start:end])))
                row, piece, start, length, crc = (np.array(x) for x in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return run


def _pack(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        bins = empty_bins(lengths, best_fit(lengths, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        first = np.concatenate([[True], bins[order][1:] != bins[order][:-1]])
        before = ends - lengths[order]
        offsets = before - np.repeat(before[first], np.diff(np.append(np.flatnonzero(first), len(order))))
        group = table["group"].to_numpy()[0]
        table = table.drop_columns(["group"]).take(pa.array(order))
        table = table.append_column("sequence_id", pa.array((group << 32) + bins[order]))
        return table.append_column("offset", pa.array(offsets))

    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack every document into as few sequences of ``capacity`` tokens as possible.

    ``tokenizer`` is the path of a file of the tokenizers library, the same on
    every machine.  A document is its ids and then ``end_id``; a null or empty
    text has only the latter.  A longer one than ``capacity`` is cut into pieces
    of that length, of which the first may be shorter.

    Returns a row per piece: doc_id, piece (from 0), start (its document's ids
    before it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit
    integers), sequence_id and offset (its place there).  Rows that repeat a
    doc_id are packed each.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    pieces = saved(docs.mapInArrow(freeing(_pieces(tokenizer, capacity, end_id)), columns), "pieces")
    groups = -(-pieces.count() // GROUP_PIECES)
    dealt = pieces.withColumn("group", F.floor(F.rand(7) * groups))
    return dealt.groupBy("group").applyInArrow(_pack(capacity), f"{columns}, sequence_id long, offset long")
