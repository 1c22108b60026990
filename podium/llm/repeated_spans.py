"""Removal of long byte strings that occur more than once, by a distributed sort of suffixes.

Each task sorts suffixes of its texts and front-codes them: a suffix is stored as
the length of the prefix it shares with the one before, and the rest.  These runs
are exchanged and merged by a loser tree.  The tree knows how long a prefix each
suffix shares with the last one it gave out, and compares two suffixes only
beyond it.  Suffixes that equal a neighbour in the merged order are repeated, and
only these are removed.

Hashes keep all others out of the sort.  Every string of ``length`` bytes has an
anchor, the place in it whose next GRAM bytes have the least hash, and equal strings
have it at the same distance.  Strings with one anchor follow each other and form a
stretch, some four for every ``length`` bytes of text.

* A stretch whose anchor bytes occur nowhere else has no repeated string.
* A stretch that seems to occur twice as a whole is sorted as one suffix.
* Of any other, the first and the last string that seem to occur elsewhere are
  sorted.  They overlap, so that together they cover what lies between them.

Suffixes are dealt to the merges by a hash of all their bytes: equal ones meet, and
those around a passage in very many texts, which differ, spread over all merges.  A
suffix is kept once in each run, and runs are merged a bounded number at a
time, so that such a passage never fills a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.common import saved
from podium.llm.placed import PLACE, placed
from podium.llm.repeats import ENTRIES, entries, places_again, within_runs
from podium.llm.shingles import BASE, byte_buffer, mix, text_slices
from podium.llm.words import EXACT_CODES
from podium.sources.storage import ship_package

GRAM = 100  # bytes of the substrings whose hashes choose an anchor
SLICE_BYTES = 2 << 20  # of text, handled at once
GROUP_BYTES = 128 << 20  # of text, whose hashes one task compares
RUN_SUFFIXES = 50_000  # sorted at once
MERGED_SUFFIXES = 300_000  # merged together, on average
LOW = np.uint64(0xFFFFFFFF)
PIECES = "array<struct<part:int,row:long,start:int,size:int>>"
RUN = f"deal long, shared array<int>, pieces {PIECES}, rest binary, found {PIECES}"


def _multiplied(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE from 0 to ``size``, and their inverses."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return tuple(np.multiply.accumulate(np.append(np.uint64(1), np.full(size, x, np.uint64))) for x in (BASE, inverse))


_usual_powers = lru_cache(maxsize=1)(partial(_multiplied, SLICE_BYTES))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """As above; those for slices of the usual size are kept, longer texts get their own."""
    powers, inverses = _usual_powers() if size <= SLICE_BYTES else _multiplied(size)
    return powers[: size + 1], inverses[: size + 1]


def gram_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each place on."""
    if len(raw) < GRAM:
        return np.zeros(0, np.uint64)
    powers, inverses = _powers(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(EXACT_CODES[raw] * powers[:-1], out=sums[1:])
    return mix((sums[GRAM:] - sums[:-GRAM]) * inverses[: len(raw) - GRAM + 1])


def least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each place on."""
    if len(values) < width:
        return values[:0]
    blocks = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[: len(values) - width + 1], before[width - 1 : len(values)])


class ByteHashes:
    """Hashes of any stretches of at least GRAM bytes, which depend on nothing but these bytes."""

    def __init__(self, grams: np.ndarray) -> None:
        self.grams = grams
        powers, self.inverses = _powers(len(grams))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(self.grams * powers[:-1], dtype=np.uint64)])

    def between(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = self.sums[ends - GRAM + 1] - self.sums[begins]
        return mix(sums * self.inverses[begins] + (ends - begins).astype(np.uint64))


class Slice:
    """Texts side by side, and their stretches in the order of the text."""

    def __init__(self, rows: pa.RecordBatch, length: int) -> None:
        self.rows, self.length = rows, length
        self.raw, self.bounds = byte_buffer(rows.column("text"))
        self.grams = gram_hashes(self.raw)
        # Equal hashes are told apart by their place, in the same way in equal strings.
        keys = (self.grams & ~LOW) | np.arange(len(self.grams), dtype=np.uint64)
        anchors = (least_within(keys, length - GRAM + 1) & LOW).astype(np.int64)
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))[: len(anchors)]
        whole = np.arange(length, length + len(anchors)) <= ends
        first = np.ones(len(anchors), bool)
        first[1:] = anchors[1:] != anchors[:-1]
        first[self.bounds[self.bounds < len(first)]] = True
        self.starts = np.flatnonzero(first & whole)
        # Strings that run on into the next text are the last ones of each text.
        edges = np.flatnonzero(np.append(first | ~whole, True))
        self.sizes = edges[np.searchsorted(edges, self.starts, side="right")] - self.starts
        self.marks = self.grams[anchors[self.starts]]
        self.own = np.searchsorted(self.bounds, self.starts, side="right") - 1
        self.firsts = np.searchsorted(self.own, np.arange(len(rows) + 1))

    def stretches(self, column: str) -> np.ndarray:
        """Whether each stretch is among those that a column lists."""
        return within_runs(self.rows.column(column), self.firsts, 0, 0)

    def strings(self, column: str) -> np.ndarray:
        """Where the strings begin that a column lists."""
        return np.flatnonzero(within_runs(self.rows.column(column), self.bounds, 0, 0))

    def digests(self, at: np.ndarray) -> np.ndarray:
        """A hash of all bytes of each of the given stretches."""
        return ByteHashes(self.grams).between(self.starts[at], self.starts[at] + self.sizes[at] - 1 + self.length)

    def deal(self, hashes, indexed, own, places, groups: int, kind: type) -> Iterator[pa.RecordBatch]:
        if len(hashes):
            names = (self.rows.column(name).to_numpy()[own] for name in PLACE)
            yield from entries(hashes, indexed, places.astype(np.int32), *names, groups, kind)

    def deal_stretches(self, at, hashes, indexed, groups: int, kind: type = np.uint64) -> Iterator[pa.RecordBatch]:
        own = self.own[at]
        return self.deal(hashes, indexed, own, at - self.firsts[own], groups, kind)

    def deal_strings(self, begins, indexed, own, groups: int) -> Iterator[pa.RecordBatch]:
        hashes = ByteHashes(self.grams).between(begins, begins + self.length)
        return self.deal(hashes, indexed, own, begins - self.bounds[own], groups, np.uint64)


def _marks(text: Slice, groups: int) -> Iterator[pa.RecordBatch]:
    """Stretches whose anchor bytes occur again."""
    every = np.arange(len(text.starts))
    return text.deal_stretches(every, text.marks, np.ones(len(every), bool), groups, np.uint32)


def _copies(text: Slice, groups: int) -> Iterator[pa.RecordBatch]:
    """Stretches that occur again as a whole."""
    at = np.flatnonzero(text.stretches("marked"))
    return text.deal_stretches(at, text.digests(at), np.ones(len(at), bool), groups)


def _partners(text: Slice, groups: int) -> Iterator[pa.RecordBatch]:
    """Stretches without a copy, and one of each kind of the others that have the same anchor bytes."""
    at, copied = np.flatnonzero(text.stretches("marked")), text.stretches("copied")
    one = np.zeros(len(at), bool)
    one[np.unique(text.digests(at), return_index=True)[1]] = True
    at = at[one | ~copied[at]]
    return text.deal_stretches(at, text.marks[at], ~copied[at], groups)


def _strings(text: Slice, groups: int) -> Iterator[pa.RecordBatch]:
    """Strings of stretches without a copy that occur again."""
    at, copied = np.flatnonzero(text.stretches("partners")), text.stretches("copied")
    sizes = text.sizes[at]
    each = np.repeat(at, sizes)
    begins = text.starts[each] + np.arange(len(each)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return text.deal_strings(begins, ~copied[each], text.own[each], groups)


def _ends(text: Slice, groups: int) -> Iterator[pa.RecordBatch]:
    """The first and last of these strings in each stretch, wherever they occur."""
    begins, copied = text.strings("strings"), text.stretches("copied")
    at = np.searchsorted(text.starts, begins, side="right") - 1
    new = np.append(True, at[1:] != at[:-1])[: len(at)]
    end = new | np.append(new[1:], True)[: len(at)]
    return text.deal_strings(begins, end & ~copied[at], text.own[at], groups)


def _each_slice(work: Callable[..., Iterator[pa.RecordBatch]], length: int, groups: int):
    """Run ``work`` on slices of a bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop in text_slices(batch.column("text"), SLICE_BYTES):
                yield from work(Slice(batch.slice(begin, stop - begin), length), groups)

    return run


def _width(length: int) -> int:
    """Bytes of a suffix in the sort: the longest stretch, and two for the number of its strings."""
    return 2 * length - GRAM + 2


def _run(deal: int, shared: np.ndarray, pieces: pa.Array, rest: bytes, found: pa.Array) -> pa.Table:
    """One front-coded run, and the repeated pieces met while it was made."""
    columns = {
        "deal": pa.array([deal], pa.int64()),
        "shared": pa.array([shared], pa.list_(pa.int32())),
        "pieces": pa.ListArray.from_arrays([0, len(pieces)], pieces),
        "rest": pa.array([pa.compress(rest, codec="zstd", asbytes=True)], pa.binary()),
        "found": pa.ListArray.from_arrays([0, len(found)], found),
    }
    return pa.table(columns)


def _runs(text: Slice, groups: int) -> Iterator[pa.RecordBatch]:
    """Sorted, front-coded suffixes: copied stretches, and the ends of what is repeated in others.

    A suffix ends with its stretch and is filled up with zeros; the number of its
    strings comes last and tells it from a text that has such zeros itself.
    """
    length, width = text.length, _width(text.length)
    copied, ends = np.flatnonzero(text.stretches("copied")), text.strings("ends")
    begins = np.concatenate([text.starts[copied], ends])
    sizes = np.concatenate([text.sizes[copied], np.ones(len(ends), np.int64)])
    own = np.concatenate([text.own[copied], np.searchsorted(text.bounds, ends, side="right") - 1])
    if not len(begins):
        return
    names = [text.rows.column(name).to_numpy()[own] for name in PLACE]
    columns = [*names, (begins - text.bounds[own]).astype(np.int32), sizes.astype(np.int32)]
    pieces = pa.StructArray.from_arrays([pa.array(x) for x in columns], names=["part", "row", "start", "size"])
    deals = ByteHashes(text.grams).between(begins, begins + sizes - 1 + length) % np.uint64(groups)
    windows = np.lib.stride_tricks.sliding_window_view(np.append(text.raw, np.zeros(width, np.uint8)), width)
    order = np.argsort(deals, kind="stable")
    for same_deal in np.split(order, np.flatnonzero(np.diff(deals[order])) + 1):
        for k in range(0, len(same_deal), RUN_SUFFIXES):
            chosen = same_deal[k : k + RUN_SUFFIXES]
            suffixes = windows[begins[chosen]]
            suffixes[np.arange(width) >= (sizes[chosen] - 1 + length)[:, None]] = 0
            suffixes[:, -2], suffixes[:, -1] = sizes[chosen] >> 8, sizes[chosen] & 255
            sort = np.argsort(suffixes.view(f"S{width}")[:, 0], kind="stable")
            suffixes, chosen = suffixes[sort], chosen[sort]
            differs = suffixes[1:] != suffixes[:-1]
            shared = np.append(0, np.where(differs.any(axis=1), differs.argmax(axis=1), width))
            again = shared == width
            found = pieces.take(pa.array(chosen[again | np.append(again[1:], False)]))
            suffixes, shared, chosen = suffixes[~again], shared[~again], chosen[~again]
            rest = suffixes[np.arange(width) >= shared[:, None]].tobytes()
            yield from _run(int(deals[chosen[0]]), shared, pieces.take(pa.array(chosen)), rest, found).to_batches()


def merge_runs(runs: list[Iterator[tuple[int, bytes]]], length: int) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs of (prefix shared with the one before, rest of the suffix).

    Yields the run of each suffix in the merged order, the prefix it shares with
    the one before, and the suffix.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[bytes | None] = [None] * size
    known = [-1] * size  # prefix shared with the last suffix given out; -1 for an empty run

    def advance(k: int) -> None:
        following = next(runs[k], None) if k < len(runs) else None
        if following is None:
            heads[k], known[k] = None, -1
        else:
            known[k] = following[0]
            heads[k] = (heads[k] or b"")[: following[0]] + following[1]

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser.  Only suffixes that share equally much with the last one are compared."""
        if known[a] != known[b] or known[a] in (-1, length):
            return (a, b) if known[a] >= known[b] else (b, a)
        same = known[a]
        apart = int.from_bytes(heads[a][same:], "big") ^ int.from_bytes(heads[b][same:], "big")
        winner, loser = (a, b) if heads[a] <= heads[b] else (b, a)
        known[loser] = length - (apart.bit_length() + 7) // 8
        return winner, loser

    for k in range(size):
        advance(k)
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if size > 1 else 0
    while heads[winner] is not None:
        yield winner, known[winner], heads[winner]
        advance(winner)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _merged(width: int, last: bool):
    """Merge runs into one that holds each suffix once; the last one's suffixes are left out."""

    def decoded(shared: np.ndarray, rest: bytes) -> Iterator[tuple[int, bytes]]:
        rest = pa.decompress(rest, width * len(shared) - int(shared.sum()), codec="zstd", asbytes=True)
        at = 0
        for same in shared.tolist():
            yield same, rest[at : at + width - same]
            at += width - same

    def run(table: pa.Table) -> pa.Table:
        pieces = pa.concat_arrays([x.flatten() for x in table["pieces"].chunks])
        shared = [x.values.to_numpy() for x in table["shared"]]
        runs = [decoded(*x) for x in zip(shared, table["rest"].to_pylist(), strict=True)]
        following = np.cumsum([0, *map(len, shared)]).tolist()  # the next piece of each run
        kept, lengths, found, rest = [], [], [], bytearray()
        for k, same, suffix in merge_runs(runs, width):
            piece = following[k]
            following[k] += 1
            if same == width:
                found += [kept[-1], piece]
            else:
                kept.append(piece)
                if not last:
                    lengths.append(same)
                    rest += suffix[same:]
        chosen = pa.array([] if last else kept, pa.int64())
        found = pieces.take(pa.array(list(dict.fromkeys(found)), pa.int64()))
        return _run(table["deal"][0].as_py(), np.array(lengths, np.int32), pieces.take(chosen), bytes(rest), found)

    return run


def _repeated(runs: DataFrame, width: int, fan_in: int) -> DataFrame:
    """The pieces that equal another one, from all runs."""
    found = runs.select("found")
    while (most := runs.groupBy("deal").count().agg(F.max("count")).first()[0] or 0) > 1:
        # Fewer sets than runs, so that every pass leaves fewer runs of a deal.
        sets = -(-most // fan_in)
        which = F.pmod(F.xxhash64("pieces"), F.lit(sets)).alias("set")
        columns = runs.select("deal", "shared", "pieces", "rest", which)
        runs = saved(columns.groupBy("deal", "set").applyInArrow(_merged(width, sets == 1), RUN), "merged-runs")
        found = found.unionByName(runs.select("found"))
    pieces = found.select(F.inline("found"))
    return saved(pieces.groupBy(*PLACE).agg(F.collect_set(F.struct("start", "size")).alias("runs")), "repeated-strings")


def _cut(length: int):
    """Drop the bytes that repeated strings cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop in text_slices(batch.column("text"), SLICE_BYTES):
                rows = batch.slice(begin, stop - begin)
                raw, bounds = byte_buffer(rows.column("text"))
                gone = within_runs(rows.column("repeated"), bounds, 0, length - 1)
                removed = np.diff(np.append(0, np.cumsum(gone))[bounds])
                opens = gone & ~np.append(False, gone[:-1])[: len(gone)]
                starts = bounds[:-1][bounds[:-1] < len(raw)]
                opens[starts] = gone[starts]  # a removed run never goes on from one text into the next
                spans = np.diff(np.append(0, np.cumsum(opens))[bounds])
                left, cuts = raw[~gone].tobytes(), np.append(0, np.cumsum(np.diff(bounds) - removed)).tolist()
                kept = pa.array([left[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())
                columns = [rows.column("doc_id"), pa.array(np.diff(bounds)), pa.array(removed), pa.array(spans), kept]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def _joined(texts: DataFrame, found: DataFrame, name: str, how: str = "left") -> DataFrame:
    """Add the runs found in each text as a column; only these are shuffled."""
    runs = F.coalesce("runs", F.array().cast(found.schema["runs"].dataType))
    return texts.join(found, PLACE, how).withColumn(name, runs).drop("runs")


def remove_repeated_spans(docs: DataFrame, length: int = 200, fan_in: int = 2000) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which begins elsewhere too.

    Texts are taken as UTF-8 bytes, null ones as empty.  Strings don't cross
    from one text to the next, may overlap, and are judged on the input, so all
    copies go.  Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and
    kept (the bytes left), a row per input row; rows that repeat a doc_id are
    texts of their own.  Other columns are ignored.  ``length`` is at least GRAM.
    About ``fan_in`` sorted runs, 2 or more, are merged in one task.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = placed(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "placed-texts")
    groups = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 8

    def again(rows: DataFrame, work: Callable[..., Iterator[pa.RecordBatch]], code: type = np.uint64) -> DataFrame:
        dealt = rows.drop("doc_id").mapInArrow(_each_slice(work, length, groups), ENTRIES)
        return places_again(dealt, code, work.__name__.strip("_"))

    marked = _joined(texts, again(texts, _marks, np.uint32), "marked", "inner")
    copies = again(marked, _copies)
    marked = _joined(marked, copies, "copied")
    strings = again(_joined(marked, again(marked, _partners), "partners", "inner"), _strings)
    ends = again(_joined(_joined(texts, strings, "strings", "inner"), copies, "copied"), _ends)
    pieces = copies.unionByName(ends).agg(F.sum(F.aggregate("runs.size", F.lit(0), lambda a, b: a + b))).first()[0] or 0
    sources = _joined(_joined(texts, copies, "copied"), ends, "ends").where("size(copied) + size(ends) > 0")
    runs = sources.drop("doc_id").mapInArrow(_each_slice(_runs, length, pieces // MERGED_SUFFIXES + 1), RUN)
    repeated = _repeated(saved(runs, "runs"), _width(length), fan_in)
    return _joined(texts, repeated, "repeated").select("doc_id", "text", "repeated").mapInArrow(
        _cut(length), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
