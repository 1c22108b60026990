"""Which of very many hashes occur more than once, and where.

A task answers that for its own texts first and sends each hash that it holds
once, so that a passage in very many texts makes one entry per slice of text.  The
entries are dealt out by hash, packed in arrays; only places of hits come back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.common import saved
from podium.llm.placed import PLACE
from podium.llm.shingles import mix

ENTRIES = "group long, codes binary, places binary, hits binary"
FOUND = "part int, row long, start int, size int"
RUN = np.dtype([("part", np.int32), ("row", np.int64), ("start", np.int32), ("size", np.int32)])


def _packed(places: np.ndarray) -> bytes:
    """Compress runs of words; neighbours differ little, so differences are stored, byte by byte."""
    if not len(places):
        return b""
    columns = []
    for name in RUN.names:
        steps = np.diff(places[name], prepend=places[name].dtype.type(0))
        columns.append(steps.view(np.uint8).reshape(len(steps), -1).T.tobytes())
    return len(places).to_bytes(4, "little") + pa.compress(b"".join(columns), codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    count = int.from_bytes(data[:4], "little") if data else 0
    places = np.zeros(count, RUN)
    if count:
        raw = np.frombuffer(pa.decompress(data[4:], RUN.itemsize * count, codec="zstd"), np.uint8)
        begin = 0
        for name in RUN.names:
            kind = RUN[name]
            end = begin + kind.itemsize * count
            steps = np.ascontiguousarray(raw[begin:end].reshape(-1, count).T).view(kind)[:, 0]
            places[name] = np.cumsum(steps, dtype=kind)
            begin = end
    return places


def _runs_of(starts: np.ndarray, part: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Join places that follow each other in one text."""
    runs = np.zeros(len(starts), RUN)
    runs["part"], runs["row"], runs["start"], runs["size"] = part, row, starts, 1
    if len(runs) < 2:
        return runs
    new = np.ones(len(runs), bool)
    new[1:] = (np.diff(starts) != 1) | (np.diff(row) != 0) | (np.diff(part) != 0)
    first = np.flatnonzero(new)
    joined = runs[first]
    joined["size"] = np.diff(np.append(first, len(runs)))
    return joined


def entries(hashes, indexed, starts, part, row, groups: int, kind: type) -> Iterator[pa.RecordBatch]:
    """Deal out the hashes of a slice; those that repeat within it are hits at once.

    A code keeps the hash's upper bits and, in its lowest one, whether it is an
    indexed one.  Arguments are in the order of the text.
    """
    order = np.argsort(hashes, kind="stable")
    first = np.ones(len(order), bool)
    first[1:] = hashes[order][1:] != hashes[order][:-1]
    begins = np.flatnonzero(first)
    sizes = np.diff(np.append(begins, len(order)))
    known = (sizes > 1) & np.logical_or.reduceat(indexed[order], begins)
    hit = np.zeros(len(order), bool)
    hit[order[np.repeat(known, sizes)]] = True
    sent = np.zeros(len(order), bool)
    sent[order[first | np.repeat(~known, sizes)]] = True
    marked = indexed | hit
    hits = _runs_of(starts[hit], part[hit], row[hit])
    del order, first
    at = np.flatnonzero(sent)
    bits = np.uint64(64 - 8 * np.dtype(kind).itemsize)
    codes = ((hashes[at] >> bits) & ~np.uint64(1) | marked[at]).astype(kind)
    group = mix(hashes[at] + np.uint64(1)) % np.uint64(groups)
    deal = np.argsort(group, kind="stable")
    at, codes, group = at[deal], codes[deal], group[deal]
    places = np.zeros(len(at), RUN)
    places["part"], places["row"], places["start"], places["size"] = part[at], row[at], starts[at], 1
    cuts = np.flatnonzero(np.diff(group)) + 1
    edges = [0, *cuts.tolist(), len(at)]
    rows = [
        (int(group[a]), codes[a:b].tobytes(), _packed(places[a:b]), b"") for a, b in zip(edges, edges[1:], strict=False)
    ]
    if len(hits):
        rows.append((int(row[0]) % groups, b"", b"", _packed(hits)))
    columns = [pa.array(x, k) for x, k in zip(zip(*rows, strict=True), [pa.int64()] + [pa.binary()] * 3, strict=True)]
    yield pa.RecordBatch.from_arrays(columns, names=["group", "codes", "places", "hits"])


def _compared(kind: type):
    """The places of hashes that occur again, at least once as an indexed one."""

    def run(table: pa.Table) -> pa.Table:
        codes = [np.frombuffer(x, kind) for x in table["codes"].to_pylist()]
        ends = np.cumsum([len(x) for x in codes])
        codes = np.concatenate(codes)
        order = np.argsort(codes, kind="stable")  # an indexed one follows the others with its hash
        same = codes[order] >> kind(1)
        first = np.ones(len(order), bool)
        first[1:] = same[1:] != same[:-1]
        begins = np.flatnonzero(first)
        last = np.append(begins[1:], len(order)) - 1
        repeated = (last > begins) & (codes[order[last]] & kind(1)).astype(bool) if len(order) else first
        hit = np.zeros(len(order), bool)
        hit[order[np.repeat(repeated, last - begins + 1)]] = True
        found = []
        for k, (end, places) in enumerate(zip(ends, table["places"], strict=True)):
            own = hit[(ends[k - 1] if k else 0) : end]
            if own.any():
                x = _unpacked(places.as_py())[own]
                found.append(_runs_of(x["start"], x["part"], x["row"]))
        found += [_unpacked(x) for x in table["hits"].to_pylist() if x]
        runs = np.concatenate(found) if found else np.zeros(0, RUN)
        return pa.table({name: np.ascontiguousarray(runs[name]) for name in RUN.names})

    return run


def places_again(dealt: DataFrame, kind: type, name: str) -> DataFrame:
    """Runs of hits of each text, in one row for each."""
    hits = dealt.groupBy("group").applyInArrow(_compared(kind), FOUND)
    return saved(hits.groupBy(*PLACE).agg(F.collect_list(F.struct("start", "size")).alias("runs")), name)


def within_runs(runs: pa.Array, firsts: np.ndarray, before: int, after: int) -> np.ndarray:
    """For every word, whether it lies in one of its text's runs, each made longer on both sides."""
    edges = np.zeros(firsts[-1] + 1, np.int32)
    counts = np.diff(runs.offsets.to_numpy())
    texts = np.repeat(np.arange(len(runs)), counts)
    starts, sizes = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in runs.flatten().flatten())
    np.add.at(edges, firsts[texts] + np.maximum(starts - before, 0), 1)
    np.add.at(edges, np.minimum(firsts[texts] + starts + sizes + after, firsts[texts + 1]), -1)
    return np.cumsum(edges[:-1]) > 0
