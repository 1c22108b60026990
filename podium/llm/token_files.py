"""Token ids of a corpus in wavelet matrices, one compressed file per shard.

A wavelet matrix stores a sequence of numbers bit by bit: the first plane has
the highest bit of every id, then ids with a 0 there move before those with a 1
and the next plane has their second bit, and so on.  Counts of the ones before
every block of a plane make ranks quick, and with them the ids at any place, how
often an id occurs before a place, and where it occurs are found without
unpacking the rest.

The files are Parquet files with one row, the planes in a binary column, so that
Spark's writers commit each file once however often a task is retried, in every
store that Spark can use.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.common import freeing, saved
from podium.llm.shingles import text_slices
from podium.llm.tokens import TEXT_BYTES, PieceEncoder
from podium.sources.storage import new_work_folder, ship_package

#: A shard ends with the document that brings it to so many ids.
SHARD_TOKENS = 2_000_000
BLOCK = 512  # bits between stored ranks


class WaveletMatrix:
    """Access, rank and select on a sequence of numbers of ``bits`` bits."""

    def __init__(self, planes: np.ndarray, length: int) -> None:
        self.planes, self.length = planes, length
        ones = np.bitwise_count(planes).reshape(len(planes), -1, BLOCK // 8).sum(axis=2, dtype=np.int64)
        self.ranks = np.pad(np.cumsum(ones, axis=1), ((0, 0), (1, 0)))
        self.zeros = length - self.ranks[:, -1]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        size = -(-len(ids) // BLOCK) * BLOCK // 8
        planes = np.zeros((bits, size), np.uint8)
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for plane in range(bits):
            ones = (ids >> (bits - 1 - plane)) & 1 == 1
            packed = np.packbits(ones)
            planes[plane, : len(packed)] = packed
            ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
        return cls(planes, len(ids))

    @classmethod
    def from_bytes(cls, data: bytes, length: int, bits: int) -> WaveletMatrix:
        return cls(np.frombuffer(data, np.uint8).reshape(bits, -1), length)

    def to_bytes(self) -> bytes:
        return self.planes.tobytes()

    def _ones_before(self, plane: int, place: int) -> int:
        block, rest = divmod(place, BLOCK)
        head = self.planes[plane, block * BLOCK // 8 : -(-place // 8)]
        total = int(self.ranks[plane, block]) + int(np.bitwise_count(head).sum())
        return total - int(head[-1] & (0xFF >> rest % 8)).bit_count() if rest % 8 else total

    def __getitem__(self, place: int) -> int:
        value = 0
        for plane in range(len(self.planes)):
            before = self._ones_before(plane, place)
            one = int(self.planes[plane, place // 8]) >> (7 - place % 8) & 1
            place = int(self.zeros[plane]) + before if one else place - before
            value = 2 * value + one
        return value

    def _run(self, value: int, place: int) -> tuple[int, int]:
        """Where the value's ids lie after the last plane: their begin, and the end of those before ``place``."""
        begin = 0
        for plane in range(len(self.planes)):
            ones = self._ones_before(plane, begin), self._ones_before(plane, place)
            if value >> (len(self.planes) - 1 - plane) & 1:
                begin, place = (int(self.zeros[plane]) + x for x in ones)
            else:
                begin, place = begin - ones[0], place - ones[1]
        return begin, place

    def rank(self, value: int, place: int | None = None) -> int:
        """How often the value occurs before a place, or in all."""
        begin, end = self._run(value, self.length if place is None else place)
        return end - begin

    def select(self, value: int, k: int) -> int:
        """The place of the value's occurrence number k, from 0."""
        begin, end = self._run(value, self.length)
        if not 0 <= k < end - begin:
            raise IndexError(k)
        place = begin + k
        for plane in range(len(self.planes) - 1, -1, -1):
            one = value >> (len(self.planes) - 1 - plane) & 1
            wanted = place - int(self.zeros[plane]) if one else place
            low, high = 0, self.length  # the last place with so many equal bits before it
            while low < high:
                middle = (low + high + 1) // 2
                ones = self._ones_before(plane, middle)
                low, high = (middle, high) if (ones if one else middle - ones) <= wanted else (low, middle - 1)
            place = low
        return place

    def unpack(self) -> np.ndarray:
        """All numbers in order."""
        values = np.zeros(self.length, np.uint32)
        for plane in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[plane], count=self.length).astype(bool)
            zeros = int(self.zeros[plane])
            merged = np.empty_like(values)
            merged[np.flatnonzero(~ones)] = values[:zeros]
            merged[np.flatnonzero(ones)] = values[zeros:] | np.uint32(1 << (len(self.planes) - 1 - plane))
            values = merged
        return values


def _shards(tokenizer: str, end_id: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = PieceEncoder(tokenizer).encode
        docs: list[pa.Array] = []
        ids: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        waiting = shard = 0

        def written() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(ids), bits)
            own = np.concatenate(lengths)
            columns = [
                pa.array([shard]),
                pa.array([matrix.length]),
                pa.ListArray.from_arrays([0, len(own)], pa.concat_arrays(docs)),
                pa.ListArray.from_arrays([0, len(own)], pa.array(own)),
                pa.array([matrix.to_bytes()], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["shard", "n_tokens", "doc_ids", "lengths", "planes"])

        for batch in batches:
            for start, stop in text_slices(batch.column(1), TEXT_BYTES):
                found, bounds = encode(batch.column(1).slice(start, stop - start))
                found = np.insert(found, bounds[1:], end_id).astype(np.uint32)
                bounds = bounds + np.arange(len(bounds))
                row = 0
                while row < stop - start:
                    last = min(int(np.searchsorted(bounds, bounds[row] + SHARD_TOKENS - waiting)), stop - start)
                    ids.append(found[bounds[row] : bounds[last]])
                    docs.append(batch.column(0).slice(start + row, last - row))
                    lengths.append(np.diff(bounds[row : last + 1]))
                    waiting, row = waiting + len(ids[-1]), last
                    if waiting >= SHARD_TOKENS:
                        yield written()
                        shard, waiting = shard + 1, 0
                        docs.clear(), ids.clear(), lengths.clear()
        if waiting:
            yield written()

    return run


def write_token_files(docs: DataFrame, tokenizer: str, folder: str | None = None, end_id: int = 2, bits: int = 16) -> str:
    """Encode all texts and write their ids in ascending order of doc_id; returns the folder.

    ``tokenizer`` is the path of a file of the tokenizers library, the same on
    every machine; its ids and ``end_id``, which ends every document, must have
    at most ``bits`` bits.  Null and empty texts have only the end id.  Null
    doc_ids come first, and rows that repeat a doc_id lie side by side.

    Files part-* hold a row per shard: part and shard give their order, doc_ids
    and lengths their documents, and planes the wavelet matrix.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or new_work_folder(spark, "tokens")
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"shard long, n_tokens long, doc_ids array<{kind}>, lengths array<long>, planes binary"
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(freeing(_shards(tokenizer, end_id, bits)), schema)
    shards = shards.withColumn("part", F.spark_partition_id())
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(folder)
    return folder


def _documents(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                first, length, docs, lengths, planes = (batch.column(k).slice(row, 1) for k in range(5))
                ids = WaveletMatrix.from_bytes(planes[0].as_buffer(), length[0].as_py(), bits).unpack().astype("<u4")
                ends = np.cumsum(lengths.flatten().to_numpy())
                begins = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                columns = [docs.flatten(), pa.array(first[0].as_py() + begins), lengths.flatten(), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return run


def read_documents(shards: DataFrame, bits: int = 16) -> DataFrame:
    """What the token files hold: doc_id, start, n_tokens and ids_crc32 of every document.

    ``shards`` is the written folder as a DataFrame.  ``start`` counts the ids of
    all documents before, n_tokens includes the end id, and ids_crc32 is the
    checksum of the document's ids as little-endian unsigned 32-bit integers.
    """
    ship_package(shards.sparkSession)
    counts = shards.select("part", "shard", "n_tokens")
    # Only a number for each written part reaches the driver.
    totals = sorted(counts.groupBy("part").agg(F.sum("n_tokens")).collect())
    sums = np.cumsum([0] + [total for _, total in totals]).tolist()
    parts = shards.sparkSession.createDataFrame(
        [(part, before) for (part, _), before in zip(totals, sums, strict=False)], "part int, before long"
    )
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    starts = counts.select("part", "shard", inside.alias("inside")).join(parts, "part")
    starts = saved(starts.select("part", "shard", (F.col("before") + F.col("inside")).alias("first")), "shard-starts")
    placed = shards.join(starts, ["part", "shard"]).select("first", "n_tokens", "doc_ids", "lengths", "planes")
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    return placed.mapInArrow(_documents(bits), f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
