"""Nearest neighbours by inner product, with multi-index hashing of binary codes.

Vectors become 64-bit codes: the signs of their principal components after a
rotation learned on a sample, so that near vectors differ in few bits.  A code
is cut into eight substrings, each with an index of its own.  Two codes within a
Hamming radius differ by an eighth of it or less in one substring at least, so
the indexes together retrieve every code within the radius.  These candidates
are ranked by their real inner products.

The radius is measured on the sample: it covers the true neighbours of sampled
vectors.  Queries and vectors meet in blocks of bounded size.  A query that
retrieves too few vectors of a block searches it again within larger radii.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.common import saved
from podium.sources.storage import ship_package

BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048
SUBSTRINGS = 8
_values = np.arange(256, dtype=np.uint8)
DISTANCES = np.bitwise_count(_values[:, None] ^ _values[None])


@dataclass
class BinaryCodes:
    """A learned projection to codes, and the radius to search within."""

    longest: float  # no vector has a larger norm
    centre: np.ndarray
    projection: np.ndarray
    radius: int = 64

    def encode(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """A line of eight bytes per vector.

        Vectors get one more coordinate that brings them all to the same norm;
        then the order of angles to a query is that of inner products.
        """
        short = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0)) * (not queries)
        signs = (np.column_stack([vectors, short]) - self.centre) @ self.projection > 0
        return np.packbits(np.pad(signs, ((0, 0), (0, 64 - signs.shape[1]))), axis=1)


def learn_codes(sample: np.ndarray, longest: float, neighbours: int, rounds: int = 30) -> BinaryCodes:
    """Fit the rotation by iterative quantisation, and the radius by exact search within the sample."""
    random = np.random.default_rng(3)
    short = np.sqrt(np.maximum(longest**2 - (sample**2).sum(axis=1), 0))
    full = np.column_stack([sample, short])
    centre = full.mean(axis=0)
    _, axes = np.linalg.eigh(np.cov((full - centre).T))
    axes = axes[:, ::-1][:, :64]
    parts = (full - centre) @ axes
    rotation = np.linalg.qr(random.normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(parts.T @ np.where(parts @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    codes = BinaryCodes(longest, centre, axes @ rotation)
    queries = random.permutation(len(sample))[:500]
    scores = sample[queries] @ sample.T
    scores[np.arange(len(queries)), queries] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, : min(neighbours, len(sample) - 1)]
    if nearest.size:
        own, found = codes.encode(sample[queries], queries=True), codes.encode(sample)[nearest]
        apart = np.bitwise_count(own[:, None] ^ found).sum(axis=2)
        codes.radius = int(np.percentile(apart, 99, method="higher"))
    return codes


def within_radius(queries: np.ndarray, codes: np.ndarray, radius: int) -> np.ndarray:
    """Which codes are within the radius of each query's code, by multi-index hashing."""
    found = np.zeros((len(queries), -(-len(codes) // 8)), np.uint8)
    for k in range(SUBSTRINGS):
        near = DISTANCES <= radius // SUBSTRINGS
        reached = np.packbits(near[:, codes[:, k]], axis=1)  # for every value of the substring
        found |= reached[queries[:, k]]
    found = np.unpackbits(found, axis=1, count=len(codes)).astype(bool)
    numbers = codes.copy().view(np.uint64)[:, 0]
    return found & (np.bitwise_count(queries.copy().view(np.uint64) ^ numbers) <= radius)


def retrieve(queries: np.ndarray, codes: np.ndarray, radius: int, others: np.ndarray, wanted: int) -> np.ndarray:
    """Which codes each query retrieves: those within the radius, or within the next larger one that gives enough.

    ``others`` says which codes a query may find.  Enough are ``wanted`` of them, or all if there are fewer.
    """
    found = within_radius(queries, codes, radius) & others
    enough = np.minimum(others.sum(axis=1), wanted)
    while len(short := np.flatnonzero(found.sum(axis=1) < enough)):
        radius += 2
        found[short] = within_radius(queries[short], codes, radius) & others[short]
    return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _search(codes: BinaryCodes, neighbours: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if len(vectors) and len(queries):
            ids, x = vectors["vec_id"].to_numpy(), _matrix(vectors["vector"])
            own, q = queries["vec_id"].to_numpy(), _matrix(queries["vector"])
            coded = codes.encode(x)
            for begin in range(0, len(q), 256):
                part = slice(begin, begin + 256)
                found = retrieve(codes.encode(q[part], queries=True), coded, codes.radius, own[part, None] != ids, neighbours)
                scores = np.full(found.shape, -np.inf)
                for k, near in enumerate(found):
                    scores[k, near] = x[near] @ q[begin + k]
                last = np.partition(scores, -min(neighbours, len(x)), axis=1)[:, -min(neighbours, len(x))]
                # Equal vectors must tie exactly, so the final scores are summed in one fixed order.
                row, at = np.nonzero((scores >= last[:, None] - 1e-9) & np.isfinite(scores))
                exact = np.einsum("ij,ij->i", q[part][row], x[at])
                order = np.lexsort((ids[at], -exact, row))
                row, at, exact = row[order], at[order], exact[order]
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                for column, values in zip(columns, (own[part][row], ids[at], exact), strict=True):
                    column.append(values[rank < neighbours])
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, columns), strict=True)))

    return run


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, neighbours: int = 20, sample: int = 4000
) -> DataFrame:
    """The ``neighbours`` vectors with the largest inner product for each query.

    Both tables have vec_id and embedding; a query never finds the row with its
    own vec_id.  Returns query_id, rank from 1, vec_id and score, nearest first
    and ties by the smaller vec_id.  The codes are fitted to at most ``sample``
    vectors; all vectors are indexed.  About one neighbour in a hundred is missed
    for another, but a query gets fewer than ``neighbours`` only if there are no more vectors.

    Null vectors, null ids, vectors of zeros and those with null or non-finite
    components take no part, nor do vectors shorter or longer than the sample's.
    Repeated rows with equal ids are found as often as they occur.
    """
    ship_package(vectors.sparkSession)
    vector = F.col("embedding").cast("array<double>").alias("vector")
    usable = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), vector).where(_usable(F.col("vector")))
    asked = queries.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), vector).where(_usable(F.col("vector")))
    result = "query_id long, vec_id long, score double"
    fitted = usable.orderBy(F.xxhash64("vec_id")).limit(sample).toPandas()["vector"]
    size = int(fitted.map(len).mode()[0]) if len(fitted) else 0
    usable, asked = (x.where(F.size("vector") == size) for x in (usable, asked))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    count, longest = usable.agg(F.count(F.lit(1)), F.max(norm)).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], result).selectExpr("query_id", "1 AS rank", "vec_id", "score")
    codes = learn_codes(np.stack([x for x in fitted if len(x) == size]).astype(float), longest, neighbours)

    blocks, parts = -(-count // BLOCK_VECTORS), max(1, -(-asked.count() // BLOCK_QUERIES))

    def dealt(groups: int) -> Column:
        return F.pmod(F.xxhash64(F.lit("block"), "vec_id"), F.lit(groups)).cast("int")

    def every(groups: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))

    left = usable.withColumn("block", dealt(blocks)).withColumn("part", every(parts)).groupBy("block", "part")
    right = asked.withColumn("part", dealt(parts)).withColumn("block", every(blocks)).groupBy("block", "part")
    found = saved(left.cogroup(right).applyInArrow(_search(codes, neighbours), result), "neighbours")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(
        F.col("rank") <= neighbours
    )
