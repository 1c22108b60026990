"""Connected components of a graph given as links, by union-find.

Each task first groups the links it holds with union-find, which leaves one
link per node.  Star steps then join the groups of different tasks: a node's
larger neighbours are linked to its smallest one, then its smaller neighbours
are, until every node is linked to the smallest of its component.  Links that fit
in one task need no star step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.common import saved
from podium.sources.storage import ship_package


#: Links in a task, on average; also the most that union-find takes at once.
TASK_LINKS = 1_000_000


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= TASK_LINKS:
            yield pa.concat_batches(waiting)
            waiting = []
    if waiting:
        yield pa.concat_batches(waiting)


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's links by one from every node to the smallest of its group."""
    for batch in _gathered(batches):
        nodes, ends = np.unique(
            np.concatenate([batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1)]), return_inverse=True
        )
        parent = list(range(len(nodes)))

        def root(x: int, parent: list[int] = parent) -> int:
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        half = len(ends) // 2
        for a, b in zip(ends[:half].tolist(), ends[half:].tolist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        roots = np.array([root(x) for x in range(len(nodes))], np.int64)
        far = roots != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[far]), pa.array(nodes[roots[far]])], names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link to another one.

    ``links`` has two integer columns; order, repeats and links of a node with
    itself don't matter.  Returns node and component, the smallest node that
    links lead to.  Without links the result is empty.
    """
    ship_package(links.sparkSession)
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns)
    links = links.select(a.alias("a"), b.alias("b")).where("a <> b")
    links = saved(links, "links")
    tasks = links.count() // TASK_LINKS + 1

    def step(df: DataFrame, name: str) -> DataFrame:
        return saved(df.coalesce(tasks), name)

    links = step(links.coalesce(tasks).mapInArrow(_union_find, "a long, b long").distinct(), "joined-links")
    while True:
        # Links run from the larger node to the smaller.  Done when no node has two and no centre has one itself.
        centres = links.select(F.col("b").alias("a")).distinct()
        twice = links.groupBy("a").count().where("count > 1").select("a")
        if twice.unionByName(links.join(centres, "a", "left_semi").select("a")).coalesce(tasks).isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                centres.select(F.col("a").alias("node"), F.col("a").alias("component"))
            )
        ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = step(ways.groupBy("a").agg(F.min("b").alias("least")), "least")
        least = least.select("a", F.least("a", "least").alias("least"))
        large = ways.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = step(large.distinct(), "large-stars")
        lowest = step(large.groupBy("a").agg(F.min("b").alias("lowest")), "lowest")
        small = large.join(lowest, "a")
        small = small.where("b <> lowest").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
        links = step(small.unionByName(lowest.select("a", F.col("lowest").alias("b"))).distinct(), "small-stars")
