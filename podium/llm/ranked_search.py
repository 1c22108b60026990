"""The best documents for each of many texts, by the terms they share, rarest terms first.

The index lists, for every term that an item uses, the documents with it.  All
lists of a document stay in one part of the index, so each task scores its own
documents and only the best few of a task are compared with those of others.

Terms are taken in rounds, the rarest first, and each document met gets an
accumulator for its score.  A term can add no more than its weight times its
largest impact.  When all terms still to come can't lift a new document above the
item's limit-th best score so far, no accumulators are made any more.  Those that
can still get there are then completed exactly, with all other terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.common import saved
from podium.llm.placed import placed
from podium.llm.shingles import byte_buffer, text_slices
from podium.llm.words import LOWER_CODES, RunHashes, find_words
from podium.sources.storage import ship_package

#: ASCII characters other than letters and digits.
SEPARATORS = np.arange(256) < 128
SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
#: Terms of items searched at once; bounds what is broadcast.
BLOCK_TERMS = 1_000_000
#: The first round takes about so many postings for each result wanted; each further one ends with GROWTH times as many.
FIRST, GROWTH = 64, 4


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each text and how often they occur; term 0 stands for the text itself."""
    for batch in batches:
        for begin, stop in text_slices(batch.column(1)):
            part = batch.slice(begin, stop - begin)
            raw, bounds = byte_buffer(part.column(1))
            own, starts, ends = find_words(raw, bounds, SEPARATORS)
            hashes = RunHashes(LOWER_CODES[raw]).between(starts, ends)
            order = np.lexsort((hashes, own))
            own, hashes = own[order], hashes[order]
            first = np.ones(len(own), bool)
            first[1:] = (own[1:] != own[:-1]) | (hashes[1:] != hashes[:-1])
            at = np.flatnonzero(first)
            counts, sizes = np.diff(np.append(at, len(own))), np.bincount(own, minlength=len(part))
            texts = np.concatenate([np.arange(len(part)), own[at]])
            columns = [
                part.column(0).take(pa.array(texts)),
                pa.array(np.concatenate([np.zeros(len(part), np.int64), hashes[at].view(np.int64)])),
                pa.array(np.concatenate([np.zeros(len(part), np.int64), counts])),
                pa.array(sizes[texts]),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "term", "tf", "n"])


def _best(scores: DataFrame, limit: int, *order) -> DataFrame:
    """The first rows of each item, with their rank; each task passes on no more than it can have there."""
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), *order))
    return scores.withColumn("rank", rank).where(F.col("rank") <= limit)


def rank_documents(docs: DataFrame, items: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` documents with the highest scores above 0 for the text of each item.

    Terms are runs of letters and digits, without regard to the case of A-Z; all
    characters beyond ASCII count as letters.  A document's score adds, for each
    different term of the item, the term's weight (the rarer, the more) times an
    impact that grows with its occurrences and shrinks with the text's length.
    Returns item_id, rank (from 1), doc_id and score; equal scores come in
    ascending order of doc_id.  Rows that repeat a doc_id are texts of their own,
    rows that repeat an item_id one item.  Rows without an id are left out, and
    null texts have no terms.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = items.schema["item_id"].dataType.simpleString()
    terms = items.where("item_id IS NOT NULL").select("item_id", "text")
    terms = terms.mapInArrow(_terms, f"item_id {kind}, term long, tf long, n long")
    terms = saved(terms.where("term <> 0").select("item_id", "term").distinct(), "item-terms")
    blocks = terms.count() // BLOCK_TERMS + 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_ranked(docs, terms.where(block == k), limit) for k in range(blocks)]
    return reduce(DataFrame.unionByName, found).select("item_id", "rank", "doc_id", "score")


def _index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (part, row, term, tf, n) of the terms, and one of term 0 with the doc_id for every text."""
    rows = docs.where("doc_id IS NOT NULL").select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    rows = rows.select(F.struct("row", "doc_id").alias("row"), "text")
    postings = rows.mapInArrow(_terms, f"row {rows.schema['row'].dataType.simpleString()}, term long, tf long, n long")
    wanted = terms.select("term").distinct().unionByName(terms.sparkSession.range(1).select(F.col("id").alias("term")))
    doc_id = F.when(F.col("term") == 0, F.col("row.doc_id")).alias("doc_id")
    postings = postings.join(F.broadcast(wanted), "term")
    return placed(postings.select("row.row", "term", F.col("tf").cast("int"), F.col("n").cast("int"), doc_id), "index", "term")


def _ranked(docs: DataFrame, terms: DataFrame, limit: int) -> DataFrame:
    index = _index(docs, terms)
    texts = index.where("term = 0")
    n_docs, n_terms = texts.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    length = f"(50 + (50 * bigint(n) * {n_docs}L) div {max(n_terms, 1)}L)"
    impact = F.expr(f"(1000000000L * tf) div (1000L * tf + 20 * {length})")
    postings = index.where("term <> 0").withColumn("impact", impact)

    known = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.max("impact").alias("top"))
    weight = F.floor(1000 * F.log((2 * F.lit(float(n_docs)) + 2) / (2 * F.col("df") + 1))).alias("weight")
    weights = terms.join(known, "term").select("item_id", "term", "df", "top", weight).where("weight > 0")
    rarest = Window.partitionBy("item_id").orderBy("df", "term")
    step = F.ceil(F.log(F.sum("df").over(rarest) / (limit * FIRST)) / F.log(F.lit(GROWTH)))
    weights = weights.withColumn("step", F.greatest(step, F.lit(0)).cast("int"))
    weights = saved(weights.withColumn("bound", F.col("weight") * F.col("top")).drop("df", "top"), "weights")
    steps, n_items = weights.agg(F.coalesce(F.max("step"), F.lit(0)) + 1, F.count_distinct("item_id")).first()

    def scored(chosen: DataFrame) -> DataFrame:
        """Accumulators of the chosen terms; nothing moves, as a part has all postings of its documents."""
        scores = postings.join(F.broadcast(chosen.select("item_id", "term", "weight")), "term")
        return scores.groupBy("part", "row", "item_id").agg(F.sum(F.col("weight") * F.col("impact")).alias("score"))

    closed = None
    left = weights
    for step in range(steps):
        rest = left.groupBy("item_id").agg(F.sum(F.when(F.col("step") > step, F.col("bound")).otherwise(0)).alias("rest"))
        best = _best(scored(left.where(F.col("step") <= step)), limit).groupBy("item_id")
        best = best.agg(F.when(F.count(F.lit(1)) == limit, F.min("score")).alias("least"))
        state = rest.join(best, "item_id", "left").select("item_id", "rest", F.coalesce("least", F.lit(0)).alias("least"))
        done = saved(state.where("rest < least OR rest = 0").withColumn("last", F.lit(step)), "closed-items")
        closed = done if closed is None else closed.unionByName(done)
        if closed.count() == n_items:
            break
        left = weights.join(F.broadcast(closed), "item_id", "left_anti")

    weights = saved(weights.join(F.broadcast(closed), "item_id"), "closed-weights")
    partial = scored(weights.where("step <= last")).join(F.broadcast(closed), "item_id")
    partial = saved(partial.where("score + rest >= least").select("part", "row", "item_id", "score"), "accumulators")
    later = weights.where("step > last").select("item_id", "term", "weight")
    wanted = partial.drop("score").join(F.broadcast(later), "item_id").hint("shuffle_hash")
    more = postings.join(wanted, ["part", "row", "term"])
    more = more.select("part", "row", "item_id", (F.col("weight") * F.col("impact")).alias("score"))
    scores = partial.unionByName(more).groupBy("part", "row", "item_id").agg(F.sum("score").alias("score"))
    named = texts.select("part", "row", "doc_id").join(scores, ["part", "row"])
    return _best(named, limit, "doc_id", "part", "row")
