"""Removal of lines that many documents share, by levelled sorted runs of line hashes.

A run is a Parquet table of line hashes, sorted, with the number of documents
that hold each line and the largest doc_id among them.  Documents are taken in
batches, those with the largest ids first.  Each batch is anti-joined with the
runs: lines that already count as repeated, whose keeper can no longer change,
fall out, and what remains is added as a run of its own.  When a level holds
FAN_OUT runs they are merged into one run of the next level, so there are only
a few runs to search however many batches came before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.common import ascii_lower, only_result, saved
from podium.llm.placed import PLACE, placed_rows

BLANKS = " \t\n\x0b\f\r"
FAN_OUT = 4
HASH = ["hash", "hash2"]


def line_key(line: Column) -> Column:
    """What makes two lines the same: their text without outer blanks or the case of A-Z."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("hash"), F.xxhash64(F.lit("second"), key).alias("hash2")]


class LineRuns:
    """Counts of the lines of all batches added so far, in levelled sorted runs."""

    def __init__(self, min_docs: int) -> None:
        self.min_docs = min_docs
        self.levels: list[list[DataFrame]] = [[]]

    def lines(self) -> DataFrame | None:
        """Every line hash with its document count and largest doc_id, over all runs."""
        runs = [run for level in self.levels for run in level]
        if not runs:
            return None
        return _summed(reduce(DataFrame.unionByName, runs))

    def repeated(self) -> DataFrame | None:
        lines = self.lines()
        return None if lines is None else lines.where(F.col("n_docs") >= self.min_docs)

    def add(self, batch: DataFrame) -> None:
        """Add a batch's line counts, but for lines that earlier batches settled.

        Batches must come in descending order of doc_id.
        """
        settled = self.repeated()
        if settled is not None:
            batch = batch.join(settled.select(*HASH), HASH, "left_anti")
        self.levels[0].append(_run(batch))
        for level, runs in enumerate(self.levels):
            if len(runs) < FAN_OUT:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(_run(_summed(reduce(DataFrame.unionByName, runs))))
            runs.clear()


def _summed(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*HASH).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))


def _run(lines: DataFrame) -> DataFrame:
    return saved(lines.sortWithinPartitions(*HASH), "line-run")


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4
) -> DataFrame:
    """Drop lines that many documents hold, except from the last document with them.

    A line counts by its key (see line_key).  Keys of at least ``min_chars``
    characters that at least ``min_docs`` documents hold lose all their lines,
    except in the document with the largest doc_id that holds the key, which
    keeps every one.  The other lines stay as they are, joined by a line break.

    Returns the input with the new text and with n_lines (before dropping) and
    n_dropped, which replace input columns of these names.  A null or empty text
    counts as one empty line and becomes an empty text.  Rows that repeat both
    doc_id and text count as one document, other rows as one each; all rows with
    the largest doc_id keep the line, and a null doc_id comes before all others.
    """
    # Rows stay in a placed copy; only line hashes and the numbers of dropped lines are shuffled.
    rows = placed_rows(docs, "documents")
    dropped = only_result(docs.sparkSession, lambda: _dropped_lines(rows, min_chars, min_docs, batches), "dropped-lines")
    rows = rows.join(dropped, PLACE, "left")
    rows = rows.select(F.col("doc").alias("row"), "dropped", F.split(F.coalesce("doc.text", F.lit("")), "\n", -1).alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    text = F.array_join(F.transform(left, lambda k: F.get("lines", k)), "\n")
    return rows.select(
        F.col("row")
        .withField("text", F.when(F.col("dropped").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(text))
        .withField("n_lines", F.size("lines").cast("long"))
        .withField("n_dropped", F.coalesce(F.size("dropped"), F.lit(0)).cast("long"))
        .alias("row")
    ).select("row.*")


def _dropped_lines(rows: DataFrame, min_chars: int, min_docs: int, batches: int) -> DataFrame:
    """The numbers of the lines that go, for each placed row that loses any."""
    doc = F.coalesce(F.col("doc.doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc")
    lines = F.split(F.coalesce("doc.text", F.lit("")), "\n", -1)
    found = rows.select(*PLACE, doc, F.xxhash64("doc.text").alias("text_hash"), F.posexplode(F.transform(lines, line_key)).alias("line_no", "key"))
    found = found.where(F.char_length("key") >= min_chars)
    found = saved(found.select(*PLACE, "doc", "text_hash", "line_no", *_hashes(F.col("key"))), "long-lines")

    cuts = rows.select(doc).agg(F.percentile_approx("doc", [k / batches for k in range(1, batches + 1)]))
    cuts = sorted(set(cuts.first()[0] or []), reverse=True)[1:]
    batch = sum((F.when(F.col("doc") <= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    held = found.select(batch.alias("batch"), "doc", "text_hash", *HASH).distinct()
    counts = held.groupBy("batch", *HASH).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc").alias("last_doc"))
    counts = saved(counts, "line-counts")
    runs = LineRuns(min_docs)
    for k in range(len(cuts) + 1):
        runs.add(counts.where(F.col("batch") == k).drop("batch"))
    repeated = saved(runs.repeated(), "repeated-lines")
    gone = found.join(repeated, HASH).where("doc <> last_doc")
    return gone.groupBy(*PLACE).agg(F.collect_set("line_no").alias("dropped"))
