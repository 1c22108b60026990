"""Changelogs as timelines: from when to when a revision holds, and which one held at a moment.

A group may hold most of a changelog, so its revisions are cut into ranges of time.
Only within a range are they put in order; what a range needs from its neighbours
is one instant, found from a summary with a row per group and range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.text import quote_name

#: Seconds of a timeline that are put in order together.
RANGE_SECONDS = 6 * 3600


def join_null_safe(left: DataFrame, right: DataFrame, names: Sequence[str], how: str = "inner") -> DataFrame:
    """Join with one copy of the key columns, where NULL equals NULL."""
    keyed = right.withColumnsRenamed({n: f"_right_{n}" for n in names})
    same = (left[quote_name(n)].eqNullSafe(keyed[quote_name(f"_right_{n}")]) for n in names)
    joined = left.join(keyed, reduce(Column.__and__, same), how)
    return joined.drop(*[f"_right_{n}" for n in names])


def _reach(stamp: str) -> Column:
    return F.floor(F.unix_micros(F.col(quote_name(stamp))) / (RANGE_SECONDS * 1_000_000))


def validity_intervals(updates: DataFrame, keys: Sequence[str], stamp: str) -> DataFrame:
    """Each different update with valid_from, its stamp, and valid_to, its group's next later stamp.

    The latest updates of a group have no valid_to.  Updates of a group with the
    same stamp all stay and share an interval.
    """
    updates = updates.distinct().withColumn("_reach", _reach(stamp))
    ranges = updates.groupBy(*keys, "_reach").agg(F.min(stamp).alias("_first"))
    later_ranges = Window.partitionBy(*keys).orderBy(F.desc("_reach")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_carried", F.min("_first").over(later_ranges)).drop("_first")
    later = Window.partitionBy(*keys, "_reach").orderBy(F.desc(F.unix_micros(stamp)))
    updates = updates.withColumn("_next", F.min(stamp).over(later.rangeBetween(Window.unboundedPreceding, -1)))
    joined = join_null_safe(updates, ranges, [*keys, "_reach"])
    joined = joined.withColumn("valid_to", F.coalesce("_next", "_carried")).withColumnRenamed(stamp, "valid_from")
    return joined.drop("_reach", "_next", "_carried")


def join_as_of(rows: DataFrame, updates: DataFrame, keys: Sequence[str], at: str, stamp: str) -> DataFrame:
    """Each row with the update of its group that held at the time ``at``: the one with the latest stamp up to it.

    Rows without one keep NULLs in the columns of ``updates``.  Different updates
    with that stamp each give a row, repeated ones don't.  NULL keys equal NULL.
    """
    updates = updates.distinct()
    stamps = updates.select(*keys, F.col(stamp).alias("_stamp")).distinct().withColumn("_time", F.col("_stamp"))
    payload = F.struct(*[quote_name(c) for c in rows.columns]).alias("_row")
    events = rows.select(*keys, F.col(at).alias("_time"), payload).unionByName(stamps, allowMissingColumns=True)
    events = events.withColumn("_reach", _reach("_time"))

    ranges = events.groupBy(*keys, "_reach").agg(F.max("_stamp").alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_reach").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_carried", F.max("_last").over(before)).drop("_last")
    # At one instant updates come before rows.
    upto = Window.partitionBy(*keys, "_reach").orderBy("_time", F.col("_stamp").isNull())
    upto = upto.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("_held", F.max("_stamp").over(upto)).where("_row IS NOT NULL")
    found = join_null_safe(found, ranges, [*keys, "_reach"])
    found = found.select("_row.*", F.coalesce("_held", "_carried").alias("_held"))

    named = updates.withColumn("_held", F.col(stamp))
    return join_null_safe(found, named, [*keys, "_held"], "left").drop("_held")
