"""Grouped means, batch and running, and reduction of a changelog to its latest rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.text import quote_name
from podium.operators.joins import join_dimension
from podium.operators.transforms import validated_dimension
from podium.spec import MeansSpec


def group_means(df: DataFrame, keys: Sequence[str], measures: Sequence[str], prefix: str = "avg_") -> DataFrame:
    """Mean of each measure per key as ``avg_<measure>``; each mean skips its own NULLs.

    NULL keys form a group and a group with no values gives NULL.  The same
    call works on a streaming frame, where Spark keeps sum and count per group
    in the state store.
    """
    return df.groupBy([F.col(quote_name(k)) for k in keys]).agg(
        *[F.avg(F.col(quote_name(m))).alias(f"{prefix}{m}") for m in measures]
    )


def joined_means(facts: DataFrame, dim: DataFrame, spec: MeansSpec, broadcast_rows: int | None = None) -> DataFrame:
    """Join facts to the validated dimension and average per result row (no stamp).

    This is the direct form, used on streams: one joined row per fact and
    matching dimension row, then a grouped mean.
    """
    d = validated_dimension(dim, spec).where(F.col(quote_name(spec.join_key)).isNotNull())
    d = d.withColumnRenamed(spec.join_key, "_dim_key")
    fact_cols = [F.col(quote_name(spec.join_key))] + [
        F.col(quote_name(k.column)).alias(k.name) for k in spec.keys if k.side == "fact"
    ]
    joined = join_dimension(facts.select(fact_cols), d, spec.join_key, "_dim_key", broadcast_rows)
    out = group_means(joined, spec.key_names(), [f"m_{m}" for m in spec.measures], prefix="")
    return out.select(
        *[F.col(quote_name(k)) for k in spec.key_names()],
        *[F.col(f"m_{m}").alias(f"avg_{m}") for m in spec.measures],
    )


def means_state(facts: DataFrame, dim: DataFrame, spec: MeansSpec, rows: str | None = None) -> DataFrame:
    """Per group: sum and count of each parsed measure over the joined result rows.

    Facts are first reduced to one row per (join key, fact-side group keys)
    with their count ``n``; Spark does this with a map-side partial
    aggregate, so an athlete holding a large share of all results shrinks to
    a handful of rows before any shuffle.  The join then carries counts, and
    each sum is ``sum(value * n)``.  Sums and counts add up across inputs, so
    the state of new rows can be merged into an earlier state.  With ``rows``
    a column of that name counts the joined rows of each group.
    """
    fact_cols = [F.col(quote_name(spec.join_key))] + [
        F.col(quote_name(k.column)).alias(k.name) for k in spec.keys if k.side == "fact"
    ]
    fact_names = [spec.join_key] + [k.name for k in spec.keys if k.side == "fact"]
    counted = facts.select(fact_cols).groupBy(fact_names).agg(F.count(F.lit(1)).alias("n"))
    d = validated_dimension(dim, spec)
    joined = counted.join(d, spec.join_key)
    aggs = []
    for m in spec.measures:
        value = F.col(f"m_{m}").cast("double")
        aggs.append(F.sum(value * F.col("n")).alias(f"sum_{m}"))
        aggs.append(F.sum(F.when(value.isNotNull(), F.col("n")).otherwise(F.lit(0))).alias(f"count_{m}"))
    if rows is not None:
        aggs.append(F.sum("n").alias(rows))
    return joined.groupBy(*[F.col(quote_name(k)) for k in spec.key_names()]).agg(*aggs)


def merge_states(states: Sequence[DataFrame], spec: MeansSpec) -> DataFrame:
    """Add up several sum-and-count states group by group (NULL keys match NULL keys)."""
    merged = states[0]
    for other in states[1:]:
        merged = merged.unionByName(other)
    aggs = []
    for m in spec.measures:
        aggs.append(F.sum(f"sum_{m}").alias(f"sum_{m}"))
        aggs.append(F.sum(f"count_{m}").alias(f"count_{m}"))
    return merged.groupBy(*[F.col(quote_name(k)) for k in spec.key_names()]).agg(*aggs)


def means_from_state(state: DataFrame, spec: MeansSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Means from a sum-and-count state, with its ``keep`` columns; NULL where no value was readable."""
    return state.select(
        *keep,
        *[F.col(quote_name(k)) for k in spec.key_names()],
        *[
            F.when(F.col(f"count_{m}") > 0, F.col(f"sum_{m}") / F.col(f"count_{m}")).alias(f"avg_{m}")
            for m in spec.measures
        ],
    )


def pre_aggregated_means(facts: DataFrame, dim: DataFrame, spec: MeansSpec) -> DataFrame:
    """Per-result-row means, computed from counts of facts per join key (see ``means_state``).

    The result equals the mean over the un-aggregated joined rows; NaN and
    infinity propagate as they would in a plain mean.
    """
    return means_from_state(means_state(facts, dim, spec), spec)


def latest_per_group(df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str] | None = None) -> DataFrame:
    """For each key, the row with the greatest ``order_by`` value.

    ``max_by`` keeps one candidate per group in the aggregation buffer, so the
    reduction runs as a partial aggregate and never gathers a group's rows in
    one place.  Ties pick one of the tied rows.
    """
    payload = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    packed = F.struct(*[F.col(quote_name(c)) for c in payload])
    latest = df.groupBy(*[F.col(quote_name(k)) for k in keys]).agg(
        F.max_by(packed, F.col(quote_name(order_by))).alias("_latest")
    )
    return latest.select(*[F.col(quote_name(k)) for k in keys], *[F.col("_latest").getField(c).alias(c) for c in payload])
