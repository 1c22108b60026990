"""Row-level operators: filters, projections, renames, text normalization, distinct."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from podium.functions.numbers import is_finite, parse_measure
from podium.functions.text import normalize_column, quote_name
from podium.spec import MeansSpec


def filter_numeric(
    df: DataFrame, columns: Iterable[str], precision: str = "float", finite: bool = False
) -> DataFrame:
    """Keep rows where every listed column reads as a number; column types are unchanged.

    Zero, negatives, NaN and infinity pass unless ``finite`` is set, in which
    case NaN, infinity and text beyond the type's range are rejected too.
    """
    condition = F.lit(True)
    for name in columns:
        value = parse_measure(F.col(quote_name(name)), precision)
        condition = condition & (is_finite(value) if finite else value.isNotNull())
    return df.where(condition)


def normalize_text(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Lower-case and trim every string column (or the listed ones) in one projection."""
    targets = (
        list(columns)
        if columns is not None
        else [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    )
    if not targets:
        return df
    return df.withColumns({name: normalize_column(name) for name in targets})


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in all columns kept once; NULL equals NULL and NaN equals NaN.

    Spark plans this as a partial aggregate before the shuffle, so repeated
    rows collapse on the map side and a heavily repeated row never reaches one
    reducer in full.
    """
    return df.dropDuplicates()


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def derive_columns(df: DataFrame, exprs: Mapping[str, Column | str], keep: bool = True) -> DataFrame:
    """Compute named columns from Column objects or SQL expression strings.

    With ``keep`` the new columns extend (or replace) the row; without it only
    they remain.
    """
    cols = {name: (F.expr(e) if isinstance(e, str) else e) for name, e in exprs.items()}
    if keep:
        return df.withColumns(cols)
    return df.select([c.alias(name) for name, c in cols.items()])


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Promote the fields of a struct column to top-level columns, dropping the rest."""
    return df.select(f"{quote_name(column)}.*")


def select_from_sides(
    joined: DataFrame, fact_alias: str, dim_alias: str, fact_cols: Iterable[str], dim_cols: Iterable[str]
) -> DataFrame:
    """After a join of aliased sides, take each column from its named side."""
    return joined.select(
        [F.col(f"{fact_alias}.{quote_name(c)}").alias(c) for c in fact_cols]
        + [F.col(f"{dim_alias}.{quote_name(c)}").alias(c) for c in dim_cols]
    )


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` rows, in no defined order, for a look before writing."""
    return df.limit(n)


def validated_dimension(dim: DataFrame, spec: MeansSpec) -> DataFrame:
    """The dimension narrowed to the join key, the dimension-side keys and parsed measures.

    Parsed measures are named ``m_<measure>``.  With ``require_all_measures``
    a row is dropped unless every measure reads as a number (and is finite if
    ``finite_only``); without it each measure is parsed on its own and an
    unreadable one is NULL.
    """
    parsed = {f"m_{m}": parse_measure(F.col(quote_name(m)), spec.precision) for m in spec.measures}
    cols = [F.col(quote_name(spec.join_key))]
    cols += [F.col(quote_name(k.column)).alias(k.name) for k in spec.keys if k.side == "dim"]
    cols += [expr.alias(name) for name, expr in parsed.items()]
    narrowed = dim.select(cols)
    if spec.require_all_measures:
        condition = F.lit(True)
        for name in parsed:
            value = F.col(name)
            condition = condition & (is_finite(value) if spec.finite_only else value.isNotNull())
        narrowed = narrowed.where(condition)
    return narrowed
