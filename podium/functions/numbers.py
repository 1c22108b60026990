"""Lenient reading of measures that are stored as text.

Heights and weights arrive as free text ('180', ' 180 ', '72,5', 'n/a',
'70-75', 'NaN').  A value counts as a number when it is decimal text (optional
sign, digits with an optional decimal point, optional exponent) or a word for
a non-finite value, with any U+0020 padding.  Everything else reads as NULL
instead of failing the job, whatever the session's ANSI setting is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text with optional sign and exponent, padded by spaces only.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"
# NaN and infinity in the spellings Spark reads, in any letter case.
NON_FINITE_TEXT = r"^ *[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]) *\z"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    return _as_column(c).rlike(DECIMAL_TEXT)


def is_non_finite_text(c: Column | str) -> Column:
    return _as_column(c).rlike(NON_FINITE_TEXT)


def parse_measure(c: Column | str, precision: str = "double") -> Column:
    """The value of numeric text as ``precision`` ('float' or 'double'); NULL otherwise.

    Decimal text beyond the type's range becomes infinity, as a float cast does.
    """
    col = _as_column(c)
    readable = is_decimal_text(col) | is_non_finite_text(col)
    return F.when(readable, F.trim(col).try_cast(precision))


def is_finite(c: Column | str) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    col = _as_column(c)
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
