"""Text normalization: lower case, then outer spaces removed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_name(name: str) -> str:
    """Back-quote a column name so dots and spaces in it are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def normalize_column(name: str) -> Column:
    """Lower-case with the full Unicode mapping, then strip U+0020 padding only.

    Spark's ``lower`` follows the Unicode default case mapping (a word-final
    capital sigma becomes a final sigma, a capital dotted I becomes ``i``
    followed by a combining dot) and ``trim`` removes spaces but keeps tabs,
    line breaks and no-break spaces.
    """
    return F.trim(F.lower(F.col(quote_name(name))))
