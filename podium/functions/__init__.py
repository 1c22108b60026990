"""Column expressions shared by the operators; all are built-in Spark functions."""

from podium.functions.numbers import (
    is_decimal_text,
    is_finite,
    is_non_finite_text,
    parse_measure,
)
from podium.functions.text import normalize_column, quote_name

__all__ = [
    "is_decimal_text",
    "is_finite",
    "is_non_finite_text",
    "normalize_column",
    "parse_measure",
    "quote_name",
]
