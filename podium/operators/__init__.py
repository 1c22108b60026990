"""Schema-generic DataFrame operators; each works on batch and streaming frames alike."""

from podium.operators.aggregates import (
    group_means,
    latest_per_group,
    pre_aggregated_means,
)
from podium.operators.transforms import (
    derive_columns,
    distinct_rows,
    filter_numeric,
    flatten_struct,
    normalize_text,
    preview,
    rename_columns,
    select_from_sides,
    validated_dimension,
)

__all__ = [
    "derive_columns",
    "distinct_rows",
    "filter_numeric",
    "flatten_struct",
    "group_means",
    "latest_per_group",
    "normalize_text",
    "pre_aggregated_means",
    "preview",
    "rename_columns",
    "select_from_sides",
    "validated_dimension",
]
