"""Reusable DataFrame -> DataFrame steps, composed with ``DataFrame.transform``."""

from rxkit.operators.aggregates import (
    global_mean,
    group_count_distinct,
    missing_counts,
    profile_columns,
    row_count,
)
from rxkit.operators.frames import (
    add_constant,
    drop_missing,
    filter_null,
    filter_range,
    impute_mean,
    rename_columns,
    select_columns,
)
from rxkit.operators.latest import exact_distinct, latest_by, merge_latest
from rxkit.operators.ranking import dense_rank_within, preview, top_k_per_group

__all__ = [
    "add_constant",
    "dense_rank_within",
    "drop_missing",
    "exact_distinct",
    "filter_null",
    "filter_range",
    "global_mean",
    "group_count_distinct",
    "impute_mean",
    "latest_by",
    "merge_latest",
    "missing_counts",
    "preview",
    "profile_columns",
    "rename_columns",
    "row_count",
    "select_columns",
    "top_k_per_group",
]
