"""Reusable table operators."""

from logweave.operators.relational import (
    count_by, top_k, distinct_keys, row_count, truncated_mean, fill_missing_counts,
    count_difference, missing_keys, except_rows, union_rows, above_average, project_fields,
    filter_contains, sql_over_views)
from logweave.operators.numbering import number_across_files

__all__ = ["count_by", "top_k", "distinct_keys", "row_count", "truncated_mean",
           "fill_missing_counts", "count_difference", "missing_keys", "except_rows", "union_rows",
           "above_average", "project_fields", "filter_contains", "sql_over_views",
           "number_across_files"]
