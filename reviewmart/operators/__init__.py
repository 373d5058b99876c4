"""Generic DataFrame operators, parameterised by column names."""

from reviewmart.operators.aggregates import (
    count_by,
    daily_counts,
    distinct_rows,
    preview_rows,
    profile_table,
    union_all,
    union_distinct,
    value_domains,
)
from reviewmart.operators.columns import (
    derive_columns,
    drop_columns,
    explode_delimited,
    fill_nulls,
    filter_sentinel,
    flatten_struct,
    project_columns,
    rename_columns,
)
from reviewmart.operators.joins import (
    attach_counts,
    keep_known,
    lookup_key_inner,
    lookup_key_left,
    null_unknown,
    skew_safe_join,
)
from reviewmart.operators.keys import dense_keys, key_map, surrogate_key

__all__ = [
    "attach_counts",
    "count_by",
    "daily_counts",
    "dense_keys",
    "derive_columns",
    "distinct_rows",
    "drop_columns",
    "explode_delimited",
    "fill_nulls",
    "filter_sentinel",
    "flatten_struct",
    "keep_known",
    "key_map",
    "lookup_key_inner",
    "lookup_key_left",
    "null_unknown",
    "preview_rows",
    "profile_table",
    "project_columns",
    "rename_columns",
    "skew_safe_join",
    "surrogate_key",
    "union_all",
    "union_distinct",
    "value_domains",
]
