"""Generic DataFrame operators, usable with ``DataFrame.transform``.

They take column names and know nothing about subscribers.
"""

from rosterflow.operators.aggregates import (
    column_minima,
    count_by,
    dedup_rows,
    distinct_keys,
    profile_missing,
)
from rosterflow.operators.fields import extract_json_fields, parse_json_object, split_fields
from rosterflow.operators.joins import attach_by_key, count_by_lookup, orphan_keys
from rosterflow.operators.ordering import preview, sort_by
from rosterflow.operators.projection import (
    conform,
    drop_incomplete,
    filter_null,
    quarantine_incomplete,
    split_table,
    stamp_load,
)

__all__ = [
    "attach_by_key",
    "column_minima",
    "conform",
    "count_by",
    "count_by_lookup",
    "dedup_rows",
    "distinct_keys",
    "drop_incomplete",
    "extract_json_fields",
    "filter_null",
    "orphan_keys",
    "parse_json_object",
    "preview",
    "profile_missing",
    "quarantine_incomplete",
    "sort_by",
    "split_fields",
    "split_table",
    "stamp_load",
]
