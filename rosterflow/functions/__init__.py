"""Column expressions: JSON fields, delimited pieces, lenient casts, missing tests."""

from rosterflow.functions.casts import (
    decimal_float,
    lenient_integer,
    strict_iso_date,
)
from rosterflow.functions.fields import (
    comma_pieces,
    json_object_fields,
    split_piece,
    year_prefix,
)

__all__ = [
    "comma_pieces",
    "decimal_float",
    "json_object_fields",
    "lenient_integer",
    "split_piece",
    "strict_iso_date",
    "year_prefix",
]
