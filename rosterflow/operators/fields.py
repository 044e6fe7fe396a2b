"""Operators that turn nested or delimited text columns into flat columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.fields import json_object_candidates, single_object, split_piece

_CANDIDATES = "__json_candidates"


def parse_json_object(
    df: DataFrame, column: str, fields: Sequence[str], into: str
) -> DataFrame:
    """Add a struct column of the text values of top-level keys of a JSON object.

    ``into`` is NULL unless ``column`` holds exactly one complete JSON
    object. The text is parsed exactly once per row: the parse is produced
    by a one-element ``explode``, so later expressions and filters on the
    struct's fields read the column instead of parsing the text again.
    """
    candidates = json_object_candidates(column, fields)
    once = df.select(*df.columns, F.explode(F.array(candidates)).alias(_CANDIDATES))
    return once.select(*df.columns, single_object(_CANDIDATES, column).alias(into))


def extract_json_fields(
    df: DataFrame, column: str, fields: Mapping[str, str], drop: bool = False
) -> DataFrame:
    """Add one text column per JSON key: ``fields`` maps key to output name.

    Bad JSON, an absent key and JSON null all give NULL; extra keys and key
    order do not matter. With ``drop``, the JSON column is removed.
    """
    parsed = "__json_object"
    with_struct = parse_json_object(df, column, list(fields), parsed)
    keep = [c for c in df.columns if not (drop and c == column)]
    return with_struct.select(
        *keep, *[F.col(f"{parsed}.{key}").alias(name) for key, name in fields.items()]
    )


def split_fields(
    df: DataFrame, column: str, delimiter: str, names: Sequence[str], trim: bool = False
) -> DataFrame:
    """Add the first len(names) pieces of ``column`` cut at every delimiter.

    Pieces are untrimmed unless ``trim`` is set; a piece past the end is ''; pieces beyond the last
    name are dropped; a NULL value gives NULL pieces.
    """
    pieces = [split_piece(column, delimiter, i + 1) for i in range(len(names))]
    return df.select("*", *[(F.trim(p) if trim else p).alias(n) for p, n in zip(pieces, names)])
