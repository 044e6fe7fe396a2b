"""Field extraction from JSON text and delimited text, all JVM-side.

The expressions here never fail on bad input: malformed JSON, missing keys
and short strings give NULL or the empty string, so a single bad record
cannot stop a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.functions.sql import sql_name, sql_string

ColumnOrName = Column | str

#: What the JSON standard does not allow.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_object_candidates(column: ColumnOrName, fields: Sequence[str]) -> Column:
    """The text parsed as the only element of a JSON array of objects.

    ``single_object`` of the result is the object; see ``json_object_fields``.
    Kept apart so a caller can compute the parse once into a column and
    read it twice.
    """
    schema = T.ArrayType(
        T.StructType([T.StructField(f, T.StringType(), True) for f in fields])
    )
    return F.from_json(F.concat(F.lit("["), _col(column), F.lit("]")), schema, STRICT)


def single_object(candidates: ColumnOrName, text: ColumnOrName | None = None) -> Column:
    """The parsed object when the text held exactly one; NULL otherwise.

    The array parse stops at the first complete array, so a text such as
    ``{"a": 1}]`` would read as one object. With ``text``, an original text
    that holds a ``]`` must therefore also parse as the value of an object's
    key: text that closes the array early breaks the object.
    """
    c = _col(candidates)
    valid = F.size(c) == 1
    if text is not None:
        original = _col(text)
        value = F.from_json(F.concat(F.lit('{"v":'), original, F.lit("}")), "v string", STRICT)["v"]
        valid = valid & (~original.contains("]") | value.isNotNull())
    return F.when(valid, F.get(c, 0))


def json_object_fields(column: ColumnOrName, fields: Sequence[str]) -> Column:
    """Struct of the text values of top-level keys of a JSON object.

    The result is NULL unless the text is exactly one complete, valid JSON
    object (surrounding whitespace allowed). Inside a valid object, a field
    is NULL when its key is absent or its value is JSON null; a non-string
    value gives its JSON text. Extra keys and key order do not matter.

    The text is parsed as the only element of a JSON array: trailing text,
    a second object, a bare scalar or ``null`` then make the array invalid
    or give it a non-object element, which a plain ``from_json`` would
    accept; ``single_object`` rules out text that closes the array early.
    """
    return single_object(json_object_candidates(column, fields), column)


def split_piece(name: str, delimiter: str, index: int) -> Column:
    """The index-th (1-based) piece of text cut at every delimiter.

    Pieces are not trimmed; a piece past the end is the empty string; NULL
    text gives NULL.
    """
    return F.expr(f"split_part({sql_name(name)}, {sql_string(delimiter)}, {int(index)})")


def year_prefix(name: str) -> Column:
    """Text before the first dash; all of it when there is none. Not date parsing."""
    return split_piece(name, "-", 1)


def comma_pieces(name: str) -> Column:
    """Number of comma-separated pieces (commas + 1; empty pieces count)."""
    col = sql_name(name)
    return F.expr(f"CAST(length({col}) - length(replace({col}, ',', '')) + 1 AS INT)")
