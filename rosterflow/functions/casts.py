"""Casts from raw text that turn bad values into NULL instead of failing.

The same expression gives the same answer whether the session runs with ANSI
mode on or off: every cast is guarded by a check of the text's form and done
with ``try_cast``. The checks use plain string functions (no regular
expressions), so they stay in generated code. Each function takes a column
name (or a dot path into a struct) and returns a ``Column``; the ``*_sql``
forms return the same expression as SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.functions.sql import sql_name

# Text accepted as an integer: optional spaces, optional sign, digits,
# optionally a dot and more digits, optional spaces. Group 1 is the value.
INTEGER_TEXT = r"^ *([+-]?[0-9]+)([.][0-9]*)? *$"

# Text accepted as a calendar date: exactly YYYY-MM-DD once spaces are trimmed.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Text accepted as a floating-point number: plain decimal with optional exponent.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *$"

# What is left of a valid integer text once its digits are removed.
_INTEGER_RESIDUES = ["", ".", "+", "-", "+.", "-."]

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)


def lenient_integer_sql(name: str, dtype: T.DataType = T.IntegerType()) -> str:
    """SQL of ``lenient_integer``.

    Once the digits are removed, a valid text leaves at most a sign and a
    dot, in that order; the part before the dot must then cast as a signed
    integer, which also rejects a misplaced sign or a text starting with
    the dot.
    """
    text = f"trim({sql_name(name)})"
    residues = ", ".join(f"'{r}'" for r in _INTEGER_RESIDUES)
    return (
        f"CASE WHEN translate({text}, '0123456789', '') IN ({residues}) "
        f"THEN try_cast(substring_index({text}, '.', 1) AS {dtype.simpleString()}) END"
    )


def strict_iso_date_sql(name: str) -> str:
    """SQL of ``strict_iso_date``: layout ``ISO_DATE_TEXT``, then a real calendar day."""
    text = f"trim({sql_name(name)})"
    return (
        f"CASE WHEN length({text}) = 10 AND substring({text}, 5, 1) = '-' "
        f"AND substring({text}, 8, 1) = '-' "
        f"AND length(translate({text}, '0123456789', '')) = 2 "
        f"THEN try_cast({text} AS DATE) END"
    )


def decimal_float_sql(name: str, dtype: T.DataType = T.FloatType()) -> str:
    """SQL of ``decimal_float``: only digits, sign, dot and exponent letters, then parsed; what passes the type's range is no value."""
    text, kind = f"trim({sql_name(name)})", dtype.simpleString()
    return (
        f"CASE WHEN length({text}) > 0 AND length(translate({text}, '0123456789+-.eE', '')) = 0 "
        f"THEN nullif(nullif(try_cast({text} AS {kind}), {kind}('Infinity')), {kind}('-Infinity')) END"
    )


def lenient_integer(name: str, dtype: T.DataType = T.IntegerType()) -> Column:
    """Signed integer part of decimal text: '7.9' is 7, ' 04512' is 4512.

    Accepts exactly the text ``INTEGER_TEXT`` describes; any other text, and
    a value that does not fit the type, gives NULL.
    """
    return F.expr(lenient_integer_sql(name, dtype))


def strict_iso_date(name: str) -> Column:
    """The date spelled as YYYY-MM-DD (spaces around ignored); NULL otherwise.

    An impossible day such as 1990-02-30 gives NULL, as do other layouts such
    as 03/14/1992 or a bare year.
    """
    return F.expr(strict_iso_date_sql(name))


def decimal_float(name: str, dtype: T.DataType = T.FloatType()) -> Column:
    """Nearest floating value of decimal text; NULL for text that is not a number.

    Special words such as NaN or Infinity, type suffixes, hexadecimal forms
    and numbers beyond the type's range give NULL; the parse itself rejects
    malformed text.
    """
    return F.expr(decimal_float_sql(name, dtype))


def cast_sql(name: str, source: T.DataType, target: T.DataType) -> str:
    """SQL casting one column to a declared type, never failing on a bad value.

    Text is parsed with the rules above; other sources use ``try_cast``.
    """
    col = sql_name(name)
    if isinstance(target, T.StringType):
        return col if isinstance(source, T.StringType) else f"CAST({col} AS STRING)"
    if isinstance(source, T.StringType):
        if isinstance(target, _INTEGRAL):
            return lenient_integer_sql(name, target)
        if isinstance(target, T.DateType):
            return strict_iso_date_sql(name)
        if isinstance(target, _FLOATING):
            return decimal_float_sql(name, target)
    if source == target:
        return col
    return f"try_cast({col} AS {target.simpleString()})"
