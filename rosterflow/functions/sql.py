"""Helpers for writing column expressions as Spark SQL text.

A whole expression written as SQL text reaches the JVM in one call
(``F.expr`` / ``DataFrame.selectExpr``) and yields the same Catalyst
expression as the equivalent chain of ``pyspark.sql.functions`` calls, which
would cost one round trip per function.
"""

from __future__ import annotations


def sql_name(name: str) -> str:
    """Quote a column name, or a dot-separated path into a struct, for SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def sql_string(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
