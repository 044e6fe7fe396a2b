"""Aggregations. All are hash aggregates with a map-side partial step, so a hot
key is combined inside each task before the shuffle and never lands whole in
one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.missing import is_missing_sql
from rosterflow.functions.sql import sql_name


def missing_count_exprs(
    df: DataFrame, columns: Sequence[str] | None = None, suffix: str = "_Missing_Count"
) -> list[Column]:
    """``count_if(missing)`` per column, named ``<column><suffix>``."""
    names = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    return [
        F.expr(f"CAST(count_if({is_missing_sql(n, types[n])}) AS BIGINT) AS {sql_name(n + suffix)}")
        for n in names
    ]


def profile_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: ``<column>_Missing_Count`` = NULL (or NaN, if floating) values.

    All columns are counted in a single pass; an empty input gives zeros.
    """
    return df.agg(*missing_count_exprs(df, columns))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key combination; NULL is a group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (NULL equals NULL)."""
    return df.dropDuplicates()


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, NULL included."""
    return df.select(column).distinct()


def column_minima(df: DataFrame, columns: Sequence[str], prefix: str = "min_") -> DataFrame:
    """Global minimum per column, ignoring NULL; NULL on an empty table."""
    return df.agg(*[F.min(c).alias(f"{prefix}{c}") for c in columns])
