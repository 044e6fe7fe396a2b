"""Sorts and bounded samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending sort, NULLs first (a range-partitioned sort)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """n rows; with ``order_by`` the first n in that order, so it repeats.

    An ordered preview is planned as a per-partition top-n and a merge, not a
    full sort.
    """
    if order_by is not None:
        df = df.orderBy(*[F.col(k).asc_nulls_first() for k in order_by])
    return df.limit(n)
