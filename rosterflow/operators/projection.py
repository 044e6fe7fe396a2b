"""Row-preserving operators: projection, casting, completeness split, stamping.

None of these shuffles: each is a Project or a Filter over its input, so they
pipeline inside one whole-stage-codegen span with the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.functions.casts import cast_sql
from rosterflow.functions.missing import any_missing_sql
from rosterflow.functions.sql import sql_name


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast each declared column to its type, in declared order, in one select.

    Bad values become NULL (see ``rosterflow.functions.casts``); nothing fails.
    Columns not in the schema are dropped.
    """
    source = {f.name: f.dataType for f in df.schema.fields}
    return df.selectExpr(
        *[f"{cast_sql(f.name, source[f.name], f.dataType)} AS {sql_name(f.name)}" for f in schema.fields]
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL in any column (and no NaN in a floating column)."""
    return df.where(f"NOT {any_missing_sql(df, columns)}")


def quarantine_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with at least one missing value, repeats kept.

    It is the bag difference ``df.exceptAll(drop_incomplete(df))`` written as
    the complementary filter, which needs no shuffle. Together with
    ``drop_incomplete`` it splits the input exactly.
    """
    return df.where(any_missing_sql(df, columns))


def filter_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value in one column is NULL (NaN and empty text do not match)."""
    return df.where(F.col(column).isNull())


def split_table(
    df: DataFrame, groups: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Narrow tables that share a key, one ``select`` per group.

    Row counts are unchanged. Persist ``df`` first when all groups are
    written, so the parent is computed once.
    """
    return {name: df.select(*cols) for name, cols in groups.items()}


def load_timestamp(at: datetime | str | None = None) -> Column:
    """One timestamp literal for a whole run.

    ``None`` takes the current UTC time once, on the driver, so every row of
    every table written in the run carries the same value; a string is read
    in the session time zone.
    """
    if at is None:
        at = datetime.now(timezone.utc)
    return F.lit(at).cast(T.TimestampType())


def stamp_load(
    df: DataFrame, at: datetime | str | None = None, column: str = "loaded_on_date"
) -> DataFrame:
    """Add a load-time column holding one literal for every row."""
    return df.withColumn(column, load_timestamp(at))
