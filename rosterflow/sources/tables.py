"""Reading source tables whole, in parallel, with declared types.

A source is either a folder of Parquet tables (``<folder>/<table>.parquet``)
or a JDBC URL. Columns are named by position and cast to a declared
``StructType``; types never depend on the values, so an empty table or an
all-NULL column reads with the declared types.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rosterflow.functions.casts import cast_sql
from rosterflow.functions.sql import sql_name


def is_jdbc(source: str) -> bool:
    return source.startswith("jdbc:")


def jdbc_table_name(spark: SparkSession, url: str, table: str) -> str:
    """The name in the quotes of the URL's database, which so keeps and matches it exactly.

    A name the caller already quoted is used as given.
    """
    quoted = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(table)
    return table if table[:1] == quoted[:1] else quoted


def table_path(folder: str, table: str) -> str:
    """Location of one Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def name_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename the first len(schema) columns by position and cast to the declared types."""
    if len(df.columns) < len(schema.fields):
        raise ValueError(
            f"expected {len(schema.fields)} columns, found {len(df.columns)}: {df.columns}"
        )
    stored = df.schema.fields
    return df.selectExpr(
        *[
            f"{cast_sql(stored[i].name, stored[i].dataType, field.dataType)} AS {sql_name(field.name)}"
            for i, field in enumerate(schema.fields)
        ]
    )


def scan_table(
    spark: SparkSession,
    source: str,
    table: str,
    schema: T.StructType,
    jdbc_properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read a whole table as a distributed DataFrame with declared column names and types.

    Parquet is split across tasks by file and row group and keeps predicate
    pushdown and column pruning. A JDBC source reads in ``num_partitions``
    parallel range queries on ``partition_column`` when one is given, instead
    of one fetch. The splits of the source are read as they come; give
    ``partitions`` to redistribute the rows over so many tasks instead.
    """
    if is_jdbc(source):
        props = dict(jdbc_properties or {})
        if partition_column is not None:
            raw = spark.read.jdbc(
                source, jdbc_table_name(spark, source, table), column=partition_column, lowerBound=lower_bound,
                upperBound=upper_bound, numPartitions=num_partitions, properties=props,
            )
        else:
            raw = spark.read.jdbc(source, jdbc_table_name(spark, source, table), properties=props)
    else:
        raw = spark.read.parquet(table_path(source, table))
    if partitions is not None:
        raw = raw.repartition(partitions)
    return name_by_position(raw, schema)
