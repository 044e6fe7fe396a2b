"""Writing target tables as full snapshots.

Every write replaces the table's schema and rows (overwrite mode): a rerun
never accumulates rows. A folder target holds one Parquet folder per table; a
JDBC target drops and recreates each table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rosterflow.sources.tables import is_jdbc, jdbc_table_name


def target_path(folder: str, table: str) -> str:
    """Folder that holds one target table."""
    return f"{folder.rstrip('/')}/{table}"


def limit_writers(df: DataFrame, n: int = 1) -> DataFrame:
    """Exactly n tasks write the table (a shuffle into n partitions).

    Only for small tables: one writer for a large table is a bottleneck.
    """
    return df.repartition(n)


def write_table(
    df: DataFrame,
    target: str,
    table: str,
    jdbc_properties: Mapping[str, str] | None = None,
) -> None:
    """Replace a table's schema and rows in a folder or JDBC target."""
    if is_jdbc(target):
        props = dict(jdbc_properties or {})
        props.setdefault("truncate", "false")
        df.write.jdbc(target, jdbc_table_name(df.sparkSession, target, table), mode="overwrite", properties=props)
    else:
        df.write.mode("overwrite").parquet(target_path(target, table))


def append_rows(df: DataFrame, folder: str, table: str) -> None:
    """Add rows to a table of a folder target, which is made if it is not there."""
    df.write.mode("append").parquet(target_path(folder, table))


def is_written(spark: SparkSession, folder: str, table: str) -> bool:
    """Whether a write of the table into a folder target has ever finished."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{target_path(folder, table)}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def read_table(
    spark: SparkSession,
    target: str,
    table: str,
    jdbc_properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a written target table back.

    A JDBC table is one fetch, or with ``partition_column`` one range query
    for each of ``num_partitions``.
    """
    if is_jdbc(target):
        props = dict(jdbc_properties or {})
        props.setdefault("pushDownPredicate", "false")
        ranges = {} if partition_column is None else {
            "column": partition_column, "lowerBound": lower_bound, "upperBound": upper_bound, "numPartitions": num_partitions}
        return spark.read.jdbc(target, jdbc_table_name(spark, target, table), properties=props, **ranges)
    return spark.read.parquet(target_path(target, table))
