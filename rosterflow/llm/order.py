"""Running totals over a sorted table, found without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def total_before(rows: DataFrame, group: str, order: list[str], weight: str) -> DataFrame:
    """Add ``before``, the weights of the group's earlier rows, and ``whole``, those of all its rows.

    The rows are sorted over all tasks by group and order and written once, so
    that the parts they fell into stay as they are. Each part adds up its own
    rows, and the parts' sums say what came before it; so one group may hold
    most of the table. Neither ``group`` nor ``weight`` may be null. Rows equal
    in group and order should have equal weights, as they come in any order.
    """
    parted = rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()).checkpoint()
    sums = parted.groupBy("part", group).agg(F.sum(weight).alias("sum"))
    group_rows = Window.partitionBy(group)
    earlier = group_rows.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sums.select("part", group, F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("parts_before"),
                        F.sum("sum").over(group_rows).alias("whole"))
    within = Window.partitionBy("part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return parted.withColumn("within", F.coalesce(F.sum(weight).over(within), F.lit(0))).join(parts, ["part", group]).select(
        *rows.columns, (F.col("parts_before") + F.col("within")).alias("before"), "whole")
