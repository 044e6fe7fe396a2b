"""Round-trip verification of a written table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16  # bounds the list of those that differ, which every task gets


def differing_buckets(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """The buckets (column ``bucket``) whose rows differ between two tables of the same columns.

    A row's hash says in which bucket it belongs. A bucket is summed up by the
    number of its rows and by two sums over another hash, which do not depend on
    the rows' order; so each task sends on a few numbers for each bucket, and no
    row. Takes tables with a column ``__bucket``.
    """
    cols = [F.col(c) for c in expected.columns if c != "__bucket"]
    other = F.xxhash64(F.lit(1), *cols)
    sums = [F.count(F.lit(1)), F.sum(other.bitwiseAND((1 << 32) - 1)), F.sum(F.shiftrightunsigned(other, 32))]

    def summed(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(F.col("__bucket").alias("bucket")).agg(F.struct(*sums).alias("sums")).withColumn("side", F.lit(side))

    both = summed(expected, "expected").union(summed(actual, "actual"))
    return both.groupBy("bucket").agg(F.count("sums").alias("sides"), F.min("sums").alias("a"), F.max("sums").alias("b")).where(
        "sides < 2 OR a <> b").select("bucket")


def bag_difference(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Rows that differ between what was meant and what was read, as a bag.

    ``side`` is ``missing`` for each expected copy not matched among the
    actual rows and ``extra`` for each actual copy not expected; ``row`` is
    the row as JSON text, NULL values included. Columns are matched by name.
    A column that is absent or of another type gives one row with side
    ``type``, and its values are compared after a cast. Empty when the two
    agree in types and as bags.

    Checksums of buckets of rows are compared first. Only rows of buckets that
    differ are then moved and compared one by one; where the tables agree, none.
    """
    cols, found = expected.columns, {f.name: f.dataType for f in actual.schema.fields}
    wanted = {f.name: f.dataType for f in expected.schema.fields}
    read = actual.select(*[(F.col(c) if c in found else F.lit(None)).cast(wanted[c]).alias(c) for c in cols])
    bucket, count = F.pmod(F.xxhash64(*cols), F.lit(BUCKETS)).alias("__bucket"), "__count"
    expected_rows, read_rows = expected.select("*", bucket), read.select("*", bucket)
    differing = F.broadcast(differing_buckets(expected_rows, read_rows))

    def suspect(df: DataFrame, side: int) -> DataFrame:
        return df.join(differing, F.col("__bucket") == F.col("bucket"), "left_semi").drop("__bucket").withColumn(count, F.lit(side))

    signed = suspect(expected_rows, 1).union(suspect(read_rows, -1))
    left = signed.groupBy(*cols).agg(F.sum(count).alias(count)).where(F.col(count) != 0)
    rows = left.select(
        F.when(F.col(count) > 0, "missing").otherwise("extra").alias("side"),
        F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("row"),
        F.explode(F.sequence(F.lit(1), F.abs(count))).alias(count)).drop(count)
    for name, kind in wanted.items():
        if found.get(name) != kind:
            text = json.dumps({"column": name, "expected": kind.simpleString(),
                               "found": found[name].simpleString() if name in found else None})
            rows = rows.union(expected.sparkSession.range(1).select(F.lit("type"), F.lit(text)))
    return rows
