"""The round-trip difference through checksums. All rows are made up."""

from __future__ import annotations

import re

import pytest

from rosterflow.sources import bag_difference
from rosterflow.sources.verify import differing_buckets


def rows(spark, count=500):
    return spark.range(count).selectExpr(
        "CAST(nullif(id % 97, 5) AS INT) AS k", "CAST(id AS STRING) AS v", "CAST(if(id % 7 = 0, 'NaN', id / 3) AS FLOAT) AS x",
        "date_add(DATE '2024-01-01', CAST(id AS INT)) AS d", "timestamp_seconds(id) AS t")


def test_differences_are_those_of_single_rows(spark, ansi):
    table = rows(spark)
    assert bag_difference(table, table.orderBy("v")).count() == 0
    changed = table.where("v <> '7'").unionByName(table.where("v IN ('8', '9')")).selectExpr(
        "k", "if(v = '11', NULL, v) AS v", "x", "d", "t")
    found = [(r.side, re.search('"v":"?(\\w+)', r.row)[1]) for r in bag_difference(table, changed).collect()]
    assert sorted(found) == [("extra", "8"), ("extra", "9"), ("extra", "null"), ("missing", "11"), ("missing", "7")]
    assert bag_difference(table, table.where("false")).count() == 500 == bag_difference(table.where("false"), table).count()
    zeros = spark.sql("SELECT CAST(0.0 AS FLOAT) AS x"), spark.sql("SELECT CAST(-0.0 AS FLOAT) AS x")
    assert bag_difference(*zeros).count() == 0


def test_rows_that_agree_are_not_moved(spark, workdir):
    rows(spark).write.parquet(f"{workdir}/a")
    table = spark.read.parquet(f"{workdir}/a")
    difference = bag_difference(table, spark.read.parquet(f"{workdir}/a"))
    assert difference.collect() == []
    final = difference._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "hashpartitioning(v" not in final and "hashpartitioning(k" not in final


@pytest.mark.parametrize("copies", [1, 3])
def test_buckets_tell_repeats_and_exchanged_values_apart(spark, copies):
    def table(*pairs):
        return spark.createDataFrame([(*p, 0) for p in pairs], "a string, b string, __bucket int")

    left = table(*[("x", "y"), ("z", "w")] * copies)
    assert differing_buckets(left, table(*[("z", "w"), ("x", "y")] * copies)).count() == 0
    assert differing_buckets(left, table(*[("x", "w"), ("z", "y")] * copies)).count() == 1
    assert differing_buckets(left, table(*[("x", "y")] * 2 * copies)).count() == 1
