"""How many different values the loads so far hold, from a small profile kept of each.

A profile has one sketch a column, of a few kilobytes however long the load is.
Sketches of several loads merge into that of all their rows, so old rows need
not be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.sql import sql_name, sql_string

#: Each sketch has 2**12 registers: two thirds of the estimates are within 1.6% of the exact number.
PRECISION = 12


def profile_values(rows: DataFrame, load: str, columns: list[str]) -> DataFrame:
    """One row for each load and column: ``load``, ``column_name`` and ``sketch`` of its different values.

    ``load`` is the column that says which load a row came with. NULL is no
    value; empty text is one. One pass over the rows makes all sketches.
    """
    # A sketch leaves out empty text, so every value gets a sign before it.
    sketches = [F.expr(f"hll_sketch_agg('=' || CAST({sql_name(c)} AS STRING), {PRECISION}) AS {sql_name(c)}") for c in columns]
    named = ", ".join(f"named_struct('column_name', {sql_string(c)}, 'sketch', {sql_name(c)})" for c in columns)
    return rows.groupBy(F.col(load).alias("_load")).agg(*sketches).selectExpr("_load AS load", f"inline(array({named}))")


def distinct_values_over_loads(profiles: DataFrame) -> DataFrame:
    """How many different values the first 1, 2, ... loads hold together in each column.

    Takes stored profiles, in the order of their ``load``, and returns
    ``loads``, ``column_name`` and the estimate ``distinct_values``. Profiles of
    one load that came in parts are merged first.
    """
    loads = profiles.groupBy("load", "column_name").agg(F.expr("hll_union_agg(sketch) AS sketch"))
    so_far = Window.partitionBy("column_name").orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return loads.select(
        F.row_number().over(Window.partitionBy("column_name").orderBy("load")).alias("loads"), "column_name",
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("distinct_values"))
