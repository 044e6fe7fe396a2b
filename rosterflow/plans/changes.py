"""What a new load would change: learners that are new, gone or different since the last one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.sql import sql_name, sql_string


def changes_since_last_load(last: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two clean learner tables; one row per learner whose distinct rows differ.

    Returns ``uuid``, ``change`` (added, removed or changed) and, for changed
    learners, ``changed_columns``: those in which the learner's set of values
    differs. NULL equals NULL; row order and exact repeats make no difference.

    Values are compared one by one after grouping, so a learner with very many
    rows is spread over the tasks. Only changed learners get that far.
    """
    def sides(in_last: bool) -> dict[str, F.Column]:
        return {"_in_last": F.lit(in_last), "_in_new": F.lit(not in_last)}

    seen = F.max("_in_last").alias("_in_last"), F.max("_in_new").alias("_in_new")
    rows = last.withColumns(sides(True)).unionByName(new.withColumns(sides(False))).groupBy(*new.columns).agg(*seen)
    learners = rows.groupBy("uuid").agg(*seen, F.expr("bool_or(_in_last <> _in_new)").alias("_differs")).where("_differs")
    changed = learners.where("_in_last AND _in_new").select(F.col("uuid").alias("_changed"))

    values = ", ".join(f"CAST({sql_name(c)} AS STRING)" for c in new.columns)
    differing = rows.join(changed, F.col("uuid").eqNullSafe(F.col("_changed"))).selectExpr(
        "uuid", "_in_last", "_in_new", f"posexplode(array({values})) AS (_place, _value)").groupBy(
        "uuid", "_place", "_value").agg(*seen).where("_in_last <> _in_new")
    names = ", ".join(map(sql_string, new.columns))
    columns = differing.groupBy(F.col("uuid").alias("_changed")).agg(F.sort_array(F.collect_set("_place")).alias("_places")).select(
        "_changed", F.expr(f"transform(_places, p -> array({names})[p])").alias("changed_columns"))
    change = F.when(~F.col("_in_last"), "added").when(~F.col("_in_new"), "removed").otherwise("changed")
    return learners.join(columns, F.col("uuid").eqNullSafe(F.col("_changed")), "left").select(
        "uuid", change.alias("change"), F.coalesce("changed_columns", F.array().cast("array<string>")).alias("changed_columns"))
