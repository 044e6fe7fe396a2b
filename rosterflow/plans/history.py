"""The run log: one row per load, kept next to the target tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rosterflow.operators.checks import gate_decision
from rosterflow.plans import schemas as S
from rosterflow.plans.load import report_frame, run_load
from rosterflow.sources.scratch import new_shared_folder
from rosterflow.sources.sinks import append_rows, is_written, read_table
from rosterflow.sources.tables import scan_table


def load_history(
    spark: SparkSession, source: str, target: str | None = None, load_time: datetime | None = None
) -> DataFrame:
    """Run the load into a folder target and add a row about it to the log there; returns the whole log.

    A blocked load is logged like any other. A target without a log takes over
    the source's earlier one. Earlier rows are never rewritten, and the load
    time is logged in UTC.
    """
    target = target or new_shared_folder(spark, "subscriber-db")
    outcome = run_load(spark, source, target, load_time)
    decision = gate_decision(report_frame(spark, outcome)).first()
    row = (outcome.load_time.astimezone(timezone.utc).replace(tzinfo=None), *decision,
           outcome.clean_rows + outcome.quarantined_rows, outcome.clean_rows, outcome.quarantined_rows)
    rows = spark.createDataFrame([row], S.LOAD_LOG)
    if not is_written(spark, target, S.LOAD_LOG_TABLE):
        rows = scan_table(spark, source, S.LOAD_LOG_TABLE, S.LOAD_LOG).union(rows)
    append_rows(rows, target, S.LOAD_LOG_TABLE)
    return read_table(spark, target, S.LOAD_LOG_TABLE)
