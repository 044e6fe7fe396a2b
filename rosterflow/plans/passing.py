"""A load that takes every row the quality gate accepts and keeps the others with their reasons.

Where ``run_load`` writes all or nothing, this job judges each learner row by
itself, so that one bad value does not hold up everyone else.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.functions.sql import sql_name
from rosterflow.operators.projection import conform, drop_incomplete, quarantine_incomplete
from rosterflow.plans import schemas as S
from rosterflow.plans import subscribers as sub
from rosterflow.plans.erasure import without_erased
from rosterflow.plans.targets import target_frames
from rosterflow.sources.scratch import new_shared_folder, staged
from rosterflow.sources.sinks import read_table, write_table
from rosterflow.sources.versions import new_version, publish, published


def judge(flat: DataFrame, courses: DataFrame, jobs: DataFrame) -> DataFrame:
    """Flattened learner rows cast to the clean schema, with ``reasons`` to refuse them.

    The reasons are NULLs left by failed casts, hours below zero, and job and
    path ids that the lookups lack; a row without any is fit to load. Incomplete
    rows are not judged: their reasons are NULL. All rows but those fit to load
    keep their uncast values as ``given``.
    """
    whole = " AND ".join(f"{sql_name(c)} IS NOT NULL" for c in S.STUDENT_COLUMNS)
    given = flat.withColumns({"given": F.struct(*S.STUDENT_COLUMNS), "whole": F.expr(whole)})
    judged = conform(given, T.StructType([*S.CLEAN_STUDENTS.fields, given.schema["given"], given.schema["whole"]]))
    for column, lookup, key in (("job_id", jobs, "job_id"), ("current_career_path_id", courses, "career_path_id")):
        known = lookup.select(F.col(key).alias(f"known_{column}")).distinct()
        judged = judged.join(known, F.col(column) == F.col(f"known_{column}"), "left")
    failures = {f"not_null {c}": f"{sql_name(c)} IS NULL" for c in S.STUDENT_COLUMNS}
    failures["non_negative time_spent_hrs"] = "time_spent_hrs < 0"
    for column in ("job_id", "current_career_path_id"):
        failures[f"foreign_key {column}"] = f"{column} IS NOT NULL AND known_{column} IS NULL"
    reasons = ", ".join(f"CASE WHEN {failures[name]} THEN '{name}' END" for name in sorted(failures))
    return judged.withColumn("reasons", F.expr(f"IF(whole, array_compact(array({reasons})), NULL)")).select(
        *S.STUDENT_COLUMNS, F.expr("IF(size(reasons) = 0, NULL, given)").alias("given"), "reasons")


def load_passing(
    raw: DataFrame, raw_courses: DataFrame, raw_jobs: DataFrame, target: str, load_time: datetime | None = None,
    progress: Callable[[str], None] | None = None,
) -> list[str]:
    """Load all rows that pass, from the three source tables as read, and return the names of the tables written.

    Failing learner rows are kept in the table ``refused_students`` next to the
    seven target tables, lookup rows with a NULL in ``refused_courses`` and
    ``refused_jobs``. If no learner row passes, the target tables stay as they
    are and only these three are replaced. ``progress`` is told the name of each
    table once it is written.
    """
    load_time = load_time or datetime.now(timezone.utc)
    all_courses, all_jobs = sub.prepare_courses(raw_courses), sub.prepare_jobs(raw_jobs)
    courses, jobs = drop_incomplete(all_courses), drop_incomplete(all_jobs)
    written = []

    def write(df: DataFrame, table: str) -> None:
        write_table(df, target, table)
        written.append(table)
        if progress is not None:
            progress(table)

    with staged(judge(sub.flatten(without_erased(raw, target)), courses, jobs), "judged") as judged:
        failing = judged.where("size(reasons) > 0").select("given.*", "reasons")
        passing = judged.where("size(reasons) = 0").select(*S.STUDENT_COLUMNS)
        incomplete = judged.where("reasons IS NULL").select("given.*")
        write(failing, S.REFUSED_STUDENTS)
        write(quarantine_incomplete(all_courses), S.REFUSED_COURSES)
        write(quarantine_incomplete(all_jobs), S.REFUSED_JOBS)
        if not passing.isEmpty():
            for name, df in target_frames(passing, incomplete, courses, jobs, load_time).items():
                write(df, name)
    return written


def load_passing_rows(
    spark: SparkSession, source: str, target: str | None = None, load_time: datetime | None = None
) -> DataFrame:
    """Load all rows that pass (see ``load_passing``); returns the learner rows that failed, uncast, with their reasons."""
    target = target or new_shared_folder(spark, "subscriber-db")
    load_passing(*sub.read_sources(spark, source), target, load_time)
    return read_table(spark, target, S.REFUSED_STUDENTS)


def load_at_once(
    raw: DataFrame, raw_courses: DataFrame, raw_jobs: DataFrame, target: str, load_time: datetime | None = None,
    progress: Callable[[str], None] | None = None,
) -> bool:
    """``load_passing`` into a folder of the load's own, to which readers are switched once all tables are there.

    Until then, and for good if the load stops, ``published`` gives readers the
    tables of the load before. Says whether readers were switched; they are not
    if no learner row passes. Run a stopped load again from the start.
    """
    folder = new_version(target)
    complete = set(S.TARGET_TABLES) <= set(
        load_passing(without_erased(raw, target), raw_courses, raw_jobs, folder, load_time, progress))
    if complete:
        publish(raw.sparkSession, target, [folder])
    return complete


def published_row_counts(spark: SparkSession, target: str) -> DataFrame:
    """Rows of the seven tables that readers of the target see now; no row before the first load."""
    folders = published(spark, target)
    if not folders:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    folder = folders[-1]
    counts = [read_table(spark, folder, t).selectExpr(f"'{t}' AS table_name", "count(*) AS row_count") for t in S.TARGET_TABLES]
    return reduce(DataFrame.union, counts)
