"""The seven target tables of the subscriber database.

The four student tables are narrow cuts of the clean table sharing ``uuid``;
``course_info`` copies the career-path lookup through a single writer;
``job_info`` is the de-duplicated job lookup; ``missing_data_entries`` keeps
the quarantined rows uncast. ``student_information`` and
``missing_data_entries`` carry the run's one load timestamp.

Each query function here writes its table as a full replacement into a
target (a folder, or a JDBC URL) and returns the rows read back.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rosterflow.operators.projection import load_timestamp, split_table
from rosterflow.plans import schemas as S
from rosterflow.plans import subscribers as sub
from rosterflow.sources.scratch import new_shared_folder
from rosterflow.sources.sinks import limit_writers, read_table, write_table


def target_frames(
    clean: DataFrame,
    quarantined: DataFrame,
    courses: DataFrame,
    jobs: DataFrame,
    load_time: datetime | str | None = None,
) -> dict[str, DataFrame]:
    """The seven target tables, in load order, all stamped with one load time."""
    stamp = load_timestamp(load_time)
    frames = {}
    for name, df in split_table(clean, S.STUDENT_GROUPS).items():
        frames[name] = df.withColumn(S.LOADED_ON, stamp) if name in S.STAMPED_TABLES else df
    frames[S.COURSE_INFO] = limit_writers(courses, 1)
    frames[S.JOB_INFO] = jobs
    frames[S.MISSING_DATA_ENTRIES] = quarantined.withColumn(S.LOADED_ON, stamp)
    return frames


def source_frames(
    spark: SparkSession, source: str, load_time: datetime | str | None = None
) -> dict[str, DataFrame]:
    """The seven target tables computed from a source, without writing them."""
    clean, quarantined = sub.prepare_subscribers(sub.read_students(spark, source))
    return target_frames(
        clean,
        quarantined,
        sub.prepare_courses(sub.read_courses(spark, source)),
        sub.prepare_jobs(sub.read_jobs(spark, source)),
        load_time,
    )


def write_target_table(
    spark: SparkSession,
    source: str,
    table: str,
    target: str | None = None,
    load_time: datetime | str | None = None,
    jdbc_properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute one target table, replace it in the target, return it read back."""
    if table not in S.TARGET_TABLES:
        raise ValueError(f"unknown target table {table!r}; expected one of {S.TARGET_TABLES}")
    target = target or new_shared_folder(spark, "subscriber-db")
    write_table(source_frames(spark, source, load_time)[table], target, table, jdbc_properties)
    return read_table(spark, target, table, jdbc_properties)


def student_information(spark: SparkSession, source: str, target: str | None = None,
                        load_time: datetime | str | None = None) -> DataFrame:
    """Who each clean learner is, their job and career path, stamped with the load time."""
    return write_target_table(spark, source, S.STUDENT_INFORMATION, target, load_time)


def student_details(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Each clean learner's birth date, birth year and sex."""
    return write_target_table(spark, source, S.STUDENT_DETAILS, target)


def student_studies(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Each clean learner's course count and study hours."""
    return write_target_table(spark, source, S.STUDENT_STUDIES, target)


def student_contact(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Each clean learner's email and address parts."""
    return write_target_table(spark, source, S.STUDENT_CONTACT, target)


def course_info(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The career-path lookup, written by one writer."""
    return write_target_table(spark, source, S.COURSE_INFO, target)


def job_info(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The job lookup without exact repeats."""
    return write_target_table(spark, source, S.JOB_INFO, target)


def missing_data_entries(spark: SparkSession, source: str, target: str | None = None,
                         load_time: datetime | str | None = None) -> DataFrame:
    """Quarantined learner rows, uncast, stamped with the load time."""
    return write_target_table(spark, source, S.MISSING_DATA_ENTRIES, target, load_time)
