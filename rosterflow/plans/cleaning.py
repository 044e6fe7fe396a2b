"""Queries over the cleaning stages of the learner table.

Each function takes a session and a source (a folder of Parquet tables or a
JDBC URL) and returns a lazy DataFrame over the whole table. None of these
shuffles except the de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterflow.operators.aggregates import dedup_rows
from rosterflow.operators.projection import conform, filter_null
from rosterflow.plans import schemas as S
from rosterflow.plans import subscribers as sub


def scan_students(spark: SparkSession, source: str) -> DataFrame:
    """Raw learner rows: nine columns named by position, uuid bigint, the rest text."""
    return sub.read_students(spark, source)


def flatten_students(spark: SparkSession, source: str) -> DataFrame:
    """One flattened, still-textual row per raw row (contact, address, birth year)."""
    return sub.flat_students_of(spark, source)


def extract_contact_fields(spark: SparkSession, source: str) -> DataFrame:
    """uuid, mailing_address and email_address from each row's contact JSON."""
    return sub.with_contact(sub.read_students(spark, source)).select(
        "uuid", "mailing_address", "email_address"
    )


def split_mailing_address(spark: SparkSession, source: str) -> DataFrame:
    """uuid, mailing_address and its four comma-separated pieces, untrimmed."""
    contact = sub.with_contact(sub.read_students(spark, source))
    return sub.with_address_parts(contact.select("uuid", "mailing_address"))


def derive_birth_year(spark: SparkSession, source: str) -> DataFrame:
    """uuid, dob and the text of dob before its first dash."""
    return sub.with_birth_year(sub.read_students(spark, source).select("uuid", "dob"))


def complete_student_rows(spark: SparkSession, source: str) -> DataFrame:
    """Flattened rows with no missing value, before any cast."""
    return sub.complete_from_raw(sub.read_students(spark, source))


def conform_student_types(spark: SparkSession, source: str) -> DataFrame:
    """Every flattened row, complete or not, cast to the clean schema."""
    return conform(sub.flat_students_of(spark, source), S.CLEAN_STUDENTS)


def clean_students(spark: SparkSession, source: str) -> DataFrame:
    """Complete learner rows cast to the fourteen-column clean schema."""
    return sub.clean_students_of(spark, source)


def quarantine_students(spark: SparkSession, source: str) -> DataFrame:
    """Incomplete learner rows, flattened but uncast."""
    return sub.quarantine_of(spark, source)


def students_with_null_column(
    spark: SparkSession, source: str, column: str = "job_id"
) -> DataFrame:
    """Flattened rows whose value in one column is NULL."""
    if column not in S.STUDENT_COLUMNS:
        raise ValueError(f"unknown column {column!r}; expected one of {S.STUDENT_COLUMNS}")
    return filter_null(sub.flat_students_of(spark, source), column)


def dedup_student_rows(spark: SparkSession, source: str) -> DataFrame:
    """Raw learner rows without exact repeats (all nine columns compared)."""
    return dedup_rows(sub.read_students(spark, source))


def prepare_courses(spark: SparkSession, source: str) -> DataFrame:
    """Career-path lookup as loaded."""
    return sub.prepare_courses(sub.read_courses(spark, source))


def prepare_jobs(spark: SparkSession, source: str) -> DataFrame:
    """Job lookup with exact repeated rows removed."""
    return sub.prepare_jobs(sub.read_jobs(spark, source))


__all__ = [
    "clean_students", "complete_student_rows",
    "conform_student_types", "dedup_student_rows", "derive_birth_year",
    "extract_contact_fields", "flatten_students", "prepare_courses", "prepare_jobs",
    "quarantine_students", "scan_students", "split_mailing_address",
    "students_with_null_column",
]
