"""Small builders for test inputs: raw learner rows and source folders.

Every name, address, email and id here is made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from rosterflow.plans import schemas as S


def contact(address: str | None = "1 A St, Town, ST, 01234", email: str | None = "a@example.com") -> str:
    """Contact JSON text with the given fields (None leaves a key out)."""
    obj = {}
    if address is not None:
        obj["mailing_address"] = address
    if email is not None:
        obj["email"] = email
    return json.dumps(obj)


def student(uuid=1, name="Ann Lee", dob="1990-01-05", sex="F", contact_info="__default__",
            job_id="7.0", courses="3.0", path="2.0", hours="12.50") -> tuple:
    """One raw learner row; every field is valid unless overridden."""
    if contact_info == "__default__":
        contact_info = contact(email=f"user{uuid}@example.com")
    return (uuid, name, dob, sex, contact_info, job_id, courses, path, hours)


def raw_students(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, S.RAW_STUDENTS)


def courses_rows(n: int = 3) -> list[tuple]:
    return [(i, f"Path {i}", 10 * i) for i in range(1, n + 1)]


def jobs_rows() -> list[tuple]:
    # Job 7 appears twice as an exact repeat; job 8 with two salaries.
    return [(7, "retail", 40000), (7, "retail", 40000), (8, "design", 50000), (8, "design", 52000), (9, "other", 30000)]


CATALOG_ROWS = [(t, "table", None) for t in S.TARGET_TABLES] + [("student_information_backup", "table", None)]


def write_source(spark: SparkSession, folder: str, students: list[tuple],
                 courses: list[tuple] | None = None, jobs: list[tuple] | None = None,
                 catalog: list[tuple] | None = None) -> str:
    """Write the four source tables as Parquet under ``folder``; return it."""
    spark.createDataFrame(students, S.RAW_STUDENTS).write.mode("overwrite").parquet(f"{folder}/students.parquet")
    spark.createDataFrame(courses if courses is not None else courses_rows(), S.COURSES).write.mode(
        "overwrite").parquet(f"{folder}/courses.parquet")
    spark.createDataFrame(jobs if jobs is not None else jobs_rows(), S.JOBS).write.mode(
        "overwrite").parquet(f"{folder}/student_jobs.parquet")
    spark.createDataFrame(catalog if catalog is not None else CATALOG_ROWS, S.TARGET_CATALOG).write.mode("overwrite").parquet(
        f"{folder}/target_catalog.parquet")
    return folder


def bag(df: DataFrame) -> list:
    """Rows as a sorted list, for comparing bags."""
    return sorted((tuple(r) for r in df.collect()), key=repr)
