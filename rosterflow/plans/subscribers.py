"""The subscriber cleaning steps, as DataFrame-to-DataFrame transforms.

Raw learner rows are flattened in place: the contact JSON is parsed once per
row, the address is cut into four pieces and the birth year is taken from
the birth date. The flattened table is then split, without a shuffle, into
complete rows (cast to the clean schema) and incomplete rows (kept as text
for later study). Every input row lands in exactly one of the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.functions.fields import split_piece, year_prefix
from rosterflow.functions.sql import sql_name
from rosterflow.operators.aggregates import dedup_rows
from rosterflow.operators.fields import parse_json_object, split_fields
from rosterflow.operators.projection import conform, drop_incomplete, quarantine_incomplete
from rosterflow.plans import schemas as S
from rosterflow.sources.tables import scan_table

ADDRESS_PARTS = ["street", "city", "state", "zipcode"]


def read_students(spark: SparkSession, source: str, **options) -> DataFrame:
    """Raw learner rows: nine columns named by position, declared types."""
    return scan_table(spark, source, S.STUDENTS_TABLE, S.RAW_STUDENTS, **options)


def read_courses(spark: SparkSession, source: str, **options) -> DataFrame:
    """Career-path lookup: career_path_id, career_path_name, hours_to_complete."""
    return scan_table(spark, source, S.COURSES_TABLE, S.COURSES, **options)


def read_jobs(spark: SparkSession, source: str, **options) -> DataFrame:
    """Job-category lookup: job_id, job_category, avg_salary (rows may repeat)."""
    return scan_table(spark, source, S.JOBS_TABLE, S.JOBS, **options)


def read_target_catalog(spark: SparkSession, source: str, **options) -> DataFrame:
    """Objects already in a folder target: table_name, table_kind, created_at."""
    return scan_table(spark, source, S.CATALOG_TABLE, S.TARGET_CATALOG, **options)


def read_sources(spark: SparkSession, source: str, **options) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Raw learners, career paths and jobs."""
    return read_students(spark, source, **options), read_courses(spark, source, **options), read_jobs(spark, source, **options)


def with_parsed_contact(raw: DataFrame, column: str = "_contact") -> DataFrame:
    """Add the parsed contact object as a struct column (NULL if not one JSON object).

    The JSON is parsed once per row (see ``parse_json_object``).
    """
    return parse_json_object(raw, "contact_info", ["mailing_address", "email"], column)


def with_contact(raw: DataFrame) -> DataFrame:
    """Add ``mailing_address`` and ``email_address`` from the contact JSON.

    Both are NULL when the text is NULL or not one complete JSON object;
    each is NULL when its key is absent or JSON null.
    """
    parsed = with_parsed_contact(raw)
    return parsed.select(
        *raw.columns,
        F.col("_contact.mailing_address").alias("mailing_address"),
        F.col("_contact.email").alias("email_address"),
    )


def with_address_parts(df: DataFrame, column: str = "mailing_address", trim: bool = False) -> DataFrame:
    """Add street, city, state, zipcode: pieces 1-4 of the address cut at commas.

    Pieces are untrimmed unless ``trim`` is set, a missing piece is '', pieces after the 4th are
    dropped, and a NULL address gives four NULLs.
    """
    return split_fields(df, column, ",", ADDRESS_PARTS, trim)


def with_birth_year(df: DataFrame) -> DataFrame:
    """Add ``birth_year``: the text of dob before its first '-'."""
    return df.withColumn("birth_year", year_prefix("dob"))


def derive(parsed: DataFrame) -> DataFrame:
    """The fourteen flattened columns from rows carrying their parsed contact, in one select."""
    derived = {
        "birth_year": year_prefix("dob").alias("birth_year"),
        "email_address": F.col("_contact.email").alias("email_address"),
    }
    for i, part in enumerate(ADDRESS_PARTS):
        derived[part] = split_piece("_contact.mailing_address", ",", i + 1).alias(part)
    return parsed.select(*[derived.get(c, F.col(c)) for c in S.STUDENT_COLUMNS])


def flatten(raw: DataFrame) -> DataFrame:
    """The fourteen flattened learner columns, all text but uuid, one row per input row."""
    return derive(with_parsed_contact(raw))


# Raw columns copied into the flattened row unchanged.
_COPIED = ["uuid", "name", "dob", "sex", "job_id", "num_course_taken", "current_career_path_id", "time_spent_hrs"]


def is_complete_sql() -> str:
    """True when the flattened row would have no NULL, tested before flattening.

    Every flattened column is NULL exactly when its base is: birth year when
    dob is, the four address pieces when the address is (a piece past the
    end is ''), email when the parsed email is. So the test reads ten base
    values instead of cutting the address first.
    """
    present = [*_COPIED, "_contact.mailing_address", "_contact.email"]
    return " AND ".join(f"{sql_name(c)} IS NOT NULL" for c in present)


def complete_rows(flat: DataFrame) -> DataFrame:
    """Flattened rows with no NULL in any column, still as text."""
    return drop_incomplete(flat, S.STUDENT_COLUMNS)


def clean(flat: DataFrame, schema: T.StructType = S.CLEAN_STUDENTS) -> DataFrame:
    """Complete rows cast to the clean schema; a bad value becomes NULL.

    Another schema may be given, such as one that keeps the zipcode as text.
    """
    return conform(complete_rows(flat), schema)


def quarantine(flat: DataFrame) -> DataFrame:
    """Incomplete rows, uncast, repeats kept."""
    return quarantine_incomplete(flat, S.STUDENT_COLUMNS)


def complete_from_raw(raw: DataFrame) -> DataFrame:
    """``complete_rows(flatten(raw))``, filtering before the address is cut."""
    return derive(with_parsed_contact(raw).where(is_complete_sql()))


def incomplete_from_raw(raw: DataFrame) -> DataFrame:
    """``quarantine(flatten(raw))``, filtering before the address is cut."""
    return derive(with_parsed_contact(raw).where(f"NOT ({is_complete_sql()})"))


def prepare_subscribers(raw: DataFrame, schema: T.StructType = S.CLEAN_STUDENTS) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) from raw learner rows; no shuffle."""
    return conform(complete_from_raw(raw), schema), incomplete_from_raw(raw)


def prepare_courses(raw: DataFrame) -> DataFrame:
    """Career-path lookup as loaded: named columns, no cleaning."""
    return raw.select(*S.COURSES.fieldNames())


def prepare_jobs(raw: DataFrame) -> DataFrame:
    """Job lookup without exact repeated rows (a job with two salaries stays twice)."""
    return dedup_rows(raw.select(*S.JOBS.fieldNames()))


def clean_students_of(spark: SparkSession, source: str) -> DataFrame:
    """Clean learner rows read from a source."""
    return conform(complete_from_raw(read_students(spark, source)), S.CLEAN_STUDENTS)


def quarantine_of(spark: SparkSession, source: str) -> DataFrame:
    """Quarantined (incomplete) learner rows read from a source."""
    return incomplete_from_raw(read_students(spark, source))


def flat_students_of(spark: SparkSession, source: str, **options) -> DataFrame:
    """Flattened learner rows read from a source."""
    return flatten(read_students(spark, source, **options))
