"""Declared schemas and table names of the subscriber database."""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


# Raw learner records, read by position; every measure arrives as text.
RAW_STUDENTS = _struct(
    [
        ("uuid", T.LongType()),
        ("name", T.StringType()),
        ("dob", T.StringType()),
        ("sex", T.StringType()),
        ("contact_info", T.StringType()),
        ("job_id", T.StringType()),
        ("num_course_taken", T.StringType()),
        ("current_career_path_id", T.StringType()),
        ("time_spent_hrs", T.StringType()),
    ]
)

# The fourteen working columns, in clean order.
STUDENT_COLUMNS = [
    "uuid", "name", "dob", "birth_year", "sex", "email_address", "street", "city",
    "state", "zipcode", "job_id", "num_course_taken", "current_career_path_id",
    "time_spent_hrs",
]

# Flattened learner rows before casting: uuid as read, everything else text.
FLAT_STUDENTS = _struct(
    [("uuid", T.LongType())] + [(c, T.StringType()) for c in STUDENT_COLUMNS[1:]]
)

# Clean learner rows: the working table behind every student target.
CLEAN_STUDENTS = _struct(
    [
        ("uuid", T.IntegerType()),
        ("name", T.StringType()),
        ("dob", T.DateType()),
        ("birth_year", T.IntegerType()),
        ("sex", T.StringType()),
        ("email_address", T.StringType()),
        ("street", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("zipcode", T.IntegerType()),
        ("job_id", T.IntegerType()),
        ("num_course_taken", T.IntegerType()),
        ("current_career_path_id", T.IntegerType()),
        ("time_spent_hrs", T.FloatType()),
    ]
)

COURSES = _struct(
    [
        ("career_path_id", T.LongType()),
        ("career_path_name", T.StringType()),
        ("hours_to_complete", T.LongType()),
    ]
)

JOBS = _struct(
    [
        ("job_id", T.LongType()),
        ("job_category", T.StringType()),
        ("avg_salary", T.LongType()),
    ]
)

TARGET_CATALOG = _struct(
    [
        ("table_name", T.StringType()),
        ("table_kind", T.StringType()),
        ("created_at", T.TimestampNTZType()),
    ]
)

# One row per load run; the time is in UTC.
LOAD_LOG = _struct(
    [
        ("load_time", T.TimestampNTZType()),
        ("load_allowed", T.BooleanType()),
        ("failed_errors", T.LongType()),
        ("failed_warnings", T.LongType()),
        ("input_rows", T.LongType()),
        ("clean_rows", T.LongType()),
        ("quarantined_rows", T.LongType()),
    ]
)

# Source table names inside a source folder or database.
STUDENTS_TABLE = "students"
COURSES_TABLE = "courses"
JOBS_TABLE = "student_jobs"
CATALOG_TABLE = "target_catalog"
LOAD_LOG_TABLE = "load_log"

LOADED_ON = "loaded_on_date"

# The seven target tables, in load order.
STUDENT_INFORMATION = "student_information"
STUDENT_DETAILS = "student_details"
STUDENT_STUDIES = "student_studies"
STUDENT_CONTACT = "student_contact"
COURSE_INFO = "course_info"
JOB_INFO = "job_info"
MISSING_DATA_ENTRIES = "missing_data_entries"

TARGET_TABLES = [
    STUDENT_INFORMATION, STUDENT_DETAILS, STUDENT_STUDIES, STUDENT_CONTACT,
    COURSE_INFO, JOB_INFO, MISSING_DATA_ENTRIES,
]

# Rows that a load set aside, next to the target tables.
REFUSED_STUDENTS = "refused_students"
REFUSED_COURSES = "refused_courses"
REFUSED_JOBS = "refused_jobs"

# Versions of learner rows with the load that brought them, and marks of those that a load ended.
HISTORY_TABLES = ["started", "ended"]

# Ids of learners whom no load may bring back.
ERASED_LEARNERS = "erased_learners"

# The four narrow student tables cut from the clean table; all share uuid.
STUDENT_GROUPS = {
    STUDENT_INFORMATION: ["uuid", "name", "job_id", "current_career_path_id"],
    STUDENT_DETAILS: ["uuid", "dob", "birth_year", "sex"],
    STUDENT_STUDIES: ["uuid", "num_course_taken", "time_spent_hrs"],
    STUDENT_CONTACT: ["uuid", "email_address", "street", "city", "state", "zipcode"],
}

# Tables whose rows carry the run's load time.
STAMPED_TABLES = {STUDENT_INFORMATION, MISSING_DATA_ENTRIES}

# Negative-value rules: a negative course count is a warning, negative hours an error.
NON_NEGATIVE_RULES = {"num_course_taken": "warn", "time_spent_hrs": "error"}
