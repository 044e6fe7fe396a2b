"""Reference SQL: each query's expected result written as plain DuckDB SQL.

These are independent statements of what the Spark queries compute, over
the source tables registered as views named ``students``, ``courses``,
``student_jobs`` and ``target_catalog``. The tests run them and compare.
Each constant is named for the result it computes.
"""

from __future__ import annotations

from rosterflow.functions.casts import DECIMAL_TEXT, INTEGER_TEXT
from rosterflow.plans import schemas as S

COLUMNS = S.STUDENT_COLUMNS
TEXT_COLUMNS = ["name", "sex", "email_address", "street", "city", "state"]
CAST_COLUMNS = [
    "uuid", "dob", "birth_year", "zipcode", "job_id", "num_course_taken",
    "current_career_path_id", "time_spent_hrs",
]


def _int(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, '{INTEGER_TEXT}', 1), '') AS INTEGER)"


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(trim({c}) AS DATE) END")


def _float(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{DECIMAL_TEXT.strip('^$')}') "
            f"THEN nullif(nullif(TRY_CAST(trim({c}) AS FLOAT), 'inf'::FLOAT), '-inf'::FLOAT) END")


def _cast(c: str) -> str:
    if c == "uuid":
        return "TRY_CAST(uuid AS INTEGER)"
    if c == "dob":
        return _date(c)
    if c == "time_spent_hrs":
        return _float(c)
    if c in TEXT_COLUMNS:
        return c
    return _int(c)


CAST_SELECT = ", ".join(f"{_cast(c)} AS {c}" for c in COLUMNS)
ALL_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in COLUMNS)

# Flattened learner rows, complete and incomplete rows, clean rows, lookups.
BASE_VIEWS = f"""
contact AS (
  SELECT *, CASE WHEN json_valid(contact_info) THEN
              CASE WHEN json_type(contact_info) = 'OBJECT' THEN contact_info END END AS cj
  FROM students
),
fields AS (
  SELECT *, json_extract_string(cj, '$.mailing_address') AS mailing_address,
            json_extract_string(cj, '$.email') AS email_address
  FROM contact
),
flat AS (
  SELECT uuid, name, dob, split_part(dob, '-', 1) AS birth_year, sex, email_address,
         split_part(mailing_address, ',', 1) AS street, split_part(mailing_address, ',', 2) AS city,
         split_part(mailing_address, ',', 3) AS state, split_part(mailing_address, ',', 4) AS zipcode,
         job_id, num_course_taken, current_career_path_id, time_spent_hrs
  FROM fields
),
complete AS (SELECT * FROM flat WHERE {ALL_PRESENT}),
quarantined AS (SELECT * FROM flat WHERE NOT ({ALL_PRESENT})),
clean AS (SELECT {CAST_SELECT} FROM complete),
jobs AS (SELECT DISTINCT job_id, job_category, avg_salary FROM student_jobs)
"""


def _with(body: str) -> str:
    return f"WITH {BASE_VIEWS.strip()}\n{body.strip()}\n"


def _report(rows: list[tuple[str, str, str, str]]) -> str:
    """Report rows from (check, column_name, violations SQL, severity)."""
    parts = [
        f"SELECT '{chk}' AS \"check\", '{col}' AS column_name, CAST(({sql}) AS BIGINT) AS violations, "
        f"'{sev}' AS severity"
        for chk, col, sql, sev in rows
    ]
    return ("SELECT \"check\", column_name, violations, severity, violations = 0 AS passed FROM (\n"
            + "\nUNION ALL\n".join(parts) + "\n) r")


def _nulls(table: str, label: str, cols: list[str]) -> list[tuple[str, str, str, str]]:
    return [("not_null", f"{label}.{c}", f"SELECT COUNT(*) FILTER (WHERE {c} IS NULL) FROM {table}", "error")
            for c in cols]


def _orphans(col: str, parent: str, parent_col: str) -> str:
    return (f"SELECT COUNT(*) FROM (SELECT DISTINCT {col} FROM clean) c WHERE NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{parent_col} IS NOT DISTINCT FROM c.{col})")


NON_NEGATIVE_ROWS = [
    ("non_negative", "students.num_course_taken",
     "SELECT COUNT(*) FILTER (WHERE num_course_taken < 0) FROM clean", "warn"),
    ("non_negative", "students.time_spent_hrs",
     "SELECT COUNT(*) FILTER (WHERE time_spent_hrs < 0) FROM clean", "error"),
]
FOREIGN_KEY_ROWS = [
    ("foreign_key", "students.job_id", _orphans("job_id", "jobs", "job_id"), "error"),
    ("foreign_key", "students.current_career_path_id",
     _orphans("current_career_path_id", "courses", "career_path_id"), "error"),
]
STUDENT_SCHEMA_ROWS = [("schema", f"students.{c}", "0", "error") for c in COLUMNS]
NON_EMPTY_ROWS = [("non_empty", "students", "SELECT CASE WHEN COUNT(*) = 0 THEN 1 ELSE 0 END FROM clean", "error")]

GATE_REPORT_ROWS = (
    _nulls("courses", "courses", ["career_path_id", "career_path_name", "hours_to_complete"])
    + _nulls("jobs", "jobs", ["job_id", "job_category", "avg_salary"])
    + _nulls("clean", "students", COLUMNS)
    + NON_NEGATIVE_ROWS + STUDENT_SCHEMA_ROWS + FOREIGN_KEY_ROWS + NON_EMPTY_ROWS
)


def _profile(table: str, floating: tuple[str, ...] = ()) -> str:
    cols = ", ".join(
        f"COUNT(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in floating else ''}) "
        f"AS {c}_Missing_Count"
        for c in COLUMNS
    )
    return _with(f"SELECT {cols} FROM {table}")


def _failed(c: str) -> str:
    value = "CAST(uuid AS VARCHAR)" if c == "uuid" else c
    return f"SELECT '{c}' AS column_name, {value} AS value FROM complete WHERE {_cast(c)} IS NULL"


ORDER_CLEAN = ", ".join(f"{c} NULLS FIRST" for c in COLUMNS)

SCAN_STUDENTS_SQL = _with(
    "SELECT uuid, name, dob, sex, contact_info, job_id, num_course_taken, "
    "current_career_path_id, time_spent_hrs FROM students")
FLATTEN_STUDENTS_SQL = _with("SELECT * FROM flat")
EXTRACT_CONTACT_FIELDS_SQL = _with("SELECT uuid, mailing_address, email_address FROM fields")
SPLIT_MAILING_ADDRESS_SQL = _with(
    "SELECT uuid, mailing_address, split_part(mailing_address, ',', 1) AS street, "
    "split_part(mailing_address, ',', 2) AS city, split_part(mailing_address, ',', 3) AS state, "
    "split_part(mailing_address, ',', 4) AS zipcode FROM fields")
DERIVE_BIRTH_YEAR_SQL = _with("SELECT uuid, dob, split_part(dob, '-', 1) AS birth_year FROM students")
COMPLETE_STUDENT_ROWS_SQL = _with("SELECT * FROM complete")
CONFORM_STUDENT_TYPES_SQL = _with(f"SELECT {CAST_SELECT} FROM flat")
CLEAN_STUDENTS_SQL = _with("SELECT * FROM clean")
QUARANTINE_STUDENTS_SQL = _with("SELECT * FROM quarantined")
STUDENTS_WITH_NULL_JOB_ID_SQL = _with("SELECT * FROM flat WHERE job_id IS NULL")
DEDUP_STUDENT_ROWS_SQL = _with("SELECT DISTINCT * EXCLUDE (cj) FROM contact")
STUDENTS_WITH_CAREER_PATH_SQL = _with(
    "SELECT c.*, p.career_path_name, p.hours_to_complete FROM clean c "
    "JOIN courses p ON c.current_career_path_id = p.career_path_id")
MAILING_LIST_SQL = _with(
    "SELECT DISTINCT uuid, name, trim(street, ' ') AS street, trim(city, ' ') AS city, trim(state, ' ') AS state, "
    "trim(zipcode, ' ') AS zipcode FROM complete")
LEARNERS_SHARING_EMAIL_SQL = _with(
    "SELECT email, uuid, learners FROM (SELECT DISTINCT lower(trim(email_address, ' ')) AS email, uuid FROM fields) e "
    "JOIN (SELECT lower(trim(email_address, ' ')) AS email, CAST(COUNT(DISTINCT uuid) AS BIGINT) AS learners "
    "FROM fields GROUP BY 1) n USING (email) WHERE email <> '' AND learners > 1")
REFUSAL_REASONS = (
    [f"CASE WHEN {_cast(c)} IS NULL THEN 'not_null {c}' END" for c in COLUMNS]
    + [f"CASE WHEN {_cast('time_spent_hrs')} < 0 THEN 'non_negative time_spent_hrs' END"]
    + [f"CASE WHEN {_cast(c)} NOT IN (SELECT {key} FROM {table} t WHERE {whole}) THEN 'foreign_key {c}' END"
       for c, key, table, whole in (
           ("job_id", "t.job_id", "jobs", "t.job_id + t.avg_salary IS NOT NULL AND t.job_category IS NOT NULL"),
           ("current_career_path_id", "t.career_path_id", "courses",
            "t.career_path_id + t.hours_to_complete IS NOT NULL AND t.career_path_name IS NOT NULL"))]
)
REFUSED_STUDENTS_SQL = _with(f"""
SELECT * FROM (SELECT *, list_sort(list_filter([{', '.join(REFUSAL_REASONS)}], lambda r: r IS NOT NULL)) AS reasons FROM complete)
WHERE len(reasons) > 0""")
PREPARE_COURSES_SQL = "SELECT career_path_id, career_path_name, hours_to_complete FROM courses"
PREPARE_JOBS_SQL = "SELECT DISTINCT job_id, job_category, avg_salary FROM student_jobs"

STUDENTS_PER_CAREER_PATH_SQL = _with(
    "SELECT current_career_path_id, CAST(COUNT(*) AS BIGINT) AS count FROM clean "
    "GROUP BY 1 ORDER BY 1 NULLS FIRST")
STUDENTS_PER_JOB_CATEGORY_SQL = _with(
    "SELECT j.job_id, j.job_category, j.avg_salary, c.learners FROM jobs j JOIN "
    "(SELECT job_id, CAST(COUNT(*) AS BIGINT) AS learners FROM clean GROUP BY 1) c ON j.job_id = c.job_id")
CAREER_PATH_ENROLMENT_SUMMARY_SQL = _with(
    "SELECT p.career_path_id, p.career_path_name, p.hours_to_complete, "
    "CAST(COALESCE(c.learners, 0) AS BIGINT) AS learners FROM courses p LEFT JOIN "
    "(SELECT current_career_path_id, COUNT(*) AS learners FROM clean GROUP BY 1) c "
    "ON p.career_path_id = c.current_career_path_id")
STUDY_HOURS_BY_CAREER_PATH_SQL = _with(
    "SELECT p.career_path_id, p.career_path_name, p.hours_to_complete, "
    "CAST(COUNT(c.current_career_path_id) AS BIGINT) AS learners, "
    "AVG(CAST(c.time_spent_hrs AS DOUBLE)) AS avg_time_spent_hrs, "
    "CAST(COUNT(*) FILTER (WHERE c.time_spent_hrs >= p.hours_to_complete) AS BIGINT) "
    "AS learners_at_or_over_length "
    "FROM courses p LEFT JOIN clean c ON p.career_path_id = c.current_career_path_id "
    "GROUP BY p.career_path_id, p.career_path_name, p.hours_to_complete")
STUDENTS_BY_BIRTH_YEAR_SQL = _with(
    "SELECT birth_year, CAST(COUNT(*) AS BIGINT) AS learners FROM clean GROUP BY 1")
STUDENTS_BY_STATE_SQL = _with("SELECT state, CAST(COUNT(*) AS BIGINT) AS learners FROM clean GROUP BY 1")
STUDENTS_BY_SEX_SQL = _with("SELECT sex, CAST(COUNT(*) AS BIGINT) AS learners FROM clean GROUP BY 1")
UNCASTABLE_VALUES_REPORT_SQL = _with(
    "SELECT n.column_name, CAST(COALESCE(f.failed_rows, 0) AS BIGINT) AS failed_rows, "
    "CAST(COALESCE(f.distinct_failed_values, 0) AS BIGINT) AS distinct_failed_values FROM (VALUES "
    + ", ".join(f"('{c}')" for c in CAST_COLUMNS)
    + ") n(column_name) LEFT JOIN (SELECT column_name, COUNT(*) AS failed_rows, "
    "COUNT(DISTINCT value) AS distinct_failed_values FROM ("
    + " UNION ALL ".join(_failed(c) for c in CAST_COLUMNS)
    + ") x GROUP BY column_name) f ON n.column_name = f.column_name")
ADDRESS_SHAPE_REPORT_SQL = _with(
    "SELECT CAST(length(mailing_address) - length(replace(mailing_address, ',', '')) + 1 AS INTEGER) "
    "AS pieces, CAST(COUNT(*) AS BIGINT) AS addresses FROM fields WHERE mailing_address IS NOT NULL GROUP BY 1")
REPEATED_UUID_REPORT_SQL = (
    "SELECT uuid, CAST(SUM(copies) AS BIGINT) AS raw_rows, CAST(COUNT(*) AS BIGINT) AS distinct_versions "
    "FROM (SELECT uuid, name, dob, sex, contact_info, job_id, num_course_taken, current_career_path_id, "
    "time_spent_hrs, COUNT(*) AS copies FROM students GROUP BY ALL) v "
    "GROUP BY uuid HAVING SUM(copies) > 1")
CONFLICTING_JOB_ROWS_SQL = _with(
    "SELECT job_id, CAST(COUNT(*) AS BIGINT) AS versions, "
    "CAST(COUNT(DISTINCT avg_salary) AS BIGINT) AS distinct_salaries FROM jobs GROUP BY job_id "
    "HAVING COUNT(*) > 1")
QUARANTINE_BY_MISSING_PATTERN_SQL = _with(
    "SELECT list_filter([" + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in COLUMNS)
    + "], lambda x: x IS NOT NULL) AS missing_columns, CAST(COUNT(*) AS BIGINT) AS rows "
    "FROM quarantined GROUP BY 1")
CONTACT_INFO_ISSUE_REPORT_SQL = _with(
    "SELECT issue, CAST(COUNT(*) AS BIGINT) AS rows FROM (SELECT CASE "
    "WHEN contact_info IS NULL THEN 'contact_null' WHEN cj IS NULL THEN 'not_json' "
    "WHEN mailing_address IS NULL AND email_address IS NULL THEN 'both_missing' "
    "WHEN email_address IS NULL THEN 'email_missing' WHEN mailing_address IS NULL THEN 'address_missing' "
    "ELSE 'ok' END AS issue FROM fields) i GROUP BY 1")
JOB_ID_COUNTS_SQL = "SELECT job_id, CAST(COUNT(*) AS BIGINT) AS count FROM student_jobs GROUP BY 1"
DISTINCT_JOB_IDS_IN_USE_SQL = _with("SELECT DISTINCT job_id FROM clean")
DISTINCT_CAREER_PATHS_IN_USE_SQL = _with("SELECT DISTINCT current_career_path_id FROM clean")
ORPHAN_JOB_IDS_SQL = _with(
    "SELECT job_id, CAST(COUNT(*) AS BIGINT) AS learner_rows FROM clean c WHERE NOT EXISTS "
    "(SELECT 1 FROM jobs j WHERE j.job_id IS NOT DISTINCT FROM c.job_id) GROUP BY job_id")
ORPHAN_CAREER_PATH_IDS_SQL = _with(
    "SELECT current_career_path_id, CAST(COUNT(*) AS BIGINT) AS learner_rows FROM clean c WHERE NOT EXISTS "
    "(SELECT 1 FROM courses p WHERE p.career_path_id IS NOT DISTINCT FROM c.current_career_path_id) "
    "GROUP BY current_career_path_id")
STUDY_MINIMA_SQL = _with(
    "SELECT MIN(num_course_taken) AS min_num_course_taken, MIN(time_spent_hrs) AS min_time_spent_hrs "
    "FROM clean")
RECONCILE_ROW_COUNTS_SQL = _with(
    "SELECT (SELECT COUNT(*) FROM students) AS input_rows, (SELECT COUNT(*) FROM complete) AS clean_rows, "
    "(SELECT COUNT(*) FROM quarantined) AS quarantined_rows, "
    "(SELECT COUNT(DISTINCT uuid) FROM students) AS distinct_uuids")
PREVIEW_CLEAN_STUDENTS_SQL = _with(f"SELECT * FROM clean ORDER BY {ORDER_CLEAN} LIMIT 5")
PROFILE_MISSING_RAW_SQL = _profile("flat")
PROFILE_MISSING_QUARANTINE_SQL = _profile("quarantined")
PROFILE_MISSING_CLEAN_SQL = _profile("clean", floating=("time_spent_hrs",))
EDA_PROFILE_STUDENTS_SQL = _with(
    "\nUNION ALL\n".join(
        f"SELECT '{stage}' AS stage, '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} IS NULL"
        f"{' OR isnan(' + c + ')' if stage == 'clean' and c == 'time_spent_hrs' else ''}) AS BIGINT) "
        f"AS missing_count FROM {rel}"
        for stage, rel in [("all", "flat"), ("quarantined", "quarantined"), ("clean", "clean")]
        for c in COLUMNS
    ))

CHECK_NOT_NULL_COURSES_SQL = _report(_nulls("courses", "courses", ["career_path_id", "career_path_name", "hours_to_complete"]))
CHECK_NOT_NULL_JOBS_SQL = _with(_report(_nulls("jobs", "jobs", ["job_id", "job_category", "avg_salary"])))
CHECK_NOT_NULL_STUDENTS_SQL = _with(_report(_nulls("clean", "students", COLUMNS)))
CHECK_NON_NEGATIVE_STUDY_SQL = _with(_report(NON_NEGATIVE_ROWS))
CHECK_JOB_FOREIGN_KEY_SQL = _with(_report(FOREIGN_KEY_ROWS[:1]))
CHECK_CAREER_PATH_FOREIGN_KEY_SQL = _with(_report(FOREIGN_KEY_ROWS[1:]))
QUALITY_GATE_REPORT_SQL = _with(_report(GATE_REPORT_ROWS))
GATE_DECISION_SQL = _with(
    "SELECT failed_errors = 0 AS load_allowed, failed_errors, failed_warnings FROM (SELECT "
    "CAST(COUNT(*) FILTER (WHERE severity = 'error' AND NOT passed) AS BIGINT) AS failed_errors, "
    "CAST(COUNT(*) FILTER (WHERE severity = 'warn' AND NOT passed) AS BIGINT) AS failed_warnings FROM ("
    + _report(GATE_REPORT_ROWS) + ") g) d")
CHECK_TARGET_TABLES_SQL = (
    "SELECT COALESCE(e.table_name, f.table_name) AS table_name, CASE "
    "WHEN e.table_name IS NOT NULL AND f.table_name IS NOT NULL THEN 'present' "
    "WHEN e.table_name IS NOT NULL THEN 'absent' ELSE 'unexpected' END AS status, "
    "CASE WHEN e.table_name IS NULL THEN 'warn' ELSE 'info' END AS severity FROM (VALUES "
    + ", ".join(f"('{t}')" for t in S.TARGET_TABLES)
    + ") e(table_name) FULL OUTER JOIN (SELECT DISTINCT table_name FROM target_catalog) f "
    "ON e.table_name = f.table_name")

STUDENT_DETAILS_SQL = _with("SELECT uuid, dob, birth_year, sex FROM clean")
STUDENT_STUDIES_SQL = _with("SELECT uuid, num_course_taken, time_spent_hrs FROM clean")
STUDENT_CONTACT_SQL = _with("SELECT uuid, email_address, street, city, state, zipcode FROM clean")
COURSE_INFO_SQL = PREPARE_COURSES_SQL
JOB_INFO_SQL = PREPARE_JOBS_SQL
TARGET_ROW_COUNTS_SQL = _with(
    "\nUNION ALL\n".join(
        [f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM clean" for t in S.STUDENT_GROUPS]
        + ["SELECT 'missing_data_entries', CAST(COUNT(*) AS BIGINT) FROM quarantined",
           "SELECT 'course_info', CAST(COUNT(*) AS BIGINT) FROM courses",
           "SELECT 'job_info', CAST(COUNT(*) AS BIGINT) FROM jobs"]))
EMPTY_ROUNDTRIP_DIFFERENCE_SQL = "SELECT CAST(NULL AS VARCHAR) AS side, CAST(NULL AS VARCHAR) AS row WHERE false"


def student_information_sql(load_time: str) -> str:
    """student_information stamped with a given load time literal."""
    return _with(f"SELECT uuid, name, job_id, current_career_path_id, "
                 f"TIMESTAMPTZ '{load_time}' AS loaded_on_date FROM clean")


def missing_data_entries_sql(load_time: str) -> str:
    """missing_data_entries stamped with a given load time literal."""
    return _with(f"SELECT *, TIMESTAMPTZ '{load_time}' AS loaded_on_date FROM quarantined")

MISSING_DATA_BY_GROUP_SQL = _with(" UNION ALL ".join(
    f"SELECT '{group}' AS group_column, {group} AS group_value, '{c}' AS missing_column, COUNT(*) AS group_rows, "
    f"COUNT(*) FILTER ({c} IS NULL) AS missing_rows FROM flat GROUP BY {group} HAVING COUNT(*) FILTER ({c} IS NULL) > 0"
    for group in ("sex", "state", "job_id", "current_career_path_id") for c in COLUMNS))

_COMPARED = [("students", "clean", c, "text" if c in TEXT_COLUMNS else "number") for c in COLUMNS if c not in ("dob", "time_spent_hrs")] + [
    (label, table, f.name, "text" if f.dataType.typeName() == "string" else "number")
    for label, table, schema in (("courses", "courses", S.COURSES), ("jobs", "student_jobs", S.JOBS)) for f in schema.fields]
_VALUES = " UNION ".join(
    f"SELECT '{label}' AS tab, '{label}.{c}' AS col, '{kind}' AS kind, CAST({c} AS VARCHAR) AS value FROM {table} WHERE {c} IS NOT NULL"
    for label, table, c, kind in _COMPARED)
SHARED_VALUES_SQL = _with(f"""
SELECT a.col AS child_column, b.col AS parent_column, any_value(n) AS distinct_values, COUNT(*) AS found_values
FROM ({_VALUES}) a JOIN ({_VALUES}) b ON a.kind = b.kind AND a.value = b.value AND a.tab <> b.tab
JOIN (SELECT col, COUNT(*) AS n FROM ({_VALUES}) GROUP BY col) c ON c.col = a.col
GROUP BY 1, 2""")
