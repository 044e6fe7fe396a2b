"""Reports over the learner table and its lookups.

Counts are hash aggregations with a map-side partial step, so a hot key, even
one held by a third of all learners, is combined inside each task before the
shuffle. Where a count meets a lookup, the facts are
counted per key first and only the per-key result is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.casts import cast_sql
from rosterflow.functions.fields import comma_pieces
from rosterflow.functions.missing import any_missing_sql, is_missing_sql, missing_column_names
from rosterflow.functions.sql import sql_name, sql_string
from rosterflow.operators.aggregates import (
    column_minima,
    count_by,
    distinct_keys,
    profile_missing,
)
from rosterflow.operators.joins import count_by_lookup, orphan_keys
from rosterflow.operators.ordering import preview, sort_by
from rosterflow.plans import schemas as S
from rosterflow.plans import subscribers as sub

# Columns whose text is cast to a non-text type on the way to the clean table.
CAST_COLUMNS = [
    "uuid", "dob", "birth_year", "zipcode", "job_id", "num_course_taken",
    "current_career_path_id", "time_spent_hrs",
]

CONTACT_ISSUES = ["contact_null", "not_json", "both_missing", "email_missing", "address_missing", "ok"]


def students_per_career_path(spark: SparkSession, source: str) -> DataFrame:
    """Clean learners per career path id, ordered by id, NULL first."""
    clean = sub.clean_students_of(spark, source)
    return sort_by(count_by(clean, ["current_career_path_id"], "count"), ["current_career_path_id"])


def students_per_job_category(spark: SparkSession, source: str) -> DataFrame:
    """Clean learners per job lookup row that at least one learner holds."""
    clean = sub.clean_students_of(spark, source)
    jobs = sub.prepare_jobs(sub.read_jobs(spark, source))
    return count_by_lookup(clean, "job_id", jobs, "job_id", "learners")


def career_path_enrolment_summary(spark: SparkSession, source: str) -> DataFrame:
    """Every career path with its clean learner count, zero included."""
    clean = sub.clean_students_of(spark, source)
    courses = sub.prepare_courses(sub.read_courses(spark, source))
    return count_by_lookup(
        clean, "current_career_path_id", courses, "career_path_id", "learners",
        keep_unmatched_lookup=True,
    )


def study_hours_by_career_path(spark: SparkSession, source: str) -> DataFrame:
    """Per career path: learners, their average study hours, and how many reached its length.

    Every row of the course lookup appears, with zero learners when none.
    ``avg_time_spent_hrs`` averages the non-NULL hours of clean learners on
    the path (NULL when there are none); ``learners_at_or_over_length``
    counts those whose hours reach the path's ``hours_to_complete``. Clean
    rows are first counted per (path, hours) value, so the join with the
    lookup sees one row per distinct value and a hot path cannot skew it.
    """
    clean = sub.clean_students_of(spark, source)
    courses = sub.prepare_courses(sub.read_courses(spark, source))
    per_value = clean.groupBy(
        F.col("current_career_path_id").alias("_path"), F.col("time_spent_hrs").alias("_hours")
    ).agg(F.count(F.lit(1)).alias("_n"))
    joined = courses.join(per_value, F.col("career_path_id") == F.col("_path"), "left")
    return joined.groupBy("career_path_id", "career_path_name", "hours_to_complete").agg(
        F.expr("CAST(coalesce(sum(_n), 0) AS BIGINT) AS learners"),
        F.expr("sum(CAST(_hours AS DOUBLE) * _n) / sum(CASE WHEN _hours IS NOT NULL THEN _n END) "
               "AS avg_time_spent_hrs"),
        F.expr("CAST(coalesce(sum(CASE WHEN _hours >= hours_to_complete THEN _n END), 0) AS BIGINT) "
               "AS learners_at_or_over_length"),
    )


def students_by_birth_year(spark: SparkSession, source: str) -> DataFrame:
    """Clean learners per birth year; NULL (a failed cast) is a group."""
    return count_by(sub.clean_students_of(spark, source), ["birth_year"], "learners")


def students_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Clean learners per state text exactly as recorded (leading space kept)."""
    return count_by(sub.clean_students_of(spark, source), ["state"], "learners")


def students_by_sex(spark: SparkSession, source: str) -> DataFrame:
    """Clean learners per sex text exactly as recorded, not normalised."""
    return count_by(sub.clean_students_of(spark, source), ["sex"], "learners")


def uncastable_values_report(spark: SparkSession, source: str) -> DataFrame:
    """Per cast column: complete rows whose present text fails its cast.

    Each complete row contributes only its failures (a filtered array, then
    an explode), so the shuffled data is one row per failed value; the eight
    columns always appear, with zeros.
    """
    complete = sub.complete_from_raw(sub.read_students(spark, source))
    types = {f.name: f.dataType for f in complete.schema.fields}
    wanted = {f.name: f.dataType for f in S.CLEAN_STUDENTS.fields}
    failures = ", ".join(
        f"CASE WHEN {sql_name(c)} IS NOT NULL AND ({cast_sql(c, types[c], wanted[c])}) IS NULL "
        f"THEN named_struct('column_name', {sql_string(c)}, 'value', CAST({sql_name(c)} AS STRING)) END"
        for c in CAST_COLUMNS
    )
    failed = complete.selectExpr(f"explode(array_compact(array({failures}))) AS f").select("f.*")
    per_value = failed.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").alias("failed_rows"), F.count(F.lit(1)).alias("distinct_failed_values")
    )
    names = spark.createDataFrame([(c,) for c in CAST_COLUMNS], "column_name string")
    return names.join(per_column, "column_name", "left").selectExpr(
        "column_name",
        "CAST(coalesce(failed_rows, 0) AS BIGINT) AS failed_rows",
        "CAST(coalesce(distinct_failed_values, 0) AS BIGINT) AS distinct_failed_values",
    )


def address_shape_report(spark: SparkSession, source: str) -> DataFrame:
    """Addresses per number of comma-separated pieces; NULL addresses left out."""
    contact = sub.with_contact(sub.read_students(spark, source))
    shaped = contact.where(F.col("mailing_address").isNotNull()).select(
        comma_pieces("mailing_address").alias("pieces")
    )
    return count_by(shaped, ["pieces"], "addresses")


def repeated_uuid_report(spark: SparkSession, source: str) -> DataFrame:
    """Learner ids held by two or more raw rows, with rows and distinct versions.

    Two aggregations: whole rows first (exact re-sends collapse map-side, and
    the shuffle key is the whole row, so one id with many versions still
    spreads over tasks), then per uuid on the already-reduced rows.
    """
    raw = sub.read_students(spark, source)
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_uuid = versions.groupBy("uuid").agg(
        F.sum("copies").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_versions"),
    )
    return per_uuid.where(F.col("raw_rows") > 1)


def conflicting_job_rows(spark: SparkSession, source: str) -> DataFrame:
    """Job ids with more than one lookup row after exact repeats are removed."""
    jobs = sub.prepare_jobs(sub.read_jobs(spark, source))
    per_id = jobs.groupBy("job_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.countDistinct("avg_salary").cast("bigint").alias("distinct_salaries"),
    )
    return per_id.where(F.col("versions") > 1)


def quarantine_by_missing_pattern(spark: SparkSession, source: str) -> DataFrame:
    """Quarantined rows grouped by exactly which columns are missing."""
    quarantined = sub.quarantine_of(spark, source)
    patterns = quarantined.select(
        missing_column_names(quarantined, S.STUDENT_COLUMNS).alias("missing_columns")
    )
    return count_by(patterns, ["missing_columns"], "rows")


def contact_issue(parsed: str = "_contact", raw_column: str = "contact_info") -> F.Column:
    """Classify contact JSON text from its parsed object: what, if anything, is wrong."""
    has_address = F.col(f"{parsed}.mailing_address").isNotNull()
    has_email = F.col(f"{parsed}.email").isNotNull()
    return (
        F.when(F.col(raw_column).isNull(), "contact_null")
        .when(F.col(parsed).isNull(), "not_json")
        .when(~has_address & ~has_email, "both_missing")
        .when(~has_email, "email_missing")
        .when(~has_address, "address_missing")
        .otherwise("ok")
    )


def contact_info_issue_report(spark: SparkSession, source: str) -> DataFrame:
    """Raw rows per contact JSON issue; only issues that occur appear."""
    parsed = sub.with_parsed_contact(sub.read_students(spark, source))
    return count_by(parsed.select(contact_issue().alias("issue")), ["issue"], "rows")


def job_id_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rows per job id in the raw job lookup; NULL is a group."""
    return count_by(sub.read_jobs(spark, source), ["job_id"], "count")


def distinct_job_ids_in_use(spark: SparkSession, source: str) -> DataFrame:
    """Job ids held by clean learners, NULL included."""
    return distinct_keys(sub.clean_students_of(spark, source), "job_id")


def distinct_career_paths_in_use(spark: SparkSession, source: str) -> DataFrame:
    """Career path ids held by clean learners, NULL included."""
    return distinct_keys(sub.clean_students_of(spark, source), "current_career_path_id")


def orphan_job_ids(spark: SparkSession, source: str) -> DataFrame:
    """Job ids of clean learners that the job lookup lacks, with rows holding each."""
    clean = sub.clean_students_of(spark, source)
    jobs = sub.prepare_jobs(sub.read_jobs(spark, source))
    return orphan_keys(clean, "job_id", jobs, "job_id", count_as="learner_rows")


def orphan_career_path_ids(spark: SparkSession, source: str) -> DataFrame:
    """Career path ids of clean learners that the course lookup lacks, with rows holding each."""
    clean = sub.clean_students_of(spark, source)
    courses = sub.prepare_courses(sub.read_courses(spark, source))
    return orphan_keys(
        clean, "current_career_path_id", courses, "career_path_id", count_as="learner_rows"
    )


def study_minima(spark: SparkSession, source: str) -> DataFrame:
    """Smallest course count and study hours among clean learners."""
    return column_minima(
        sub.clean_students_of(spark, source), ["num_course_taken", "time_spent_hrs"]
    )


def reconcile_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Raw, clean and quarantined row counts and distinct uuids, in one pass."""
    parsed = sub.with_parsed_contact(sub.read_students(spark, source))
    complete = sub.is_complete_sql()
    return parsed.selectExpr(
        "CAST(count(1) AS BIGINT) AS input_rows",
        f"CAST(count_if({complete}) AS BIGINT) AS clean_rows",
        f"CAST(count_if(NOT ({complete})) AS BIGINT) AS quarantined_rows",
        "CAST(count(DISTINCT uuid) AS BIGINT) AS distinct_uuids",
    )


def preview_clean_students(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    """The first n clean rows by all fourteen columns (uuid first), NULL first."""
    return preview(sub.clean_students_of(spark, source), n, order_by=S.STUDENT_COLUMNS)


def profile_missing_raw(spark: SparkSession, source: str) -> DataFrame:
    """Missing values per flattened column, before the quarantine."""
    return profile_missing(sub.flat_students_of(spark, source), S.STUDENT_COLUMNS)


def profile_missing_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Missing values per column of the quarantined rows."""
    return profile_missing(sub.quarantine_of(spark, source), S.STUDENT_COLUMNS)


def profile_missing_clean(spark: SparkSession, source: str) -> DataFrame:
    """Missing values per clean column; above zero only where a cast failed."""
    return profile_missing(sub.clean_students_of(spark, source), S.STUDENT_COLUMNS)


def eda_profile_students(spark: SparkSession, source: str) -> DataFrame:
    """Missing counts per column for all, quarantined and clean rows, in one pass.

    Each row is flattened once, flagged complete or not and cast; one
    aggregation counts the three stages together and the single result row
    is unpivoted into (stage, column_name, missing_count).
    """
    flat = sub.flat_students_of(spark, source)
    text_types = {f.name: f.dataType for f in flat.schema.fields}
    clean_types = {f.name: f.dataType for f in S.CLEAN_STUDENTS.fields}
    staged = flat.selectExpr(
        f"NOT {any_missing_sql(flat, S.STUDENT_COLUMNS)} AS _complete",
        *[f"{sql_name(c)} AS t{i}" for i, c in enumerate(S.STUDENT_COLUMNS)],
        *[f"{cast_sql(c, text_types[c], clean_types[c])} AS c{i}" for i, c in enumerate(S.STUDENT_COLUMNS)],
    )
    aggs = []
    entries = {"all": [], "quarantined": [], "clean": []}
    for i, c in enumerate(S.STUDENT_COLUMNS):
        text_missing = is_missing_sql(f"t{i}", text_types[c])
        aggs += [
            f"count_if({text_missing}) AS a{i}",
            f"count_if(NOT _complete AND {text_missing}) AS q{i}",
            f"count_if(_complete AND {is_missing_sql(f'c{i}', clean_types[c])}) AS k{i}",
        ]
        entries["all"].append((c, f"a{i}"))
        entries["quarantined"].append((c, f"q{i}"))
        entries["clean"].append((c, f"k{i}"))
    measured = staged.agg(*[F.expr(a) for a in aggs])
    rows = ", ".join(
        f"named_struct('stage', {sql_string(stage)}, 'column_name', {sql_string(c)}, "
        f"'missing_count', CAST({m} AS BIGINT))"
        for stage, pairs in entries.items()
        for c, m in pairs
    )
    return measured.selectExpr(f"inline(array({rows}))")


GROUPING_COLUMNS = ["sex", "state", "job_id", "current_career_path_id"]


def missing_data_by_group(spark: SparkSession, source: str) -> DataFrame:
    """Which columns lack values in each group of learners, by sex, state, job and career path.

    Returns ``group_column``, ``group_value``, ``missing_column``, the group's
    ``group_rows`` and those without a value. Values are taken as they are, NULL
    is a group, and columns without a gap in a group do not appear. All
    groupings come from one pass, and rows are counted before they are moved.
    """
    flat = sub.flat_students_of(spark, source)
    groups = ", ".join(f"named_struct('group_column', {sql_string(c)}, 'group_value', {sql_name(c)})" for c in GROUPING_COLUMNS)
    gaps = [f"{sql_name(c)} IS NULL AS _no_{i}" for i, c in enumerate(flat.columns)]
    grouped = flat.selectExpr(f"inline(array({groups}))", *gaps).groupBy("group_column", "group_value").agg(
        F.count(F.lit(1)).alias("group_rows"), *[F.expr(f"count_if(_no_{i}) AS _no_{i}") for i in range(len(flat.columns))])
    counts = ", ".join(f"named_struct('missing_column', {sql_string(c)}, 'missing_rows', _no_{i})" for i, c in enumerate(flat.columns))
    return grouped.selectExpr("group_column", "group_value", "group_rows", f"inline(array({counts}))").where("missing_rows > 0").select(
        "group_column", "group_value", "missing_column", "group_rows", "missing_rows")


__all__ = [
    "address_shape_report", "career_path_enrolment_summary", "conflicting_job_rows",
    "contact_info_issue_report", "distinct_career_paths_in_use", "distinct_job_ids_in_use",
    "eda_profile_students", "job_id_counts", "missing_data_by_group", "orphan_career_path_ids", "orphan_job_ids",
    "preview_clean_students", "profile_missing_clean", "profile_missing_quarantine",
    "profile_missing_raw", "quarantine_by_missing_pattern", "reconcile_row_counts",
    "repeated_uuid_report", "students_by_birth_year", "students_by_sex", "students_by_state",
    "students_per_career_path", "students_per_job_category", "study_hours_by_career_path", "study_minima",
    "uncastable_values_report",
]
