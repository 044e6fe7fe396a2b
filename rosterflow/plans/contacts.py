"""Who to write to, and whose records need attention: reports about individual learners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.missing import is_missing_sql
from rosterflow.functions.sql import sql_name
from rosterflow.operators.joins import attach_by_key
from rosterflow.plans import schemas as S
from rosterflow.plans import subscribers as sub


def students_with_career_path(spark: SparkSession, source: str) -> DataFrame:
    """Clean learners with the name and length of the path they are on.

    Learners without a path, or on one the lookup lacks, do not appear. Spark
    broadcasts the lookup while it is small, so a popular path stays spread
    over all tasks.
    """
    courses = sub.prepare_courses(sub.read_courses(spark, source))
    return attach_by_key(sub.clean_students_of(spark, source), courses, "current_career_path_id", "career_path_id")


def mailing_list(spark: SparkSession, source: str) -> DataFrame:
    """Distinct postal addresses of fully recorded learners, trimmed, with zipcodes as text."""
    complete = sub.complete_from_raw(sub.read_students(spark, source))
    return complete.select("uuid", "name", *[F.trim(part).alias(part) for part in sub.ADDRESS_PARTS]).distinct()


def learners_sharing_email(spark: SparkSession, source: str) -> DataFrame:
    """Emails that several learner ids hold, with each id and their number.

    Case and surrounding spaces make no difference. Ids are counted per email
    before the join, and most emails drop out there.
    """
    email = F.lower(F.trim("email_address")).alias("email")
    held = sub.with_contact(sub.read_students(spark, source)).select(email, "uuid").where("email <> ''").distinct()
    shared = held.groupBy("email").agg(F.count("uuid").alias("learners")).where("learners > 1")
    return held.join(shared, "email").select("email", "uuid", "learners")


def learners_lost_to_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Learners none of whose rows is complete, with the columns that no row of theirs fills."""
    flat = sub.flat_students_of(spark, source)
    missing = {f.name: is_missing_sql(f.name, f.dataType) for f in flat.schema.fields}
    per_learner = flat.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("quarantined_rows"),
        F.expr(f"bool_or(NOT ({' OR '.join(missing.values())}))").alias("__complete"),
        *[F.expr(f"bool_and({missing[c]})").alias(f"__no_{c}") for c in S.STUDENT_COLUMNS if c != "uuid"])
    names = ", ".join(f"CASE WHEN {sql_name('__no_' + c)} THEN '{c}' END" for c in S.STUDENT_COLUMNS if c != "uuid")
    return per_learner.where("NOT __complete").select(
        "uuid", "quarantined_rows", F.expr(f"array_compact(array({names}))").alias("missing_columns"))
