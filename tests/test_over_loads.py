"""What is kept over several loads: all tables at once, versions of learners, profiles of values. All people are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rosterflow.plans import learner_history as history
from rosterflow.plans import schemas as S
from rosterflow.plans.passing import load_at_once, published_row_counts
from rosterflow.plans.profiles import distinct_values_over_loads, profile_values
from rosterflow.sources.versions import new_version, publish, published
from tests.helpers import bag, courses_rows, jobs_rows, student


def test_readers_see_whole_loads_only(spark, workdir):
    def sources(*learners):
        return (spark.createDataFrame(list(learners), S.RAW_STUDENTS), spark.createDataFrame(courses_rows(), S.COURSES),
                spark.createDataFrame(jobs_rows(), S.JOBS))

    def counts():
        return {r.table_name: r.row_count for r in published_row_counts(spark, workdir).collect()}

    def stop(table):
        if table == S.STUDENT_DETAILS:
            raise KeyboardInterrupt

    assert counts() == {}
    assert load_at_once(*sources(student(1), student(2, sex=None)), workdir)
    first = counts()
    assert set(first) == set(S.TARGET_TABLES) and first[S.STUDENT_DETAILS] == first[S.MISSING_DATA_ENTRIES] == 1
    seen = published(spark, workdir)
    with pytest.raises(KeyboardInterrupt):
        load_at_once(*sources(student(1), student(2), student(3)), workdir, progress=stop)
    assert published(spark, workdir) == seen and counts() == first
    assert not load_at_once(*sources(student(4, hours="-1")), workdir) and counts() == first
    assert load_at_once(*sources(student(1), student(2), student(3)), workdir)
    assert counts()[S.STUDENT_CONTACT] == 3 and counts()[S.MISSING_DATA_ENTRIES] == 0
    assert spark.read.parquet(f"{seen[0]}/{S.STUDENT_DETAILS}").count() == 1  # for those who still read it


def test_pointer_names_several_folders_in_order(spark, workdir):
    folders = [new_version(workdir) for _ in range(3)]
    publish(spark, workdir, folders[:1])
    publish(spark, workdir, folders)
    assert published(spark, workdir) == folders


def test_history_against_the_loads_themselves(spark, workdir):
    def load(*rows):
        return spark.createDataFrame(rows, "uuid int, name string, hours float")

    days = [dt.datetime(2024, month, 1, tzinfo=dt.timezone.utc) for month in (1, 2, 3, 4)]
    loads = [load((1, "Ann", 1.0), (1, "Ann", 1.0), (2, None, None), (None, "x", 0.0)), load((1, "Ann", 2.0), (2, None, None), (None, "x", -0.0)),
             load((1, "Ann", 1.0), (3, "ann", 1.0)), load((1, "Ann", 1.0), (2, None, None))]
    with pytest.raises(ValueError):
        history.learner_history(spark, workdir)
    for clean, day in zip(loads, days):
        history.record_load(clean, workdir, day)
    with pytest.raises(ValueError):
        history.record_load(loads[0], workdir, days[3])
    versions = [(r.uuid, r.hours, r.valid_from.month, r.valid_to and r.valid_to.month) for r in history.learner_history(spark, workdir).collect()]
    assert sorted(versions, key=repr) == sorted([
        (1, 1.0, 1, 2), (1, 2.0, 2, 3), (1, 1.0, 3, None), (2, None, 1, 3), (2, None, 4, None), (None, 0.0, 1, 3), (3, 1.0, 3, 4)], key=repr)
    for clean, day in zip(loads, days):
        for moment in (day, day + dt.timedelta(days=20)):
            assert bag(history.learners_at(spark, workdir, moment)) == bag(clean.distinct())
    assert history.learners_at(spark, workdir, days[0] - dt.timedelta(days=1)).count() == 0


@pytest.mark.parametrize("all_wrong", [False, True])
def test_a_load_adds_new_rows_and_marks_of_ended_ones_only(spark, workdir, monkeypatch, all_wrong):
    if all_wrong:
        monkeypatch.setattr(history, "with_guess", lambda rows, keys, *on: rows.withColumn("_perhaps", F.lit(True)))
    days = [dt.datetime(2024, month, 1, tzinfo=dt.timezone.utc) for month in (1, 2, 3, 4)]
    staying = spark.range(500).selectExpr("CAST(id AS INT) AS uuid", "'same' AS name", "CAST(NULL AS STRING) AS city")
    others = [[(-1, "x", None)] * 2, [(-1, None, "x")] * 2, [(-1, None, "x")], [(-1, "x", None)]]
    for rows, day in zip(others, days):
        history.record_load(staying.union(spark.createDataFrame(rows, "uuid int, name string, city string")), workdir, day)
    with pytest.raises(ValueError):
        history.record_load(staying, workdir, days[3])
    added = [[spark.read.parquet(f"{folder}/{table}").count() for table in S.HISTORY_TABLES] for folder in published(spark, workdir)]
    assert added == [[501, 0], [1, 1], [0, 0], [1, 1]]
    versions = history.learner_history(spark, workdir)
    assert versions.columns == ["uuid", "name", "city", "valid_from", "valid_to"]
    assert versions.where("uuid >= 0 AND valid_to IS NULL AND month(valid_from) = 1").count() == 500
    assert sorted((r.valid_from.month, r.valid_to and r.valid_to.month, r.name, r.city) for r in versions.where("uuid < 0").collect()) == [
        (1, 2, "x", None), (2, 4, None, "x"), (4, None, "x", None)]


def test_profiles_merge_without_the_rows(spark):
    rows = spark.range(30_000).select(
        (F.col("id") % 3).alias("load"), F.col("id"), (F.col("id") % 7).cast("string").alias("few"), F.lit("").alias("empty"),
        F.lit(None).cast("string").alias("nothing"))
    columns = ["id", "few", "empty", "nothing"]
    profiles = profile_values(rows, "load", columns)
    assert profiles.agg(F.max(F.length("sketch"))).first()[0] < 5000
    in_parts = profile_values(rows.where("id < 9000"), "load", columns).union(profile_values(rows.where("id >= 8000"), "load", columns))
    exact = {(n, c): v for n in (1, 2, 3) for c, v in zip(columns, (n * 10_000, 7, 1, 0))}
    for stored in (profiles, in_parts):
        found = {(r.loads, r.column_name): r.distinct_values for r in distinct_values_over_loads(stored).collect()}
        assert set(found) == set(exact) and all(abs(found[k] - v) <= 0.1 * v for k, v in exact.items())
