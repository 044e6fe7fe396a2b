"""Cleaning steps on small built inputs: edge cases and laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.operators import dedup_rows, quarantine_incomplete, drop_incomplete
from rosterflow.plans import schemas as S
from rosterflow.plans import subscribers as sub
from tests.helpers import bag, contact, raw_students, student


def _clean_and_quarantine(spark, rows):
    clean, quarantined = sub.prepare_subscribers(raw_students(spark, rows))
    return clean.collect(), quarantined.collect()


@pytest.mark.parametrize(
    "override",
    [
        {"contact_info": None},
        {"contact_info": '{"mailing_address": "1 A St, T, S, 01234", "email": "a@b.c"'},
        {"contact_info": contact(email=None)},
        {"contact_info": contact(address=None)},
        {"name": None},
        {"time_spent_hrs": None},
    ],
)
def test_incomplete_rows_are_quarantined(spark, ansi, override):
    row = list(student())
    index = {"contact_info": 4, "name": 1, "time_spent_hrs": 8}
    for key, value in override.items():
        row[index[key]] = value
    clean, quarantined = _clean_and_quarantine(spark, [tuple(row)])
    assert clean == [] and len(quarantined) == 1


def test_address_parts_keep_spaces_and_zip_loses_zeros(spark, ansi):
    clean, _ = _clean_and_quarantine(spark, [student()])
    r = clean[0]
    assert (r.street, r.city, r.state, r.zipcode) == ("1 A St", " Town", " ST", 1234)


def test_short_and_long_addresses(spark, ansi):
    rows = [
        student(uuid=1, contact_info=contact("1 A St, Town, ST")),
        student(uuid=2, contact_info=contact("1 A St, Apt 2, Town, ST, 01234")),
        student(uuid=3, contact_info=contact("1 A St, Town, ST, 12345-6789")),
    ]
    clean, quarantined = _clean_and_quarantine(spark, rows)
    assert quarantined == []
    by_id = {r.uuid: r for r in clean}
    assert by_id[1].zipcode is None and by_id[1].state == " ST"
    assert (by_id[2].city, by_id[2].state, by_id[2].zipcode) == (" Apt 2", " Town", None)
    assert by_id[3].zipcode is None


def test_ids_cast_leniently_and_bad_values_become_null(spark, ansi):
    rows = [
        student(uuid=1, job_id="7.9"),
        student(uuid=2, job_id="abc"),
        student(uuid=3, job_id=""),
        student(uuid=4, dob="1990-02-30"),
        student(uuid=5, name=""),
        student(uuid=6, name="Nan"),
        student(uuid=7, hours="n/a"),
        # made-up odd values for the test: CJK name, lower-case sex
        student(uuid=8, name="李 小龍", sex="f"),
    ]
    clean, quarantined = _clean_and_quarantine(spark, rows)
    assert quarantined == []
    by_id = {r.uuid: r for r in clean}
    assert by_id[1].job_id == 7
    assert by_id[2].job_id is None and by_id[3].job_id is None
    assert by_id[4].dob is None and by_id[4].birth_year == 1990
    assert by_id[5].name == "" and by_id[6].name == "Nan"
    assert by_id[7].time_spent_hrs is None
    assert (by_id[8].name, by_id[8].sex) == ("李 小龍", "f")
    assert by_id[1].dob == dt.date(1990, 1, 5)


def test_repeated_uuid_keeps_own_details(spark):
    rows = [student(uuid=1, contact_info=contact(email="x@a.org")),
            student(uuid=1, contact_info=contact(email="y@a.org"))]
    clean, _ = _clean_and_quarantine(spark, rows)
    assert sorted(r.email_address for r in clean) == ["x@a.org", "y@a.org"]


def test_null_uuid_is_quarantined(spark):
    clean, quarantined = _clean_and_quarantine(spark, [student(uuid=None)])
    assert clean == [] and len(quarantined) == 1


def test_clean_plus_quarantine_is_the_input(spark, data_root):
    raw = sub.read_students(spark, f"{data_root}/odd")
    flat = sub.flatten(raw)
    clean, quarantined = sub.clean(flat), sub.quarantine(flat)
    assert clean.count() + quarantined.count() == raw.count()
    assert bag(quarantined) == bag(flat.exceptAll(flat.dropna()))
    assert bag(sub.complete_rows(flat)) == bag(flat.dropna())


def test_filtering_before_flattening_gives_the_same_split(spark, data_root):
    raw = sub.read_students(spark, f"{data_root}/odd")
    flat = sub.flatten(raw)
    assert bag(sub.complete_from_raw(raw)) == bag(sub.complete_rows(flat))
    assert bag(sub.incomplete_from_raw(raw)) == bag(sub.quarantine(flat))


def test_dedup_is_idempotent(spark, data_root):
    raw = sub.read_students(spark, f"{data_root}/odd")
    once = dedup_rows(raw)
    assert bag(dedup_rows(once)) == bag(once)


def test_student_tables_join_back_with_unique_uuids(spark, data_root):
    clean = sub.clean_students_of(spark, f"{data_root}/sf0.001")
    unique = clean.groupBy("uuid").count().where("count = 1").select("uuid")
    clean = clean.join(unique, "uuid").select(*S.STUDENT_COLUMNS)
    parts = [clean.select(*cols) for cols in S.STUDENT_GROUPS.values()]
    joined = parts[0]
    for p in parts[1:]:
        joined = joined.join(p, "uuid")
    assert bag(joined.select(*S.STUDENT_COLUMNS)) == bag(clean)


def test_cleaning_plan_has_no_shuffle_join_or_python(spark, data_root):
    raw = sub.read_students(spark, f"{data_root}/sf0.001")
    clean, quarantined = sub.prepare_subscribers(raw)
    for df in (clean, quarantined):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for node in ("Exchange", "Join", "BatchEvalPython", "ArrowEvalPython"):
            assert node not in plan


def test_splits_are_read_as_they_come_unless_a_number_is_given(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert sub.read_students(spark, folder).rdd.getNumPartitions() == spark.read.parquet(
        f"{folder}/students.parquet").rdd.getNumPartitions() < spark.sparkContext.defaultParallelism
    assert sub.read_students(spark, folder, partitions=3).rdd.getNumPartitions() == 3


def test_trimmed_parts_and_zipcode_as_text(spark):
    flat = sub.flatten(raw_students(spark, [student()]))
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name == "zipcode" else f.dataType)
                           for f in S.CLEAN_STUDENTS.fields])
    assert sub.clean(flat, schema).first()["zipcode"] == " 01234"
    cut = sub.with_address_parts(spark.sql("SELECT '1 A St, Town , ST, 01234' AS mailing_address"), trim=True).first()
    assert tuple(cut)[1:] == ("1 A St", "Town", "ST", "01234")


def test_scan_reads_only_needed_columns(spark, data_root):
    df = sub.read_students(spark, f"{data_root}/sf0.001").select("uuid", "job_id").where(F.col("uuid") > 5)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<uuid:bigint,job_id:string>" in plan
    assert "PushedFilters: [IsNotNull(uuid), GreaterThan(uuid,5)]" in plan


def test_declared_types_on_empty_table(spark, workdir):
    spark.createDataFrame([], "a bigint, b string, c string, d string, e string, f string, g string, h string, i string"
                          ).write.parquet(f"{workdir}/students.parquet")
    df = sub.read_students(spark, workdir)
    assert df.schema == S.RAW_STUDENTS and df.count() == 0


def test_generic_split_is_exact(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, "c"), (2.0, None)], "x double, y string")
    kept, set_aside = drop_incomplete(df), quarantine_incomplete(df)
    assert kept.count() == 1 and set_aside.count() == 3
