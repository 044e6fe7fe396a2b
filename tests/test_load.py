"""The load job and target writes: gate, overwrite, one load time, JDBC."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rosterflow.plans import targets
from rosterflow.plans import reference_sql as R
from rosterflow.plans import schemas as S
from tests.helpers import contact, student, write_source

LOAD_TIME = dt.datetime(2024, 5, 1, 12, 30, tzinfo=dt.timezone.utc)


def _good_rows():
    rows = [student(uuid=i, job_id=f"{7 + i % 3}.0", path=f"{1 + i % 3}.0") for i in range(1, 30)]
    rows.append(student(uuid=30, contact_info=None))  # quarantined
    rows.append(student(uuid=31, courses="-1.0"))  # warning only
    rows.append(rows[0])  # exact re-send
    return rows


def test_stamped_tables_match_reference_sql(spark, data_root):
    import duckdb

    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("students", "courses", "student_jobs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    stamp = "2024-05-01 12:30:00+00"
    for name, sql in ((S.STUDENT_INFORMATION, R.student_information_sql(stamp)),
                      (S.MISSING_DATA_ENTRIES, R.missing_data_entries_sql(stamp))):
        got = targets.write_target_table(spark, folder, name, load_time=LOAD_TIME)
        want = con.execute(sql).fetchall()
        norm = lambda rows: sorted((tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r)
                                    for r in rows), key=repr)
        got_rows = got.withColumn(S.LOADED_ON, F.col(S.LOADED_ON)).collect()
        assert norm(got_rows) == norm(want)


def test_contact_variants_in_missing_entries(spark, workdir):
    # made-up contact texts for the test: truncated JSON and an empty object
    rows = [student(uuid=1, contact_info='{"mailing_address": "1 A St, T, S, 01234"'),
            student(uuid=2, contact_info="{}"), student(uuid=3, contact_info=contact(email=None))]
    source = write_source(spark, f"{workdir}/src", rows)
    got = targets.write_target_table(spark, source, S.MISSING_DATA_ENTRIES, f"{workdir}/t", LOAD_TIME)
    assert got.count() == 3 and got.schema[S.LOADED_ON].dataType.typeName() == "timestamp"
