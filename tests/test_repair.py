"""Quarantined learners let in by late answers. All people are made up."""

from __future__ import annotations

from rosterflow.plans import schemas as S
from rosterflow.streaming.repair import completed, repair_quarantine, still_quarantined
from rosterflow.streaming.students import read_clean_sink
from tests.helpers import bag

FULL = ("Ann", "2000-01-01", "2000", "F", "a@example.org", "1 Way", "Town", "ST", "01234", "7.0", "1.0", "2.0", "3.5")


def row(uuid, **changes):
    values = dict(zip(S.STUDENT_COLUMNS[1:], FULL)) | changes
    return (uuid, *values.values())


def answer(uuid, **given):
    return (uuid, *[given.get(c) for c in S.STUDENT_COLUMNS[1:]])


def test_order_and_restarts_make_no_difference(spark, workdir):
    quarantined = [row(1, name=None), row(1, name=None), row(1, sex=None, dob=None), row(2, name=None), row(3, job_id=None), row(None, name=None)]
    answers = [answer(1, name="Ann", street="other"), answer(1, sex="M"), answer(1, dob="2001-01-01"), answer(3, job_id="x"), answer(4, name="Di")]
    released = []
    for name, steps in (("answers-last", [quarantined[:2], quarantined[2:], answers[:2], answers[2:]]),
                        ("answers-first", [answers[:2], answers[2:], quarantined[:2], quarantined[2:]])):
        folder = f"{workdir}/{name}"
        for kind in ("rows", "answers"):
            spark.createDataFrame([], S.FLAT_STUDENTS).write.parquet(f"{folder}/{kind}")
        for some in steps:  # every step ends the stream, and the next one starts it again
            kind = "rows" if some[0] in quarantined else "answers"
            spark.createDataFrame(some, S.FLAT_STUDENTS).write.mode("append").parquet(f"{folder}/{kind}")
            streams = [spark.readStream.schema(S.FLAT_STUDENTS).parquet(f"{folder}/{k}") for k in ("rows", "answers")]
            repair_quarantine(*streams, f"{folder}/clean", f"{folder}/checkpoint")
        released.append(bag(read_clean_sink(spark, f"{folder}/clean").select("uuid", "name", "dob", "sex", "street", "job_id")))
        waiting = bag(still_quarantined(spark, f"{folder}/checkpoint"))
        assert waiting == sorted([row(2, name=None), row(None, name=None)], key=repr)
    shown = [(r[0], r[1], str(r[2]), *r[3:]) for r in released[0]]
    assert released[0] == released[1] and sorted(shown, key=repr) == [
        (1, "Ann", "2000-01-01", "F", "1 Way", 7), (1, "Ann", "2000-01-01", "F", "1 Way", 7), (1, "Ann", "2001-01-01", "M", "1 Way", 7),
        (3, "Ann", "2000-01-01", "F", "1 Way", None)]


def test_an_answer_without_an_id_repairs_nobody(spark, workdir):
    rows, answers = [row(None, name=None), row(5, name=None)], [answer(None, name="Ann"), answer(5, name="Eve"), answer(5, name="Ada")]
    for kind, some in (("rows", rows), ("answers", answers)):
        spark.createDataFrame(some, S.FLAT_STUDENTS).coalesce(1).write.parquet(f"{workdir}/{kind}")
    streams = [spark.readStream.schema(S.FLAT_STUDENTS).parquet(f"{workdir}/{k}") for k in ("rows", "answers")]
    repair_quarantine(*streams, f"{workdir}/clean", f"{workdir}/checkpoint")
    assert bag(read_clean_sink(spark, f"{workdir}/clean").select("uuid", "name")) == [(5, "Eve")]
    assert bag(still_quarantined(spark, f"{workdir}/checkpoint")) == [row(None, name=None)]


def test_learners_are_not_handed_to_python_one_by_one(spark):
    arrived = spark.createDataFrame([], S.FLAT_STUDENTS).selectExpr("*", "false AS _answer", "0L AS _place", "0 AS batch_id")
    assert "Python" not in completed(arrived)._jdf.queryExecution().toString()
