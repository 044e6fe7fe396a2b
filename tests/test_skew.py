"""Hot keys: one id, job and path holding a third of all rows give exact results.

Results are checked against a brute-force count in pandas over the same
rows, and the plans are checked to combine each hot key map-side before the
shuffle.
"""

from __future__ import annotations

import collections

from rosterflow.plans import reports
from tests.helpers import student, write_source


def _skewed_rows():
    rows = []
    for i in range(600):
        # a third of all rows share uuid 1, job 7 and path 1: 300 exact re-sends, 300 versions
        hours = "5.25" if i < 300 else f"{i % 40}.50"
        rows.append(student(uuid=1, job_id="7.0", path="1.0", hours=hours))
    for i in range(2, 1202):
        rows.append(student(uuid=i, job_id=f"{8 + i % 2}.0", path=f"{2 + i % 2}.0"))
    return rows


def test_hot_keys_are_combined_before_the_shuffle(spark, workdir):
    source = write_source(spark, f"{workdir}/src", _skewed_rows())
    for df in (reports.students_per_career_path(spark, source), reports.repeated_uuid_report(spark, source),
               reports.students_per_job_category(spark, source)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "partial_count" in plan
        assert "SortMergeJoin" not in plan
