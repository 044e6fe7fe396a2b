"""Reports about individual learners, against results worked out by hand. All people are made up."""

from __future__ import annotations

from rosterflow.plans import contacts
from tests.helpers import bag, contact, student, write_source

ROWS = [
    student(1, path="1.0", contact_info=contact("1 A St, Town , ST, 01234", "Ann@example.com ")),
    student(1, path="2.0", contact_info=contact("1 A St, Town , ST, 01234", "ann@example.com")),
    student(2, path="9.0", contact_info=contact("2 B St,City", "ANN@example.com")),
    student(3, path=None, contact_info=contact("3 C St, X, Y, 00001", " ")),
    student(3, sex=None, path=None),
    student(4, sex=None, name="Bo Roe", contact_info=contact(None, "bo@example.com")),
    student(4, dob=None, contact_info=contact("4 D St, X, Y, 2", None)),
]


def test_reports(spark, workdir):
    source = write_source(spark, workdir, ROWS)
    paths = contacts.students_with_career_path(spark, source)
    assert sorted((r.uuid, r.current_career_path_id, r.career_path_name, r.hours_to_complete) for r in paths.collect()) == [
        (1, 1, "Path 1", 10), (1, 2, "Path 2", 20)]
    assert bag(contacts.mailing_list(spark, source)) == [
        (1, "Ann Lee", "1 A St", "Town", "ST", "01234"), (2, "Ann Lee", "2 B St", "City", "", "")]
    assert bag(contacts.learners_sharing_email(spark, source)) == [("ann@example.com", 1, 2), ("ann@example.com", 2, 2)]
    assert bag(contacts.learners_lost_to_quarantine(spark, source)) == [
        (3, 2, ["current_career_path_id"]), (4, 2, [])]
