"""Streaming jobs: the cleaning split and running counts over arriving records."""

from rosterflow.streaming.students import (
    count_students_per_path_stream,
    load_student_stream,
    profile_missing_stream,
    read_student_stream,
    stream_load_students,
    stream_profile_missing,
    stream_students_per_career_path,
)

__all__ = [
    "count_students_per_path_stream",
    "load_student_stream",
    "profile_missing_stream",
    "read_student_stream",
    "stream_load_students",
    "stream_profile_missing",
    "stream_students_per_career_path",
]
