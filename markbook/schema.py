"""Declared schemas of the gradebook tables and request logs, and their constraints.

The constraint lists drive loading (explicit schemas), the integrity audit and the validation
of change batches, so that all three agree on one description of the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The eight gradebook tables.  Columns are declared nullable in Spark; the never-null columns
# are listed in NOT_NULL and audited instead, so that a dirty export still loads.
TABLES: dict[str, T.StructType] = {
    "users": _struct(("id", _L), ("login", _S), ("password_hash", _S), ("role", _S),
                     ("first_name", _S), ("last_name", _S)),
    "class_groups": _struct(("id", _L), ("name", _S)),
    "students": _struct(("id", _L), ("user_id", _L), ("group_id", _L), ("dob", _D)),
    "teachers": _struct(("id", _L), ("user_id", _L)),
    "courses": _struct(("id", _L), ("name", _S)),
    "teacher_courses": _struct(("id", _L), ("teacher_id", _L), ("course_id", _L), ("group_id", _L)),
    "lessons": _struct(("id", _L), ("course_id", _L), ("group_id", _L), ("lesson_date", _D),
                       ("homework", _S)),
    "grades": _struct(("student_id", _L), ("lesson_id", _L), ("grade", _S)),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLES)

# Request logs.
LOGS: dict[str, T.StructType] = {
    "mark_edits": _struct(("seq", _L), ("received_at", _TS), ("editor_user_id", _L), ("body", _S)),
    "admin_requests": _struct(("seq", _L), ("received_at", _TS), ("entity", _S), ("action", _S),
                              ("target_id", _L), ("body", _S)),
    "login_attempts": _struct(("attempt_id", _L), ("attempted_at", _TS), ("login", _S),
                              ("password", _S)),
}

# Primary key of each table.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "users": ("id",),
    "class_groups": ("id",),
    "students": ("id",),
    "teachers": ("id",),
    "courses": ("id",),
    "teacher_courses": ("id",),
    "lessons": ("id",),
    "grades": ("student_id", "lesson_id"),
}

# Columns that may never be null.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "users": ("id", "login", "password_hash", "role"),
    "class_groups": ("id", "name"),
    "students": ("id", "user_id"),
    "teachers": ("id", "user_id"),
    "courses": ("id", "name"),
    "teacher_courses": ("id", "teacher_id", "course_id", "group_id"),
    "lessons": ("id", "course_id", "group_id", "lesson_date"),
    "grades": ("student_id", "lesson_id"),
}

# Maximum text lengths, in Unicode code points.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "users": {"login": 50, "password_hash": 255, "role": 20, "first_name": 100, "last_name": 100},
    "class_groups": {"name": 50},
    "courses": {"name": 100},
    "grades": {"grade": 5},
}

# Unique column sets beyond the primary key, with the rule name the audit reports.
UNIQUE: dict[str, tuple[tuple[str, tuple[str, ...]], ...]] = {
    "users": (("unique:login", ("login",)),),
    "class_groups": (("unique:name", ("name",)),),
    "teacher_courses": (("unique:teacher_course_group", ("teacher_id", "course_id", "group_id")),),
}

# Foreign keys: (table, column) -> (parent table, parent column).  The delete actions follow
# the original schema: everything cascades except students.group_id, which is set to null.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("students", "user_id", "users", "id"),
    ("teachers", "user_id", "users", "id"),
    ("teacher_courses", "teacher_id", "users", "id"),
    ("students", "group_id", "class_groups", "id"),
    ("teacher_courses", "group_id", "class_groups", "id"),
    ("lessons", "group_id", "class_groups", "id"),
    ("teacher_courses", "course_id", "courses", "id"),
    ("lessons", "course_id", "courses", "id"),
    ("grades", "student_id", "students", "id"),
    ("grades", "lesson_id", "lessons", "id"),
)
