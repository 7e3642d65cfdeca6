"""A small hand-made gradebook covering the awkward cases (names and marks made up for tests)."""

import datetime

from markbook import schema
from markbook.sources.tables import Gradebook

D = datetime.date
ABSENT = "Н"
# Hash of the password "fixture-pass" with salt bytes 00..0f (PBKDF2-HMAC-SHA256, 100,000 rounds).
HASH = ("000102030405060708090a0b0c0d0e0f:"
        "bdd6f04994c10ae6f614e5440684c3253e203fe519918c688f5f34711fd98348")

USERS = [(1, "admin", HASH, "ADMIN", "Super", "Admin"),
         (2, "t1", HASH, "TEACHER", "Мария", "Орлова"),
         (3, "t2", HASH, "TEACHER", "Игорь", "Белов"),
         (4, "t3", HASH, "TEACHER", "Олег", "Новик"),
         (11, "s1", HASH, "STUDENT", "Анна", "Агеева"),
         (12, "s2", HASH, "STUDENT", "Борис", "Ёлкин"),
         (13, "s3", HASH, "STUDENT", "Вера", "Жукова"),
         (14, "s4", HASH, "STUDENT", "Глеб", "Егоров"),
         (15, "s5", HASH, "STUDENT", "Дина", "Зуева"),
         (16, "s6", HASH, "STUDENT", None, None)]
GROUPS = [(1, "G-21"), (2, "G-22"), (3, "G-23")]
COURSES = [(1, "Math"), (2, "Physics"), (3, "Math")]
STUDENTS = [(1, 11, 1, D(2005, 1, 1)), (2, 12, 1, D(2005, 1, 1)), (3, 13, 1, D(2005, 1, 1)),
            (4, 14, 1, D(2005, 1, 1)), (5, 15, 2, D(2005, 1, 1)), (6, 16, None, None)]
TEACHERS = [(1, 2), (2, 3)]
LOADS = [(1, 2, 1, 1), (2, 2, 1, 2), (3, 2, 2, 1), (4, 4, 3, 1)]
LESSONS = [(1, 1, 1, D(2024, 9, 2), "hw"), (2, 1, 1, D(2024, 9, 9), None),
           (3, 1, 1, D(2024, 9, 16), "hw"), (4, 1, 1, D(2024, 9, 23), "hw"),
           (5, 2, 1, D(2024, 9, 3), "hw"), (6, 1, 2, D(2024, 9, 2), "hw"),
           (7, 3, 1, D(2024, 9, 4), "hw"), (8, 2, 1, D(2024, 9, 3), "hw")]
GRADES = [(1, 1, "3"), (1, 2, ABSENT), (1, 3, "4"), (1, 4, "5"), (1, 5, "5"), (1, 7, "2"),
          (1, 8, "4"), (2, 1, "5"), (2, 2, "4"), (2, 3, "3"), (2, 4, ""), (3, 1, ABSENT),
          (3, 2, None), (5, 1, "5"), (5, 6, "4")]


def golden_book(spark) -> Gradebook:
    rows = {"users": USERS, "class_groups": GROUPS, "courses": COURSES, "students": STUDENTS,
            "teachers": TEACHERS, "teacher_courses": LOADS, "lessons": LESSONS, "grades": GRADES}
    return Gradebook(**{n: spark.createDataFrame(r, schema.TABLES[n]) for n, r in rows.items()})


def admin_log(spark, rows):
    """rows: (seq, entity, action, target_id, body)."""
    ts = datetime.datetime(2024, 9, 1, tzinfo=datetime.timezone.utc)
    full = [(seq, ts + datetime.timedelta(minutes=seq), e, a, t, b) for seq, e, a, t, b in rows]
    return spark.createDataFrame(full, schema.LOGS["admin_requests"])


def edit_log(spark, rows):
    """rows: (seq, minutes after start, editor, body)."""
    ts = datetime.datetime(2024, 9, 2, tzinfo=datetime.timezone.utc)
    full = [(seq, ts + datetime.timedelta(minutes=m), ed, b) for seq, m, ed, b in rows]
    return spark.createDataFrame(full, schema.LOGS["mark_edits"])
