"""Administration requests on the hand-made gradebook: accepted rows, reject reasons, passwords.

All names, logins and passwords are made up for the tests.
"""

import json

import pytest

from markbook.operators import changes as C
from tests.golden import admin_log, golden_book


def log_of(spark, entity, action, *requests):
    """Requests (target id, body) numbered from 1."""
    return admin_log(spark, [(i, entity, action, target, json.dumps(body)) for i, (target, body) in enumerate(requests, 1)])


def reasons(rejected):
    return {r.seq: r.reason for r in rejected.collect()}


def test_add_and_rename_courses(spark):
    book, added, rejected = C.add_courses(golden_book(spark), log_of(
        spark, "course", "add", (None, {"name": "Math"}), (None, {"name": "y" * 101}), (None, {"name": "Art"}), (None, {})))
    assert [tuple(r) for r in added.orderBy("seq").collect()] == [(1, 4, "Math"), (3, 5, "Art")]
    assert reasons(rejected) == {2: "too_long", 4: "missing_field"}
    book, changed, rejected = C.rename_courses(book, log_of(
        spark, "course", "update", (1, {"name": "Algebra"}), (1, {"name": "Logic"}), (99, {"name": "None"}), (2, {"name": "y" * 101})))
    assert [tuple(r) for r in changed.collect()] == [(1, "Logic")]
    assert reasons(rejected) == {4: "too_long"}
    assert {r.id: r.name for r in book.courses.collect()} == {1: "Logic", 2: "Physics", 3: "Math", 4: "Math", 5: "Art"}


def test_update_students_and_teachers(spark):
    book, changed, rejected = C.update_students(golden_book(spark), log_of(
        spark, "student", "update", (1, {"group_id": 2, "last_name": "Lis"}), (1, {"dob": "2006-02-03"}),
        (2, {"dob": "2006-02-30"}), (3, {"group_id": 77}), (99, {"dob": "2006-02-03"})))
    assert [(r.id, r.user_id, r.group_id, str(r.dob), r.last_name) for r in changed.collect()] == [
        (1, 11, 2, "2006-02-03", "Lis")]
    assert reasons(rejected) == {3: "bad_date", 4: "unknown_group"}
    book, changed, rejected = C.update_teachers(book, log_of(
        spark, "teacher", "update", (2, {"login": "t9"}), (3, {"login": "t3"}), (3, {"last_name": None}), (4, {"login": None})))
    assert {r.id: (r.login, r.last_name) for r in changed.collect()} == {2: ("t9", "Орлова"), 3: ("t2", None)}
    assert reasons(rejected) == {2: "login_taken", 4: "null_value"}
