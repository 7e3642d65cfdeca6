"""Properties of the forecast and the batch changes on generated inputs."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from markbook.operators import analytics as A
from markbook.operators import changes as C
from tests.golden import admin_log, golden_book

MARKS = st.lists(st.sampled_from(["2", "3", "4", "5", "Н", "", None, " 4", "4+", "зач"]),
                 min_size=1, max_size=25)


def _forecast(spark, grades):
    rows = [(1, 1, datetime.date(2024, 9, 1) + datetime.timedelta(days=i), i + 1, g)
            for i, g in enumerate(grades)]
    df = spark.createDataFrame(rows, "student_id long, course_id long, lesson_date date, "
                                     "lesson_id long, grade string")
    return A.forecast_from_marks(df).first()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(MARKS)
def test_forecast_between_lowest_and_highest_mark(spark, grades):
    r = _forecast(spark, grades)
    readable = [int(g.strip().rstrip("+")) for g in grades
                if g is not None and g.strip().rstrip("+").isdigit()]
    if not readable:
        assert (r.average, r.predicted, r.trend) == (0.0, 0.0, "none")
    else:
        assert min(readable) - 1e-9 <= r.predicted <= max(readable) + 1e-9
        assert min(readable) - 1e-9 <= r.average <= max(readable) + 1e-9


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(MARKS, st.integers(min_value=0, max_value=5))
def test_absences_do_not_move_the_forecast(spark, grades, where):
    with_absence = grades[:where] + ["Н"] + grades[where:]
    a, b = _forecast(spark, grades), _forecast(spark, with_absence)
    assert (a.average, a.predicted, a.trend) == (b.average, b.predicted, b.trend)


def test_assign_loads_twice_adds_nothing(spark):
    book = golden_book(spark)
    log = admin_log(spark, [(1, "load", "add", None, '{"teacher_id": 3, "course_id": 2, "group_id": 2}'),
                            (2, "load", "add", None, '{"teacher_id": 3, "course_id": 2, "group_id": 2}'),
                            (3, "load", "add", None, '{"teacher_id": 2, "course_id": 1, "group_id": 1}'),
                            (4, "load", "add", None, '{"teacher_id": 77, "course_id": 1, "group_id": 1}')])
    once, added, rej = C.assign_loads(book, log)
    assert [(r.seq, r.id) for r in added.collect()] == [(1, 5)]
    assert {r.seq: r.reason for r in rej.collect()} == {4: "unknown_teacher"}
    _, again, _ = C.assign_loads(once, log)
    assert again.count() == 0


def test_enrol_students_both_or_neither(spark):
    book = golden_book(spark)
    # Made-up accounts and passwords for the test.
    body = ('{{"first_name": "A", "last_name": "B", "dob": "{dob}", "group_id": "{g}", '
            '"login": "{login}", "password": "pw"}}')
    log = admin_log(spark, [(1, "student", "add", None, body.format(dob="2010-01-01", g=1, login="n1")),
                            (2, "student", "add", None, body.format(dob="2010-02-30", g=1, login="n2")),
                            (3, "student", "add", None, body.format(dob="2010-01-01", g=9, login="n3")),
                            (4, "student", "add", None, body.format(dob="2010-01-01", g=2, login="s1"))])
    new, out, rej = C.enrol_students(book, log)
    assert [(r.seq, r.user_id, r.student_id, r.group_id) for r in out.collect()] == [(1, 17, 7, 1)]
    assert {r.seq: r.reason for r in rej.collect()} == {2: "bad_date", 3: "unknown_group",
                                                        4: "login_taken"}
    assert new.users.count() == 11 and new.students.count() == 7
    assert new.users.where("id = 17").first().role == "STUDENT"
