"""Changes of marks, forecasts put to the test, monthly results, sheets and repair, on the hand-made gradebook."""

import datetime

import pytest
from pyspark.sql import functions as F

from markbook.operators import analytics as A
from markbook.operators import edits as E
from markbook.operators import integrity as IG
from markbook.operators import journal as JR
from markbook.operators.positions import latest_before, numbered_sums, sums_before, with_position_by_day
from markbook.sources import sinks
from markbook.sources.tables import load_gradebook
from tests.golden import edit_log, golden_book


def edit(student, lesson, grade):
    return f'{{"student_id": {student}, "lesson_id": {lesson}, "grade": "{grade}"}}'


def test_audit_trail(spark):
    log = edit_log(spark, [
        (1, 9, 2, edit(1, 1, "4")), (2, 5, None, edit(1, 1, "4")), (3, 6, 3, edit(1, 1, "н")),  # seq 1 arrives last
        (3, 4, None, edit(1, 1, "н")), (4, 7, 2, edit(1, 1, "x")), (5, 8, 2, edit(3, 2, "")), (6, 8, 4, edit(4, 1, "5")),
        (7, 8, 2, edit(99, 1, "5")), (8, 9, 4, edit(4, 7, "5"))])
    rows = sorted(E.mark_audit_trail(golden_book(spark), log).collect())
    assert [(r.seq, r.old_grade, r.new_grade, r.received_at.minute, r.editor_user_id, r.has_load) for r in rows] == [
        (1, "3", "4", 9, 2, True), (3, "4", "Н", 4, 3, False), (5, None, "", 8, 2, True), (6, None, "5", 8, 4, False),
        (8, None, "5", 9, 4, True)]


def test_audit_trail_laws_with_a_hot_cell(spark):
    book = golden_book(spark)
    log = edit_log(spark, [(i, i % 50, 2, edit(1, 1, "2345"[i * i % 7 % 4])) for i in range(2000)]
                   + [(3000 + i, i, 2, edit(2, 1 + i % 4, "5")) for i in range(8)])
    trail = sorted(E.mark_audit_trail(book, log).where("student_id = 1").collect())
    assert len(trail) > 1000 and trail[0].old_grade == "3"
    assert all(a.new_grade == b.old_grade for a, b in zip(trail, trail[1:]))
    marks, _ = E.upsert_marks(book, log)
    assert marks.where("student_id = 1 AND lesson_id = 1").first().grade == trail[-1].new_grade


@pytest.mark.parametrize("keys", [["k"], []])
def test_looking_back_over_partitions(spark, keys):
    # Key 0 holds two thirds of the rows, so it lies in several partitions.
    rows = [(0 if i % 3 else i % 5, i, None if i % 4 == 1 else i * 7 % 11) for i in range(600)]
    df = spark.createDataFrame(rows, "k int, i int, v int")
    found = {r.i: r.last for r in latest_before(df, keys, [F.col("i").asc()], "v", "last").collect()}
    held, want = {}, {}
    for k, i, v in rows:
        k = k if keys else None
        want[i] = held.get(k)
        held[k] = v if v is not None else held.get(k)
    assert found == want
    if keys:
        some = df.where("v IS NOT NULL")
        before = {r.i: (r.n, int(r.total), int(r.weighted)) for r in sums_before(some, keys, [F.col("i").asc()], "v").collect()}
        for i in (599, 301, 2):
            k = rows[i][0]
            r = numbered_sums(some.where(f"k = {k} AND i < {i}"), keys, [F.col("i").asc()], "v").first()
            if rows[i][2] is not None:
                assert before[i] == ((r.n, int(r.total), int(r.weighted)) if r else (0, 0, 0))


@pytest.mark.parametrize("newest_first", [False, True])
def test_positions_by_day(spark, newest_first):
    day = lambda i: None if i % 11 == 0 else datetime.date(1969, 12, 1) + datetime.timedelta(i * i % 60)
    rows = [(None if i % 7 == 0 else i % 3 // 2, day(i), i) for i in range(500)]
    found = with_position_by_day(spark.createDataFrame(rows, "k int, d date, i int"), ["k"], "d", [F.col("i").asc()], newest_first)
    sign = -1 if newest_first else 1
    for key in (None, 0, 1):
        want = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is None, r[1] and sign * r[1].toordinal(), r[2]))
        got = sorted((r for r in found.collect() if r.k == key), key=lambda r: r.position)
        assert [(r.i, r.position) for r in got] == [(r[2], n) for n, r in enumerate(want, 1)]


def test_backtest(spark):
    # Course 1: student 1 has 3 4 5, student 2 has 5 4 3, student 5 has 5 4.
    # Second marks are 1 off in both readings; third marks: 5 against 11/3 and 3.5, 3 against 13/3 and 4.5.
    rows = {r.course_id: r for r in A.forecast_backtest(golden_book(spark)).collect()}
    assert set(rows) == {1, 2} and rows[1].tests == 5
    assert rows[1].forecast_error == pytest.approx((3 + 4 / 3 + 4 / 3) / 5)
    assert rows[1].mean_error == pytest.approx((3 + 1.5 + 1.5) / 5)
    assert (rows[2].tests, rows[2].forecast_error, rows[2].mean_error) == (1, 1.0, 1.0)


def test_progress_over_months_without_marks(spark):
    book = golden_book(spark)
    d = datetime.date
    lessons = [(20, 1, 3, d(2024, 1, 31), None), (21, 1, 3, d(2024, 6, 1), None), (22, 1, 3, d(2231, 6, 2), None), (23, 1, 3, d(2024, 3, 1), None)]
    marks = [(1, 20, "4"), (2, 20, "3"), (1, 21, "5"), (77, 21, "5"), (1, 22, "2"), (1, 23, "Н"), (2, 23, " 4")]
    book = book.with_tables(lessons=spark.createDataFrame(lessons, book.lessons.schema), grades=spark.createDataFrame(marks, book.grades.schema))
    assert sorted(map(tuple, A.class_progress_by_month(book).collect())) == [
        (3, 1, d(2024, 1, 1), 2, 2, 3.5, None), (3, 1, d(2024, 6, 1), 2, 2, 5.0, 1.5), (3, 1, d(2231, 6, 1), 1, 1, 2.0, -3.0)]


def test_sheets(spark):
    book = golden_book(spark)
    lines = {(r.course_id, r.group_id, r.line): (r.student_id, r.cells) for r in JR.journal_sheets(book).collect()}
    assert lines[1, 1, 0] == (None, ["Студент", "02.09", "09.09", "16.09", "23.09"])
    assert lines[1, 1, 1] == (1, ["Агеева Анна", "3", "Н", "4", "5"])
    assert lines[1, 1, 2] == (4, ["Егоров Глеб", "", "", "", ""])
    assert lines[2, 1, 1] == (1, ["Агеева Анна", "5", "4"])
    assert lines[1, 2, 1] == (5, ["Зуева Дина", "4"]) and len(lines) == 5 + 5 + 5 + 2
    text = [r.value for r in JR.sheet_text(JR.journal_sheets(book)).collect()]
    assert text[:2] == ["1;1;Студент;02.09;09.09;16.09;23.09", "1;1;Агеева Анна;3;Н;4;5"]
    odd = spark.createDataFrame([(1, 1, 0, ['a;b', 'say "x"', ""])], "course_id long, group_id long, line long, cells array<string>")
    assert JR.sheet_text(odd).first().value == '1;1;"a;b";"say ""x""";'


def test_repair(spark, odd):
    book = golden_book(spark)
    same, _, changes = IG.repair_gradebook(book)
    assert changes.count() == 0
    broken = book.with_tables(users=book.users.where("id <> 11"), class_groups=book.class_groups.where("id <> 2"))
    fixed, deleted, changes = IG.repair_gradebook(broken)
    found = {tuple(r) for r in changes.collect()}
    # Account 11 takes student 1 and their seven marks along, class 2 its load, its lesson and the mark in it.
    assert {r for r in found if r[0] != "grades"} == {
        ("students", 1, None, "deleted"), ("students", 5, None, "group_cleared"), ("teacher_courses", 2, None, "deleted"),
        ("lessons", 6, None, "deleted")}
    assert len([r for r in found if r[0] == "grades"]) == 8 and ("grades", 5, 6, "deleted") in found
    assert deleted["lessons"].first().homework == "hw"
    assert IG.check_integrity(fixed).where("rule LIKE 'foreign_key%'").count() == 0


def test_saved_repair_needs_no_other(spark, odd):
    sinks.save_repaired(spark, load_gradebook(spark, odd))
    from markbook.session import shared_dir
    saved = load_gradebook(spark, sinks.latest_complete_version(spark, f"{shared_dir(spark)}/repaired"))
    assert IG.check_integrity(saved).where("rule LIKE 'foreign_key%'").count() == 0
    assert sinks.save_repaired(spark, saved).count() == 0
