"""Streaks of absence, complete journals, adjusted averages, merged schools and marks for researchers."""

import datetime
import hashlib
import hmac
from collections import Counter

import numpy as np
import pytest

from markbook.operators import analytics as A
from markbook.operators import attendance, course_effects, journal, merge, research
from markbook.operators.integrity import check_integrity
from markbook.sources.tables import load_gradebook
from tests.golden import golden_book

DAY = datetime.date


def book_with(spark, **rows):
    book = golden_book(spark)
    return book.with_tables(**{t: spark.createDataFrame(r, book.table(t).schema) for t, r in rows.items()})


def test_absence_streaks(spark):
    assert sorted(map(tuple, attendance.absence_streaks(golden_book(spark)).collect())) == [
        (1, 1, 1, DAY(2024, 9, 9), DAY(2024, 9, 9), 0), (3, 2, 2, DAY(2024, 9, 2), DAY(2024, 9, 9), 2)]


def test_streaks_over_odd_days(spark):
    # Lessons 1 to 9 fall on as many days, with a long gap; lesson 10 is on the day of lesson 3.
    days = [DAY(2024, 5, d) for d in range(1, 8)] + [DAY(2024, 9, 2), DAY(2231, 1, 1), DAY(2024, 5, 3)]
    lessons = [(i + 1, 1 + i % 2, 1, d, None) for i, d in enumerate(days)]
    marks = {7: "ННННyН5НН", 8: "НН5НН5   ", 9: "ННН      "}  # y and blanks can't be read and make no school day
    rows = [(s, i + 1, m) for s, text in marks.items() for i, m in enumerate(text)] + [(9, 10, "4")]
    found = sorted(map(tuple, attendance.absence_streaks(book_with(spark, lessons=lessons, grades=rows)).collect()))
    assert found == [(7, 7, 5, days[0], days[5], 2), (8, 4, 2, days[3], days[4], 0), (9, 2, 2, days[0], days[1], 0)]


def test_journal_completeness(spark):
    rows = journal.journal_completeness(golden_book(spark)).collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 4, 0, 1, 4, 2, [2]), (1, 2, 1, 0, 0, 1, 0, [2]), (2, 1, 2, 0, 0, 4, 3, [2]),
                                        (3, 1, 1, 0, 0, 4, 3, [4])]
    lessons = [(1, 9, 9, DAY(2024, 1, 1), "   \n"), (2, 9, 9, DAY(2024, 1, 1), "")]
    row = journal.journal_completeness(book_with(spark, lessons=lessons, grades=[(1, 1, "　"), (1, 1, None), (2, 2, "н")])).first()
    assert tuple(row) == (9, 9, 2, 1, 2, 0, 0, [])


def least_squares(cells):
    """Levels by a dense solver; each linked set's offsets are shifted until they sum to 0 over its marks."""
    students, courses = sorted({s for s, _ in cells}), sorted({c for _, c in cells})
    rows = np.zeros((len(cells), len(students) + len(courses)))
    want = np.zeros(len(cells))
    for i, ((s, c), marks) in enumerate(cells.items()):
        root = len(marks) ** 0.5
        rows[i, students.index(s)] = rows[i, len(students) + courses.index(c)] = root
        want[i] = sum(marks) / root
    both = np.linalg.lstsq(rows, want, rcond=None)[0]
    level, offset = dict(zip(students, both)), dict(zip(courses, both[len(students):]))
    left = set(courses)
    while left:
        linked = {left.pop()}
        while more := {d for s, c in cells if c in linked for t, d in cells if t == s} - linked:
            linked |= more
        left -= linked
        marks = {k: len(v) for k, v in cells.items() if k[1] in linked}
        shift = sum(n * offset[c] for (_, c), n in marks.items()) / sum(marks.values())
        level |= {s: level[s] + shift for s in {s for s, _ in marks}}
    return level


@pytest.mark.parametrize("source", ["chain", "tables"])
def test_adjusted_averages(spark, sf01, source):
    if source == "tables":
        book = load_gradebook(spark, sf01)
    else:
        # Courses 1 to 6 hang together only by a chain of students, 7 and 8 by one student; 9 stands alone.
        lessons = [(c, c, 1, DAY(2024, 1, c), None) for c in range(1, 10)] + [(10, 1, 2, DAY(2024, 1, 1), None)]
        marks = [(s, c, str(2 + (3 * s + c * c) % 4)) for s in range(1, 6) for c in (s, s + 1)]
        marks += [(1, 10, "5"), (10, 7, "5"), (10, 8, "2"), (11, 8, "3"), (12, 9, "4"), (13, 9, "5"), (14, 9, "Н"), (15, 99, "5")]
        book = book_with(spark, lessons=lessons, grades=marks)
    cells = {}
    for r in A.marks_in_lessons(book.grades, book.lessons).where(r"grade RLIKE '^[0-9]+\\z'").collect():
        cells.setdefault((r.student_id, r.course_id), []).append(int(r.grade))
    want = least_squares(cells)
    rows = course_effects.course_adjusted_averages(book).collect()
    assert {r.student_id: r.adjusted for r in rows} == pytest.approx(want, abs=1e-9)
    for r in rows:
        marks = [m for (s, _), ms in cells.items() if s == r.student_id for m in ms]
        assert (r.marks, r.average) == (len(marks), pytest.approx(sum(marks) / len(marks)))
    if source == "chain":
        alone = {r.student_id: r for r in rows}
        assert alone[12].adjusted == alone[12].average == 4 and 14 not in alone and 15 not in alone


def test_adjusted_averages_without_marks(spark):
    assert course_effects.course_adjusted_averages(book_with(spark, grades=[])).count() == 0


def test_merged_schools(spark):
    ours = golden_book(spark)
    users = [(1, "admin", "h", "ADMIN", None, None), (5, "new", "h", "TEACHER", None, None), (6, "x" * 50, "h", "TEACHER", None, None),
             (7, "x" * 50, "h", "TEACHER", None, None), (8, "admin~1.17", "h", "TEACHER", None, None), (11, "s1", "h", "STUDENT", None, None)]
    # Account 400, class 70 and lesson 900 are missing; the marks of school one hold an unknown student 5000.
    theirs = book_with(spark, users=users, students=[(1, 11, 1, None), (2, 400, 70, None)], grades=[(1, 1, "3"), (1, 900, "4"), (2, 900, "5")])
    ours = ours.with_tables(grades=ours.grades.union(spark.createDataFrame([(5000, 1, "5")], ours.grades.schema)))
    merged, new_ids = merge.merge_gradebooks(ours, theirs)
    for name, df in merged.items():
        assert df.count() == ours.table(name).count() + theirs.table(name).count()
        assert ours.table(name).exceptAll(df).count() == 0
    ids = {(r.tbl, r.old_id): r for r in new_ids.collect()}
    logins = [ids["users", i].name for i in (1, 5, 6, 7, 8, 11)]
    assert logins[1] == "new" and logins[4] == "admin~1.17" and len(set(logins)) == 6 and max(map(len, logins)) <= 50
    assert all(ids["users", i].name.endswith(f"~2.{ids['users', i].new_id}") for i in (1, 6, 7, 11))
    assert ids["students", 1].new_id > 5000 and ids["courses", 1].name is None
    faults = lambda book: Counter(r.rule for r in check_integrity(book).collect() if r.rule.startswith(("foreign", "unique", "primary")))
    assert faults(merged) == faults(ours) + faults(theirs) - Counter({"unique:login": 2})


def test_merged_copy_keeps_its_ratings(spark, sf01):
    book = load_gradebook(spark, sf01)
    merged, new_ids = merge.merge_gradebooks(book, book)
    new = {(r.tbl, r.old_id): r.new_id for r in new_ids.collect()}
    before = {(r.group_id, r.student_id): (r.average_grade, r.position) for r in A.group_rating(book).collect()}
    after = {(r.group_id, r.student_id): (r.average_grade, r.position) for r in A.group_rating(merged).collect()}
    moved = {(new["class_groups", g], new["students", s]): v for (g, s), v in before.items()}
    assert after == before | moved and len(after) == 2 * len(before)


@pytest.mark.parametrize("secret", ["made up for this test", "ключ" * 40])
def test_research_marks(spark, secret):
    book = golden_book(spark)
    out = research.research_marks(book, secret)
    key = lambda text: hmac.new(secret.encode(), text.encode(), hashlib.sha256).hexdigest()
    lessons = {r.id: r for r in book.lessons.collect()}
    want = Counter((key(f"student:{r.student_id}"), key(f"group:{lessons[r.lesson_id].group_id}"), 2005, lessons[r.lesson_id].course_id,
                    lessons[r.lesson_id].lesson_date, r.grade) for r in book.grades.collect())
    assert Counter(map(tuple, out.collect())) == want
    # The padded key starts with the secret's bytes, each changed by 0x36 or 0x5c.
    plan = out._jdf.queryExecution().toString().lower()
    padded = hashlib.sha256(secret.encode()).digest() if len(secret.encode()) > 64 else secret.encode()
    assert secret not in plan and not any(bytes(b ^ pad for b in padded[:8]).hex() in plan for pad in (0, 0x36, 0x5C))


def test_research_needs_a_secret(spark):
    with pytest.raises(ValueError):
        research.research_marks(golden_book(spark), "")
