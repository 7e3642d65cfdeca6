"""Expected results on the hand-made gradebook."""

import re

from markbook.operators import analytics as A
from markbook.operators import changes as C
from markbook.operators import directory as D
from markbook.operators import journal as JR
from tests.golden import admin_log, golden_book


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_forecast(spark):
    f = by(A.grade_forecast(golden_book(spark)), "student_id", "course_id")
    assert (f[1, 1].average, f[1, 1].predicted, f[1, 1].trend) == (4.0, 26 / 6, "up")
    assert (f[1, 2].average, f[1, 2].predicted, f[1, 2].trend) == (4.5, 13 / 3, "down")
    assert (f[1, 3].average, f[1, 3].predicted, f[1, 3].trend) == (2.0, 2.0, "stable")
    assert (f[2, 1].average, f[2, 1].predicted, f[2, 1].trend) == (4.0, 22 / 6, "down")
    assert (f[3, 1].average, f[3, 1].predicted, f[3, 1].trend) == (0.0, 0.0, "none")
    assert (f[5, 1].average, f[5, 1].predicted, f[5, 1].trend) == (4.5, 13 / 3, "down")
    assert len(f) == 6


def test_group_sizes_and_rating(spark):
    book = golden_book(spark)
    sizes = {r.id: r.student_count for r in D.group_sizes(book).collect()}
    assert sizes == {1: 4, 2: 1, 3: 0}
    rating = sorted((r.group_id, r.position, r.student_id, r.average_grade)
                    for r in A.group_rating(book).collect())
    assert rating == [(1, 1, 2, 4.0), (1, 2, 1, 23 / 6), (1, 3, 3, 0.0), (1, 4, 4, 0.0),
                      (2, 1, 5, 4.5)]


def test_course_summary_and_teachers(spark):
    book = golden_book(spark)
    cs = by(A.course_summary(book).where("student_id = 1"), "course_id")
    assert (cs[1].grades, cs[1].average) == ([3, 4, 5], 4.0)
    assert (cs[2].grades, cs[2].average) == ([5, 4], 4.5)
    assert (cs[3].grades, cs[3].average) == ([2], 2.0)
    td = by(D.teacher_directory(book), "user_id")
    assert td[2].groups == "G-21, G-22" and td[3].groups == "—" and 4 not in td


def test_roster_uses_unicode_collation(spark):
    # Агеева, Егоров, Ёлкин, Жукова: binary order would put Ёлкин first.
    ro = sorted((x.position, x.id) for x in D.group_roster(golden_book(spark)).collect()
                if x.group_id == 1)
    assert [i for _, i in ro] == [1, 4, 2, 3]


def test_journal_and_grid(spark):
    book = golden_book(spark)
    jm = JR.journal_marks(book).where("course_id = 1 and group_id = 1")
    assert jm.count() == 11
    assert JR.grade_grid(book).count() == 29
    req = spark.createDataFrame([(1, 5, 1, __import__("datetime").date(2024, 9, 2))],
                                "seq long, student_id long, course_id long, lesson_date date")
    assert JR.resolve_lessons(book, req).first().lesson_id == 6
    assert JR.resolve_lessons(book, req, match_group=False).first().lesson_id == 1


def test_sync_teachers_idempotent(spark):
    book = golden_book(spark)
    book2, added = C.sync_teachers(book)
    assert [(r.user_id, r.teacher_id) for r in added.collect()] == [(4, 3)]
    _, again = C.sync_teachers(book2)
    assert again.count() == 0


def test_delete_user_cascades(spark):
    book = golden_book(spark)
    new, ch = C.delete_users(book, admin_log(spark, [(1, "user", "delete", 11, None),
                                                      (2, "user", "delete", 11, None)]))
    assert new.students.where("id = 1").count() == 0 and new.grades.count() == 8
    assert ch.where("tbl = 'grades'").count() == 7
    new, _ = C.delete_users(book, admin_log(spark, [(1, "user", "delete", 2, None)]))
    assert sorted(r.id for r in new.teachers.collect()) == [2]
    assert sorted(r.id for r in new.teacher_courses.collect()) == [4]
    assert new.lessons.count() == 8 and new.grades.count() == 15


def test_delete_group_and_course(spark):
    book = golden_book(spark)
    new, ch = C.delete_groups(book, admin_log(spark, [(1, "group", "delete", 1, None)]))
    assert {r.id: r.group_id for r in new.students.collect()}[1] is None
    assert [r.id for r in new.lessons.collect()] == [6]
    assert [(r.student_id, r.lesson_id) for r in new.grades.collect()] == [(5, 6)]
    assert [r.id for r in new.teacher_courses.collect()] == [2]
    assert ch.where("change = 'group_cleared'").count() == 4
    new, _ = C.delete_courses(book, admin_log(spark, [(1, "course", "delete", 1, None)]))
    assert sorted(r.id for r in new.lessons.collect()) == [5, 7, 8]
    assert new.grades.count() == 3
    assert sorted(r.id for r in new.teacher_courses.collect()) == [3, 4]


def test_add_groups_unique_and_ids(spark):
    book = golden_book(spark)
    log = admin_log(spark, [(5, "group", "add", None, '{"name": "G-21"}'),
                            (6, "group", "add", None, '{"name": "G-30"}'),
                            (7, "group", "add", None, '{"name": "G-30"}'),
                            (8, "group", "add", None, '{"name": "G-21 "}'),
                            (9, "group", "add", None, '{"name": 5}'),
                            (10, "group", "add", None, '{"nam')])
    new, added, rej = C.add_groups(book, log)
    assert [(r.seq, r.id, r.name) for r in added.orderBy("seq").collect()] == [
        (6, 4, "G-30"), (8, 5, "G-21 ")]
    assert {r.seq: r.reason for r in rej.collect()} == {
        5: "name_taken", 7: "name_taken", 9: "bad_type", 10: "malformed"}
    assert new.class_groups.count() == 5


def test_update_users_swap_rejected(spark):
    book = golden_book(spark)
    log = admin_log(spark, [(1, "user", "update", 11, '{"login": "s2"}'),
                            (2, "user", "update", 12, '{"login": "s1"}'),
                            (3, "user", "update", 13, '{"first_name": null, "role": "X"}'),
                            (4, "user", "update", 99, '{"login": "ghost"}'),
                            (5, "user", "update", 14, '{"login": "s4"}')])
    new, changed, rej = C.update_users(book, log)
    ch = by(changed, "id")
    assert set(ch) == {13, 14}
    assert ch[13].first_name is None and ch[13].role == "X" and ch[13].last_name == "Жукова"
    assert {r.seq: r.reason for r in rej.collect()} == {1: "login_taken", 2: "login_taken"}


def test_rating_quantiles(spark):
    found = A.approx_rating_quantiles(golden_book(spark)).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 23 / 6, 23 / 6, 4.0), (2, 1, 4.5, 4.5, 4.5)]


def test_upsert_marks_by_date(spark):
    book = golden_book(spark)
    log = admin_log(spark, [
        (1, "mark_by_date", "add", None,
         '{"student_id": 5, "course_id": 1, "lesson_date": "2024-09-02", "grade": " 3"}'),
        (2, "mark_by_date", "add", None,
         '{"student_id": "2", "course_id": 1, "lesson_date": "2024-09-02", "grade": "x"}'),
        (3, "mark_by_date", "add", None,
         '{"student_id": 6, "course_id": 1, "lesson_date": "2024-09-02", "grade": "4"}'),
        (4, "mark_by_date", "add", None,
         '{"student_id": 1, "course_id": 1, "lesson_date": "2024-02-30", "grade": "4"}'),
        (5, "mark_by_date", "add", None, '{"student_id": 5, "course_id": 1, "lesson_date": "2024-09-02"}'),
        (6, "mark_by_date", "add", None, '{"student_id": 6, "course_id": 1, "lesson_date": "2024-09-02"}'),
        (7, "mark_by_date", "add", None, '{"course_id": 1, "lesson_date": "2024-09-02", "grade": "4"}')])
    new, rej = C.upsert_marks_by_date(book, log)
    g = by(new.grades, "student_id", "lesson_id")
    assert g[5, 6].grade == "3" and g[5, 1].grade == "5"
    assert {r.seq: r.reason for r in rej.collect()} == {
        2: "invalid_mark", 3: "no_lesson", 4: "bad_date", 5: "invalid_mark", 6: "no_lesson", 7: "missing_field"}
    assert new.grades.count() == 15


def test_integrity_clean_and_dirty(spark):
    from markbook.operators.integrity import check_integrity
    book = golden_book(spark)
    assert check_integrity(book).count() == 0
    dirty = book.with_tables(grades=book.grades.unionByName(
        spark.createDataFrame([(1, 1, "5"), (77, 1, "123456")], "student_id long, lesson_id long, grade string")))
    got = {(r.tbl, r.rule, r.key_text) for r in check_integrity(dirty).collect()}
    assert got == {("grades", "primary_key", "1/1"), ("grades", "length:grade", "77/1"),
                   ("grades", "foreign_key:student_id", "77/1")}


def test_delete_student_keep_account_and_teacher_by_profile(spark):
    book = golden_book(spark)
    new, _ = C.delete_students(book, admin_log(spark, [(1, "student", "delete", 1, None)]),
                               keep_account=True)
    assert new.users.count() == 10 and new.students.count() == 5 and new.grades.count() == 8
    new, _ = C.delete_teachers(book, admin_log(spark, [(1, "teacher", "delete", 2, None)]),
                               by="teacher_id")
    assert new.users.where("id = 3").count() == 0 and new.users.where("id = 2").count() == 1


def test_find_accounts_and_profiles(spark):
    book = golden_book(spark)
    ids = spark.createDataFrame([(2,), (11,), (99,)], "id long")
    assert sorted(r.user_id for r in D.find_accounts(book, ids).collect()) == [2, 11]
    assert [r.user_id for r in D.find_accounts(book, ids, role="teacher").collect()] == [2]
    p = D.student_profiles(book, students=spark.createDataFrame([(6,)], "id long")).collect()
    assert [(r.first_name, r.group_name) for r in p] == [("—", "Нет группы")]


def test_journal_matrix_one_journal(spark):
    m = JR.journal_matrix(golden_book(spark), course_id=1, group_id=1)
    rows = {r.student_id: [r[f"lesson_00{i}"] for i in range(1, 5)] for r in m.collect()}
    assert rows == {1: ["3", "Н", "4", "5"], 2: ["5", "4", "3", ""], 3: ["Н", "", "", ""],
                    4: ["", "", "", ""]}
    names = {r.student_id: r.student_name for r in m.collect()}
    assert names[2] == "Ёлкин Борис"


def test_marks_by_date_largest_lesson_wins(spark):
    import datetime
    d = datetime.date
    m = {(r.course_id, r.group_id, r.student_id): r for r in JR.marks_by_date(golden_book(spark)).collect()}
    s1 = m[1, 1, 1]
    assert s1.dates == [d(2024, 9, 2), d(2024, 9, 9), d(2024, 9, 16), d(2024, 9, 23)]
    assert s1.marks == {d(2024, 9, 2): "3", d(2024, 9, 9): "Н", d(2024, 9, 16): "4",
                        d(2024, 9, 23): "5"}
    assert m[1, 1, 2].marks == {d(2024, 9, 2): "5", d(2024, 9, 9): "4", d(2024, 9, 16): "3"}
    assert m[1, 2, 5].marks == {d(2024, 9, 2): "4"}
    assert m[1, 1, 4].marks == {} and m[1, 1, 2].student_name == "Ёлкин Борис"


def test_journal_document(spark):
    docs = {(r.course_id, r.group_id): r for r in JR.journal_document(golden_book(spark)).collect()}
    doc = docs[1, 1]
    assert [x.id for x in doc.lessons] == [1, 2, 3, 4] and doc.lessons[1].homework is None
    assert [x.id for x in doc.students] == [1, 4, 2, 3]
    assert [(g.student_id, g.lesson_id) for g in doc.grades][-1] == (5, 1) and len(doc.grades) == 11
    assert docs[1, 2].students[0].id == 5 and len(docs[1, 2].grades) == 1
    assert set(docs) == {(1, 1), (2, 1), (1, 2), (3, 1)}


def test_report_card_and_teacher_lists(spark):
    book = golden_book(spark)
    cards = {(r.student_id, r.course_id): r for r in A.report_card(book).collect()}
    c = cards[1, 1]
    assert [m.lesson_id for m in c.marks] == [4, 3, 2, 1] and c.course_name == "Math"
    assert [m.lesson_id for m in cards[1, 2].marks] == [8, 5] and cards[1, 2].trend == "down"
    assert cards[3, 1].marks[0].grade is None and cards[3, 1].trend == "none"
    lists = {r.user_id: r for r in D.teacher_group_lists(book).collect()}
    assert set(lists) == {2, 3, 4}
    assert (lists[2].group_ids, lists[2].group_names) == ([1, 2], ["G-21", "G-22"])
    assert (lists[3].group_ids, lists[3].group_names) == ([], [])
    assert lists[4].group_ids == [1]


def test_unassign_loads_by_exact_triple(spark):
    log = admin_log(spark, [
        (1, "load", "delete", None, '{"teacher_id": 2, "course_id": 1, "group_id": 1}'),
        (2, "load", "delete", None, '{"teacher_id": 2, "course_id": 2, "group_id": 2}'),
        (3, "load", "delete", None, '{"teacher_id": 4, "course_'),
    ])
    book, removed, bad = C.unassign_loads(golden_book(spark), log)
    assert [r.id for r in removed.collect()] == [1]
    assert sorted(r.id for r in book.teacher_courses.collect()) == [2, 3, 4]
    assert [(r.seq, r.reason) for r in bad.collect()] == [(3, "malformed")]


def test_attendance_by_day(spark):
    rows = {(r.group_id, str(r.lesson_date)): (r.group_name, r.members, r.absent, r.absent_share)
            for r in JR.class_attendance_by_day(golden_book(spark)).collect()}
    assert rows[1, "2024-09-02"] == ("G-21", 4, 1, 0.25)
    assert rows[1, "2024-09-09"] == ("G-21", 4, 2, 0.5)
    assert rows[2, "2024-09-02"] == ("G-22", 1, 0, 0.0)
    assert len(rows) == 7


def test_teacher_load_summary(spark):
    rows = {r.user_id: tuple(r)[3:] for r in D.teacher_load_summary(golden_book(spark)).collect()}
    assert rows == {2: (2, 2, 7, 12), 3: (0, 0, 0, 0), 4: (1, 1, 1, 1)}


def test_journal_matrix_turns_only_stored_marks(spark, capsys):
    JR.journal_matrix(golden_book(spark)).explain()
    # No row for every member and lesson, with the member's name in it, is grouped.
    assert not re.search(r"keys?=\[course_id[^\]]*student_name", capsys.readouterr().out)
