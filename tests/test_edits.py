"""Edit-log parsing, upserts and edit analytics, checked against brute-force Python."""

import datetime
import json
import re

import pandas as pd
import pytest

from markbook.operators import edits as E
from markbook.operators.positions import running_max_before, with_position
from markbook.sources.requests import ingest_admin_requests, ingest_mark_edits
from markbook.sources.tables import load_gradebook, read_log
from tests.golden import admin_log, edit_log, golden_book

# Request bodies made up for the test, several deliberately malformed.
BODIES = [
    (1, '{"student_id": 1, "lesson_id": 1, "grade": "5"}', None),
    (2, '{"lesson_id":"3","grade":" 4 ","student_id":"2"}', None),
    (3, '{"student_id": 1.0, "lesson_id": 1, "grade": "5"}', "bad_type"),
    (4, '{"student_id": 1, "lesson_id": 1, "grade": 5}', "bad_type"),
    (5, '{"student_id": 1, "lesson_id": 1}', "missing_field"),
    (6, '{"student_id": null, "lesson_id": 1, "grade": "5"}', "missing_field"),
    (7, '{"student_id": 1, "lesson_id": 1, "gra', "malformed"),
    (8, '', "malformed"),
    (9, '[1, 2]', "malformed"),
    (10, '{"student_id": " 1", "lesson_id": 1, "grade": "5"}', "bad_type"),
    (11, '{"student_id": 1, "lesson_id": 2, "grade": "\\u041d", "extra": [1]}', None),
    (12, '{"student_id": 1, "lesson_id": 1, "grade": "5"}', None),
]


def test_ingest_mark_edits_reasons(spark):
    rows = [(seq, i, 7, b) for i, (seq, b, _) in enumerate(BODIES)]
    rows.append((12, 99, 7, BODIES[-1][1]))  # a redelivery: same seq and body
    got = {r.seq: r for r in ingest_mark_edits(edit_log(spark, rows)).collect()}
    assert len(got) == len(BODIES)
    for seq, _, reason in BODIES:
        assert got[seq].reason == reason, seq
    assert (got[2].student_id, got[2].lesson_id, got[2].grade) == (2, 3, " 4 ")
    assert got[11].grade == "Н"
    assert got[3].student_id is None


def test_ingest_admin_requests_reasons(spark):
    log = admin_log(spark, [
        (1, "student", "add", None, '{"first_name": "A", "last_name": "B", "dob": "2010-01-01", '
                                    '"group_id": "1", "login": "x", "password": "p"}'),
        (2, "student", "add", None, '{"first_name": "A", "dob": "2010-01-01", "group_id": 1, '
                                    '"login": "x", "password": "p"}'),
        (3, "lesson", "add", None, '{"course_id": 1, "group_id": 1.5, "lesson_date": "x", '
                                   '"homework": ""}'),
        (4, "user", "delete", None, None),
        (5, "user", "delete", 3, None),
        (6, "course", "update", 3, "{}"),
        (7, "password", "update", 3, 'oops'),
        (8, "sync", "teachers", None, None)])
    got = {r.seq: r.reason for r in ingest_admin_requests(log).collect()}
    assert got == {1: None, 2: "missing_field", 3: "bad_type", 4: "missing_field", 5: None,
                   6: "missing_field", 7: "malformed", 8: None}


def _edits_frame(spark, edits):
    rows = [(seq, minute, 5, json.dumps({"student_id": s, "lesson_id": l, "grade": g}))
            for seq, minute, s, l, g in edits]
    return edit_log(spark, rows)


def test_upsert_marks_later_seq_wins_and_is_idempotent(spark):
    book = golden_book(spark)
    edits = [(10, 5, 1, 1, "4"), (9, 6, 1, 1, "2"),   # seq 9 arrives later but is older
             (11, 7, 2, 4, " н "), (12, 8, 3, 3, "зач"), (13, 9, 9, 1, "5"), (14, 9, 1, 99, "5"),
             (15, 10, 6, 6, "")]
    new, rej = E.upsert_marks(book, _edits_frame(spark, edits))
    g = {(r.student_id, r.lesson_id): r.grade for r in new.collect()}
    assert g[1, 1] == "4" and g[2, 4] == "Н" and g[6, 6] == ""
    assert {r.seq: r.reason for r in rej.collect()} == {12: "invalid_mark", 13: "unknown_student",
                                                        14: "unknown_lesson"}
    again, _ = E.upsert_marks(book.with_tables(grades=new), _edits_frame(spark, edits))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, new.collect()))
    # Applying the log in two seq-ordered halves gives the same table.
    first, _ = E.upsert_marks(book, _edits_frame(spark, [e for e in edits if e[0] <= 11]))
    second, _ = E.upsert_marks(book.with_tables(grades=first),
                               _edits_frame(spark, [e for e in edits if e[0] > 11]))
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, new.collect()))


@pytest.fixture(scope="module")
def odd_edits(spark, odd):
    book = load_gradebook(spark, odd)
    me = read_log(spark, odd, "mark_edits")
    parsed = ingest_mark_edits(me).toPandas()
    students = set(book.students.toPandas().id)
    lessons = set(book.lessons.toPandas().id)
    raw = me.toPandas()
    return book, me, parsed, students, lessons, raw


def _accepted(parsed, students, lessons):
    ok = parsed[parsed.reason.isna()].copy()
    norm = ok.grade.str.strip(" \t\n\x0b\x0c\r\x85\xa0       "
                              "         　").str.upper()
    ok["norm"] = norm
    ok = ok[norm.isin(["2", "3", "4", "5", "Н", ""]) & ok.student_id.isin(students)
            & ok.lesson_id.isin(lessons)]
    return ok


def test_teacher_activity_and_churn_brute_force(spark, odd_edits):
    book, me, parsed, students, lessons, raw = odd_edits
    ok = _accepted(parsed, students, lessons)
    editors = raw.groupby("seq", as_index=False).editor_user_id.min()
    got = {(None if pd.isna(r.editor_user_id) else r.editor_user_id): r
           for r in E.teacher_activity(book, me).collect()}
    merged = editors.merge(ok[["seq", "student_id", "lesson_id"]], on="seq", how="left")
    for ed, grp in merged.groupby(merged.editor_user_id.astype("Int64"), dropna=False):
        key = None if pd.isna(ed) else int(ed)
        acc = grp.dropna(subset=["student_id"])
        assert got[key].requests == grp.seq.nunique()
        assert got[key].accepted == acc.seq.nunique()
        assert got[key].cells == len(acc[["student_id", "lesson_id"]].drop_duplicates())
    churn = {(r.student_id, r.lesson_id): r for r in E.edit_churn(book, me).collect()}
    want = ok.groupby(["student_id", "lesson_id"])
    n = 0
    for (s, l), grp in want:
        if len(grp) < 2:
            continue
        n += 1
        r = churn[(s, l)]
        assert r.edits == len(grp) and r.distinct_marks == grp.norm.nunique()
        assert r.final_grade == grp.sort_values("seq").norm.iloc[-1]
    assert n == len(churn)


def test_late_edit_counts_brute_force(spark, odd_edits):
    _, me, _, _, _, raw = odd_edits
    raw = raw.sort_values("received_at")
    prior, best = [], None
    times, seqs = raw.received_at.tolist(), raw.seq.tolist()
    i = 0
    while i < len(times):
        j = i
        while j < len(times) and times[j] == times[i]:
            prior.append(best)
            j += 1
        for k in range(i, j):
            best = seqs[k] if best is None else max(best, seqs[k])
        i = j
    # Seqs exceed 2**53, so gaps are computed on Python ints, not floats.
    days = [t.date() for t in times]
    want = {}
    for day, p, s in zip(days, prior, seqs):
        rec, late, gap = want.get(day, (0, 0, 0))
        is_late = p is not None and p > s
        want[day] = (rec + 1, late + is_late, max(gap, p - s) if is_late else gap)
    got = {r.arrival_day: (r.received, r.late, r.max_seq_gap) for r in E.late_edit_counts(me).collect()}
    assert got == want


def test_approx_daily_active_students_within_error(spark, odd_edits):
    book, me, parsed, students, lessons, raw = odd_edits
    ok = _accepted(parsed, students, lessons)
    rows = raw.merge(ok[["seq", "student_id"]], on="seq")
    rows["day"] = rows.received_at.dt.date
    exact = rows.groupby("day").student_id.nunique().to_dict()
    got = {r.arrival_day: r.distinct_students for r in E.approx_daily_active_students(book, me).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_positions_hot_key_any_partitioning(spark):
    rows = [(1, i % 7, i) for i in range(300)] + [(2, 0, 1000), (None, 3, 5000)]
    df = spark.createDataFrame(rows, "k long, v long, id long")
    from pyspark.sql import functions as F
    for parts in (1, 4, 13):
        got = {r.id: r.position for r in with_position(
            df, ["k"], [F.col("v").desc(), F.col("id").asc()], num_partitions=parts).collect()}
        for key in (1, 2, None):
            mine = sorted([r for r in rows if r[0] == key], key=lambda r: (-r[1], r[2]))
            assert [got[r[2]] for r in mine] == list(range(1, len(mine) + 1))


def test_running_max_strictly_before(spark):
    t0 = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    rows = [(t0 + datetime.timedelta(seconds=s), v) for s, v in
            [(0, 5), (0, 9), (1, 3), (2, 10), (2, 1), (3, 4)]]
    df = spark.createDataFrame(rows, "t timestamp, v long")
    got = sorted((r.t, r.v, r.prior_max) for r in running_max_before(df, "t", "v", num_partitions=3).collect())
    assert [p for _, _, p in got] == [None, None, 9, 9, 9, 10]


def test_arrival_days_ignore_session_time_zone(spark, odd_edits):
    _, me, _, _, _, _ = odd_edits
    want = sorted(map(tuple, E.late_edit_counts(me).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = sorted(map(tuple, E.late_edit_counts(me).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want


@pytest.mark.parametrize("report", [E.edit_churn, E.approx_daily_active_students])
def test_edits_are_reduced_in_small_tasks(spark, monkeypatch, capsys, report):
    monkeypatch.setattr(E, "EDITS_PER_TASK", 2)
    # Invented edits of one cell, each delivered twice.
    log = edit_log(spark, [(seq, seq, 2, f'{{"student_id": 1, "lesson_id": 1, "grade": "{3 + seq % 3}"}}') for seq in range(30)] * 2)
    found = report(golden_book(spark), log)
    found.explain()
    # Nothing is gathered where the log is read, and the number of tasks follows its 60 rows.
    dealt = re.search(r"Exchange hashpartitioning\([^)]*, 30\), REPARTITION_BY_NUM(.*?)Scan", capsys.readouterr().out, re.S)
    assert dealt and "Aggregate" not in dealt[1]
    assert [r[-1] for r in found.collect()] == ["5" if report is E.edit_churn else 1]
