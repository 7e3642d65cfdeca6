"""Each report against a plain SQL statement of it, run by DuckDB over the same tables."""

import pytest
from pyspark.sql import functions as F

from markbook.operators import analytics as A
from markbook.operators import attendance as AT
from markbook.operators import edits as E
from markbook.operators import integrity as IG
from markbook.operators import directory as D
from markbook.operators import journal as JR
from markbook.plans import jobs
from markbook.sources import requests as RQ
from markbook.sources import tables as TB
from tests.conftest import duck_for
from tests.helpers import assert_same

CASES = [
    (jobs.grade_forecast, A.GRADE_FORECAST_SQL),
    (jobs.mark_history, A.MARK_HISTORY_SQL),
    (jobs.attendance_summary, A.ATTENDANCE_SUMMARY_SQL),
    (jobs.transcript, A.TRANSCRIPT_SQL),
    (jobs.group_rating, A.GROUP_RATING_SQL),
    (jobs.group_averages, A.GROUP_AVERAGES_SQL),
    (jobs.course_mark_distribution, A.COURSE_MARK_DISTRIBUTION_SQL),
    (jobs.mark_codes, A.MARK_CODES_SQL),
    (jobs.forecast_trend_counts, A.FORECAST_TREND_COUNTS_SQL),
    (jobs.list_users, D.LIST_USERS_SQL),
    (jobs.find_users, D.FIND_USERS_SQL),
    (jobs.list_courses, D.LIST_COURSES_SQL),
    (jobs.find_groups, D.FIND_GROUPS_SQL),
    (jobs.student_directory, D.STUDENT_DIRECTORY_SQL),
    (jobs.student_profiles, D.STUDENT_PROFILES_SQL),
    (jobs.teacher_profiles, D.TEACHER_PROFILES_SQL),
    (jobs.resolve_principals, D.RESOLVE_PRINCIPALS_SQL),
    (jobs.teaching_loads, D.TEACHING_LOADS_SQL),
    (jobs.teacher_course_groups, D.TEACHER_COURSE_GROUPS_SQL),
    (jobs.group_sizes, D.GROUP_SIZES_SQL),
    (jobs.teacher_directory, D.TEACHER_DIRECTORY_SQL),
    (jobs.teacher_course_list, D.TEACHER_COURSE_LIST_SQL),
    (jobs.course_groups, D.COURSE_GROUPS_SQL),
    (jobs.lesson_schedule, JR.LESSON_SCHEDULE_SQL),
    (jobs.journal_marks, JR.JOURNAL_MARKS_SQL),
    (jobs.grade_grid, JR.GRADE_GRID_SQL),
    (jobs.resolve_lessons, JR.RESOLVE_LESSONS_SQL),
    (jobs.ingest_mark_edits, RQ.INGEST_MARK_EDITS_SQL),
    (jobs.upsert_marks, E.UPSERT_MARKS_SQL),
    (jobs.find_marks, E.FIND_MARKS_SQL),
    (jobs.load_report, TB.LOAD_SUMMARY_SQL),
    (jobs.check_integrity, IG.INTEGRITY_SQL),
    (jobs.repair_gradebook, IG.REPAIR_SQL),
    (jobs.mark_audit_trail, E.MARK_AUDIT_TRAIL_SQL),
    (jobs.class_progress_by_month, A.CLASS_PROGRESS_SQL),
    (jobs.absence_streaks, AT.ABSENCE_STREAKS_SQL),
    (jobs.journal_completeness, JR.JOURNAL_COMPLETENESS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    assert_same(job(spark, path), duck_for(path), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backtest_matches_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    errors = [F.round(c, 9).alias(c) for c in ("forecast_error", "mean_error")]
    assert_same(jobs.forecast_backtest(spark, path).select("course_id", "tests", *errors), duck_for(path), A.FORECAST_BACKTEST_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sheets_match_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same(jobs.export_journal_sheets(spark, path).drop("line"), duck_for(path), JR.JOURNAL_SHEETS_SQL)
