"""Plan checks: no Cartesian products or nested-loop joins, and Python only where passwords are
hashed or checked."""

import pytest

from markbook.plans import jobs

PASSWORD_JOBS = {"add_users", "enrol_students", "add_teachers", "set_password_hashes",
                 "hash_credentials", "verify_credentials", "apply_admin_requests"}
LAZY_JOBS = ["grade_forecast", "report_card", "course_summary", "mark_codes", "mark_history",
             "transcript", "group_rating", "group_averages", "rating_display",
             "attendance_summary", "forecast_trend_counts", "course_mark_distribution",
             "approx_rating_quantiles", "list_users", "find_users", "list_courses", "find_groups",
             "student_directory", "group_roster", "student_profiles", "teacher_profiles",
             "resolve_principals", "teaching_loads", "teacher_course_groups", "group_sizes",
             "teacher_directory", "teacher_group_lists", "teacher_course_list", "course_groups",
             "lesson_schedule", "find_marks", "journal_marks", "grade_grid", "resolve_lessons",
             "marks_by_date", "journal_document", "journal_matrix", "ingest_mark_edits",
             "ingest_admin_requests", "teacher_activity", "edit_churn", "late_edit_counts",
             "approx_daily_active_students", "check_integrity", "verify_credentials",
             "forecast_backtest", "class_progress_by_month", "mark_audit_trail",
             "absence_streaks", "journal_completeness", "course_adjusted_averages"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_shape(spark, sf01, name):
    plan = _plan(getattr(jobs, name)(spark, sf01))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PASSWORD_JOBS:
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf01):
    plan = _plan(jobs.attendance_summary(spark, sf01))
    assert "ReadSchema: struct<id:bigint,course_id:bigint>" in plan
    assert "ReadSchema: struct<student_id:bigint,lesson_id:bigint,grade:string>" in plan
    plan = _plan(jobs.find_groups(spark, sf01))
    scan = next(line for line in plan.split("\n") if "admin_requests.parquet" in line)
    assert "= group)" in scan and "ReadSchema: struct<entity:string,target_id:bigint>" in scan
