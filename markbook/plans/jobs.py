"""Jobs over a gradebook folder: each takes (spark, data_dir) and returns a report DataFrame.

``data_dir`` holds one Parquet table per name (``users.parquet``, ``grades.parquet``, ...).
Reports are lazy; change jobs write their new tables and side outputs below the session's
shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import secrets

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.operators import admin_log as L
from markbook.operators import analytics as A
from markbook.operators import attendance as AT
from markbook.operators import changes as C
from markbook.operators import course_effects as CE
from markbook.operators import credentials as K
from markbook.operators import integrity as I
from markbook.operators import directory as D
from markbook.operators import edits as E
from markbook.operators import journal as JR
from markbook.operators import merge as MG
from markbook.operators import research as R
from markbook.session import new_location
from markbook.sources import sinks as S
from markbook.streaming import marks as ST
from markbook.sources.requests import ingest_admin_requests as ingest_admin_requests_frame
from markbook.sources.requests import ingest_mark_edits as ingest_mark_edits_frame
from markbook.sources.requests import parse_mark_edits
from markbook.sources.sinks import write_side_output, write_table
from markbook.sources.tables import load_gradebook, load_summary, read_log


def _book(spark: SparkSession, data_dir: str):
    return load_gradebook(spark, data_dir)


# --- loading --------------------------------------------------------------------------------

def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and never-null violation counts of the eight tables as loaded."""
    return load_summary(_book(spark, data_dir))


# --- analytics ------------------------------------------------------------------------------

def grade_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.grade_forecast(_book(spark, data_dir))


def report_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.report_card(_book(spark, data_dir))


def course_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.course_summary(_book(spark, data_dir))


def mark_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.mark_codes(_book(spark, data_dir).grades)


def mark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.mark_history(_book(spark, data_dir))


def transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.transcript(_book(spark, data_dir))


def group_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.group_rating(_book(spark, data_dir))


def group_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.group_averages(_book(spark, data_dir))


def rating_display(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rating_display(_book(spark, data_dir))


def attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.attendance_summary(_book(spark, data_dir))


def forecast_trend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.forecast_trend_counts(_book(spark, data_dir))


def course_mark_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.course_mark_distribution(_book(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_rating_quantiles(_book(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.forecast_backtest(_book(spark, data_dir))


def class_progress_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.class_progress_by_month(_book(spark, data_dir))


def absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return AT.absence_streaks(_book(spark, data_dir))


def course_adjusted_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return CE.course_adjusted_averages(_book(spark, data_dir))


# --- directory ------------------------------------------------------------------------------

def list_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.list_users(_book(spark, data_dir))


def find_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts for every logged login attempt, matched by exact login."""
    return D.find_users(_book(spark, data_dir), read_log(spark, data_dir, "login_attempts"))


def list_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.list_courses(_book(spark, data_dir))


def find_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes named by class requests of the administration log."""
    req = read_log(spark, data_dir, "admin_requests")
    ids = req.where(F.col("entity") == "group").select(F.col("target_id").alias("id"))
    return D.find_groups(_book(spark, data_dir), ids)


def student_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.student_directory(_book(spark, data_dir))


def group_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.group_roster(_book(spark, data_dir))


def student_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.student_profiles(_book(spark, data_dir))


def teacher_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.teacher_profiles(_book(spark, data_dir))


def resolve_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.resolve_principals(_book(spark, data_dir))


def teaching_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.teaching_loads(_book(spark, data_dir))


def teacher_course_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.teacher_course_groups(_book(spark, data_dir))


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.group_sizes(_book(spark, data_dir))


def teacher_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.teacher_directory(_book(spark, data_dir))


def teacher_group_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.teacher_group_lists(_book(spark, data_dir))


def teacher_course_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.teacher_course_list(_book(spark, data_dir))


def course_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.course_groups(_book(spark, data_dir))


# --- journals -------------------------------------------------------------------------------

def lesson_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return JR.lesson_schedule(_book(spark, data_dir))


def find_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored marks, before any edit, of every cell named by a readable journal edit."""
    edits = parse_mark_edits(read_log(spark, data_dir, "mark_edits"))
    return JR.find_marks(_book(spark, data_dir), edits.where(F.col("reason").isNull()))


def journal_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return JR.journal_marks(_book(spark, data_dir))


def grade_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return JR.grade_grid(_book(spark, data_dir))


def resolve_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lessons addressed by the mark-by-date requests of the administration log."""
    req = JR.lesson_by_date_requests(read_log(spark, data_dir, "admin_requests"))
    return JR.resolve_lessons(_book(spark, data_dir), req)


def marks_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return JR.marks_by_date(_book(spark, data_dir))


def journal_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return JR.journal_document(_book(spark, data_dir))


def journal_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return JR.journal_matrix(_book(spark, data_dir))


def class_attendance_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return JR.class_attendance_by_day(_book(spark, data_dir))


def journal_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return JR.journal_completeness(_book(spark, data_dir))


def teacher_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.teacher_load_summary(_book(spark, data_dir))


# --- request logs ---------------------------------------------------------------------------

def ingest_mark_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed mark edits; those that can't be read are also written aside with their reason."""
    edits = ingest_mark_edits_frame(read_log(spark, data_dir, "mark_edits"))
    write_table(edits.where("reason IS NOT NULL"), "unreadable_mark_edits")
    return edits


def ingest_admin_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests; those that can't be read are also written aside with their reason."""
    requests = ingest_admin_requests_frame(read_log(spark, data_dir, "admin_requests"))
    write_table(requests.where("reason IS NOT NULL"), "unreadable_admin_requests")
    return requests


def upsert_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole edit log; write the new marks table and the rejected edits to new
    folders; return the marks table as written."""
    book = _book(spark, data_dir)
    log = read_log(spark, data_dir, "mark_edits")
    cand = E.candidate_edits(log).persist(StorageLevel.MEMORY_AND_DISK)
    new, rejected = E.upsert_marks(book, log, cand)
    write_side_output(rejected, "rejected_mark_edits")
    path = write_table(new, "grades")
    cand.unpersist()
    return spark.read.parquet(path)


def teacher_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.teacher_activity(_book(spark, data_dir), read_log(spark, data_dir, "mark_edits"))


def mark_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.mark_audit_trail(_book(spark, data_dir), read_log(spark, data_dir, "mark_edits"))


def edit_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.edit_churn(_book(spark, data_dir), read_log(spark, data_dir, "mark_edits"))


def late_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.late_edit_counts(read_log(spark, data_dir, "mark_edits"))


def approx_daily_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_daily_active_students(_book(spark, data_dir),
                                          read_log(spark, data_dir, "mark_edits"))


# --- persistence and export -----------------------------------------------------------------

def save_gradebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the eight tables as a new complete version; report what was written."""
    return S.save_gradebook(spark, _book(spark, data_dir))


def export_report_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every report card as JSON lines and return (student_id, course_id, record) as
    read back from the written files."""
    cards = A.report_card(_book(spark, data_dir))
    records = S.json_records(cards, ["student_id", "course_id"])
    path = S.export_text(records.select("record"), "report_cards")
    back = spark.read.text(path)
    rec = F.col("value")
    return back.select(F.get_json_object(rec, "$.student_id").cast("bigint").alias("student_id"),
                       F.get_json_object(rec, "$.course_id").cast("bigint").alias("course_id"),
                       rec.alias("record"))


def export_journal_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every journal's sheet as delimited text; return the sheets' lines."""
    sheets = spark.read.parquet(write_table(JR.journal_sheets(_book(spark, data_dir)), "journal_sheet_lines"))
    S.export_text(JR.sheet_text(sheets), "journal_sheets")
    return sheets


def export_research_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all marks under keyed pseudonyms as Parquet files to hand over; return them as written.

    The secret comes from the setting ``spark.markbook.researchSecret``.  Without it this delivery gets a
    random one that is kept nowhere, so its keys fit no other delivery.
    """
    secret = spark.conf.get("spark.markbook.researchSecret", None) or secrets.token_hex(32)
    return spark.read.parquet(write_table(R.research_marks(_book(spark, data_dir), secret), "research_marks"))


def merge_gradebooks(spark: SparkSession, data_dir: str, other_dir: str | None = None) -> DataFrame:
    """Save the gradebooks of two folders as one new version; return the new ids of the second one's rows.

    Without a second folder the first is merged with itself, as when a school is split in two that start
    with the same people and classes.
    """
    merged, new_ids = MG.merge_gradebooks(_book(spark, data_dir), _book(spark, other_dir or data_dir))
    S.save_gradebook(spark, merged, "merged_gradebooks")
    return spark.read.parquet(write_table(new_ids, "merged_ids"))


def repair_gradebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a gradebook whose references all hold, and the rows that had to go; return the changes."""
    return S.save_repaired(spark, _book(spark, data_dir))


# --- batch changes from the administration log ----------------------------------------------

def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir, "admin_requests")


def _change(spark: SparkSession, data_dir: str, op, kind: str, tables: list[str]) -> DataFrame:
    """Run an add / update operator, write its tables and rejected requests, return its rows."""
    book, out, rejected = op(_book(spark, data_dir), _requests(spark, data_dir))
    S.write_change_set(spark, kind, book, tables, rejected)
    return out


def add_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _change(spark, data_dir, C.add_users, "add_users", ["users", "teachers"])


def enrol_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return _change(spark, data_dir, C.enrol_students, "enrol_students", ["users", "students"])


def add_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _change(spark, data_dir, C.add_teachers, "add_teachers", ["users", "teachers"])


def add_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return _change(spark, data_dir, C.add_groups, "add_groups", ["class_groups"])


def add_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _change(spark, data_dir, C.add_courses, "add_courses", ["courses"])


def add_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    return _change(spark, data_dir, C.add_lessons, "add_lessons", ["lessons"])


def assign_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _change(spark, data_dir, C.assign_loads, "assign_loads", ["teacher_courses"])


def unassign_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _change(spark, data_dir, C.unassign_loads, "unassign_loads", ["teacher_courses"])


def update_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _change(spark, data_dir, C.update_users, "update_users", ["users"])


def update_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return _change(spark, data_dir, C.update_students, "update_students", ["students", "users"])


def update_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _change(spark, data_dir, C.update_teachers, "update_teachers", ["users"])


def rename_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _change(spark, data_dir, C.rename_courses, "rename_courses", ["courses"])


def rename_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return _change(spark, data_dir, C.rename_groups, "rename_groups", ["class_groups"])


def set_password_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _change(spark, data_dir, C.set_password_hashes, "set_password_hashes", ["users"])


def sync_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles for TEACHER accounts without one; writes the new teachers table."""
    book, added = C.sync_teachers(_book(spark, data_dir))
    S.write_change_set(spark, "sync_teachers", book, ["teachers"])
    return added


# What a deletion can change: an account's or a journal's dependants.
_OF_ACCOUNTS = ["users", "students", "teachers", "teacher_courses", "grades"]
_OF_JOURNALS = ["teacher_courses", "lessons", "grades"]


def _delete(spark: SparkSession, data_dir: str, op, kind: str, tables: list[str]) -> DataFrame:
    book, changes = op(_book(spark, data_dir), _requests(spark, data_dir))
    S.write_change_set(spark, kind, book, tables)
    return changes


def delete_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delete(spark, data_dir, C.delete_users, "delete_users", _OF_ACCOUNTS)


def delete_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delete(spark, data_dir, C.delete_students, "delete_students", _OF_ACCOUNTS)


def delete_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delete(spark, data_dir, C.delete_teachers, "delete_teachers", _OF_ACCOUNTS)


def delete_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delete(spark, data_dir, C.delete_groups, "delete_groups", ["class_groups", "students", *_OF_JOURNALS])


def delete_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delete(spark, data_dir, C.delete_courses, "delete_courses", ["courses", *_OF_JOURNALS])


def upsert_marks_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply mark-by-date requests; write the new marks table and rejected requests; return the
    marks table as written."""
    book, rejected = C.upsert_marks_by_date(_book(spark, data_dir), _requests(spark, data_dir))
    root = S.write_change_set(spark, "upsert_marks_by_date", book, ["grades"], rejected)
    return spark.read.parquet(f"{root}/grades.parquet")


def check_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.check_integrity(_book(spark, data_dir))


def hash_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.hash_credentials(_requests(spark, data_dir))


def verify_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.verify_credentials(_book(spark, data_dir), read_log(spark, data_dir, "login_attempts"))


def apply_admin_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole administration log to all eight tables in seq order, save a new complete
    gradebook version and the rejected requests; returns the saved table counts."""
    book, rejected = L.apply_admin_requests(_book(spark, data_dir), _requests(spark, data_dir))
    write_side_output(rejected, "rejected_admin_requests")
    return S.save_gradebook(spark, book, "admin_batches")


# --- streaming ------------------------------------------------------------------------------

FILES_PER_BATCH = 64  # log files that a micro-batch takes, so that a long backlog isn't one batch


def _edit_log_files(data_dir: str) -> str:
    """The edit log of a table folder as a file-stream source (a glob over its Parquet files)."""
    return f"{data_dir.rstrip('/')}/mark_edits*.parquet"


def stream_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the edit stream over everything available, then write and return the marks table."""
    book = _book(spark, data_dir)
    out = new_location(spark, "stream_marks")
    ST.run_edit_stream(spark, book, _edit_log_files(data_dir), out, max_files_per_trigger=FILES_PER_BATCH)
    return spark.read.parquet(write_table(ST.current_marks(spark, book, out), "grades"))


def _stream_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    book = _book(spark, data_dir)
    out = new_location(spark, f"stream_{name}")
    ST.run_edit_stream(spark, book, _edit_log_files(data_dir), out, ST.stream_reports([name]),
                       max_files_per_trigger=FILES_PER_BATCH)
    report = ST.latest_report(spark, out, name)
    if report is None:  # not a single edit
        nothing = spark.createDataFrame([], ST.OVERLAY_SCHEMA)
        report = ST.REPORTS[name](spark, book, nothing, nothing, None)
    return report


def stream_group_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_report(spark, data_dir, "group_rating")


def stream_grade_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_report(spark, data_dir, "grade_forecast")
