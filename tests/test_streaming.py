"""The streamed edit log gives the batch result, across a stop and restart and a replay."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from markbook.operators import analytics as A
from markbook.operators import edits as E
from markbook.sources.tables import load_gradebook, read_log
from markbook.streaming import marks as ST

from tests.golden import edit_log, golden_book


def _split_log(spark, me, folder, parts):
    """Write the edit log as ``parts`` files in arrival order (a stand-in for a landing folder)."""
    ordered = me.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "seq")))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part-{i:03d}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_across_restart(spark, odd):
    book = load_gradebook(spark, odd)
    me = read_log(spark, odd, "mark_edits")
    work = tempfile.mkdtemp(prefix="stream-test-")
    staged = _split_log(spark, me, os.path.join(work, "staged"), 4)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    out = os.path.join(work, "out")
    # First run sees half of the files, then stops.
    for p in staged[:2]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    ST.run_edit_stream(spark, book, landing + "/*", out, ST.stream_reports(["group_rating"]),
                       max_files_per_trigger=1, compact_every=2)
    # The rest lands; the restarted query resumes from its checkpoint.
    for p in staged[2:]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    ST.run_edit_stream(spark, book, landing + "/*", out, ST.stream_reports(["group_rating"]),
                       max_files_per_trigger=1, compact_every=2)
    assert len(os.listdir(f"{out}/{ST.OVERLAY}")) == 2
    batch, _ = E.upsert_marks(book, me)
    streamed = ST.current_marks(spark, book, out)
    assert _rows(streamed) == _rows(batch)
    rating = A.group_rating(book.with_tables(grades=batch))
    assert _rows(ST.latest_report(spark, out, "group_rating")) == _rows(rating)
    # Replaying the last batch (as after a crash before its commit) changes nothing.
    last = len(os.listdir(f"{out}/{ST.DELTAS}")) - 1
    tail = spark.read.parquet(os.path.join(landing, "part-004"))
    ST.apply_edit_batch(spark, book, tail, last, out)
    assert _rows(ST.current_marks(spark, book, out)) == _rows(batch)


def test_stream_forecast_equals_batch(spark, sf01):
    book = load_gradebook(spark, sf01)
    me = read_log(spark, sf01, "mark_edits")
    out = tempfile.mkdtemp(prefix="stream-forecast-")
    work = tempfile.mkdtemp(prefix="stream-src-")
    _split_log(spark, me, work, 3)
    ST.run_edit_stream(spark, book, work + "/*", out, ST.stream_reports(["grade_forecast"]),
                       max_files_per_trigger=1)
    batch, _ = E.upsert_marks(book, me)
    want = A.grade_forecast(book.with_tables(grades=batch))
    assert _rows(ST.latest_report(spark, out, "grade_forecast")) == _rows(want)


def test_rating_keeps_classmates_edits_of_earlier_batches(spark):
    book = golden_book(spark)
    out = tempfile.mkdtemp(prefix="stream-classmates-")
    log = edit_log(spark, [(1, 1, 2, '{"student_id": 1, "lesson_id": 1, "grade": "2"}'),
                           (2, 2, 2, '{"student_id": 2, "lesson_id": 1, "grade": "3"}')])
    for i in range(2):
        ST.apply_edit_batch(spark, book, log.where(F.col("seq") == i + 1), i, out, ST.stream_reports(["group_rating"]))
    batch, _ = E.upsert_marks(book, log)
    assert _rows(ST.latest_report(spark, out, "group_rating")) == _rows(A.group_rating(book.with_tables(grades=batch)))


def test_report_added_to_a_running_stream(spark):
    book = golden_book(spark)
    out = tempfile.mkdtemp(prefix="stream-late-report-")
    log = edit_log(spark, [(1, 1, 2, '{"student_id": 5, "lesson_id": 1, "grade": "3"}'),
                           (2, 2, 2, '{"student_id": 2, "lesson_id": 1, "grade": "3"}'),
                           (3, 3, 2, '{"student_id": 2, "lesson_id": 5, "grade": "4"}'),
                           (4, 4, 2, '{"student_id": 1, "lesson_id": 2, "grade": "2"}')])
    names = ["group_rating", "grade_forecast"]
    for i, kept in enumerate([[], names, names[:1], names]):
        ST.apply_edit_batch(spark, book, log.where(F.col("seq") == i + 1), i, out, ST.stream_reports(kept))
        marks, _ = E.upsert_marks(book, log.where(F.col("seq") <= i + 1))
        now = book.with_tables(grades=marks)
        for name, whole in zip(names, (A.group_rating, A.grade_forecast)):
            report = ST.latest_report(spark, out, name)
            assert (report is None) if name not in kept else _rows(report) == _rows(whole(now))


def test_state_after_each_batch(spark):
    book, out = golden_book(spark), tempfile.mkdtemp(prefix="stream-state-")
    log = edit_log(spark, [(1, 1, 2, '{"student_id": 1, "lesson_id": 1, "grade": "2"}')])
    for i in range(3):
        ST.apply_edit_batch(spark, book, log, i, out, compact_every=2)
    assert ST.read_state(spark, out, before=0)["deltas"] == [] and len(ST.read_state(spark, out, before=1)["deltas"]) == 1
    os.remove(ST._state_file(out, 0))
    assert ST.read_state(spark, out, before=2)["overlay"] and len(ST.read_state(spark, out)["deltas"]) == 1


def test_batches_broadcast_no_table(spark, monkeypatch):
    plans = []
    write = ST._write_version

    def written(df, folder, batch_id):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, folder, batch_id)

    monkeypatch.setattr(ST, "_write_version", written)
    book, out = golden_book(spark), tempfile.mkdtemp(prefix="stream-joins-")
    # Made-up edits for the test; the second batch refreshes the report of the first.
    for i, mark in enumerate(["4", "5"]):
        edits = edit_log(spark, [(i + 1, i, 2, f'{{"student_id": 1, "lesson_id": 1, "grade": "{mark}"}}')])
        ST.apply_edit_batch(spark, book, edits, i, out, ST.stream_reports(["grade_forecast"]))
    assert len(plans) == 6 and not [p for p in plans if "BroadcastHashJoin" in p or "BroadcastNestedLoopJoin" in p]
