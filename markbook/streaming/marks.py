"""Applying the journal edit log as a stream, and keeping reports current while it flows.

The edit log is read with Structured Streaming as a file stream with a declared schema.  Each
micro-batch is handled by ``foreachBatch``:

1. The batch's edits are parsed and validated exactly as the batch upsert does; rejected edits
   are written as a side output of that batch.
2. The batch's accepted edits are reduced to one winner per cell (largest seq) and written as
   the batch's *delta*.  The *overlay* -- every edited cell with its winning seq -- is the latest
   compacted overlay plus the deltas after it, folded by largest seq; every few batches a new
   compacted overlay is written.  A later seq always wins, whatever the arrival order, so late
   edits are never dropped and a redelivered or retried edit changes nothing.
3. The current marks table is the stored marks with the overlay applied (``current_marks``), so
   a micro-batch writes only the cells it touched, never the whole marks table.
4. Optional reports (class rating, forecasts) are refreshed for the students touched by the
   batch and written as new versions too; a report's first version covers all students and edits.
5. Last, a small *state* file named after the batch lists what is current: the overlay, the
   deltas since and each report.  The next batch reads that one file, however many came before.

The stream's checkpoint records which batches committed.  After a stop, the restarted query
replays the last uncommitted batch with the same id and the same files, starting from the state
of the batch before it, so nothing is lost or applied twice.  Tables are only ever added, never
overwritten or deleted; only a replay writes its batch's state file again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook import schema
from markbook.operators import analytics as A
from markbook.operators.edits import (CELL, apply_winners, candidate_edits, rejected_edits,
                                      winning_edits)
from markbook.sources.sinks import _fs
from markbook.sources.tables import Gradebook, path_exists

OVERLAY = "overlay"
DELTAS = "deltas"
REJECTED = "rejected"
OVERLAY_SCHEMA = "student_id bigint, lesson_id bigint, grade string, seq bigint"

STATE = "state"

# A report refresher: (spark, stored book, overlay, touched cells, previous version or None) -> the
# new version of the report.
Refresher = Callable[[SparkSession, Gradebook, DataFrame, DataFrame, "DataFrame | None"], DataFrame]


def edit_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The edit log as a streaming DataFrame: a folder (or glob) of Parquet files."""
    reader = spark.readStream.schema(schema.LOGS["mark_edits"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _state_file(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/{STATE}/b{batch_id:012d}.json"


def read_state(spark: SparkSession, out_dir: str, before: int | None = None) -> dict:
    """What was current after the batch before ``before``, or after the last one: the path of the
    compacted ``overlay``, the paths of the ``deltas`` since and of each of the ``reports``."""
    nothing = {"overlay": None, "deltas": [], "reports": {}}
    path = None if before is None else _state_file(out_dir, before - 1)
    if before == 0:
        return nothing
    if path is None or not path_exists(spark, path):
        folder, fs = _fs(spark, f"{out_dir}/{STATE}")
        names = [st.getPath().getName() for st in fs.listStatus(folder)] if fs.exists(folder) else []
        last = max((n for n in names if n.startswith("b") and (before is None or int(n[1:13]) < before)), default=None)
        if last is None:
            return nothing
        path = f"{out_dir}/{STATE}/{last}"
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return json.loads(text)


def _write_state(spark: SparkSession, out_dir: str, batch_id: int, state: dict) -> None:
    p, fs = _fs(spark, _state_file(out_dir, batch_id))
    out = fs.create(p, True)
    out.write(bytearray(json.dumps(state).encode("utf-8")))
    out.close()


def _write_version(df: DataFrame, folder: str, batch_id: int) -> str:
    path = f"{folder}/b{batch_id:012d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def _by_key(df: DataFrame) -> DataFrame:
    """``df``, to be joined by a shuffle.  These tables grow, and a broadcast would collect them anew in
    every batch."""
    return df.hint("merge")


def read_overlay(spark: SparkSession, state: dict) -> DataFrame:
    """Every edited cell with its winning (largest-seq) edit as of a state."""
    paths = [p for p in [state["overlay"], *state["deltas"]] if p]
    if not paths:
        return spark.createDataFrame([], OVERLAY_SCHEMA)
    edits = spark.read.schema(OVERLAY_SCHEMA).parquet(*paths)
    if len(paths) == 1:
        return edits
    return (edits.groupBy(*CELL)
            .agg(F.max_by("grade", "seq").alias("grade"), F.max("seq").alias("seq")))


def current_marks(spark: SparkSession, book: Gradebook, out_dir: str) -> DataFrame:
    """The marks table as of the latest completed batch: stored marks with the overlay."""
    return apply_winners(book.grades, _by_key(read_overlay(spark, read_state(spark, out_dir))))


def apply_edit_batch(spark: SparkSession, book: Gradebook, batch: DataFrame, batch_id: int,
                     out_dir: str, reports: dict[str, Refresher] | None = None,
                     compact_every: int = 10) -> None:
    """Handle one micro-batch of raw edit-log rows (see the module description).

    The batch writes only the cells it touched (a delta); once ``compact_every`` deltas have come
    together they are folded into a new full overlay, so reading the current state never reads more.
    """
    state = read_state(spark, out_dir, before=batch_id)
    book = book.with_tables(students=_by_key(book.students), lessons=_by_key(book.lessons))
    cand = candidate_edits(batch).persist(StorageLevel.MEMORY_AND_DISK)
    _write_version(rejected_edits(book, batch, _by_key(cand)), f"{out_dir}/{REJECTED}", batch_id)
    delta = _write_version(winning_edits(book, batch, _by_key(cand)).select(*CELL, "grade", "seq"),
                           f"{out_dir}/{DELTAS}", batch_id)
    cand.unpersist()
    state["deltas"].append(delta)
    if len(state["deltas"]) >= compact_every:
        state |= {"overlay": _write_version(read_overlay(spark, state), f"{out_dir}/{OVERLAY}", batch_id), "deltas": []}
    cells = spark.read.schema(OVERLAY_SCHEMA).parquet(delta).select(*CELL)
    for name, refresh in (reports or {}).items():
        before = state["reports"].get(name)
        new = refresh(spark, book, read_overlay(spark, state), cells, before and spark.read.parquet(before))
        state["reports"][name] = _write_version(new, f"{out_dir}/{name}", batch_id)
    # A report that this run doesn't keep would miss edits from now on; it starts anew when wanted again.
    state["reports"] = {n: p for n, p in state["reports"].items() if n in (reports or {})}
    _write_state(spark, out_dir, batch_id, state)


def run_edit_stream(spark: SparkSession, book: Gradebook, source: str, out_dir: str,
                    reports: dict[str, Refresher] | None = None,
                    max_files_per_trigger: int | None = None, available_now: bool = True,
                    processing_time: str | None = None, compact_every: int = 10):
    """Start (or resume, from ``out_dir/_checkpoint``) the edit stream.  With
    ``available_now`` it processes everything present and stops; otherwise it keeps running on
    ``processing_time`` triggers and the StreamingQuery is returned."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_edit_batch(spark, book, batch, batch_id, out_dir, reports, compact_every)

    writer = (edit_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(on_batch)
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=processing_time or "10 seconds").start()


# --- report refreshers ------------------------------------------------------------------------

def _marks_of(book: Gradebook, overlay: DataFrame, students: DataFrame | None = None) -> Gradebook:
    """The book with current marks, of ``students`` (student_id) alone if given."""
    grades = book.grades
    if students is not None:
        grades, overlay = (df.join(_by_key(students), "student_id", "left_semi") for df in (grades, overlay))
    return book.with_tables(grades=_by_key(apply_winners(grades, _by_key(overlay))))


def refresh_group_rating(spark: SparkSession, book: Gradebook, overlay: DataFrame, cells: DataFrame,
                         before: DataFrame | None) -> DataFrame:
    """Class rating after a batch: classes of touched students are re-ranked as a whole, with the
    edits of all their members; the others are carried over from the previous version."""
    if before is None:
        return A.group_rating(_marks_of(book, overlay))
    groups = _by_key(cells.select(F.col("student_id").alias("id")).distinct()
                     .join(book.students.select("id", "group_id"), "id")
                     .select("group_id").where(F.col("group_id").isNotNull()).distinct())
    members = _by_key(book.students.join(groups, "group_id", "left_semi"))
    now = _marks_of(book, overlay, members.select(F.col("id").alias("student_id")))
    fresh = A.group_rating(now.with_tables(students=members))
    return before.join(groups, "group_id", "left_anti").unionByName(fresh)


def refresh_grade_forecast(spark: SparkSession, book: Gradebook, overlay: DataFrame, cells: DataFrame,
                           before: DataFrame | None) -> DataFrame:
    """Forecasts after a batch: (student, course) pairs touched by the batch are recomputed,
    the others are carried over from the previous version."""
    if before is None:
        return A.grade_forecast(_marks_of(book, overlay))
    lessons = book.lessons.select(F.col("id").alias("lesson_id"), "course_id")
    pairs = _by_key(cells.join(lessons, "lesson_id").select("student_id", "course_id").distinct())
    now = _marks_of(book, overlay, pairs.select("student_id").distinct())
    marks = A.marks_in_lessons(now.grades, book.lessons).join(pairs, ["student_id", "course_id"], "left_semi")
    fresh = A.forecast_from_marks(marks)
    return before.join(pairs, ["student_id", "course_id"], "left_anti").unionByName(fresh)


REPORTS: dict[str, Refresher] = {
    "group_rating": refresh_group_rating,
    "grade_forecast": refresh_grade_forecast,
}


def latest_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    path = read_state(spark, out_dir)["reports"].get(name)
    return None if path is None else spark.read.parquet(path)


def stream_reports(names: Sequence[str]) -> dict[str, Refresher]:
    return {n: REPORTS[n] for n in names}
