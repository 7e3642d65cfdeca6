"""Journal edits: validating mark edits, upserting them into the marks table, and edit-log
analytics.

An edit is accepted when it is readable, its mark normalizes to a valid journal mark, and its
student and lesson exist.  Existence depends only on the edited cell, so it is checked on the
per-cell winners after aggregation: the heavy edit log is reduced to one row per cell (partial
aggregation absorbs a hot cell) before any join with the large dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions import marks as M
from markbook.functions import text as X
from markbook.operators.positions import latest_before, running_max_before
from markbook.session import materialize
from markbook.sources.requests import MARK_EDIT_FIELDS_SQL, parse_mark_edits
from markbook.sources.tables import Gradebook

INVALID_MARK = "invalid_mark"
UNKNOWN_STUDENT = "unknown_student"
UNKNOWN_LESSON = "unknown_lesson"

CELL = ["student_id", "lesson_id"]
EDITS_PER_TASK = 250_000


def candidate_edits(mark_edits: DataFrame) -> DataFrame:
    """Log rows (copies kept) with the normalized mark and a reason for rows that are not
    readable or carry an invalid mark; cell existence is not checked yet."""
    p = parse_mark_edits(mark_edits)
    reason = F.coalesce(F.col("reason"),
                        F.when(~M.is_valid_mark("grade"), F.lit(INVALID_MARK)))
    return p.select("seq", "received_at", "editor_user_id", "student_id", "lesson_id",
                    M.normalize_mark("grade").alias("grade"), reason.alias("reason"))


def cell_status(book: Gradebook, cells: DataFrame) -> DataFrame:
    """Add ``cell_reason`` to rows with student_id and lesson_id: null when both exist, else the reason."""
    students = book.students.select(F.col("id").alias("student_id")).distinct().withColumn(
        "_s", F.lit(True))
    lessons = book.lessons.select(F.col("id").alias("lesson_id")).distinct().withColumn(
        "_l", F.lit(True))
    c = cells.join(students, "student_id", "left").join(lessons, "lesson_id", "left")
    return c.withColumn("cell_reason", F.when(F.col("_s").isNull(), F.lit(UNKNOWN_STUDENT))
                        .when(F.col("_l").isNull(), F.lit(UNKNOWN_LESSON))).drop("_s", "_l")


def of_known_cells(book: Gradebook, rows: DataFrame) -> DataFrame:
    """The rows whose student and lesson exist."""
    for name, table in (("student_id", book.students), ("lesson_id", book.lessons)):
        rows = rows.join(table.select(F.col("id").alias(name)), name, "left_semi")
    return rows


def in_small_tasks(edits: DataFrame, mark_edits: DataFrame, *keys: str) -> DataFrame:
    """``edits`` of the log dealt out by ``keys`` to tasks of about EDITS_PER_TASK rows.

    Few edits are equal, so reducing them where the log is read would hold a whole file split in
    memory; the number of tasks grows with the log instead."""
    tasks = max(mark_edits.sparkSession.sparkContext.defaultParallelism, -(-mark_edits.count() // EDITS_PER_TASK))
    return edits.repartition(tasks, *keys)


def accepted_edits(book: Gradebook, mark_edits: DataFrame) -> DataFrame:
    """Log rows (copies kept) whose edit is accepted, with the normalized mark."""
    cand = candidate_edits(mark_edits).where(F.col("reason").isNull())
    cells = cand.select(*CELL).distinct()
    ok_cells = cell_status(book, cells).where(F.col("cell_reason").isNull()).select(*CELL)
    return cand.join(ok_cells, CELL, "left_semi").drop("reason")


def rejected_edits(book: Gradebook, mark_edits: DataFrame,
                   cand: DataFrame | None = None) -> DataFrame:
    """One row per rejected seq: (seq, reason), in the order readable, valid mark, student,
    lesson.  ``cand`` may pass ``candidate_edits(mark_edits)`` computed once."""
    cand = candidate_edits(mark_edits) if cand is None else cand
    early = cand.where(F.col("reason").isNotNull()).select("seq", "reason")
    valid = cand.where(F.col("reason").isNull())
    cells = valid.select(*CELL).distinct()
    bad_cells = cell_status(book, cells).where(F.col("cell_reason").isNotNull())
    late = valid.join(bad_cells, CELL, "inner").select("seq", F.col("cell_reason").alias("reason"))
    return early.unionByName(late).distinct()


def _mark_code(grade):
    """A valid normalized mark as a small integer (position in VALID_MARKS), so per-cell
    winners aggregate with fixed-width buffers (hash aggregation, map-side combine)."""
    out = None
    for i, m in enumerate(M.VALID_MARKS):
        out = F.when(grade == m, F.lit(i)) if out is None else out.when(grade == m, F.lit(i))
    return out


def _mark_of(code):
    return F.element_at(F.array(*[F.lit(m) for m in M.VALID_MARKS]), code + 1)


def winning_edits(book: Gradebook, mark_edits: DataFrame,
                  cand: DataFrame | None = None) -> DataFrame:
    """Per cell, the accepted edit with the largest seq: (student_id, lesson_id, grade, seq)."""
    cand = (candidate_edits(mark_edits) if cand is None else cand).where(F.col("reason").isNull())
    win = (cand.groupBy(*CELL)
           .agg(F.max_by(_mark_code(F.col("grade")), "seq").alias("code"),
                F.max("seq").alias("seq"))
           .select(*CELL, _mark_of(F.col("code")).alias("grade"), "seq"))
    status = cell_status(book, win.select(*CELL))
    return (win.join(status.where(F.col("cell_reason").isNull()).select(*CELL), CELL, "left_semi"))


def apply_winners(grades: DataFrame, winners: DataFrame) -> DataFrame:
    """The marks table with each winner's cell set to its mark; other rows stay as stored."""
    keep = grades.select("student_id", "lesson_id", "grade").join(winners.select(*CELL), CELL,
                                                                   "left_anti")
    return keep.unionByName(winners.select("student_id", "lesson_id", "grade"))


def upsert_marks(book: Gradebook, mark_edits: DataFrame,
                 cand: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(new marks table, rejected edits) after applying the whole edit log as upserts.

    The largest accepted seq wins per cell whatever the arrival order, so applying a log twice,
    or in seq-ordered pieces, gives the same table.  Pass ``cand`` (``candidate_edits`` of the
    log, persisted) to parse the log once for both outputs.
    """
    return (apply_winners(book.grades, winning_edits(book, mark_edits, cand)),
            rejected_edits(book, mark_edits, cand))


def mark_audit_trail(book: Gradebook, mark_edits: DataFrame) -> DataFrame:
    """Every change of a mark: the request, the mark before and after, when it first arrived, by whom,
    and whether that account teaches the journal.

    Edits apply in seq order within a cell, starting from the stored mark; an edit that leaves the mark
    as it was is no change.  A cell edited over and over is spread over tasks by seq.
    """
    # Stored once as narrow rows, so that the log is parsed once for everything below.
    edits = materialize(candidate_edits(mark_edits).where(F.col("reason").isNull()).groupBy("seq")
                        .agg(F.max(F.struct(*CELL, "grade")).alias("e"), F.min("received_at").alias("received_at"),
                             F.min("editor_user_id").alias("editor_user_id"))
                        .select("seq", "e.*", "received_at", "editor_user_id"))
    known = cell_status(book, edits.select(*CELL).distinct()).where(F.col("cell_reason").isNull()).select(*CELL)
    edits = edits.join(known, CELL, "left_semi")
    # The stored mark takes part as a row before all edits; a struct keeps a null mark apart from none.
    stored = (book.grades.join(known, CELL, "left_semi")
              .select(F.lit(None).cast("bigint").alias("seq"), *CELL, "grade",
                      F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("bigint").alias("editor_user_id")))
    rows = edits.unionByName(stored).withColumn("mark", F.struct("grade"))
    traced = latest_before(rows, CELL, [F.col("seq").asc_nulls_first()], "mark", "old")
    changed = traced.where(F.col("seq").isNotNull() & ~F.col("old.grade").eqNullSafe(F.col("grade")))
    teaches = (book.lessons.select(F.col("id").alias("lesson_id"), "course_id", "group_id")
               .join(book.teacher_courses, ["course_id", "group_id"])
               .select("lesson_id", F.col("teacher_id").alias("editor_user_id"), F.lit(True).alias("_teaches")).distinct())
    return (changed.join(teaches, ["lesson_id", "editor_user_id"], "left")
            .select("seq", *CELL, F.col("old.grade").alias("old_grade"), F.col("grade").alias("new_grade"),
                    "received_at", "editor_user_id", F.coalesce("_teaches", F.lit(False)).alias("has_load")))


# --- edit-log analytics ----------------------------------------------------------------------

def teacher_activity(book: Gradebook, mark_edits: DataFrame) -> DataFrame:
    """Per posting account (null as its own row): distinct requests, distinct accepted requests
    and distinct cells touched by accepted edits.

    Each request (seq) counts once, for one account: the smallest non-null account among its
    deliveries (a retry may arrive without its account), else null.  Requests are counted by account
    and cell before the cells are checked, so a cell edited millions of times is looked up once for
    each account.
    """
    per_seq = (candidate_edits(mark_edits).groupBy("seq")
               .agg(F.min("editor_user_id").alias("editor_user_id"), F.max(F.col("reason").isNull()).alias("valid"),
                    *[F.max(F.when(F.col("reason").isNull(), F.col(c))).alias(c) for c in CELL]))
    per_cell = per_seq.groupBy("editor_user_id", "valid", *CELL).agg(F.count(F.lit(1)).alias("n"))
    ok = F.col("valid") & F.col("cell_reason").isNull()
    return (cell_status(book, per_cell).groupBy("editor_user_id")
            .agg(F.sum("n").alias("requests"),
                 F.coalesce(F.sum(F.when(ok, F.col("n"))), F.lit(0).cast("bigint")).alias("accepted"),
                 F.count(F.when(ok, 1)).alias("cells")))


def edit_churn(book: Gradebook, mark_edits: DataFrame) -> DataFrame:
    """Cells with at least two accepted edits (one per seq): how many, how many distinct marks,
    and the mark of the largest seq.

    Edits are dealt out by seq, which spreads a hot cell, and reduced to one row per cell of
    numbers alone before the cells edited again are checked against students and lessons."""
    cand = (candidate_edits(mark_edits).where(F.col("reason").isNull())
            .select("seq", *CELL, _mark_code(F.col("grade")).alias("code")))
    per_cell = (in_small_tasks(cand, mark_edits, "seq").distinct().groupBy(*CELL)
                .agg(F.count(F.lit(1)).alias("edits"), F.bit_or(F.expr("shiftleft(1, code)")).alias("marks"),
                     F.max_by("code", "seq").alias("code"))
                .where(F.col("edits") >= 2))
    return (of_known_cells(book, per_cell)
            .select(*CELL, "edits", F.bit_count("marks").cast("bigint").alias("distinct_marks"), _mark_of(F.col("code")).alias("final_grade")))


def late_edit_counts(mark_edits: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows received, rows received after a larger seq had arrived (late),
    and the largest seq gap of a late row behind the largest seq received strictly before it.

    'Largest seq received strictly before' is a running maximum in arrival time.  It is computed
    without a global window: rows are range-partitioned by arrival time, each partition's own
    running maximum is a bounded window over that partition, and the maximum of all earlier
    partitions (one row per partition) is added back.
    """
    rows = mark_edits.select("seq", "received_at")
    prior = running_max_before(rows, "received_at", "seq")
    late = F.col("prior_max").isNotNull() & (F.col("prior_max") > F.col("seq"))
    return (prior.groupBy(X.utc_day("received_at").alias("arrival_day"))
            .agg(F.count(F.lit(1)).alias("received"),
                 F.count(F.when(late, 1)).alias("late"),
                 F.coalesce(F.max(F.when(late, F.col("prior_max") - F.col("seq"))),
                            F.lit(0).cast("bigint")).alias("max_seq_gap")))


def approx_daily_active_students(book: Gradebook, mark_edits: DataFrame,
                                 relative_error: float = 0.01) -> DataFrame:
    """Per UTC arrival day with an accepted edit: a HyperLogLog++ estimate of the distinct
    students edited.  Edits are dealt out by cell and reduced to distinct (day, cell) rows, so a
    cell edited all day long is one row before any join; the sketches merge across partitions."""
    cand = (candidate_edits(mark_edits).where(F.col("reason").isNull())
            .select(X.utc_day("received_at").alias("arrival_day"), *CELL))
    per_day = in_small_tasks(cand, mark_edits, "arrival_day", *CELL).distinct()
    return (of_known_cells(book, per_day)
            .groupBy("arrival_day")
            .agg(F.approx_count_distinct("student_id", relative_error).alias("distinct_students")))


# Plain SQL of the batch upsert over the tables, used to test the plans above.
_NORMALIZE_SQL = (r"upper(regexp_replace(grade, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}"
                  r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r "
                  r"\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}"
                  r"\x{3000}]+$', '', 'g'))")

UPSERT_MARKS_SQL = f"""
WITH e AS ({MARK_EDIT_FIELDS_SQL}),
acc AS (
  SELECT seq, student_id, lesson_id, {_NORMALIZE_SQL} AS norm FROM e
  WHERE reason IS NULL
    AND {_NORMALIZE_SQL} IN ('2', '3', '4', '5', 'Н', '')
    AND student_id IN (SELECT id FROM students) AND lesson_id IN (SELECT id FROM lessons)),
win AS (SELECT student_id, lesson_id, arg_max(norm, seq) AS grade FROM acc
        GROUP BY student_id, lesson_id)
SELECT g.student_id, g.lesson_id, g.grade FROM grades g
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.student_id = g.student_id
                                        AND w.lesson_id = g.lesson_id)
UNION ALL
SELECT student_id, lesson_id, grade FROM win
"""

FIND_MARKS_SQL = f"""
SELECT g.student_id, g.lesson_id, g.grade FROM grades g
WHERE (g.student_id, g.lesson_id) IN (
  SELECT (student_id, lesson_id) FROM ({MARK_EDIT_FIELDS_SQL}) WHERE reason IS NULL)
"""

MARK_AUDIT_TRAIL_SQL = f"""
WITH e AS ({MARK_EDIT_FIELDS_SQL}),
acc AS (
  SELECT seq, any_value(student_id) AS student_id, any_value(lesson_id) AS lesson_id,
         any_value({_NORMALIZE_SQL}) AS grade, min(received_at) AS received_at, min(editor_user_id) AS editor
  FROM e
  WHERE reason IS NULL AND {_NORMALIZE_SQL} IN ('2', '3', '4', '5', 'Н', '')
    AND student_id IN (SELECT id FROM students) AND lesson_id IN (SELECT id FROM lessons)
  GROUP BY seq),
steps AS (
  SELECT acc.*, row_number() OVER w AS i, lag(grade) OVER w AS before
  FROM acc WINDOW w AS (PARTITION BY student_id, lesson_id ORDER BY seq)),
traced AS (
  SELECT s.*, CASE WHEN i = 1 THEN g.grade ELSE before END AS old_grade
  FROM steps s LEFT JOIN (SELECT DISTINCT * FROM grades) g USING (student_id, lesson_id))
SELECT seq, student_id, lesson_id, old_grade, t.grade AS new_grade, received_at::TIMESTAMP AS received_at, editor AS editor_user_id,
       EXISTS (SELECT 1 FROM lessons l JOIN teacher_courses c ON c.course_id = l.course_id AND c.group_id = l.group_id
               WHERE l.id = t.lesson_id AND c.teacher_id = t.editor) AS has_load
FROM traced t WHERE old_grade IS DISTINCT FROM t.grade
"""
