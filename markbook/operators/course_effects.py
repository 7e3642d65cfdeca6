"""Mark levels that allow for how strictly each course is marked.

Every mark is read as the student's level plus the course's offset.  The levels and offsets with the
least squared error solve one linear system with an unknown for each course, which the conjugate
gradient method solves by repeated joins and sums; the system itself is never built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions import marks as M
from markbook.operators.analytics import marks_in_lessons
from markbook.session import materialize
from markbook.sources.tables import Gradebook

#: The search ends when the error left, against the one at the start, is below this.
TOLERANCE = 1e-12


def _student_means(cells: DataFrame, courses: DataFrame, value: str) -> DataFrame:
    """Per student, the mean over their marks of a value that belongs to the mark's course."""
    return (cells.join(courses.select("course_id", F.col(value).alias("v")), "course_id").groupBy("student_id")
            .agg((F.sum(F.col("n") * F.col("v")) / F.sum("n")).alias("level")))


def _left_over(cells: DataFrame, levels: DataFrame, own: Column) -> DataFrame:
    """Per course, the sum over its marks of ``own`` (a cell's sum) less the student's level."""
    return cells.join(levels, "student_id").groupBy("course_id").agg(F.sum(own - F.col("n") * F.col("level")).alias("left_over"))


def course_offsets(cells: DataFrame) -> DataFrame:
    """(course_id, offset) of the least-squares fit to ``cells``: student_id, course_id, the number n of
    marks and their total.

    Courses are linked by students who take both.  Offsets of linked courses sum to 0 over all their
    marks.  No step has to enforce that: the search starts at 0 and each of its directions, scaled by the
    courses' numbers of marks, keeps those sums.
    """
    means = cells.groupBy("student_id").agg((F.sum("total") / F.sum("n")).alias("level"))
    sizes = cells.groupBy("course_id").agg(F.sum("n").cast("double").alias("marks"))
    state = materialize(sizes.join(_left_over(cells, means, F.col("total")), "course_id").select(
        "course_id", "marks", F.lit(0.0).alias("offset"), F.col("left_over").alias("residual"),
        (F.col("left_over") / F.col("marks")).alias("direction")))
    error = lambda table: table.agg(F.sum(F.col("residual") ** 2 / F.col("marks"))).first()[0] or 0.0
    # Where students' means explain all marks, what is left is rounding and nothing needs solving.
    scale = cells.agg(F.sum(F.col("total").cast("double") ** 2 / F.col("n"))).first()[0] or 0.0
    now, enough = error(state), TOLERANCE ** 2 * scale
    while now > enough:
        applied = _left_over(cells.join(state.select("course_id", "direction"), "course_id"),
                             _student_means(cells, state, "direction"), F.col("n") * F.col("direction"))
        step = materialize(state.join(applied, "course_id"))
        curvature = step.agg(F.sum(F.col("direction") * F.col("left_over"))).first()[0]
        length = F.lit(now / curvature)
        moved = step.select("course_id", "marks", "direction", (F.col("offset") + length * F.col("direction")).alias("offset"),
                            (F.col("residual") - length * F.col("left_over")).alias("residual"))
        before, now = now, error(moved)
        state = moved.withColumn("direction", F.col("residual") / F.col("marks") + F.lit(now / before) * F.col("direction"))
    return state.select("course_id", "offset")


def course_adjusted_averages(book: Gradebook) -> DataFrame:
    """Per student with a numeric mark: marks, their plain average, and the average adjusted for how
    strictly the student's courses are marked.

    Students whose courses share no student with other courses keep their average.  Marks shrink to one
    row per student and course first; a round of the search reads those rows, never the marks.
    """
    value = M.numeric_mark("grade")
    cells = materialize(marks_in_lessons(book.grades, book.lessons).where(value.isNotNull())
                        .groupBy("student_id", "course_id").agg(F.count("*").alias("n"), F.sum(value).alias("total")))
    explained = _student_means(cells, course_offsets(cells), "offset")
    return (cells.groupBy("student_id").agg(F.sum("n").alias("marks"), (F.sum("total") / F.sum("n")).alias("average"))
            .join(explained, "student_id")
            .select("student_id", "marks", "average", (F.col("average") - F.col("level")).alias("adjusted")))
