"""Absences over time: runs of missed school days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.operators.analytics import MARK_HISTORY_SQL, mark_history
from markbook.sources.tables import Gradebook


def absence_streaks(book: Gradebook) -> DataFrame:
    """Per student with an absence: the longest run of missed school days and the run they are in now.

    A student's school days are the dates on which they have a readable entry in any course; a day is
    missed when every such entry is an absence.  Other dates, such as weekends, don't end a run.

    Marks shrink to one row per student and date before anything is ordered, so even a student with a
    third of all marks brings the window no more rows than there are school days.
    """
    days = (mark_history(book).where("present IS NOT NULL").groupBy("student_id", "lesson_date")
            .agg(F.max("present").alias("attended")))
    # Missed days with no attended day between them have as many attended days before them.
    so_far = Window.partitionBy("student_id").orderBy("lesson_date").rowsBetween(Window.unboundedPreceding, 0)
    missed = F.when(~F.col("attended"), F.col("lesson_date"))
    runs = (days.withColumn("run", F.count(F.when(F.col("attended"), 1)).over(so_far))
            .groupBy("student_id", "run").agg(F.count(missed).alias("days"), F.max(missed).alias("to"), F.min(missed).alias("from")))
    return (runs.groupBy("student_id")
            .agg(F.sum("days").alias("missed_days"), F.max(F.struct("days", "to", "from")).alias("longest"),
                 F.max_by("days", "run").alias("current"))
            .where("missed_days > 0")
            .select("student_id", "missed_days", F.col("longest.days").alias("longest"), F.col("longest.from").alias("longest_from"),
                    F.col("longest.to").alias("longest_to"), "current"))


# Plain SQL statement of the report over the tables, for tests: a missed day belongs to the run that
# started at the latest missed day whose predecessor was attended.
ABSENCE_STREAKS_SQL = f"""
WITH h AS ({MARK_HISTORY_SQL}),
d AS (SELECT student_id, lesson_date, bool_and(NOT present) AS missed FROM h WHERE present IS NOT NULL GROUP BY student_id, lesson_date),
p AS (SELECT *, lag(missed, 1, false) OVER w AS before, row_number() OVER w = count(*) OVER (PARTITION BY student_id) AS newest
      FROM d WINDOW w AS (PARTITION BY student_id ORDER BY lesson_date)),
s AS (SELECT *, max(CASE WHEN missed AND NOT before THEN lesson_date END) OVER (PARTITION BY student_id ORDER BY lesson_date) AS start FROM p),
r AS (SELECT student_id, start, COUNT(*) AS days, max(lesson_date) AS till, bool_or(newest) AS open FROM s WHERE missed GROUP BY student_id, start),
b AS (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY days DESC, till DESC) AS place FROM r)
SELECT student_id, SUM(days)::BIGINT AS missed_days, max(days) AS longest, max(start) FILTER (WHERE place = 1) AS longest_from,
       max(till) FILTER (WHERE place = 1) AS longest_to, coalesce(max(days) FILTER (WHERE open), 0) AS current
FROM b GROUP BY student_id
"""
