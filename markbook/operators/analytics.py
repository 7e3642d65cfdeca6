"""Mark analytics: forecasts, ratings, transcripts, report cards and mark statistics.

Each operator answers for every student, class or course at once.  Aggregations run before
joins wherever the result allows it (a student's mean is computed once, then joined to the
roster), and per-key numbering uses the skew-safe helpers in ``positions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions import marks as M
from markbook.functions import text as X
from markbook.operators.positions import id_step, numbered_sums, sums_before, with_position_by_day, with_position_by_step
from markbook.sources.tables import Gradebook


def marks_in_lessons(grades: DataFrame, lessons: DataFrame) -> DataFrame:
    """Marks whose lesson exists, with the lesson's course, class and date."""
    les = lessons.select(F.col("id").alias("lesson_id"), "course_id",
                         F.col("group_id").alias("lesson_group_id"), "lesson_date")
    return grades.join(les, "lesson_id", "inner")


def mark_codes(grades: DataFrame) -> DataFrame:
    """Every distinct stored mark (null included) decoded in all the ways reports read marks."""
    g = F.col("grade")
    return (grades.groupBy("grade").agg(F.count(F.lit(1)).alias("row_count"))
            .select("grade", "row_count",
                    M.numeric_mark(g).alias("numeric"),
                    M.leading_mark(g).alias("leading"),
                    M.attendance_grade(g).alias("attend_grade"),
                    M.attendance_present(g).alias("present"),
                    M.normalize_mark(g).alias("normalized"),
                    M.is_valid_mark(g).alias("valid")))


def mark_history(book: Gradebook) -> DataFrame:
    """Every mark of an existing lesson, decoded into (grade, present) by the attendance reading."""
    m = marks_in_lessons(book.grades, book.lessons)
    return m.select("student_id", "lesson_id", "course_id", "lesson_date",
                    M.attendance_grade("grade").alias("grade"),
                    M.attendance_present("grade").alias("present"))


def transcript(book: Gradebook) -> DataFrame:
    """Every stored mark with course and date, numbered newest first within each student."""
    courses = book.courses.select(F.col("id").alias("course_id"), F.col("name").alias("course_name"))
    m = (marks_in_lessons(book.grades, book.lessons).join(courses, "course_id", "inner")
         .select("student_id", "lesson_id", "course_id", "course_name", "grade",
                 F.col("lesson_date").alias("date_assigned")))
    return with_position_by_day(m, ["student_id"], "date_assigned", [F.col("lesson_id").desc()], newest_first=True)


# --- forecast -------------------------------------------------------------------------------

FORECAST_COLUMNS = ["student_id", "course_id", "average", "predicted", "trend"]


def forecast_from_marks(marks: DataFrame) -> DataFrame:
    """Recency-weighted forecast per (student_id, course_id) from rows holding student_id,
    course_id, lesson_date, lesson_id and the stored grade.

    Readable marks (leading integer) g1..gn, oldest first by (lesson_date, lesson_id), give
    average = sum(g) / n and predicted = sum(i * g) / sum(i); unreadable marks use up no weight.
    Sums are exact integers and each figure is one double division.
    """
    rows = marks.select("student_id", "course_id", "lesson_date", "lesson_id",
                        M.leading_mark("grade").alias("g"))
    sums = numbered_sums(rows, ["student_id", "course_id"],
                         [F.col("lesson_date").asc_nulls_first(), F.col("lesson_id").asc()], "g")
    n = F.col("n")
    weights = F.expr("(n * (n + 1)) div 2")
    average = F.when(n > 0, F.col("total").cast("double") / n.cast("double")).otherwise(F.lit(0.0))
    predicted = (F.when(n > 0, F.col("weighted").cast("double") / weights.cast("double"))
                 .otherwise(F.lit(0.0)))
    return (sums.select("student_id", "course_id", n.alias("n"), average.alias("average"),
                        predicted.alias("predicted"))
            .select("student_id", "course_id", "average", "predicted",
                    M.trend_label("n", "average", "predicted").alias("trend")))


# The forecast as plain SQL over the tables (views named like the tables), used to test the
# distributed plan above against a straightforward window formulation.
GRADE_FORECAST_SQL = r"""
WITH base AS (
  SELECT g.student_id, l.course_id, l.lesson_date, g.lesson_id,
         TRY_CAST(NULLIF(regexp_extract(g.grade, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1), '') AS INTEGER) AS v
  FROM grades g JOIN lessons l ON l.id = g.lesson_id),
ranked AS (
  SELECT student_id, course_id, v,
         ROW_NUMBER() OVER (PARTITION BY student_id, course_id ORDER BY lesson_date, lesson_id) AS i
  FROM base WHERE v IS NOT NULL),
sums AS (
  SELECT student_id, course_id, COUNT(*) AS n, SUM(v::HUGEINT) AS s, SUM(i::HUGEINT * v) AS w,
         SUM(i::HUGEINT) AS si
  FROM ranked GROUP BY student_id, course_id),
pairs AS (SELECT DISTINCT student_id, course_id FROM base),
f AS (
  SELECT p.student_id, p.course_id, COALESCE(n, 0) AS n,
         CASE WHEN n > 0 THEN s::DOUBLE / n::DOUBLE ELSE 0.0 END AS average,
         CASE WHEN n > 0 THEN w::DOUBLE / si::DOUBLE ELSE 0.0 END AS predicted
  FROM pairs p LEFT JOIN sums USING (student_id, course_id))
SELECT student_id, course_id, average, predicted,
       CASE WHEN n = 0 THEN 'none'
            WHEN predicted > average + 0.15::DOUBLE THEN 'up'
            WHEN predicted < average - 0.15::DOUBLE THEN 'down'
            ELSE 'stable' END AS trend
FROM f
"""


def grade_forecast(book: Gradebook) -> DataFrame:
    """Forecast and trend for every (student, course) holding a mark in an existing lesson."""
    return forecast_from_marks(marks_in_lessons(book.grades, book.lessons))


def forecast_backtest(book: Gradebook) -> DataFrame:
    """Per course: how far the forecast and the plain mean were off each student's next mark.

    Every readable mark but a student's first is predicted from the marks before it alone.
    """
    m = marks_in_lessons(book.grades, book.lessons).select(
        "student_id", "course_id", "lesson_date", "lesson_id", M.leading_mark("grade").alias("g"))
    before = sums_before(m.where(F.col("g").isNotNull()), ["student_id", "course_id"],
                         [F.col("lesson_date").asc_nulls_first(), F.col("lesson_id").asc()], "g").where(F.col("n") > 0)
    average = F.col("total").cast("double") / F.col("n").cast("double")
    predicted = F.col("weighted").cast("double") / F.expr("(n * (n + 1)) div 2").cast("double")
    return (before.groupBy("course_id")
            .agg(F.count(F.lit(1)).alias("tests"), F.avg(F.abs(predicted - F.col("g"))).alias("forecast_error"),
                 F.avg(F.abs(average - F.col("g"))).alias("mean_error")))


def class_progress_by_month(book: Gradebook) -> DataFrame:
    """Per class, course and month of its lessons: numeric marks, students who got them, the mean and
    its change since the latest earlier month with marks.

    Only months pass through the comparison, however many marks a class has.
    """
    m = (marks_in_lessons(book.grades, book.lessons)
         .select(F.col("lesson_group_id").alias("group_id"), "course_id", "student_id",
                 F.trunc("lesson_date", "month").alias("month"), M.numeric_mark("grade").alias("v"))
         .where(F.col("v").isNotNull()))
    months = (m.groupBy("group_id", "course_id", "month")
              .agg(F.count(F.lit(1)).alias("marks"), F.count_distinct("student_id").alias("students"),
                   F.sum("v").alias("total"))
              .withColumn("average", _mean("total", "marks")))
    earlier = Window.partitionBy("group_id", "course_id").orderBy("month")
    return months.select("group_id", "course_id", "month", "marks", "students", "average",
                         (F.col("average") - F.lag("average").over(earlier)).alias("change"))


def report_card(book: Gradebook) -> DataFrame:
    """Per student and course: every mark newest first, with the forecast and trend."""
    m = marks_in_lessons(book.grades, book.lessons)
    lists = (m.groupBy("student_id", "course_id")
             .agg(F.sort_array(F.collect_list(F.struct("lesson_date", "lesson_id", "grade")),
                               asc=False).alias("marks")))
    courses = book.courses.select(F.col("id").alias("course_id"), F.col("name").alias("course_name"))
    return (forecast_from_marks(m).join(lists, ["student_id", "course_id"], "inner")
            .join(courses, "course_id", "left")
            .select("student_id", "course_id", "course_name", "marks", "average", "predicted",
                    "trend"))


def course_summary(book: Gradebook) -> DataFrame:
    """Per student and course: the positive marks oldest first and their mean."""
    m = marks_in_lessons(book.grades, book.lessons).withColumn(
        "g", M.attendance_grade("grade")).where(F.col("g") > 0)
    courses = book.courses.select(F.col("id").alias("course_id"), F.col("name").alias("course_name"))
    return (m.groupBy("student_id", "course_id")
            .agg(F.sort_array(F.collect_list(F.struct("lesson_date", "lesson_id", "g"))).alias("l"),
                 F.avg("g").alias("average"))
            .join(courses, "course_id", "left")
            .select("student_id", "course_id", "course_name",
                    F.transform("l", lambda s: s["g"]).alias("grades"), "average"))


def attendance_summary(book: Gradebook) -> DataFrame:
    """Per student and course: absences, presences, unreadable marks and the absence rate."""
    h = mark_history(book)
    p = F.col("present")
    out = h.groupBy("student_id", "course_id").agg(
        F.count(F.lit(1)).alias("marked"),
        F.count(F.when(~p, 1)).alias("absent"),
        F.count(F.when(p, 1)).alias("present"),
        F.count(F.when(p.isNull(), 1)).alias("unreadable"))
    seen = F.col("absent") + F.col("present")
    return out.withColumn("absence_rate",
                          F.when(seen > 0, F.col("absent").cast("double") / seen.cast("double")))


def course_mark_distribution(book: Gradebook) -> DataFrame:
    """Per course: stored marks counted by kind of normalized text."""
    m = marks_in_lessons(book.grades, book.lessons)
    t = M.normalize_mark("grade")
    kinds = {"n5": t == "5", "n4": t == "4", "n3": t == "3", "n2": t == "2",
             "absent": t == M.ABSENT, "blank": t.isNull() | (t == "")}
    known = None
    for cond in kinds.values():
        known = cond if known is None else (known | cond)
    aggs = [F.count(F.lit(1)).alias("mark_count")]
    aggs += [F.count(F.when(c, 1)).alias(k) for k, c in kinds.items()]
    aggs.append(F.count(F.when(~known, 1)).alias("other"))
    return m.groupBy("course_id").agg(*aggs)


# --- ratings --------------------------------------------------------------------------------

def roster(book: Gradebook) -> DataFrame:
    """Current members: students rows in a class whose account exists, with account names."""
    users = book.users.select(F.col("id").alias("user_id"), "first_name", "last_name", "login")
    return (book.students.where(F.col("group_id").isNotNull())
            .join(users, "user_id", "inner"))


def numeric_totals(grades: DataFrame) -> DataFrame:
    """Per student id: sum and count of numeric marks, over all its marks (any lesson)."""
    v = M.numeric_mark("grade")
    return grades.groupBy("student_id").agg(F.sum(v).alias("num_sum"), F.count(v).alias("num_count"))


def _mean(total: str, count: str):
    return F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count).cast("double"))


def _by_mean(members: DataFrame, id_col: str, nulls_first: bool = False) -> DataFrame:
    """Members of each class numbered from the highest ``mean`` down, equal means by id."""
    # Hundredths of a mark are few.  Many members may have none or a whole mean, the lowest of its
    # hundredth; those are split by id.
    mean = F.col("mean")
    alike = F.coalesce(mean == F.floor(mean), F.lit(True))
    steps = [mean.isNull() != F.lit(nulls_first), -F.floor(mean * 100), alike, F.when(alike, id_step(id_col))]
    exact = mean.desc_nulls_first() if nulls_first else mean.desc_nulls_last()
    return with_position_by_step(members, ["group_id"], steps, [exact, F.col(id_col).asc()])


def group_rating(book: Gradebook) -> DataFrame:
    """Members of every class ranked by their mean numeric mark (no numeric mark: last, 0.0)."""
    totals = numeric_totals(book.grades).withColumnRenamed("student_id", "id")
    r = (roster(book).join(totals, "id", "left")
         .select("group_id", F.col("id").alias("student_id"), "first_name", "last_name",
                 _mean("num_sum", "num_count").alias("mean")))
    ranked = _by_mean(r, "student_id")
    return ranked.select("group_id", "student_id", "first_name", "last_name",
                         F.coalesce("mean", F.lit(0.0)).alias("average_grade"), "position")


def group_averages(book: Gradebook) -> DataFrame:
    """Per class and member account: mean numeric mark over all its students rows there."""
    totals = numeric_totals(book.grades).withColumnRenamed("student_id", "id")
    per_account = (roster(book).join(totals, "id", "left")
                   .groupBy("group_id", "user_id")
                   .agg(F.first("first_name").alias("first_name"),
                        F.first("last_name").alias("last_name"),
                        F.sum("num_sum").alias("num_sum"),
                        F.sum("num_count").alias("num_count"))
                   .select("group_id", "user_id", X.full_name("first_name", "last_name").alias("name"),
                           _mean("num_sum", "num_count").alias("mean")))
    ranked = _by_mean(per_account, "user_id", nulls_first=True)
    return ranked.select("group_id", "user_id", "name",
                         F.coalesce("mean", F.lit(0.0)).alias("average_grade"), "position")


def rating_display(book: Gradebook) -> DataFrame:
    """The class rating as display text: full name, birth date and a two-decimal average."""
    r = group_rating(book)
    dob = book.students.select(F.col("id").alias("student_id"), "dob")
    return (r.join(dob, "student_id", "left")
            .select("group_id", "student_id", X.full_name("first_name", "last_name").alias("full_name"),
                    X.iso_date("dob").alias("dob_text"),
                    X.two_decimals("average_grade").alias("average_text"), "position"))


def forecast_trend_counts(book: Gradebook) -> DataFrame:
    """Per current class and course: students forecast as rising, falling, stable or none."""
    f = grade_forecast(book)
    cls = book.students.select(F.col("id").alias("student_id"), "group_id")
    t = F.col("trend")
    return (f.join(cls, "student_id", "left")
            .groupBy("group_id", "course_id")
            .agg(F.count(F.when(t == "up", 1)).alias("up"),
                 F.count(F.when(t == "down", 1)).alias("down"),
                 F.count(F.when(t == "stable", 1)).alias("stable"),
                 F.count(F.when(t == "none", 1)).alias("no_forecast")))


def approx_rating_quantiles(book: Gradebook, accuracy: int = 10000) -> DataFrame:
    """Per class: quartiles of the members' mean marks from a mergeable quantile sketch.

    ``percentile_approx`` keeps a rank error of at most n / accuracy and merges partial
    sketches, so a very large class is summarized without sorting it in one task.
    """
    totals = numeric_totals(book.grades).where(F.col("num_count") > 0).withColumnRenamed("student_id", "id")
    rated = roster(book).join(totals, "id").select("group_id", _mean("num_sum", "num_count").alias("mean"))
    q = F.percentile_approx("mean", [0.25, 0.5, 0.75], accuracy)
    return (rated.groupBy("group_id")
            .agg(F.count(F.lit(1)).alias("members"), q.alias("q"))
            .select("group_id", "members", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


# Plain SQL statements of the analytics reports over the tables (views named like the tables),
# used to test the plans above.  Mark readings: all-digit text for the numeric reading, a
# leading signed integer after ASCII white space for the leading reading.

_LEADING_SQL = r"TRY_CAST(NULLIF(regexp_extract({c}, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1), '') AS INTEGER)"
_NUMERIC_SQL = r"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"
_NORMALIZED_SQL = (r"upper(regexp_replace({c}, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                   r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}"
                   r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))")

MARK_HISTORY_SQL = f"""
WITH m AS (
  SELECT g.student_id, g.lesson_id, l.course_id, l.lesson_date, g.grade,
         {_LEADING_SQL.replace("{c}", "g.grade")} AS lead
  FROM grades g JOIN lessons l ON l.id = g.lesson_id)
SELECT student_id, lesson_id, course_id, lesson_date,
       CASE WHEN grade IS NULL OR grade = 'Н' THEN 0 ELSE lead END AS grade,
       CASE WHEN grade IS NULL OR grade = 'Н' THEN false WHEN lead IS NOT NULL THEN true END
         AS present
FROM m
"""

ATTENDANCE_SUMMARY_SQL = f"""
WITH h AS ({MARK_HISTORY_SQL})
SELECT student_id, course_id, COUNT(*) AS marked,
       COUNT(*) FILTER (WHERE present = false) AS absent,
       COUNT(*) FILTER (WHERE present = true) AS present,
       COUNT(*) FILTER (WHERE present IS NULL) AS unreadable,
       CASE WHEN COUNT(*) FILTER (WHERE present IS NOT NULL) > 0
            THEN (COUNT(*) FILTER (WHERE present = false))::DOUBLE
                 / (COUNT(*) FILTER (WHERE present IS NOT NULL))::DOUBLE END AS absence_rate
FROM h GROUP BY student_id, course_id
"""

TRANSCRIPT_SQL = """
SELECT g.student_id, g.lesson_id, l.course_id, c.name AS course_name, g.grade,
       l.lesson_date AS date_assigned,
       ROW_NUMBER() OVER (PARTITION BY g.student_id
                          ORDER BY l.lesson_date DESC NULLS LAST, g.lesson_id DESC) AS position
FROM grades g JOIN lessons l ON l.id = g.lesson_id JOIN courses c ON c.id = l.course_id
"""

GROUP_RATING_SQL = f"""
WITH t AS (SELECT student_id, AVG({_NUMERIC_SQL.replace("{c}", "grade")}) AS m
           FROM grades GROUP BY student_id),
r AS (SELECT s.group_id, s.id AS student_id, u.first_name, u.last_name, t.m
      FROM students s JOIN users u ON u.id = s.user_id LEFT JOIN t ON t.student_id = s.id
      WHERE s.group_id IS NOT NULL)
SELECT group_id, student_id, first_name, last_name, COALESCE(m, 0.0) AS average_grade,
       ROW_NUMBER() OVER (PARTITION BY group_id ORDER BY m DESC NULLS LAST, student_id) AS position
FROM r
"""

GROUP_AVERAGES_SQL = f"""
WITH t AS (SELECT student_id, SUM(v) AS s, COUNT(v) AS c
           FROM (SELECT student_id, {_NUMERIC_SQL.replace("{c}", "grade")} AS v FROM grades)
           GROUP BY student_id),
r AS (SELECT s.group_id, s.user_id, u.first_name, u.last_name, t.s, t.c
      FROM students s JOIN users u ON u.id = s.user_id LEFT JOIN t ON t.student_id = s.id
      WHERE s.group_id IS NOT NULL),
a AS (SELECT group_id, user_id, concat_ws(' ', any_value(first_name), any_value(last_name)) AS name,
             SUM(s) AS s, SUM(c) AS c
      FROM r GROUP BY group_id, user_id)
SELECT group_id, user_id, name,
       CASE WHEN c > 0 THEN s::DOUBLE / c::DOUBLE ELSE 0.0 END AS average_grade,
       ROW_NUMBER() OVER (PARTITION BY group_id
                          ORDER BY COALESCE(c, 0) > 0,
                                   CASE WHEN c > 0 THEN s::DOUBLE / c::DOUBLE END DESC NULLS LAST,
                                   user_id) AS position
FROM a
"""

COURSE_MARK_DISTRIBUTION_SQL = f"""
WITH m AS (SELECT l.course_id, {_NORMALIZED_SQL.replace("{c}", "g.grade")} AS t
           FROM grades g JOIN lessons l ON l.id = g.lesson_id)
SELECT course_id, COUNT(*) AS mark_count,
       COUNT(*) FILTER (WHERE t = '5') AS n5, COUNT(*) FILTER (WHERE t = '4') AS n4,
       COUNT(*) FILTER (WHERE t = '3') AS n3, COUNT(*) FILTER (WHERE t = '2') AS n2,
       COUNT(*) FILTER (WHERE t = 'Н') AS absent,
       COUNT(*) FILTER (WHERE t IS NULL OR t = '') AS blank,
       COUNT(*) FILTER (WHERE t IS NOT NULL AND t NOT IN ('5', '4', '3', '2', 'Н', '')) AS other
FROM m GROUP BY course_id
"""

MARK_CODES_SQL = f"""
WITH d AS (SELECT grade, COUNT(*) AS row_count FROM grades GROUP BY grade),
x AS (SELECT grade, row_count, {_NUMERIC_SQL.replace("{c}", "grade")} AS numeric,
             {_LEADING_SQL.replace("{c}", "grade")} AS "leading",
             {_NORMALIZED_SQL.replace("{c}", "grade")} AS normalized
      FROM d)
SELECT grade, row_count, numeric, "leading",
       CASE WHEN grade IS NULL OR grade = 'Н' THEN 0 ELSE "leading" END AS attend_grade,
       CASE WHEN grade IS NULL OR grade = 'Н' THEN false WHEN "leading" IS NOT NULL THEN true END
         AS present,
       normalized,
       COALESCE(normalized IN ('2', '3', '4', '5', 'Н', ''), false) AS valid
FROM x
"""

FORECAST_TREND_COUNTS_SQL = f"""
WITH f AS ({GRADE_FORECAST_SQL})
SELECT s.group_id, f.course_id,
       COUNT(*) FILTER (WHERE trend = 'up') AS up, COUNT(*) FILTER (WHERE trend = 'down') AS down,
       COUNT(*) FILTER (WHERE trend = 'stable') AS stable,
       COUNT(*) FILTER (WHERE trend = 'none') AS no_forecast
FROM f LEFT JOIN students s ON s.id = f.student_id
GROUP BY s.group_id, f.course_id
"""

FORECAST_BACKTEST_SQL = f"""
WITH base AS (
  SELECT g.student_id, l.course_id, l.lesson_date, g.lesson_id, {_LEADING_SQL.replace("{c}", "g.grade")} AS v
  FROM grades g JOIN lessons l ON l.id = g.lesson_id),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY student_id, course_id ORDER BY lesson_date, lesson_id) AS i
  FROM base WHERE v IS NOT NULL),
before AS (
  SELECT course_id, v, i - 1 AS n, SUM(v) OVER w AS s, SUM(i * v) OVER w AS ws
  FROM ranked WINDOW w AS (PARTITION BY student_id, course_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT course_id, COUNT(*) AS tests, round(AVG(abs(ws / (n * (n + 1) / 2) - v)), 9) AS forecast_error,
       round(AVG(abs(s / n - v)), 9) AS mean_error
FROM before WHERE n > 0 GROUP BY course_id
"""

CLASS_PROGRESS_SQL = f"""
WITH m AS (
  SELECT l.group_id, l.course_id, date_trunc('month', l.lesson_date)::DATE AS month, g.student_id,
         {_NUMERIC_SQL.replace("{c}", "g.grade")} AS v
  FROM grades g JOIN lessons l ON l.id = g.lesson_id),
a AS (SELECT group_id, course_id, month, COUNT(*) AS marks, COUNT(DISTINCT student_id) AS students,
             SUM(v)::DOUBLE / COUNT(*)::DOUBLE AS average
      FROM m WHERE v IS NOT NULL GROUP BY group_id, course_id, month)
SELECT *, average - lag(average) OVER (PARTITION BY group_id, course_id ORDER BY month) AS change FROM a
"""
