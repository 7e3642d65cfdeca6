"""Class journals: lesson lists, stored marks per journal, the dense grid and nested documents.

A journal is one (course, class) pair.  Marks belong to lessons, so a student who moved keeps
their old marks in the old class's journal (``journal_marks``), while grids and rosters show
current members only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions import json_fields as J
from markbook.functions import marks as M
from markbook.functions import text as X
from markbook.operators.directory import current_members, group_roster
from markbook.operators.positions import with_position_by_day
from markbook.sources.tables import Gradebook


def lesson_schedule(book: Gradebook, homework_placeholder: str | None = None) -> DataFrame:
    """Lessons of every journal numbered oldest first (date, then id), homework as stored, or
    with ``homework_placeholder`` (such as ``text.NO_HOMEWORK``) where there is none."""
    hw = F.col("homework") if homework_placeholder is None else X.fill("homework",
                                                                      homework_placeholder)
    les = book.lessons.select("course_id", "group_id", "id", "lesson_date", hw.alias("homework"))
    return with_position_by_day(les, ["course_id", "group_id"], "lesson_date", [F.col("id").asc()])


def find_marks(book: Gradebook, cells: DataFrame) -> DataFrame:
    """Stored marks of the given (student_id, lesson_id) cells; cells without a mark give none."""
    keys = cells.select("student_id", "lesson_id").where(
        F.col("student_id").isNotNull() & F.col("lesson_id").isNotNull()).distinct()
    return book.grades.select("student_id", "lesson_id", "grade").join(
        keys, ["student_id", "lesson_id"], "left_semi")


def journal_marks(book: Gradebook) -> DataFrame:
    """Every stored mark of an existing lesson under the lesson's course and class."""
    les = book.lessons.select(F.col("id").alias("lesson_id"), "course_id", "group_id")
    return (book.grades.join(les, "lesson_id", "inner")
            .select("course_id", "group_id", "student_id", "lesson_id", "grade"))


def grade_grid(book: Gradebook) -> DataFrame:
    """Every current member of a class against every lesson of that class, with the stored mark
    or the empty string.

    The lessons-to-members join is many-to-many on the class; its size is the grid itself.  AQE
    splits an oversized class partition of the join (skew join), and the marks join is on the
    unique (student, lesson) key.
    """
    members = current_members(book).select(
        F.col("id").alias("student_id"), "group_id",
        X.full_name("first_name", "last_name").alias("student_name"))
    les = book.lessons.select("course_id", "group_id", F.col("id").alias("lesson_id"), "lesson_date")
    grid = les.join(members, "group_id", "inner")
    return (grid.join(book.grades, ["student_id", "lesson_id"], "left")
            .select("course_id", "group_id", "lesson_id", "lesson_date", "student_id",
                    "student_name", F.coalesce("grade", F.lit("")).alias("grade")))


def lesson_by_date_requests(admin_requests: DataFrame) -> DataFrame:
    """Mark-by-date requests with readable student, course and ISO date:
    (seq, student_id, course_id, lesson_date, grade)."""
    r = J.extract_fields(admin_requests.where(F.col("entity") == "mark_by_date")
                         .select("seq", "body"), "body",
                         ("student_id", "course_id"), ("lesson_date", "grade"))
    return (r.select("seq", "student_id", "course_id",
                     J.iso_date_value(F.col("lesson_date")).alias("lesson_date"), "grade")
            .where(F.col("student_id").isNotNull() & F.col("course_id").isNotNull()
                   & F.col("lesson_date").isNotNull()))


def resolve_lessons(book: Gradebook, requests: DataFrame, match_group: bool = True) -> DataFrame:
    """Map (seq, student_id, course_id, lesson_date) requests to the lowest lesson id with that
    course and date in the student's current class; ``matched`` flags a hit.

    With ``match_group=False`` any class's lesson on that course and date is taken.
    """
    keys = ["course_id", "lesson_date"] + (["group_id"] if match_group else [])
    first = book.lessons.groupBy(*keys).agg(F.min("id").alias("lesson_id"))
    req = requests.select("seq", "student_id", "course_id", "lesson_date")
    if match_group:
        cls = book.students.select(F.col("id").alias("student_id"), "group_id")
        req = req.join(cls, "student_id", "left")
    out = req.join(first, keys, "left")
    return out.select("seq", "student_id", "course_id", "lesson_date", "lesson_id",
                      F.col("lesson_id").isNotNull().alias("matched"))


def marks_by_date(book: Gradebook) -> DataFrame:
    """Per journal and current member: the journal's lesson dates and the member's date -> mark
    map over that course's lessons in any class (largest lesson id per date; 0 or less shows as
    an absence)."""
    journals = (book.lessons.select("course_id", "group_id", "lesson_date").distinct()
                .groupBy("course_id", "group_id")
                .agg(F.sort_array(F.collect_list("lesson_date")).alias("dates")))
    members = current_members(book).select(
        F.col("id").alias("student_id"), "group_id",
        X.full_name("last_name", "first_name").alias("student_name"))
    les = book.lessons.select(F.col("id").alias("lesson_id"), "course_id", "lesson_date")
    decoded = (book.grades.join(les, "lesson_id", "inner")
               .select("student_id", "course_id", "lesson_date", "lesson_id",
                       M.attendance_grade("grade").alias("g"))
               .where(F.col("g").isNotNull()))
    per_date = (decoded.groupBy("student_id", "course_id", "lesson_date")
                .agg(F.max_by("g", "lesson_id").alias("g")))
    maps = (per_date.groupBy("student_id", "course_id")
            .agg(F.map_from_entries(F.collect_list(
                F.struct("lesson_date", M.mark_text("g")))).alias("marks")))
    empty = F.create_map().cast("map<date,string>")
    return (journals.join(members, "group_id", "inner")
            .join(maps, ["student_id", "course_id"], "left")
            .select("course_id", "group_id", "student_id", "student_name", "dates",
                    F.coalesce("marks", empty).alias("marks")))


def journal_document(book: Gradebook) -> DataFrame:
    """One nested document per journal: its lessons, the class roster and the stored marks."""
    les = (book.lessons.groupBy("course_id", "group_id")
           .agg(F.sort_array(F.collect_list(F.struct("lesson_date", "id", "homework"))).alias("l"))
           .select("course_id", "group_id",
                   F.transform("l", lambda s: F.struct(s["id"].alias("id"),
                                                       s["lesson_date"].alias("lesson_date"),
                                                       s["homework"].alias("homework")))
                   .alias("lessons")))
    roster = (group_roster(book).groupBy("group_id")
              .agg(F.sort_array(F.collect_list(F.struct("position", "id", "first_name", "last_name")))
                   .alias("r"))
              .select("group_id",
                      F.transform("r", lambda s: F.struct(s["id"].alias("id"),
                                                          s["first_name"].alias("first_name"),
                                                          s["last_name"].alias("last_name")))
                      .alias("students")))
    marks = (journal_marks(book).groupBy("course_id", "group_id")
             .agg(F.sort_array(F.collect_list(F.struct("student_id", "lesson_id", "grade")))
                  .alias("grades")))
    empty_students = F.array().cast("array<struct<id:bigint,first_name:string,last_name:string>>")
    empty_grades = F.array().cast("array<struct<student_id:bigint,lesson_id:bigint,grade:string>>")
    return (les.join(roster, "group_id", "left")
            .join(marks, ["course_id", "group_id"], "left")
            .select("course_id", "group_id", "lessons",
                    F.coalesce("students", empty_students).alias("students"),
                    F.coalesce("grades", empty_grades).alias("grades")))


def journal_matrix(book: Gradebook, course_id: int | None = None,
                   group_id: int | None = None) -> DataFrame:
    """Journals as wide tables: a row per current member ('last first'), a column per lesson.

    Columns ``lesson_001``, ``lesson_002``, ... follow each journal's lessons oldest first (date,
    then id); a cell holds the stored mark, empty where there is none, and null past the end of
    a shorter journal.  ``lesson_dates`` gives each journal's column dates.  Pass a course and
    class to get a single journal.  The column count is the longest journal's lesson count,
    read from one aggregate.
    """
    les = book.lessons
    if course_id is not None:
        les = les.where(F.col("course_id") == course_id)
    if group_id is not None:
        les = les.where(F.col("group_id") == group_id)
    numbered = with_position_by_day(
        les.select("course_id", "group_id", F.col("id").alias("lesson_id"), "lesson_date"),
        ["course_id", "group_id"], "lesson_date", [F.col("lesson_id").asc()], name="column")
    width = numbered.agg(F.max("column")).first()[0] or 0
    if width == 0:
        return book.lessons.sparkSession.createDataFrame(
            [], "course_id bigint, group_id bigint, student_id bigint, student_name string, "
                "lesson_dates array<date>")
    members = current_members(book).select(
        F.col("id").alias("student_id"), "group_id",
        X.full_name("last_name", "first_name").alias("student_name"))
    # Only stored marks are turned into columns; blanks are filled in afterwards.
    columns = [f"lesson_{i:03d}" for i in range(1, width + 1)]
    wide = (book.grades.join(numbered, "lesson_id").groupBy("course_id", "group_id", "student_id")
            .pivot("column", list(range(1, width + 1)))
            .agg(F.first("grade"))
            .toDF("course_id", "group_id", "student_id", *columns))
    dates = (numbered.groupBy("course_id", "group_id")
             .agg(F.sort_array(F.collect_list(F.struct("column", "lesson_date"))).alias("d"))
             .select("course_id", "group_id",
                     F.transform("d", lambda s: s["lesson_date"]).alias("lesson_dates")))
    rows = members.distinct().join(dates.where(F.col("course_id").isNotNull()), "group_id")
    return (rows.join(wide, ["course_id", "group_id", "student_id"], "left")
            .select("course_id", "group_id", "student_id", "student_name",
                    *[F.when(F.size("lesson_dates") >= i, F.coalesce(c, F.lit(""))).alias(c) for i, c in enumerate(columns, 1)],
                    "lesson_dates"))


SHEET_TITLE = "Студент"  # heading of the column of names


def journal_sheets(book: Gradebook) -> DataFrame:
    """Every journal as the lines of a printable sheet: (course_id, group_id, line, student_id, cells).

    Line 0 holds the heading and the lesson dates, the others a member's name and marks, in class list
    order.  Only stored marks are joined; the empty cells between them are filled in line by line, so
    a sheet costs what it holds.
    """
    lessons = lesson_schedule(book).select("course_id", "group_id", F.col("id").alias("lesson_id"), "lesson_date", "position")
    heads = (lessons.groupBy("course_id", "group_id")
             .agg(F.sort_array(F.collect_list(F.struct("position", F.coalesce(X.day_month("lesson_date"), F.lit("")).alias("day"))))
                  .alias("days")))
    marks = (book.grades.join(lessons, "lesson_id").groupBy("course_id", "group_id", "student_id")
             .agg(F.sort_array(F.collect_list(F.struct("position", F.coalesce("grade", F.lit("")).alias("grade")))).alias("marks")))
    names = book.users.select(F.col("id").alias("user_id"), X.full_name("last_name", "first_name").alias("name"))
    members = (group_roster(book).select("group_id", F.col("id").alias("student_id"), "user_id", F.col("position").alias("line"))
               .join(names, "user_id"))
    blanks = lambda n: F.array_repeat(F.lit(""), n.cast("int"))
    marked = F.coalesce("marks", F.array().cast("array<struct<position:bigint,grade:string>>"))
    # Before each mark the empty cells since the one before it, after the last mark the rest.
    earlier = F.concat(F.array(F.lit(0).cast("bigint")), marked["position"])
    filled = F.concat(
        F.flatten(F.zip_with(marked, F.slice(earlier, 1, F.size(marked)),
                             lambda m, last: F.concat(blanks(m["position"] - last - 1), F.array(m["grade"])))),
        blanks(F.size("days") - F.element_at(earlier, -1)))
    lines = (heads.join(members, "group_id").join(marks, ["course_id", "group_id", "student_id"], "left")
             .select("course_id", "group_id", "line", "student_id", F.concat(F.array("name"), filled).alias("cells")))
    return lines.unionByName(heads.select(
        "course_id", "group_id", F.lit(0).cast("bigint").alias("line"), F.lit(None).cast("bigint").alias("student_id"),
        F.concat(F.array(F.lit(SHEET_TITLE)), F.col("days.day")).alias("cells")))


def sheet_text(sheets: DataFrame, delimiter: str = ";") -> DataFrame:
    """One text ``value`` per line of ``journal_sheets``, sheets whole and in order: course, class, cells.

    Cells that hold the delimiter, a quote or a line break are quoted, with quotes doubled.
    """
    quoted = lambda c: F.when(c.rlike(f'[{delimiter}"\r\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)
    cells = F.array_join(F.transform("cells", quoted), delimiter)
    return (sheets.repartitionByRange("course_id", "group_id").sortWithinPartitions("course_id", "group_id", "line")
            .select(F.concat_ws(delimiter, "course_id", "group_id", cells).alias("value")))


# Plain SQL statements of the journal reports over the tables, used to test the plans above.

LESSON_SCHEDULE_SQL = """
SELECT course_id, group_id, id, lesson_date, homework,
       ROW_NUMBER() OVER (PARTITION BY course_id, group_id ORDER BY lesson_date NULLS LAST, id)
         AS position
FROM lessons
"""

JOURNAL_MARKS_SQL = """
SELECT l.course_id, l.group_id, g.student_id, g.lesson_id, g.grade
FROM grades g JOIN lessons l ON l.id = g.lesson_id
"""

GRADE_GRID_SQL = """
SELECT l.course_id, l.group_id, l.id AS lesson_id, l.lesson_date, s.id AS student_id,
       concat_ws(' ', u.first_name, u.last_name) AS student_name,
       COALESCE(g.grade, '') AS grade
FROM lessons l JOIN students s ON s.group_id = l.group_id JOIN users u ON u.id = s.user_id
LEFT JOIN grades g ON g.student_id = s.id AND g.lesson_id = l.id
"""

JOURNAL_SHEETS_SQL = """
WITH j AS (SELECT course_id, group_id, list(strftime(lesson_date, '%d.%m') ORDER BY lesson_date, id) AS days
           FROM lessons GROUP BY course_id, group_id),
grid AS (
  SELECT l.course_id, l.group_id, s.id AS student_id, any_value(concat_ws(' ', u.last_name, u.first_name)) AS name,
         list(COALESCE(g.grade, '') ORDER BY l.lesson_date, l.id) AS marks
  FROM lessons l JOIN students s ON s.group_id = l.group_id JOIN users u ON u.id = s.user_id
  LEFT JOIN (SELECT DISTINCT * FROM grades) g ON g.student_id = s.id AND g.lesson_id = l.id
  GROUP BY l.course_id, l.group_id, s.id)
SELECT course_id, group_id, NULL::BIGINT AS student_id, list_concat(['Студент'], days) AS cells FROM j
UNION ALL SELECT course_id, group_id, student_id, list_concat([name], marks) FROM grid
"""

RESOLVE_LESSONS_SQL = """
WITH r AS (
  SELECT seq, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS obj
  FROM admin_requests WHERE entity = 'mark_by_date'),
f AS (
  SELECT seq,
         CASE WHEN obj THEN json_type(body, '$.student_id') END AS ts,
         CASE WHEN obj THEN json_extract_string(body, '$.student_id') END AS ss,
         CASE WHEN obj THEN json_type(body, '$.course_id') END AS tc,
         CASE WHEN obj THEN json_extract_string(body, '$.course_id') END AS sc,
         CASE WHEN obj THEN json_type(body, '$.lesson_date') END AS td,
         CASE WHEN obj THEN json_extract_string(body, '$.lesson_date') END AS sd
  FROM r),
q AS (
  SELECT seq,
         CASE WHEN ts IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ss AS BIGINT)
              WHEN ts = 'VARCHAR' AND regexp_full_match(ss, '[0-9]+') THEN TRY_CAST(ss AS BIGINT)
         END AS student_id,
         CASE WHEN tc IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(sc AS BIGINT)
              WHEN tc = 'VARCHAR' AND regexp_full_match(sc, '[0-9]+') THEN TRY_CAST(sc AS BIGINT)
         END AS course_id,
         CASE WHEN td = 'VARCHAR' AND regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(sd AS DATE) END AS lesson_date
  FROM f),
ok AS (SELECT * FROM q WHERE student_id IS NOT NULL AND course_id IS NOT NULL
                         AND lesson_date IS NOT NULL),
first AS (SELECT course_id, group_id, lesson_date, MIN(id) AS lesson_id FROM lessons
          GROUP BY course_id, group_id, lesson_date)
SELECT ok.seq, ok.student_id, ok.course_id, ok.lesson_date, first.lesson_id,
       first.lesson_id IS NOT NULL AS matched
FROM ok LEFT JOIN students s ON s.id = ok.student_id
LEFT JOIN first ON first.course_id = ok.course_id AND first.lesson_date = ok.lesson_date
               AND first.group_id = s.group_id
"""


def class_attendance_by_day(book: Gradebook) -> DataFrame:
    """Per class and lesson date, how many of its current members were marked absent that day.

    A member counts once a day, however many lessons it missed.  Marks of former members and in
    other classes' lessons don't count; the share is null for a class without members.
    """
    accounts = book.users.select(F.col("id").alias("user_id")).distinct()
    members = (book.students.where("group_id IS NOT NULL").join(accounts, "user_id", "left_semi")
               .select(F.col("id").alias("student_id"), "group_id"))
    absences = (book.grades.where(~F.coalesce(M.attendance_present("grade"), F.lit(True)))
                .join(book.lessons.select(F.col("id").alias("lesson_id"), "group_id", "lesson_date"), "lesson_id")
                .join(members, ["student_id", "group_id"], "left_semi")
                .groupBy("group_id", "lesson_date").agg(F.count_distinct("student_id").alias("absent")))
    names = book.class_groups.select(F.col("id").alias("group_id"), F.col("name").alias("group_name"))
    sizes = members.groupBy("group_id").agg(F.count("*").alias("members"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0).cast("bigint"))
    return (book.lessons.select("group_id", "lesson_date").distinct()
            .join(names, "group_id", "left").join(sizes, "group_id", "left")
            .join(absences, ["group_id", "lesson_date"], "left")
            .select("group_id", "lesson_date", "group_name", count("members").alias("members"),
                    count("absent").alias("absent"),
                    F.when(F.col("members") > 0, count("absent") / F.col("members")).alias("absent_share")))


def journal_completeness(book: Gradebook) -> DataFrame:
    """Per journal: lessons without any entry or homework, members who can't be assessed, and its teachers.

    An absence is an entry, a blank mark is none.  A member can't be assessed without a numeric mark in
    this journal; marks in other courses or an earlier class don't count.
    """
    journal = ["course_id", "group_id"]
    entries = (book.grades.where(M.normalize_mark("grade") != "").select(F.col("lesson_id").alias("id")).distinct()
               .withColumn("entered", F.lit(True)))
    blank = F.coalesce(F.col("homework").rlike(rf"\A{M.UNICODE_SPACE}*\z"), F.lit(True))
    lessons = (book.lessons.join(entries, "id", "left").groupBy(*journal)
               .agg(F.count("*").alias("lessons"), F.count(F.when(F.col("entered").isNull(), 1)).alias("unmarked_lessons"),
                    F.count(F.when(blank, 1)).alias("no_homework")))
    members = current_members(book).select(F.col("id").alias("student_id"), "group_id")
    assessed = (book.grades.where(M.numeric_mark("grade").isNotNull())
                .join(book.lessons.select(F.col("id").alias("lesson_id"), *journal), "lesson_id")
                .select("student_id", *journal).distinct()
                .join(members, ["student_id", "group_id"], "left_semi").groupBy(*journal).agg(F.count("*").alias("assessed")))
    teachers = book.teacher_courses.groupBy(*journal).agg(F.sort_array(F.collect_set("teacher_id")).alias("teacher_ids"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0).cast("bigint"))
    return (lessons.join(members.groupBy("group_id").agg(F.count("*").alias("members")), "group_id", "left")
            .join(assessed, journal, "left").join(teachers, journal, "left")
            .select(*journal, "lessons", "unmarked_lessons", "no_homework", count("members").alias("members"),
                    (count("members") - count("assessed")).alias("unassessed"),
                    F.coalesce("teacher_ids", F.array().cast("array<bigint>")).alias("teacher_ids")))


JOURNAL_COMPLETENESS_SQL = r"""
WITH m AS (SELECT s.id, s.group_id FROM students s JOIN users u ON u.id = s.user_id),
j AS (
  SELECT course_id, group_id, COUNT(*) AS lessons,
         COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM grades g WHERE g.lesson_id = l.id AND NOT regexp_full_match(g.grade, '[\s\pZ\x{85}\x0B]*')))
           AS unmarked_lessons,
         COUNT(*) FILTER (WHERE homework IS NULL OR regexp_full_match(homework, '[\s\pZ\x{85}\x0B]*')) AS no_homework
  FROM lessons l GROUP BY course_id, group_id)
SELECT *, (SELECT COUNT(*) FROM m WHERE m.group_id = j.group_id) AS members,
       (SELECT COUNT(*) FROM m WHERE m.group_id = j.group_id AND m.id NOT IN (
          SELECT g.student_id FROM grades g JOIN lessons l ON l.id = g.lesson_id
          WHERE l.course_id = j.course_id AND l.group_id = j.group_id AND regexp_full_match(g.grade, '[0-9]+'))) AS unassessed,
       coalesce((SELECT list(DISTINCT t.teacher_id ORDER BY t.teacher_id) FROM teacher_courses t
                 WHERE t.course_id = j.course_id AND t.group_id = j.group_id), []) AS teacher_ids
FROM j
"""
