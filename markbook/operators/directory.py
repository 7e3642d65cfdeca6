"""Directory reports: accounts, students, teachers, classes, courses and teaching loads.

Joins are plain equi-joins; Spark and AQE choose the algorithm from runtime sizes (a small
dimension is broadcast when its measured size is under the broadcast threshold, otherwise the
join shuffles).  Orders that reports promise are exposed as a ``position`` column computed by the
skew-safe numbering in ``positions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions import marks as M
from markbook.functions import text as X
from markbook.operators.positions import with_position, with_position_by_id
from markbook.sources.tables import Gradebook


def _accounts(book: Gradebook) -> DataFrame:
    return book.users.select(F.col("id").alias("user_id"), "login", "role", "first_name",
                             "last_name")


def _class_names(book: Gradebook) -> DataFrame:
    return book.class_groups.select(F.col("id").alias("group_id"), F.col("name").alias("group_name"))


def _course_names(book: Gradebook) -> DataFrame:
    return book.courses.select(F.col("id").alias("course_id"), F.col("name").alias("course_name"))


def list_users(book: Gradebook) -> DataFrame:
    """Every account without its password hash, numbered by id."""
    u = book.users.select("id", "login", "role", "first_name", "last_name")
    return with_position_by_id(u)


def find_users(book: Gradebook, logins: DataFrame) -> DataFrame:
    """Accounts whose login equals a requested login exactly (case and spaces count).

    ``logins`` has (attempt_id, login); each distinct pair is looked up once.
    """
    keys = logins.select("attempt_id", "login").where(F.col("login").isNotNull()).distinct()
    return (keys.join(_accounts(book), "login", "inner")
            .select("attempt_id", "user_id", "login", "role", "first_name", "last_name"))


def find_accounts(book: Gradebook, ids: DataFrame, role: str | None = None) -> DataFrame:
    """Accounts by id (a DataFrame with column ``id``), optionally only those whose role
    matches ``role`` ignoring case.  The password hash is not returned."""
    keys = ids.select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    out = _accounts(book).join(keys, "user_id", "left_semi")
    if role is not None:
        out = out.where(X.role_matches("role", role))
    return out


def list_courses(book: Gradebook) -> DataFrame:
    """Every course, repeated names included, numbered by id."""
    return with_position_by_id(book.courses.select("id", "name"))


def find_groups(book: Gradebook, ids: DataFrame) -> DataFrame:
    """Classes whose id is in ``ids`` (a DataFrame with column ``id``)."""
    keys = ids.select("id").where(F.col("id").isNotNull()).distinct()
    return book.class_groups.select("id", "name").join(keys, "id", "left_semi")


def student_directory(book: Gradebook) -> DataFrame:
    """Every student with its account; missing text shows as an em dash, a missing class as 0."""
    acc = _accounts(book)
    d = (book.students.join(acc, "user_id", "left")
         .select("id", "user_id", X.fill("first_name", X.DASH).alias("first_name"),
                 X.fill("last_name", X.DASH).alias("last_name"), X.fill("login", X.DASH).alias("login"),
                 "dob", F.coalesce("group_id", F.lit(0).cast("bigint")).alias("group_id")))
    return with_position_by_id(d)


def current_members(book: Gradebook) -> DataFrame:
    """Students rows with a class and an existing account, with the account's fields."""
    return (book.students.where(F.col("group_id").isNotNull())
            .join(_accounts(book), "user_id", "inner"))


def group_roster(book: Gradebook) -> DataFrame:
    """Current members of every class, numbered by surname then first name under the Unicode
    root collation, then id."""
    r = current_members(book).select(
        "group_id", "id", "user_id", F.coalesce("first_name", F.lit("")).alias("first_name"),
        F.coalesce("last_name", F.lit("")).alias("last_name"), "login", "dob")
    return with_position(r, ["group_id"], [X.name_for_sorting("last_name").asc(),
                                           X.name_for_sorting("first_name").asc(),
                                           F.col("id").asc()])


def student_profiles(book: Gradebook, students: DataFrame | None = None,
                     accounts: DataFrame | None = None) -> DataFrame:
    """Profile of every student with an account: names, login, birth date and class name.
    ``students`` (column ``id``) or ``accounts`` (column ``user_id``) narrow it to given keys."""
    base = book.students
    if students is not None:
        base = base.join(students.select("id").distinct(), "id", "left_semi")
    if accounts is not None:
        base = base.join(accounts.select("user_id").distinct(), "user_id", "left_semi")
    return (base.join(_accounts(book), "user_id", "inner")
            .join(_class_names(book), "group_id", "left")
            .select("id", "user_id", X.fill("first_name", X.DASH).alias("first_name"),
                    X.fill("last_name", X.DASH).alias("last_name"), "login", "dob", "group_id",
                    X.fill("group_name", X.NO_GROUP).alias("group_name")))


def teacher_profiles(book: Gradebook) -> DataFrame:
    """One profile per account with teacher rows, taking its lowest profile id."""
    t = book.teachers.groupBy("user_id").agg(F.min("id").alias("teacher_id"))
    return (t.join(_accounts(book), "user_id", "inner")
            .select("teacher_id", "user_id", "first_name", "last_name", "login"))


def resolve_principals(book: Gradebook) -> DataFrame:
    """The id each account's session acts as: its lowest student id for a student account
    (role equal to STUDENT ignoring case), otherwise the account id."""
    sid = book.students.groupBy("user_id").agg(F.min("id").alias("student_id"))
    is_student = X.role_matches("role", "STUDENT")
    return (_accounts(book).join(sid, "user_id", "left")
            .select("user_id", "login", "role",
                    F.when(is_student, F.col("student_id")).otherwise(F.col("user_id"))
                    .alias("principal_id"),
                    F.when(is_student & F.col("student_id").isNull(), F.lit("no_student_row"))
                    .otherwise(F.lit("ok")).alias("status")))


def teaching_loads(book: Gradebook) -> DataFrame:
    """Every load whose teacher account, course and class exist, with their names, numbered by
    teacher surname, course name (code-point order, nulls last) and the ids."""
    acc = _accounts(book).select(F.col("user_id").alias("teacher_id"), "first_name", "last_name")
    t = (book.teacher_courses.select("teacher_id", "course_id", "group_id")
         .join(acc, "teacher_id", "inner")
         .join(_course_names(book), "course_id", "inner")
         .join(_class_names(book), "group_id", "inner")
         .select("teacher_id", "course_id", "group_id", "first_name", "last_name", "course_name",
                 "group_name"))
    return with_position(t, [], [F.col("last_name").asc_nulls_last(),
                                 F.col("course_name").asc_nulls_last(), F.col("teacher_id").asc(),
                                 F.col("course_id").asc(), F.col("group_id").asc()])


def teacher_course_groups(book: Gradebook) -> DataFrame:
    """Per teacher account and course, the classes it teaches there, numbered by class name."""
    t = (book.teacher_courses.select("teacher_id", "course_id", "group_id").distinct()
         .join(_class_names(book), "group_id", "inner")
         .select("teacher_id", "course_id", "group_id", "group_name"))
    return with_position(t, ["teacher_id", "course_id"],
                         [F.col("group_name").asc_nulls_last(), F.col("group_id").asc()])


def group_sizes(book: Gradebook) -> DataFrame:
    """Every class with its number of students (0 when empty), numbered by id."""
    counts = book.students.where(F.col("group_id").isNotNull()).groupBy("group_id").agg(
        F.count(F.lit(1)).alias("student_count")).withColumnRenamed("group_id", "id")
    g = (book.class_groups.select("id", "name").join(counts, "id", "left")
         .select("id", "name", F.coalesce("student_count", F.lit(0).cast("bigint"))
                 .alias("student_count")))
    return with_position_by_id(g)


def _taught_classes(book: Gradebook) -> DataFrame:
    """Distinct (teacher account, existing class) pairs of the teaching loads."""
    return (book.teacher_courses.select(F.col("teacher_id").alias("user_id"), "group_id").distinct()
            .join(_class_names(book), "group_id", "inner"))


def teacher_directory(book: Gradebook) -> DataFrame:
    """Accounts with a teacher profile and the names of the classes they teach, joined by ', '
    in code-point order, or an em dash; numbered by surname (nulls last), then account id."""
    names = (_taught_classes(book).select("user_id", "group_name").distinct()
             .groupBy("user_id")
             .agg(F.array_join(F.sort_array(F.collect_list("group_name")), ", ").alias("groups")))
    has_profile = book.teachers.select("user_id").distinct()
    d = (_accounts(book).join(has_profile, "user_id", "left_semi")
         .join(names, "user_id", "left")
         .select("user_id", "first_name", "last_name", "login",
                 X.fill("groups", X.DASH).alias("groups")))
    return with_position(d, [], [F.col("last_name").asc_nulls_last(), F.col("user_id").asc()])


def teacher_group_lists(book: Gradebook) -> DataFrame:
    """Per account whose role is exactly TEACHER: aligned class id and name lists, by class id."""
    lists = (_taught_classes(book).groupBy("user_id")
             .agg(F.sort_array(F.collect_list(F.struct("group_id", "group_name"))).alias("l")))
    empty_ids = F.array().cast("array<bigint>")
    empty_names = F.array().cast("array<string>")
    return (_accounts(book).where(F.col("role") == "TEACHER").join(lists, "user_id", "left")
            .select("user_id", "first_name", "last_name",
                    F.coalesce(F.transform("l", lambda s: s["group_id"]), empty_ids)
                    .alias("group_ids"),
                    F.coalesce(F.transform("l", lambda s: s["group_name"]), empty_names)
                    .alias("group_names")))


def teacher_course_list(book: Gradebook) -> DataFrame:
    """Distinct courses of each teacher account, numbered by course name then id."""
    t = (book.teacher_courses.select("teacher_id", "course_id").distinct()
         .join(_course_names(book), "course_id", "inner")
         .select("teacher_id", "course_id", "course_name"))
    return with_position(t, ["teacher_id"], [F.col("course_name").asc_nulls_last(),
                                             F.col("course_id").asc()])


def course_groups(book: Gradebook) -> DataFrame:
    """Per course, the existing classes that have at least one lesson in it."""
    return (book.lessons.select("course_id", "group_id").distinct()
            .join(_class_names(book), "group_id", "inner")
            .select("course_id", "group_id", "group_name"))


# Plain SQL statements of the directory reports over the tables (views named like the tables),
# used to test the Spark plans above.

LIST_USERS_SQL = """
SELECT id, login, role, first_name, last_name, ROW_NUMBER() OVER (ORDER BY id) AS position
FROM users
"""

FIND_USERS_SQL = """
SELECT a.attempt_id, u.id AS user_id, u.login, u.role, u.first_name, u.last_name
FROM (SELECT DISTINCT attempt_id, login FROM login_attempts WHERE login IS NOT NULL) a
JOIN users u ON u.login = a.login
"""

LIST_COURSES_SQL = """
SELECT id, name, ROW_NUMBER() OVER (ORDER BY id) AS position FROM courses
"""

FIND_GROUPS_SQL = """
SELECT g.id, g.name FROM class_groups g
WHERE g.id IN (SELECT target_id FROM admin_requests WHERE entity = 'group' AND target_id IS NOT NULL)
"""

STUDENT_DIRECTORY_SQL = """
SELECT s.id, s.user_id, COALESCE(u.first_name, '—') AS first_name,
       COALESCE(u.last_name, '—') AS last_name, COALESCE(u.login, '—') AS login, s.dob,
       COALESCE(s.group_id, 0) AS group_id, ROW_NUMBER() OVER (ORDER BY s.id) AS position
FROM students s LEFT JOIN users u ON u.id = s.user_id
"""

STUDENT_PROFILES_SQL = """
SELECT s.id, s.user_id, COALESCE(u.first_name, '—') AS first_name,
       COALESCE(u.last_name, '—') AS last_name, u.login, s.dob, s.group_id,
       COALESCE(g.name, 'Нет группы') AS group_name
FROM students s JOIN users u ON u.id = s.user_id LEFT JOIN class_groups g ON g.id = s.group_id
"""

TEACHER_PROFILES_SQL = """
SELECT t.teacher_id, u.id AS user_id, u.first_name, u.last_name, u.login
FROM (SELECT user_id, MIN(id) AS teacher_id FROM teachers GROUP BY user_id) t
JOIN users u ON u.id = t.user_id
"""

RESOLVE_PRINCIPALS_SQL = """
SELECT u.id AS user_id, u.login, u.role,
       CASE WHEN upper(u.role) = 'STUDENT' THEN s.sid ELSE u.id END AS principal_id,
       CASE WHEN upper(u.role) = 'STUDENT' AND s.sid IS NULL THEN 'no_student_row' ELSE 'ok' END
         AS status
FROM users u LEFT JOIN (SELECT user_id, MIN(id) AS sid FROM students GROUP BY user_id) s
  ON s.user_id = u.id
"""

TEACHING_LOADS_SQL = """
SELECT tc.teacher_id, tc.course_id, tc.group_id, u.first_name, u.last_name,
       c.name AS course_name, g.name AS group_name,
       ROW_NUMBER() OVER (ORDER BY u.last_name NULLS LAST, c.name NULLS LAST, tc.teacher_id,
                          tc.course_id, tc.group_id) AS position
FROM teacher_courses tc JOIN users u ON u.id = tc.teacher_id
JOIN courses c ON c.id = tc.course_id JOIN class_groups g ON g.id = tc.group_id
"""

TEACHER_COURSE_GROUPS_SQL = """
SELECT tc.teacher_id, tc.course_id, tc.group_id, g.name AS group_name,
       ROW_NUMBER() OVER (PARTITION BY tc.teacher_id, tc.course_id
                          ORDER BY g.name NULLS LAST, tc.group_id) AS position
FROM (SELECT DISTINCT teacher_id, course_id, group_id FROM teacher_courses) tc
JOIN class_groups g ON g.id = tc.group_id
"""

GROUP_SIZES_SQL = """
SELECT g.id, g.name, COUNT(s.group_id) AS student_count, ROW_NUMBER() OVER (ORDER BY g.id) AS position
FROM class_groups g LEFT JOIN students s ON s.group_id = g.id
GROUP BY g.id, g.name
"""

TEACHER_DIRECTORY_SQL = """
WITH names AS (
  SELECT tc.teacher_id AS user_id, string_agg(DISTINCT g.name, ', ' ORDER BY g.name) AS grps
  FROM teacher_courses tc JOIN class_groups g ON g.id = tc.group_id GROUP BY tc.teacher_id)
SELECT u.id AS user_id, u.first_name, u.last_name, u.login, COALESCE(n.grps, '—') AS groups,
       ROW_NUMBER() OVER (ORDER BY u.last_name NULLS LAST, u.id) AS position
FROM users u LEFT JOIN names n ON n.user_id = u.id
WHERE u.id IN (SELECT user_id FROM teachers)
"""

TEACHER_COURSE_LIST_SQL = """
SELECT tc.teacher_id, tc.course_id, c.name AS course_name,
       ROW_NUMBER() OVER (PARTITION BY tc.teacher_id ORDER BY c.name NULLS LAST, tc.course_id)
         AS position
FROM (SELECT DISTINCT teacher_id, course_id FROM teacher_courses) tc
JOIN courses c ON c.id = tc.course_id
"""

COURSE_GROUPS_SQL = """
SELECT DISTINCT l.course_id, l.group_id, g.name AS group_name
FROM lessons l JOIN class_groups g ON g.id = l.group_id
"""


def teacher_load_summary(book: Gradebook) -> DataFrame:
    """Per teacher account, the classes, courses and lessons of its loads and the marks in them.

    Teachers who share a journal each count it in full.  Marks are counted per journal before
    they meet the loads.
    """
    loads = (book.teacher_courses.select(F.col("teacher_id").alias("user_id"), "course_id", "group_id").distinct()
             .join(_accounts(book).select("user_id"), "user_id", "left_semi")
             .join(_course_names(book), "course_id", "left_semi").join(_class_names(book), "group_id", "left_semi"))
    marks = (book.grades.where(F.coalesce(M.normalize_mark("grade"), F.lit("")) != "")
             .groupBy("lesson_id").agg(F.count("*").alias("marks")))
    journals = (book.lessons.select(F.col("id").alias("lesson_id"), "course_id", "group_id").join(marks, "lesson_id", "left")
                .groupBy("course_id", "group_id").agg(F.count("*").alias("lessons"), F.sum("marks").alias("marks")))
    sums = (loads.join(journals, ["course_id", "group_id"], "left").groupBy("user_id")
            .agg(F.count_distinct("group_id").alias("classes"), F.count_distinct("course_id").alias("courses"),
                 F.sum("lessons").alias("lessons"), F.sum("marks").alias("marks")))
    teachers = book.teachers.select("user_id").union(loads.select("user_id")).distinct()
    return (_accounts(book).join(teachers, "user_id", "left_semi").join(sums, "user_id", "left")
            .select("user_id", "first_name", "last_name",
                    *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("classes", "courses", "lessons", "marks"))))
