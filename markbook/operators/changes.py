"""Batch changes from the administration log: adds, updates, deletes with cascades, and loads.

Every operator takes the current Gradebook and the request log and returns new tables plus a
``rejected`` DataFrame of (seq, reason).  Requests of one kind apply in seq order:

* Checks that depend on the request alone (lengths, types, references) are column expressions.
* "Unique against the table and against earlier accepted requests" is a left-anti join with the
  table followed by "first request per key" (a grouped ``min(seq)``), since a request that fails
  an independent check never blocks a later one.
* New ids are the table's highest id plus the request's rank by seq, numbered without a global
  window (``positions.with_position``).
* Updates fold accepted requests per row: each field takes the value of the latest accepted
  request that holds it (``max_by`` over the present fields).
* Deletes cascade parent to child with left-anti / left-semi joins, following the schema's
  foreign keys (a class deletion sets students' class to null instead).

Plain passwords never reach an output or a checkpoint: requests are read without them, and only
the passwords of accepted requests are fetched from the log and hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions import json_fields as J
from markbook.functions import marks as M
from markbook.operators.credentials import hash_passwords
from markbook.operators.positions import with_position
from markbook.session import materialize
from markbook.sources.requests import parse_admin_requests
from markbook.sources.tables import Gradebook

TOO_LONG = "too_long"
LOGIN_TAKEN = "login_taken"
NAME_TAKEN = "name_taken"
UNKNOWN_GROUP = "unknown_group"
UNKNOWN_COURSE = "unknown_course"
UNKNOWN_TEACHER = "unknown_teacher"
UNKNOWN_STUDENT = "unknown_student"
BAD_DATE = "bad_date"
BAD_SCOPE = "bad_scope"
NULL_VALUE = "null_value"
NO_LESSON = "no_lesson"
INVALID_MARK = "invalid_mark"

# Maximum text lengths in code points (the schema's limits, repeated for readability).
LOGIN_MAX, ROLE_MAX, NAME_MAX, GROUP_NAME_MAX, COURSE_NAME_MAX = 50, 20, 100, 50, 100


# --- shared helpers -------------------------------------------------------------------------

def requests_of(admin_requests: DataFrame, entity: str, action: str) -> tuple[DataFrame, DataFrame]:
    """(readable requests of one kind with typed body fields, unreadable ones as (seq, reason)).

    The parsed requests are checkpointed without the raw body and the password, so the many
    checks of an operator read them once instead of re-parsing the log.
    """
    p = materialize(parse_admin_requests(admin_requests.where(
        (F.col("entity") == entity) & (F.col("action") == action))).drop("body", "password"))
    return p.where(F.col("reason").isNull()), p.where(F.col("reason").isNotNull()).select(
        "seq", "reason")


def with_password_hashes(accepted: DataFrame, admin_requests: DataFrame) -> DataFrame:
    """Accepted requests with ``password_hash``; no other request's password is hashed.  They are
    stored once, with the hash in place of the password."""
    return hash_passwords(admin_requests, accepted)


def fits(c: Column | str, n: int) -> Column:
    """Text of at most n code points; null fits."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.char_length(c) <= n, F.lit(True))


def check(df: DataFrame, rules: list[tuple[Column, str]]) -> tuple[DataFrame, DataFrame]:
    """Split by ordered (condition that must hold, reason) rules: (passing rows, (seq, reason))."""
    reason = None
    for ok, why in rules:
        r = F.when(~F.coalesce(ok, F.lit(False)), F.lit(why))
        reason = r if reason is None else F.coalesce(reason, r)
    if reason is None:
        return df, df.sparkSession.createDataFrame([], "seq bigint, reason string")
    tagged = df.withColumn("_why", reason)
    return (tagged.where(F.col("_why").isNull()).drop("_why"),
            tagged.where(F.col("_why").isNotNull()).select("seq", F.col("_why").alias("reason")))


def first_per_key(df: DataFrame, key: str, taken: DataFrame, why: str,
                  owner: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Keep, per value of ``key``, the requests of the first (lowest seq) requester when the value
    is not in ``taken`` (a DataFrame with column ``key`` and, with ``owner``, the owning row's
    id, so that a row may keep its own value).  Rows with a null key pass.  Returns (accepted,
    rejected)."""
    nulls = df.where(F.col(key).isNull())
    keyed = df.where(F.col(key).isNotNull())
    if owner is None:
        free = keyed.join(taken.select(key).distinct(), key, "left_anti")
        blocked = keyed.join(taken.select(key).distinct(), key, "left_semi")
        first = free.groupBy(key).agg(F.min("seq").alias("_first"))
        ok = free.join(first, key, "inner")
        accepted = ok.where(F.col("seq") == F.col("_first")).drop("_first")
        late = ok.where(F.col("seq") != F.col("_first")).select("seq")
    else:
        other = taken.select(key, F.col(owner).alias("_holder"))
        clash = keyed.join(other, key, "inner").where(F.col("_holder") != F.col(owner))
        blocked = clash.select("seq").distinct()
        free = keyed.join(blocked, "seq", "left_anti")
        first = free.groupBy(key).agg(F.min_by(owner, "seq").alias("_first_owner"))
        ok = free.join(first, key, "inner")
        accepted = ok.where(F.col(owner) == F.col("_first_owner")).drop("_first_owner")
        late = ok.where(F.col(owner) != F.col("_first_owner")).select("seq")
    rejected = blocked.select("seq").unionByName(late).withColumn("reason", F.lit(why))
    return nulls.unionByName(accepted), rejected


def allocate_ids(df: DataFrame, table: DataFrame, name: str) -> DataFrame:
    """Add ``name``: new ids above the table's highest id, increasing with seq."""
    return allocate_all(df, {name: table})


def allocate_all(df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``allocate_ids`` for requests that add a row to each of several tables: id column to table."""
    highest = {name: table.agg(F.max("id")).first()[0] or 0 for name, table in tables.items()}
    numbered = with_position(df, [], [F.col("seq").asc()], name="_rank")
    return numbered.withColumns({name: (F.lit(high) + F.col("_rank")).cast("bigint")
                                 for name, high in highest.items()}).drop("_rank")


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _exists(df: DataFrame, col: str, table: DataFrame) -> DataFrame:
    """``df`` with boolean ``_has_<col>``: whether df[col] is an id of ``table``."""
    ids = table.select(F.col("id").alias(col)).distinct().withColumn(f"_has_{col}", F.lit(True))
    return (df.join(ids, col, "left")
            .withColumn(f"_has_{col}", F.coalesce(F.col(f"_has_{col}"), F.lit(False))))


def user_rows(df: DataFrame, id_col: str, role: Column | str) -> DataFrame:
    """New users rows from accepted requests (hashed passwords)."""
    role_c = F.lit(role) if isinstance(role, str) else role
    return df.select(F.col(id_col).alias("id"), "login", "password_hash", role_c.alias("role"),
                     "first_name", "last_name")


# --- adds -----------------------------------------------------------------------------------

def sync_teachers(book: Gradebook, accounts: DataFrame | None = None) -> tuple[Gradebook, DataFrame]:
    """A new profile for each account whose role is exactly TEACHER and has none.

    ``accounts`` limits the run to those user ids.  Returns (book, added (user_id, teacher_id)).
    Running it again adds nothing.
    """
    cand = book.users.where(F.col("role") == "TEACHER").select(F.col("id").alias("user_id"))
    if accounts is not None:
        cand = cand.join(accounts.select("user_id"), "user_id", "left_semi")
    cand = cand.join(book.teachers.select("user_id"), "user_id", "left_anti").distinct()
    added = (allocate_ids(cand.withColumn("seq", F.col("user_id")), book.teachers, "teacher_id")
             .select("user_id", "teacher_id"))
    teachers = book.teachers.unionByName(added.select(F.col("teacher_id").alias("id"), "user_id"))
    return book.with_tables(teachers=teachers), added


def add_users(book: Gradebook, admin_requests: DataFrame) -> tuple[Gradebook, DataFrame, DataFrame]:
    """Accounts from user add requests; then profiles for the new TEACHER accounts.
    Returns (book, added rows, rejected)."""
    req, bad = requests_of(admin_requests, "user", "add")
    ok, rej = check(req, [(fits("login", LOGIN_MAX), TOO_LONG), (fits("role", ROLE_MAX), TOO_LONG),
                          (fits("first_name", NAME_MAX), TOO_LONG),
                          (fits("last_name", NAME_MAX), TOO_LONG)])
    ok, dup = first_per_key(ok, "login", book.users, LOGIN_TAKEN)
    ok = ok.select("seq", "login", "role",
                   F.coalesce(F.when(J.is_present("first_name"), F.col("first_name")), F.lit(""))
                   .alias("first_name"),
                   F.coalesce(F.when(J.is_present("last_name"), F.col("last_name")), F.lit(""))
                   .alias("last_name"))
    added = with_password_hashes(allocate_ids(ok, book.users, "id"), admin_requests)
    users = book.users.unionByName(user_rows(added, "id", F.col("role")))
    book2 = book.with_tables(users=users)
    book3, _ = sync_teachers(book2, added.select(F.col("id").alias("user_id")))
    out = added.select("seq", "id", "login", "role", "first_name", "last_name", "password_hash")
    return book3, out, union_all([bad, rej, dup])


def enrol_students(book: Gradebook, admin_requests: DataFrame) -> tuple[Gradebook, DataFrame, DataFrame]:
    """A STUDENT account and a students row per accepted student add request, both or neither."""
    req, bad = requests_of(admin_requests, "student", "add")
    req = _exists(req.withColumn("dob_value", J.iso_date_value(F.col("dob"))), "group_id",
                  book.class_groups)
    ok, rej = check(req, [(F.col("_has_group_id"), UNKNOWN_GROUP),
                          (F.col("dob_value").isNotNull(), BAD_DATE),
                          (fits("login", LOGIN_MAX), TOO_LONG),
                          (fits("first_name", NAME_MAX), TOO_LONG),
                          (fits("last_name", NAME_MAX), TOO_LONG)])
    ok, dup = first_per_key(ok, "login", book.users, LOGIN_TAKEN)
    ok = with_password_hashes(allocate_all(ok, {"user_id": book.users, "student_id": book.students}), admin_requests)
    users = book.users.unionByName(user_rows(ok, "user_id", "STUDENT"))
    students = book.students.unionByName(ok.select(F.col("student_id").alias("id"), "user_id",
                                                   "group_id", F.col("dob_value").alias("dob")))
    out = ok.select("seq", "user_id", "student_id", "login", "first_name", "last_name",
                    F.col("dob_value").alias("dob"), "group_id")
    return book.with_tables(users=users, students=students), out, union_all([bad, rej, dup])


def add_teachers(book: Gradebook, admin_requests: DataFrame) -> tuple[Gradebook, DataFrame, DataFrame]:
    """A TEACHER account and one profile per accepted teacher add request (class ids ignored)."""
    req, bad = requests_of(admin_requests, "teacher", "add")
    ok, rej = check(req, [(fits("login", LOGIN_MAX), TOO_LONG),
                          (fits("first_name", NAME_MAX), TOO_LONG),
                          (fits("last_name", NAME_MAX), TOO_LONG)])
    ok, dup = first_per_key(ok, "login", book.users, LOGIN_TAKEN)
    ok = with_password_hashes(allocate_all(ok, {"user_id": book.users, "teacher_id": book.teachers}), admin_requests)
    users = book.users.unionByName(user_rows(ok, "user_id", "TEACHER"))
    teachers = book.teachers.unionByName(ok.select(F.col("teacher_id").alias("id"), "user_id"))
    out = ok.select("seq", "user_id", "teacher_id", "login", "first_name", "last_name")
    return book.with_tables(users=users, teachers=teachers), out, union_all([bad, rej, dup])


def add_groups(book: Gradebook, admin_requests: DataFrame) -> tuple[Gradebook, DataFrame, DataFrame]:
    """Classes from class add requests; names stay unique (exact text)."""
    req, bad = requests_of(admin_requests, "group", "add")
    ok, rej = check(req, [(fits("name", GROUP_NAME_MAX), TOO_LONG)])
    ok, dup = first_per_key(ok, "name", book.class_groups, NAME_TAKEN)
    added = allocate_ids(ok, book.class_groups, "id").select("seq", "id", "name")
    groups = book.class_groups.unionByName(added.select("id", "name"))
    return book.with_tables(class_groups=groups), added, union_all([bad, rej, dup])


def add_courses(book: Gradebook, admin_requests: DataFrame) -> tuple[Gradebook, DataFrame, DataFrame]:
    """Courses from course add requests; repeated names are allowed."""
    req, bad = requests_of(admin_requests, "course", "add")
    ok, rej = check(req, [(fits("name", COURSE_NAME_MAX), TOO_LONG)])
    added = allocate_ids(ok, book.courses, "id").select("seq", "id", "name")
    courses = book.courses.unionByName(added.select("id", "name"))
    return book.with_tables(courses=courses), added, union_all([bad, rej])


def add_lessons(book: Gradebook, admin_requests: DataFrame) -> tuple[Gradebook, DataFrame, DataFrame]:
    """Lessons for existing courses and classes on valid ISO dates; repeated dates allowed."""
    req, bad = requests_of(admin_requests, "lesson", "add")
    req = _exists(_exists(req, "course_id", book.courses), "group_id", book.class_groups)
    req = req.withColumn("date_value", J.iso_date_value(F.col("lesson_date")))
    ok, rej = check(req, [(F.col("_has_course_id"), UNKNOWN_COURSE),
                          (F.col("_has_group_id"), UNKNOWN_GROUP),
                          (F.col("date_value").isNotNull(), BAD_DATE)])
    added = (allocate_ids(ok, book.lessons, "id")
             .select("seq", "id", "course_id", "group_id", F.col("date_value").alias("lesson_date"),
                     "homework"))
    lessons = book.lessons.unionByName(added.drop("seq"))
    return book.with_tables(lessons=lessons), added, union_all([bad, rej])


LOAD = ["teacher_id", "course_id", "group_id"]


def assign_loads(book: Gradebook, admin_requests: DataFrame) -> tuple[Gradebook, DataFrame, DataFrame]:
    """Teaching loads for existing accounts, courses and classes; a triple that exists already,
    or was added by an earlier request, is skipped silently."""
    req, bad = requests_of(admin_requests, "load", "add")
    users = book.users.select(F.col("id").alias("teacher_id")).distinct().withColumn(
        "_has_teacher_id", F.lit(True))
    req = (_exists(_exists(req, "course_id", book.courses), "group_id", book.class_groups)
           .join(users, "teacher_id", "left"))
    ok, rej = check(req, [(F.col("_has_teacher_id").isNotNull(), UNKNOWN_TEACHER),
                          (F.col("_has_course_id"), UNKNOWN_COURSE),
                          (F.col("_has_group_id"), UNKNOWN_GROUP)])
    fresh = ok.join(book.teacher_courses.select(*LOAD), LOAD, "left_anti")
    first = fresh.groupBy(*LOAD).agg(F.min("seq").alias("seq"))
    added = allocate_ids(first, book.teacher_courses, "id").select("seq", "id", *LOAD)
    tc = book.teacher_courses.unionByName(added.select("id", *LOAD))
    return book.with_tables(teacher_courses=tc), added, union_all([bad, rej])


def unassign_loads(book: Gradebook, admin_requests: DataFrame) -> tuple[Gradebook, DataFrame, DataFrame]:
    """Remove teaching loads matching requested (teacher, course, class) triples exactly."""
    req, bad = requests_of(admin_requests, "load", "delete")
    keys = req.select(*LOAD).distinct()
    removed = book.teacher_courses.join(keys, LOAD, "left_semi").select("id", *LOAD)
    kept = book.teacher_courses.join(keys, LOAD, "left_anti")
    return book.with_tables(teacher_courses=kept), removed, bad


# --- updates --------------------------------------------------------------------------------

def _fold(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per ``key``: whether each field was set by some request and the value of the latest one
    (largest seq) that holds it; JSON null counts as a value (it clears)."""
    aggs = []
    for f in fields:
        present = J.is_present(f)
        aggs.append(F.max(present).alias(f"_set_{f}"))
        aggs.append(F.max_by(F.col(f), F.when(present, F.col("seq"))).alias(f"_new_{f}"))
    return df.groupBy(key).agg(*aggs)


def _apply_fold(table: DataFrame, folded: DataFrame, key_in_table: str, fields: list[str],
                renames: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(whole table with the folded values applied, the changed rows)."""
    renames = renames or {}
    f = folded.withColumnRenamed(folded.columns[0], key_in_table).withColumn("_changed", F.lit(True))
    j = table.join(f, key_in_table, "left")
    cols = []
    for c in table.columns:
        src = next((k for k, v in renames.items() if v == c), c)
        if src in fields:
            cols.append(F.when(F.coalesce(F.col(f"_set_{src}"), F.lit(False)), F.col(f"_new_{src}"))
                        .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    new = j.select(*cols, F.coalesce(F.col("_changed"), F.lit(False)).alias("_changed"))
    return new.drop("_changed"), new.where(F.col("_changed")).drop("_changed")


def _account_updates(book: Gradebook, req: DataFrame, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """Validate account updates (target known, lengths, non-null login/role, unique login)."""
    known = req.join(book.users.select(F.col("id").alias("target_id")).distinct(), "target_id",
                     "left_semi")
    rules = [(~(J.is_present("login") & F.col("login").isNull()), NULL_VALUE),
             (fits("login", LOGIN_MAX), TOO_LONG),
             (fits("first_name", NAME_MAX), TOO_LONG), (fits("last_name", NAME_MAX), TOO_LONG)]
    if "role" in fields:
        rules = [(~(J.is_present("role") & F.col("role").isNull()), NULL_VALUE),
                 (fits("role", ROLE_MAX), TOO_LONG)] + rules
    ok, rej = check(known, rules)
    taken = book.users.select("login", F.col("id").alias("target_id"))
    with_login = ok.withColumn("login", F.when(J.is_present("login"), F.col("login")))
    ok, dup = first_per_key(with_login, "login", taken, LOGIN_TAKEN, owner="target_id")
    return ok, union_all([rej, dup])


def update_users(book: Gradebook, admin_requests: DataFrame) -> tuple[Gradebook, DataFrame, DataFrame]:
    """Set login, role and names by account id; returns (book, changed accounts, rejected)."""
    fields = ["login", "role", "first_name", "last_name"]
    req, bad = requests_of(admin_requests, "user", "update")
    ok, rej = _account_updates(book, req, fields)
    users, changed = _apply_fold(book.users, _fold(ok, "target_id", fields), "id", fields)
    out = changed.select("id", "login", "role", "first_name", "last_name")
    return book.with_tables(users=users), out, union_all([bad, rej])


def update_teachers(book: Gradebook, admin_requests: DataFrame) -> tuple[Gradebook, DataFrame, DataFrame]:
    """Set login and names by account id; class links and loads are not touched."""
    fields = ["login", "first_name", "last_name"]
    req, bad = requests_of(admin_requests, "teacher", "update")
    ok, rej = _account_updates(book, req, fields)
    users, changed = _apply_fold(book.users, _fold(ok, "target_id", fields), "id", fields)
    out = changed.select("id", "login", "first_name", "last_name")
    return book.with_tables(users=users), out, union_all([bad, rej])


def update_students(book: Gradebook, admin_requests: DataFrame) -> tuple[Gradebook, DataFrame, DataFrame]:
    """Set birth date and class on the student and names on its account."""
    req, bad = requests_of(admin_requests, "student", "update")
    known = req.join(book.students.select(F.col("id").alias("target_id")).distinct(),
                     "target_id", "left_semi")
    known = _exists(known.withColumn("dob_value", J.iso_date_value(F.col("dob"))), "group_id",
                    book.class_groups)
    ok, rej = check(known, [
        (~(J.is_present("dob") & ~J.is_missing("dob") & F.col("dob_value").isNull()), BAD_DATE),
        (~(J.is_present("group_id") & ~J.is_missing("group_id") & ~F.col("_has_group_id")),
         UNKNOWN_GROUP),
        (fits("first_name", NAME_MAX), TOO_LONG), (fits("last_name", NAME_MAX), TOO_LONG)])
    ok = ok.withColumn("dob", F.col("dob_value"))
    per_student = _fold(ok, "target_id", ["dob", "group_id"])
    students, changed_students = _apply_fold(book.students, per_student, "id", ["dob", "group_id"])
    # Names go to the student's account; an account may carry several students rows.
    acc = ok.join(book.students.select(F.col("id").alias("target_id"), "user_id"), "target_id")
    per_account = _fold(acc, "user_id", ["first_name", "last_name"])
    users, _ = _apply_fold(book.users, per_account, "id", ["first_name", "last_name"])
    changed_ids = ok.select(F.col("target_id").alias("id")).distinct()
    names = users.select(F.col("id").alias("user_id"), "first_name", "last_name")
    out = (students.join(changed_ids, "id", "left_semi").join(names, "user_id", "left")
           .select("id", "user_id", "group_id", "dob", "first_name", "last_name"))
    return book.with_tables(students=students, users=users), out, union_all([bad, rej])


def rename_courses(book: Gradebook, admin_requests: DataFrame) -> tuple[Gradebook, DataFrame, DataFrame]:
    """Set course names by id; the latest accepted request per course wins."""
    req, bad = requests_of(admin_requests, "course", "update")
    known = req.join(book.courses.select(F.col("id").alias("target_id")).distinct(), "target_id",
                     "left_semi")
    ok, rej = check(known, [(fits("name", COURSE_NAME_MAX), TOO_LONG)])
    courses, changed = _apply_fold(book.courses, _fold(ok, "target_id", ["name"]), "id", ["name"])
    return book.with_tables(courses=courses), changed.select("id", "name"), union_all([bad, rej])


def rename_groups(book: Gradebook, admin_requests: DataFrame) -> tuple[Gradebook, DataFrame, DataFrame]:
    """Set class names by id, keeping names unique against other classes and earlier renames."""
    req, bad = requests_of(admin_requests, "group", "update")
    known = req.join(book.class_groups.select(F.col("id").alias("target_id")).distinct(),
                     "target_id", "left_semi")
    ok, rej = check(known, [(fits("name", GROUP_NAME_MAX), TOO_LONG)])
    taken = book.class_groups.select("name", F.col("id").alias("target_id"))
    ok, dup = first_per_key(ok, "name", taken, NAME_TAKEN, owner="target_id")
    groups, changed = _apply_fold(book.class_groups, _fold(ok, "target_id", ["name"]), "id", ["name"])
    return book.with_tables(class_groups=groups), changed.select("id", "name"), union_all([bad, rej, dup])


def set_password_hashes(book: Gradebook, admin_requests: DataFrame) -> tuple[Gradebook, DataFrame, DataFrame]:
    """Store salted hashes of new passwords, by account id (scope user) or by student id (scope
    student); the latest accepted request per account wins."""
    req, bad = requests_of(admin_requests, "password", "update")
    students = book.students.select(F.col("id").alias("target_id"), F.col("user_id").alias("_sid_user"))
    req = req.join(students, "target_id", "left")
    ok, rej = check(req, [(F.col("scope").isin("user", "student"), BAD_SCOPE),
                          (~((F.col("scope") == "student") & F.col("_sid_user").isNull()),
                           UNKNOWN_STUDENT)])
    ok = ok.withColumn("user_id", F.when(F.col("scope") == "student", F.col("_sid_user"))
                       .otherwise(F.col("target_id")))
    ok = ok.join(book.users.select(F.col("id").alias("user_id")).distinct(), "user_id", "left_semi")
    latest = ok.groupBy("user_id").agg(F.max("seq").alias("seq"))
    hashed = with_password_hashes(latest, admin_requests).select("user_id", "seq", "password_hash")
    f = hashed.select(F.col("user_id").alias("id"), F.col("password_hash").alias("_new_hash"))
    users = (book.users.join(f, "id", "left")
             .select(*[F.coalesce(F.col("_new_hash"), F.col(c)).alias(c) if c == "password_hash"
                       else F.col(c) for c in book.users.columns]))
    return book.with_tables(users=users), hashed, union_all([bad, rej])


# --- deletes --------------------------------------------------------------------------------

CHANGE_SCHEMA = "tbl string, id bigint, id2 bigint, change string"


def _deleted(tbl: str, df: DataFrame, id_col: str = "id", id2: str | None = None) -> DataFrame:
    return df.select(F.lit(tbl).alias("tbl"), F.col(id_col).cast("bigint").alias("id"),
                     (F.col(id2) if id2 else F.lit(None)).cast("bigint").alias("id2"),
                     F.lit("deleted").alias("change"))


def delete_accounts(book: Gradebook, user_ids: DataFrame,
                    student_ids: DataFrame | None = None) -> tuple[Gradebook, DataFrame]:
    """Remove accounts with their students rows and those students' marks, their teacher
    profiles and their teaching loads.  ``user_ids`` has column ``id``; an id without an account
    changes nothing.  ``student_ids`` (``id``) names students that go even without an account."""
    gone_users = book.users.join(user_ids.select("id").distinct(), "id", "left_semi")
    ids = gone_users.select("id").distinct()
    uid = ids.select(F.col("id").alias("user_id"))
    gone_students = book.students.join(uid, "user_id", "left_semi")
    if student_ids is not None:
        gone_students = gone_students.unionByName(
            book.students.join(student_ids, "id", "left_semi")).distinct()
    sid = gone_students.select(F.col("id").alias("student_id")).distinct()
    gone_grades = book.grades.join(sid, "student_id", "left_semi")
    gone_teachers = book.teachers.join(uid, "user_id", "left_semi")
    tid = ids.select(F.col("id").alias("teacher_id"))
    gone_loads = book.teacher_courses.join(tid, "teacher_id", "left_semi")
    new = book.with_tables(
        users=book.users.join(ids, "id", "left_anti"),
        students=book.students.join(sid.toDF("id"), "id", "left_anti"),
        grades=book.grades.join(sid, "student_id", "left_anti"),
        teachers=book.teachers.join(uid, "user_id", "left_anti"),
        teacher_courses=book.teacher_courses.join(tid, "teacher_id", "left_anti"))
    changes = union_all([_deleted("users", gone_users), _deleted("students", gone_students),
                         _deleted("grades", gone_grades, "student_id", "lesson_id"),
                         _deleted("teachers", gone_teachers),
                         _deleted("teacher_courses", gone_loads)])
    return new, changes


def _targets(admin_requests: DataFrame, entity: str) -> DataFrame:
    return (admin_requests.where((F.col("entity") == entity) & (F.col("action") == "delete"))
            .select(F.col("target_id").alias("id")).where(F.col("id").isNotNull()).distinct())


def delete_users(book: Gradebook, admin_requests: DataFrame) -> tuple[Gradebook, DataFrame]:
    """Accounts named by user delete requests, with everything that depends on them."""
    return delete_accounts(book, _targets(admin_requests, "user"))


def delete_teachers(book: Gradebook, admin_requests: DataFrame,
                    by: str = "user_id") -> tuple[Gradebook, DataFrame]:
    """Accounts named by teacher delete requests, deleted like accounts.  Targets are account
    ids (``by="user_id"``, as the administration pages send them) or teacher profile ids
    (``by="teacher_id"``), whose accounts are then deleted."""
    targets = _targets(admin_requests, "teacher")
    if by == "teacher_id":
        targets = (book.teachers.join(targets, "id", "left_semi")
                   .select(F.col("user_id").alias("id")))
    return delete_accounts(book, targets)


def delete_students(book: Gradebook, admin_requests: DataFrame,
                    keep_account: bool = False) -> tuple[Gradebook, DataFrame]:
    """Students named by student delete requests, deleted through their accounts; with
    ``keep_account`` only the students rows and their marks go."""
    sids = _targets(admin_requests, "student")
    if keep_account:
        gone = book.students.join(sids, "id", "left_semi")
        sid = sids.select(F.col("id").alias("student_id"))
        gone_grades = book.grades.join(sid, "student_id", "left_semi")
        new = book.with_tables(students=book.students.join(sids, "id", "left_anti"),
                               grades=book.grades.join(sid, "student_id", "left_anti"))
        return new, union_all([_deleted("students", gone),
                               _deleted("grades", gone_grades, "student_id", "lesson_id")])
    accounts = book.students.join(sids, "id", "left_semi").select(F.col("user_id").alias("id"))
    return delete_accounts(book, accounts, sids)


def _delete_lessons(book: Gradebook, gone_lessons: DataFrame) -> tuple[DataFrame, DataFrame]:
    lid = gone_lessons.select(F.col("id").alias("lesson_id")).distinct()
    return (book.grades.join(lid, "lesson_id", "left_anti"),
            book.grades.join(lid, "lesson_id", "left_semi"))


def delete_groups(book: Gradebook, admin_requests: DataFrame) -> tuple[Gradebook, DataFrame]:
    """Classes with their loads, lessons and those lessons' marks; their students stay, with no
    class."""
    ids = _targets(admin_requests, "group")
    gid = ids.select(F.col("id").alias("group_id"))
    gone_groups = book.class_groups.join(ids, "id", "left_semi")
    gone_loads = book.teacher_courses.join(gid, "group_id", "left_semi")
    gone_lessons = book.lessons.join(gid, "group_id", "left_semi")
    grades, gone_grades = _delete_lessons(book, gone_lessons)
    hit = gid.withColumn("_cleared", F.lit(True))
    s = book.students.join(hit, "group_id", "left")
    students = s.select(*[F.when(F.col("_cleared").isNotNull(), F.lit(None).cast("bigint"))
                          .otherwise(F.col(c)).alias(c) if c == "group_id" else F.col(c)
                          for c in book.students.columns])
    cleared = s.where(F.col("_cleared").isNotNull()).select(
        F.lit("students").alias("tbl"), F.col("id"), F.lit(None).cast("bigint").alias("id2"),
        F.lit("group_cleared").alias("change"))
    new = book.with_tables(class_groups=book.class_groups.join(ids, "id", "left_anti"),
                           teacher_courses=book.teacher_courses.join(gid, "group_id", "left_anti"),
                           lessons=book.lessons.join(gid, "group_id", "left_anti"),
                           grades=grades, students=students)
    changes = union_all([_deleted("class_groups", gone_groups), _deleted("teacher_courses", gone_loads),
                         _deleted("lessons", gone_lessons),
                         _deleted("grades", gone_grades, "student_id", "lesson_id"), cleared])
    return new, changes


def delete_courses(book: Gradebook, admin_requests: DataFrame) -> tuple[Gradebook, DataFrame]:
    """Courses with their loads, lessons and those lessons' marks (same-named courses stay)."""
    ids = _targets(admin_requests, "course")
    cid = ids.select(F.col("id").alias("course_id"))
    gone_courses = book.courses.join(ids, "id", "left_semi")
    gone_loads = book.teacher_courses.join(cid, "course_id", "left_semi")
    gone_lessons = book.lessons.join(cid, "course_id", "left_semi")
    grades, gone_grades = _delete_lessons(book, gone_lessons)
    new = book.with_tables(courses=book.courses.join(ids, "id", "left_anti"),
                           teacher_courses=book.teacher_courses.join(cid, "course_id", "left_anti"),
                           lessons=book.lessons.join(cid, "course_id", "left_anti"), grades=grades)
    changes = union_all([_deleted("courses", gone_courses), _deleted("teacher_courses", gone_loads),
                         _deleted("lessons", gone_lessons),
                         _deleted("grades", gone_grades, "student_id", "lesson_id")])
    return new, changes


# --- marks by date --------------------------------------------------------------------------

def upsert_marks_by_date(book: Gradebook, admin_requests: DataFrame) -> tuple[Gradebook, DataFrame]:
    """Apply mark requests addressed by (student, course, date), each resolved to the lesson of
    the student's class; returns (book with new marks, rejected).

    A request without a usable mark is judged by its lesson first: 'no_lesson', then 'invalid_mark'.
    """
    from markbook.operators.edits import apply_winners
    from markbook.operators.journal import lesson_by_date_requests, resolve_lessons
    req, bad = requests_of(admin_requests, "mark_by_date", "add")
    parsed = lesson_by_date_requests(admin_requests.where(F.col("action") == "add"))
    bad = bad.join(parsed.select("seq"), "seq", "left_anti")
    resolved = resolve_lessons(book, parsed).join(parsed.select("seq", "grade"), "seq")
    unreadable_date = req.join(parsed.select("seq"), "seq", "left_anti").select(
        "seq", F.lit(BAD_DATE).alias("reason"))
    ok, rej = check(resolved, [(F.col("matched"), NO_LESSON),
                               (M.is_valid_mark("grade"), INVALID_MARK)])
    win = (ok.withColumn("grade", M.normalize_mark("grade"))
           .groupBy("student_id", "lesson_id")
           .agg(F.max_by("grade", "seq").alias("grade")))
    return (book.with_tables(grades=apply_winners(book.grades, win)),
            union_all([bad, unreadable_date, rej]))
