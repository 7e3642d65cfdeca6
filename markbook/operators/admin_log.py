"""The whole administration log applied to the gradebook, every request at its place in seq order.

Requests can't run one after another on a cluster, and needn't: what a request meets depends only on
when things came to be and ceased.  So every row gets the range of seq in which it lives, from the
request that made it (stored rows: from the beginning) to the first deletion that reaches it, and
every check is a join that asks whether something lived at the request's seq.

Logins and class names are the one thing that depends on other requests' outcome: a name is free when
its last holder has died or moved on.  ``settle_names`` judges all claims at once and repeats that
with the outcome until nothing changes.  Since a claim depends on earlier ones only, this ends, after
as many rounds as claims truly hang on each other, with the outcome of judging them one by one.

Ids are handed out in seq order to every request that passes its other checks; a request that then
fails for its name leaves a gap, as a database sequence does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions import json_fields as J
from markbook.functions import marks as M
from markbook.operators import changes as C
from markbook.operators.edits import apply_winners
from markbook.operators.positions import latest_before
from markbook.session import materialize
from markbook.sources.requests import parse_admin_requests
from markbook.sources.tables import Gradebook

BEGINNING, END = -(1 << 62), 1 << 62  # before and after every seq


def lifetimes(stored: DataFrame, added: DataFrame, deletions: DataFrame) -> DataFrame:
    """id, born and died (null: never) of stored rows (``id``) and added ones (``id``, ``seq``), where
    ``deletions`` (``id``, ``seq``) may name a row any number of times, also before it exists."""
    rows = (stored.select("id", F.lit(BEGINNING).alias("born"))
            .unionByName(added.select("id", F.col("seq").alias("born"))))
    died = (rows.join(deletions.where("id IS NOT NULL"), "id").where("seq > born")
            .groupBy("id").agg(F.min("seq").alias("died")))
    return rows.join(died, "id", "left")


def alive(requests: DataFrame, column: str, lives: DataFrame) -> DataFrame:
    """``requests`` with ``_has_<column>``: whether the row it names lived at the request's seq."""
    named = lives.select(F.col("id").alias(column), F.col("born").alias("_born"), F.col("died").alias("_died"))
    lived = (F.col("_born") < F.col("seq")) & F.coalesce(F.col("_died") > F.col("seq"), F.lit(True))
    return (requests.join(named, column, "left")
            .withColumn(f"_has_{column}", F.coalesce(lived, F.lit(False))).drop("_born", "_died"))


def settle_names(claims: DataFrame) -> DataFrame:
    """Judge claims to unique names: (owner, name, seq, creates, died, ok, void).

    ``creates`` marks the claim that an owner comes to be with, ``died`` is when the owner ceases.  A
    claim is ``ok`` when nobody else holds the name at its seq; ``void`` when its owner never came to be.
    """
    claims = materialize(claims.withColumn("ok", F.lit(True)))
    while True:
        leaves = claims.withColumn("_moves", F.when(F.col("ok"), F.col("seq")))
        leaves = latest_before(leaves, ["owner"], [F.col("seq").desc()], "_moves", "_moved")
        void = claims.where("creates AND NOT ok").select("owner", F.lit(True).alias("void")).distinct()
        held = leaves.join(void, "owner", "left").withColumn("void", F.coalesce("void", F.lit(False)))
        held = held.withColumn("_held", F.when(F.col("ok") & ~F.col("void"), F.struct(
            F.col("owner").alias("by"), F.coalesce(F.least("_moved", "died"), F.lit(END)).alias("until"))))
        judged = latest_before(held, ["name"], [F.col("seq").asc()], "_held", "_last")
        free = (F.col("_last").isNull() | (F.col("_last.by") == F.col("owner")) | (F.col("_last.until") <= F.col("seq")))
        judged = materialize(judged.select(
            "owner", "name", "seq", "creates", "died", F.col("ok").alias("_was"),
            (free & (F.col("creates") | ~F.col("void"))).alias("ok"), "void"))
        if judged.where("ok <> _was").isEmpty():
            return judged.drop("_was")
        claims = judged.drop("_was", "void")


def judge_names(stored: DataFrame, requests: DataFrame, lives: DataFrame) -> DataFrame:
    """``settle_names`` for ``requests`` (owner, name, seq, creates) against ``stored`` (owner, name)."""
    holders = (stored.join(requests.select("name").distinct(), "name", "left_semi")
               .select("owner", "name", F.lit(BEGINNING).alias("seq"), F.lit(False).alias("creates")))
    died = lives.select(F.col("id").alias("owner"), "died")
    return settle_names(holders.unionByName(requests.select("owner", "name", "seq", "creates")).join(died, "owner"))


class _Batch:
    """A parsed log, and the requests turned away so far."""

    def __init__(self, admin_requests: DataFrame) -> None:
        self.log = materialize(parse_admin_requests(admin_requests).drop("body", "password", "received_at"))
        self.rejected = [self.log.where("reason IS NOT NULL").select("seq", "reason")]

    def of(self, entity: str, action: str) -> DataFrame:
        """Readable requests of one kind."""
        return self.log.where((F.col("entity") == entity) & (F.col("action") == action) & F.col("reason").isNull())

    def deletions(self, entity: str) -> DataFrame:
        return self.of(entity, "delete").select(F.col("target_id").alias("id"), "seq")

    def passing(self, requests: DataFrame, rules: list[tuple[Column, str]]) -> DataFrame:
        ok, bad = C.check(requests, rules)
        self.rejected.append(bad)
        return ok

    def without_losers(self, requests: DataFrame, judged: DataFrame, reason: str) -> DataFrame:
        """``requests`` whose claim to a name, if they made one, was good."""
        lost = judged.where(~F.col("ok"))
        self.rejected.append(lost.where("creates OR NOT void").select("seq", F.lit(reason).alias("reason")))
        return requests.join(lost.select("seq"), "seq", "left_anti")


def _text_rules(*columns: tuple[str, int]) -> list[tuple[Column, str]]:
    return [(C.fits(c, n), C.TOO_LONG) for c, n in columns]


NAMES = (("first_name", C.NAME_MAX), ("last_name", C.NAME_MAX))


def apply_admin_requests(book: Gradebook, admin_requests: DataFrame) -> tuple[Gradebook, DataFrame]:
    """Apply a log of administration requests to all eight tables, in seq order across all kinds.

    Returns (new book, rejected (seq, entity, action, reason)).  Each request meets the gradebook as the
    requests before it left it: an account deleted earlier frees its login, a mark by date goes to the
    class that the student was in, a deletion takes along what depends on the row by then.  Requests
    that act on a row that doesn't exist at their seq change nothing and aren't reported.
    """
    batch = _Batch(admin_requests)
    groups, class_groups = _classes(batch, book)
    courses, course_table = _courses(batch, book)
    users, students, user_table, student_table, classes, profiles = _people(batch, book, groups, admin_requests)
    lessons, lesson_table = _lessons(batch, book, courses, groups)
    loads = _loads(batch, book, users, courses, groups)
    grades = _marks(batch, book, students, classes, groups, lessons)
    kinds = batch.log.select("seq", "entity", "action")
    new = Gradebook(users=user_table, class_groups=class_groups, students=student_table, teachers=profiles,
                    courses=course_table, teacher_courses=loads, lessons=lesson_table, grades=grades)
    return new, C.union_all(batch.rejected).join(kinds, "seq").select("seq", "entity", "action", "reason")


def _surviving(table: DataFrame, column: str, lives: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``column`` names nothing that has died."""
    return table.join(lives.where("died IS NOT NULL").select(F.col("id").alias(column)), column, "left_anti").select(*table.columns)


def _classes(batch: _Batch, book: Gradebook) -> tuple[DataFrame, DataFrame]:
    """Lifetimes of classes, and the new class table."""
    rules = _text_rules(("name", C.GROUP_NAME_MAX))
    adds = C.allocate_ids(batch.passing(batch.of("group", "add"), rules), book.class_groups, "id").select("id", "name", "seq")
    lives = materialize(lifetimes(book.class_groups, adds, batch.deletions("group")))
    renames = alive(batch.of("group", "update"), "target_id", lives).where("_has_target_id")
    renames = batch.passing(renames, rules).select(F.col("target_id").alias("id"), "name", "seq")
    claims = (adds.withColumn("creates", F.lit(True)).unionByName(renames.withColumn("creates", F.lit(False)))
              .withColumnRenamed("id", "owner"))
    judged = judge_names(book.class_groups.select(F.col("id").alias("owner"), "name"), claims, lives)
    good = batch.without_losers(claims, judged, C.NAME_TAKEN)
    lives = materialize(lives.join(judged.where("creates AND NOT ok").select(F.col("owner").alias("id")), "id", "left_anti"))
    named = (book.class_groups.select("id", "name", F.lit(BEGINNING).alias("seq"))
             .unionByName(good.select(F.col("owner").alias("id"), "name", "seq")).groupBy("id").agg(F.max_by("name", "seq").alias("name")))
    return lives, named.join(lives.where("died IS NULL"), "id", "left_semi")


def _courses(batch: _Batch, book: Gradebook) -> tuple[DataFrame, DataFrame]:
    rules = _text_rules(("name", C.COURSE_NAME_MAX))
    adds = C.allocate_ids(batch.passing(batch.of("course", "add"), rules), book.courses, "id").select("id", "name", "seq")
    lives = materialize(lifetimes(book.courses, adds, batch.deletions("course")))
    renames = batch.passing(alive(batch.of("course", "update"), "target_id", lives).where("_has_target_id"), rules)
    named = (book.courses.select("id", "name", F.lit(BEGINNING).alias("seq")).unionByName(adds)
             .unionByName(renames.select(F.col("target_id").alias("id"), "name", "seq")).groupBy("id").agg(F.max_by("name", "seq").alias("name")))
    return lives, named.join(lives.where("died IS NULL"), "id", "left_semi")


def _people(batch: _Batch, book: Gradebook, groups: DataFrame, admin_requests: DataFrame) -> tuple[DataFrame, ...]:
    """Lifetimes of accounts and of students, the new tables users and students, each student's classes
    (student_id, seq, group_id) over time, and the new table teachers."""
    login = ("login", C.LOGIN_MAX)
    enrol = alive(batch.of("student", "add").withColumn("birth", J.iso_date_value(F.col("dob"))), "group_id", groups)
    enrol = batch.passing(enrol, [(F.col("_has_group_id"), C.UNKNOWN_GROUP), (F.col("birth").isNotNull(), C.BAD_DATE),
                                  *_text_rules(login, *NAMES)])
    hire = batch.passing(batch.of("teacher", "add"), _text_rules(login, *NAMES))
    plain = batch.passing(batch.of("user", "add"), _text_rules(login, ("role", C.ROLE_MAX), *NAMES))
    person = lambda df, role, birth=F.lit(None), group=F.lit(None): df.select(
        "seq", "entity", "login", role.alias("role"), F.coalesce("first_name", F.lit("")).alias("first_name"),
        F.coalesce("last_name", F.lit("")).alias("last_name"), birth.cast("date").alias("dob"), group.cast("bigint").alias("group_id"))
    new = person(enrol, F.lit("STUDENT"), F.col("birth"), F.col("group_id")).unionByName(
        person(hire, F.lit("TEACHER"))).unionByName(person(plain, F.col("role")))
    new = materialize(C.allocate_ids(new, book.users, "id"))
    pupils = C.allocate_ids(new.where("entity = 'student'").withColumnRenamed("id", "user_id"), book.students, "id")
    pupils = materialize(pupils.select("id", "user_id", "group_id", "dob", "seq"))

    # Deleting a student deletes the account, and with it everything that the account stands for.
    owners = book.students.select("id", "user_id").unionByName(pupils.select("id", "user_id"))
    student_lives = lifetimes(book.students, pupils, batch.deletions("student")).join(owners, "id")
    expelled = student_lives.where("died IS NOT NULL").select(F.col("user_id").alias("id"), F.col("died").alias("seq"))
    deletions = batch.deletions("user").unionByName(batch.deletions("teacher")).unionByName(expelled)
    users = materialize(lifetimes(book.users, new, deletions))

    fields = ["login", "role", "first_name", "last_name"]
    updates = alive(batch.of("user", "update").unionByName(
        batch.of("teacher", "update").withColumn("_k_role", F.lit(J.ABSENT))), "target_id", users).where("_has_target_id")
    given = lambda c: ~(J.is_present(c) & F.col(c).isNull())
    role_ok = C.fits(F.when(J.is_present("role"), F.col("role")), C.ROLE_MAX)
    updates = batch.passing(updates, [(given("role"), C.NULL_VALUE), (role_ok, C.TOO_LONG), (given("login"), C.NULL_VALUE),
                                      *_text_rules(login, *NAMES)])
    claims = (new.select(F.col("id").alias("owner"), F.col("login").alias("name"), "seq", F.lit(True).alias("creates"))
              .unionByName(updates.where(J.is_present("login")).select(
                  F.col("target_id").alias("owner"), F.col("login").alias("name"), "seq", F.lit(False).alias("creates"))))
    judged = judge_names(book.users.select(F.col("id").alias("owner"), F.col("login").alias("name")), claims, users)
    updates = materialize(batch.without_losers(updates, judged, C.LOGIN_TAKEN))
    never = judged.where("creates AND NOT ok").select(F.col("owner").alias("id"))
    new, users = new.join(never, "id", "left_anti"), materialize(users.join(never, "id", "left_anti"))
    pupils = pupils.join(never.toDF("user_id"), "user_id", "left_anti")
    students = student_lives.join(never.toDF("user_id"), "user_id", "left_anti")
    students = materialize(students.join(users.select(F.col("id").alias("user_id"), F.col("died").alias("_with")), "user_id", "left")
                           .select("id", "user_id", "born", F.least("died", "_with").alias("died")))

    moves = alive(alive(batch.of("student", "update").withColumn("birth", J.iso_date_value(F.col("dob"))), "target_id", students)
                  .where("_has_target_id"), "group_id", groups)
    moves = materialize(batch.passing(moves, [
        (~(J.is_present("dob") & ~J.is_missing("dob") & F.col("birth").isNull()), C.BAD_DATE),
        (~(J.is_present("group_id") & ~J.is_missing("group_id") & ~F.col("_has_group_id")), C.UNKNOWN_GROUP),
        *_text_rules(*NAMES)]).withColumn("dob", F.col("birth")))

    # Accounts: the last accepted value of every field, and the last accepted password.
    renamed = (moves.join(students.select(F.col("id").alias("target_id"), "user_id"), "target_id").drop("target_id")
               .withColumnRenamed("user_id", "target_id").withColumns({"_k_login": F.lit(J.ABSENT), "_k_role": F.lit(J.ABSENT)}))
    events = [c for f in fields for c in (f, f"_k_{f}")]
    folded = C._fold(updates.select("target_id", "seq", *events).unionByName(renamed.select("target_id", "seq", *events)), "target_id", fields)
    table = book.users.unionByName(new.select("id", "login", F.lit(None).cast("string").alias("password_hash"), *fields[1:]))
    table, _ = C._apply_fold(_surviving(table, "id", users), folded, "id", fields)
    user_table = _with_passwords(batch, table.select(*book.users.columns), new, users, students, admin_requests)

    # Students: the class is emptied when it has been deleted since.
    table = _surviving(book.students.unionByName(pupils.select(*book.students.columns)), "id", students)
    table, _ = C._apply_fold(table, C._fold(moves, "target_id", ["dob", "group_id"]), "id", ["dob", "group_id"])
    gone = groups.where("died IS NOT NULL").select(F.col("id").alias("group_id"), F.lit(True).alias("_gone"))
    student_table = (table.join(gone, "group_id", "left")
                     .withColumn("group_id", F.when(F.col("_gone").isNull(), F.col("group_id"))).select(*book.students.columns))
    classes = (book.students.select(F.col("id").alias("student_id"), F.lit(BEGINNING).alias("seq"), "group_id")
               .unionByName(pupils.select(F.col("id").alias("student_id"), "seq", "group_id"))
               .unionByName(moves.where(J.is_present("group_id")).select(F.col("target_id").alias("student_id"), "seq", "group_id")))
    return users, students, user_table, student_table, classes, _profiles(batch, book, users, new, updates)


def _with_passwords(batch: _Batch, table: DataFrame, new: DataFrame, users: DataFrame, students: DataFrame,
                    admin_requests: DataFrame) -> DataFrame:
    """The accounts with the hash of their last accepted password; only those are hashed."""
    asked = batch.of("password", "update")
    by_student = students.select(F.col("id").alias("target_id"), "user_id")
    asked = alive(asked.where("scope = 'student'"), "target_id", students).join(by_student, "target_id", "left").unionByName(
        asked.where("scope <> 'student'").withColumns({"_has_target_id": F.lit(True), "user_id": F.col("target_id")}))
    asked = batch.passing(asked, [(F.col("scope").isin("user", "student"), C.BAD_SCOPE), (F.col("_has_target_id"), C.UNKNOWN_STUDENT)])
    asked = alive(asked.drop("_has_target_id"), "user_id", users).where("_has_user_id").select(F.col("user_id").alias("id"), "seq")
    last = asked.unionByName(new.select("id", "seq")).join(users.where("died IS NULL"), "id", "left_semi").groupBy("id").agg(F.max("seq").alias("seq"))
    hashed = C.with_password_hashes(last, admin_requests).select("id", F.col("password_hash").alias("_hash"))
    return (table.join(hashed, "id", "left").withColumn("password_hash", F.coalesce("_hash", "password_hash")).select(*table.columns))


def _profiles(batch: _Batch, book: Gradebook, users: DataFrame, new: DataFrame, updates: DataFrame) -> DataFrame:
    """Teacher profiles: a new teacher account has one at once, others get theirs from the first request
    to synchronise while their role is TEACHER."""
    kept = _surviving(book.teachers, "user_id", users)
    living = users.where("died IS NULL").select("id")
    roles = (book.users.select("id", F.lit(BEGINNING).alias("seq"), "role").unionByName(new.select("id", "seq", "role"))
             .join(living, "id", "left_semi").join(kept.select(F.col("user_id").alias("id")), "id", "left_anti")
             .unionByName(updates.where(J.is_present("role")).select(F.col("target_id").alias("id"), "seq", "role")))
    spans = latest_before(roles, ["id"], [F.col("seq").desc()], "seq", "until").where("role = 'TEACHER'")
    nothing = F.lit(None).cast("bigint")
    moments = (spans.select("id", F.col("seq").alias("since"), F.coalesce("until", F.lit(END)).alias("at"), nothing.alias("sync"))
               .unionByName(batch.of("sync", "teachers").select(nothing.alias("id"), nothing.alias("since"), F.col("seq").alias("at"), F.col("seq").alias("sync"))))
    synced = latest_before(moments, [], [F.col("at").asc(), F.col("id").asc_nulls_first()], "sync", "last").where("last > since")
    owners = (synced.select("id").union(new.where("role = 'TEACHER'").select("id")).distinct()
              .join(living, "id", "left_semi").join(kept.select(F.col("user_id").alias("id")), "id", "left_anti"))
    added = C.allocate_ids(owners.select(F.col("id").alias("user_id"), F.col("id").alias("seq")), book.teachers, "id")
    return kept.unionByName(added.select("id", "user_id"))


def _lessons(batch: _Batch, book: Gradebook, courses: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lessons with their lifetimes, and the new lesson table."""
    adds = alive(alive(batch.of("lesson", "add"), "course_id", courses), "group_id", groups)
    adds = batch.passing(adds.withColumn("day", J.iso_date_value(F.col("lesson_date"))), [
        (F.col("_has_course_id"), C.UNKNOWN_COURSE), (F.col("_has_group_id"), C.UNKNOWN_GROUP), (F.col("day").isNotNull(), C.BAD_DATE)])
    adds = C.allocate_ids(adds, book.lessons, "id").select(
        "id", "course_id", "group_id", F.col("day").alias("lesson_date"), "homework", F.col("seq").alias("born"))
    end = lambda lives, c: lives.where("died IS NOT NULL").select(F.col("id").alias(c), F.col("died").alias(f"_{c}_died"))
    lessons = (book.lessons.withColumn("born", F.lit(BEGINNING)).unionByName(adds)
               .join(end(courses, "course_id"), "course_id", "left").join(end(groups, "group_id"), "group_id", "left")
               .withColumn("died", F.least("_course_id_died", "_group_id_died")))
    return lessons, lessons.where("died IS NULL").select(*book.lessons.columns)


def _loads(batch: _Batch, book: Gradebook, users: DataFrame, courses: DataFrame, groups: DataFrame) -> DataFrame:
    """Teaching loads: a stored one stays unless it was removed; the first assignment after the last
    removal makes a new one."""
    adds = alive(alive(alive(batch.of("load", "add"), "teacher_id", users), "course_id", courses), "group_id", groups)
    adds = batch.passing(adds, [(F.col("_has_teacher_id"), C.UNKNOWN_TEACHER), (F.col("_has_course_id"), C.UNKNOWN_COURSE),
                                (F.col("_has_group_id"), C.UNKNOWN_GROUP)])
    removed = batch.of("load", "delete").groupBy(*C.LOAD).agg(F.max("seq").alias("removed"))
    kept = book.teacher_courses.join(removed, C.LOAD, "left_anti").select(*book.teacher_courses.columns)
    added = (adds.join(removed, C.LOAD, "left").where("removed IS NULL OR seq > removed").join(kept, C.LOAD, "left_anti")
             .groupBy(*C.LOAD).agg(F.min("seq").alias("seq")))
    out = kept.unionByName(C.allocate_ids(added, book.teacher_courses, "id").select(*book.teacher_courses.columns))
    return _surviving(_surviving(_surviving(out, "teacher_id", users), "course_id", courses), "group_id", groups)


def _marks(batch: _Batch, book: Gradebook, students: DataFrame, classes: DataFrame, groups: DataFrame, lessons: DataFrame) -> DataFrame:
    """Marks, with those given by date: each goes to the lesson of the class that the student was in."""
    asked = batch.of("mark_by_date", "add").withColumn("day", J.iso_date_value(F.col("lesson_date")))
    asked = materialize(batch.passing(asked, [(F.col("day").isNotNull(), C.BAD_DATE)])
                        .select("seq", "student_id", "course_id", "day", "grade"))
    known = classes.join(asked.select("student_id").distinct(), "student_id", "left_semi").withColumn("class", F.struct("group_id"))
    rows = asked.withColumn("class", F.lit(None).cast(known.schema["class"].dataType)).unionByName(known.drop("group_id"), allowMissingColumns=True)
    placed = (latest_before(rows, ["student_id"], [F.col("seq").asc()], "class", "was_in").where("day IS NOT NULL")
              .withColumn("group_id", F.col("was_in.group_id")))
    placed = alive(alive(placed, "student_id", students), "group_id", groups).where("_has_student_id AND _has_group_id")
    found = (placed.join(lessons.select(F.col("id").alias("lesson_id"), "course_id", "group_id", F.col("lesson_date").alias("day"), "born", "died"),
                         ["course_id", "group_id", "day"])
             .where("born < seq AND (died IS NULL OR died > seq)").groupBy("seq").agg(F.min("lesson_id").alias("lesson_id")))
    marks = batch.passing(asked.join(found, "seq", "left"), [(F.col("lesson_id").isNotNull(), C.NO_LESSON), (M.is_valid_mark("grade"), C.INVALID_MARK)])
    winners = marks.groupBy("student_id", "lesson_id").agg(F.max_by(M.normalize_mark("grade"), "seq").alias("grade"))
    return _surviving(_surviving(apply_winners(book.grades, winners), "student_id", students), "lesson_id", lessons)
