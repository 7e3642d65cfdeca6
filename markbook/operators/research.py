"""Marks for outside researchers: no names, logins or ids, yet each student can be followed."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.operators.analytics import marks_in_lessons
from markbook.session import shuffle_partitions
from markbook.sources.tables import Gradebook

BLOCK = 64  # bytes that SHA-256 takes at once; HMAC pads its key to that length


def keyed_hash(spark: SparkSession, secret: str):
    """A function from a text column to its HMAC-SHA256 under ``secret``, as 64 hexadecimal digits.

    The padded secret is read by scalar subqueries, so query plans and event logs don't show it.
    """
    key = secret.encode("utf-8")
    key = (sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    pads = spark.createDataFrame([(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))], "inner binary, outer binary")
    inner, outer = pads.select("inner").scalar(), pads.select("outer").scalar()

    def of(message: Column) -> Column:
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(message, "UTF-8")), 256))), 256)
    return of


def research_marks(book: Gradebook, secret: str) -> DataFrame:
    """Every stored mark of an existing lesson with keys in place of the student and the class.

    Equal secrets give equal keys, so later deliveries can be joined; without the secret a key can't be
    led back to an id.  Only the year of birth is given.  Rows are ordered by key, since the order of the
    marks table would tell which student comes first.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = keyed_hash(book.grades.sparkSession, secret)
    name = lambda kind, c: key(F.concat(F.lit(f"{kind}:"), F.col(c).cast("string")))
    births = book.students.select(F.col("id").alias("student_id"), F.year("dob").alias("birth_year"))
    rows = (marks_in_lessons(book.grades, book.lessons).join(births, "student_id", "left")
            .select(name("student", "student_id").alias("student_key"), name("group", "lesson_group_id").alias("group_key"),
                    "birth_year", "course_id", "lesson_date", "grade"))
    order = ["student_key", "lesson_date", "course_id", "grade"]
    return rows.repartitionByRange(shuffle_partitions(rows.sparkSession), *order).sortWithinPartitions(*order)
