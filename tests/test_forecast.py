import datetime

from pyspark.sql import functions as F

from markbook.operators import analytics as A
from markbook.sources.tables import load_gradebook
from tests.helpers import assert_same

D = datetime.date


def _marks(spark, rows):
    """rows: (student, course, date, lesson_id, grade)."""
    return spark.createDataFrame(rows, "student_id long, course_id long, lesson_date date, "
                                       "lesson_id long, grade string")


def _one(spark, grades):
    rows = [(1, 1, D(2024, 9, 1) + datetime.timedelta(days=i), i + 1, g)
            for i, g in enumerate(grades)]
    r = A.forecast_from_marks(_marks(spark, rows)).collect()
    assert len(r) == 1
    return r[0]


def test_absence_uses_no_weight(spark):
    r = _one(spark, ["3", "Н", "4", "5"])
    assert r.average == 4.0 and r.predicted == 26 / 6 and r.trend == "up"


def test_blank_skipped(spark):
    r = _one(spark, ["5", "4", "3", ""])
    assert r.average == 4.0 and r.predicted == 22 / 6 and r.trend == "down"


def test_no_readable_mark(spark):
    r = _one(spark, ["Н", None])
    assert (r.average, r.predicted, r.trend) == (0.0, 0.0, "none")


def test_boundary_gaps_in_double_arithmetic(spark):
    assert _one(spark, list("4445")).trend == "stable"
    assert _one(spark, list("425432244544444")).trend == "up"


def test_leading_integer_reading(spark):
    r = _one(spark, [" 4", "4+", "-1", "05"])
    assert r.average == (4 + 4 - 1 + 5) / 4


def test_same_date_ordered_by_lesson_id(spark):
    rows = [(1, 2, D(2024, 9, 3), 8, "4"), (1, 2, D(2024, 9, 3), 5, "5")]
    r = A.forecast_from_marks(_marks(spark, rows)).collect()[0]
    assert r.predicted == 13 / 3 and r.trend == "down"


def test_hot_key_split_over_partitions(spark):
    # One (student, course) key holds most rows; numbering must not depend on partitioning.
    rows = [(1, 1, D(2024, 1, 1) + datetime.timedelta(days=i), i, str(2 + i % 4)) for i in range(400)]
    rows += [(2, 1, D(2024, 1, 1), 1000, "5")]
    df = _marks(spark, rows)
    from markbook.operators.positions import numbered_sums
    expect_w = sum((i + 1) * (2 + i % 4) for i in range(400))
    for parts in (1, 3, 17):
        s = numbered_sums(df.withColumn("g", F.col("grade").cast("int")), ["student_id", "course_id"],
                          [F.col("lesson_date"), F.col("lesson_id")], "g", num_partitions=parts)
        got = {r.student_id: r for r in s.collect()}
        assert int(got[1].weighted) == expect_w and got[1].n == 400
        assert int(got[2].weighted) == 5


def test_matches_sql_at_sf001(spark, sf01, duck01):
    book = load_gradebook(spark, sf01)
    assert_same(A.grade_forecast(book), duck01, A.GRADE_FORECAST_SQL)
