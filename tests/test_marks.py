"""The mark readings on hand-picked texts, including the odd ones."""

from markbook.operators.analytics import mark_codes

# (text, numeric, leading, attend_grade, present, normalized, valid)
CASES = [
    ("5", 5, 5, 5, True, "5", True),
    ("05", 5, 5, 5, True, "05", False),
    ("Н", None, None, 0, False, "Н", True),
    (None, None, None, 0, False, None, False),
    ("", None, None, None, None, "", True),
    ("H", None, None, None, None, "H", False),
    ("н", None, None, None, None, "Н", True),
    ("4+", None, 4, 4, True, "4+", False),
    ("4.5", None, 4, 4, True, "4.5", False),
    (" 4", None, 4, 4, True, "4", True),
    ("5 ", None, 5, 5, True, "5", True),
    ("4\n", None, 4, 4, True, "4", True),
    ("-1", None, -1, -1, True, "-1", False),
    ("0", 0, 0, 0, True, "0", False),
    ("1", 1, 1, 1, True, "1", False),
    ("3-", None, 3, 3, True, "3-", False),
    ("зач", None, None, None, None, "ЗАЧ", False),
    ("\u30005\u3000", None, None, None, None, "5", True),
    ("\t5\u00a0", None, 5, 5, True, "5", True),
]


def test_mark_readings(spark):
    grades = spark.createDataFrame([(1, i, c[0]) for i, c in enumerate(CASES)],
                                   "student_id long, lesson_id long, grade string")
    got = {r.grade: tuple(r)[2:] for r in mark_codes(grades).collect()}
    for text, *want in CASES:
        assert got[text] == tuple(want), text
