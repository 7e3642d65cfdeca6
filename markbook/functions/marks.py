"""Mark decoding.

A stored mark is free text (at most five characters by the schema).  Reports read it in several
ways, each kept here as one Column expression so that every report decodes marks identically:

* ``numeric_mark``: the whole text is ASCII digits -> that integer (ratings).
* ``leading_mark``: optional leading white space, optional sign, digits -> that integer,
  ignoring the rest (forecasts).
* ``attendance``: absence letter or null -> (0, absent); a leading integer -> (it, present);
  anything else -> unknown.
* ``normalize_mark`` / ``is_valid_mark``: the journal's input rule for new marks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The absence mark: Cyrillic capital letter EN, U+041D (not Latin H).
ABSENT = "Н"

# The marks a journal accepts after normalization: 2 to 5, the absence letter, or empty
# (a cleared cell).
VALID_MARKS = ("2", "3", "4", "5", ABSENT, "")

# Unicode White_Space characters, as a Java regex character class: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham space mark, en quad
# through hair space, line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
UNICODE_SPACE = (
    "[\\t\\n\\u000B\\f\\r \\u0085\\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F"
    "\\u205F\\u3000]"
)

# Trend threshold: a forecast this far above or below the plain mean is a trend.
TREND_MARGIN = 0.15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_mark(c: Column | str) -> Column:
    """Integer value of an all-digit mark ('05' -> 5, '0' -> 0), else null ('4\\n', ' 4', 'Н')."""
    c = _col(c)
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("int"))


def leading_mark(c: Column | str) -> Column:
    """Leading signed integer after ASCII white space (' 4' -> 4, '4+' -> 4, '-1' -> -1)."""
    c = _col(c)
    digits = F.regexp_extract(c, r"\A[ \t\n\u000B\f\r]*([+-]?[0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def attendance_grade(c: Column | str) -> Column:
    """Attendance reading: 0 for an absence or null, else the leading integer, else null."""
    c = _col(c)
    return F.when(c.isNull() | (c == ABSENT), F.lit(0)).otherwise(leading_mark(c))


def attendance_present(c: Column | str) -> Column:
    """Presence flag of the attendance reading: false for an absence or null, true for a leading
    integer, null for unreadable text."""
    c = _col(c)
    return (F.when(c.isNull() | (c == ABSENT), F.lit(False))
            .when(leading_mark(c).isNotNull(), F.lit(True)))


def normalize_mark(c: Column | str) -> Column:
    """Unicode white space removed at both ends, upper-cased ('н' -> 'Н', ' 5 ' -> '5')."""
    c = _col(c)
    pattern = f"\\A{UNICODE_SPACE}+|{UNICODE_SPACE}+\\z"
    return F.upper(F.regexp_replace(c, pattern, ""))


def is_valid_mark(c: Column | str) -> Column:
    """Whether the normalized mark is one the journal accepts; false for null."""
    return F.coalesce(normalize_mark(c).isin(*VALID_MARKS), F.lit(False))


def mark_text(grade: Column | str) -> Column:
    """Display of a decoded mark in a date map: 0 or less is an absence, else decimal text."""
    g = _col(grade)
    return F.when(g <= 0, F.lit(ABSENT)).otherwise(g.cast("string"))


def trend_label(n: Column | str, average: Column | str, predicted: Column | str) -> Column:
    """'none' without readable marks, else 'up' / 'down' beyond the margin, else 'stable'.

    Both sides are doubles, compared exactly as computed (a gap of exactly 0.15 may fall either
    way in binary arithmetic, and that outcome is kept).
    """
    n, a, p = _col(n), _col(average), _col(predicted)
    margin = F.lit(TREND_MARGIN)
    return (F.when(n == 0, F.lit("none"))
            .when(p > a + margin, F.lit("up"))
            .when(p < a - margin, F.lit("down"))
            .otherwise(F.lit("stable")))
