"""Display helpers: names, placeholders and fixed formats used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders the reports show for missing values.
DASH = "—"              # em dash: missing text in the student and teacher directories
NO_GROUP = "Нет группы"      # "no class" on a student profile
NO_HOMEWORK = "Нет ДЗ"       # "no homework" in a lesson list


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """'first last'; a null part is left out together with its space."""
    return F.concat_ws(" ", _col(first), _col(last))


def name_for_sorting(c: Column | str) -> Column:
    """A name under the Unicode root collation, so that 'Ё' sorts with 'Е' and not before 'А'."""
    return F.collate(_col(c), "UNICODE")


def fill(c: Column | str, placeholder) -> Column:
    """Replace null by a report's placeholder."""
    return F.coalesce(_col(c), F.lit(placeholder))


def two_decimals(c: Column | str) -> Column:
    """A number as text with exactly two decimals ('4.00', '3.83')."""
    return F.format_string("%.2f", _col(c))


def iso_date(c: Column | str) -> Column:
    """A date as 'YYYY-MM-DD' text, null stays null."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def day_month(c: Column | str) -> Column:
    """A lesson date as the journal's column header, 'dd.MM'."""
    return F.date_format(_col(c), "dd.MM")


def role_matches(role: Column | str, required: str) -> Column:
    """Role equality ignoring case (no trimming: ' STUDENT' is not a student)."""
    return F.upper(_col(role)) == required.upper()


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))
