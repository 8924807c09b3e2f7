"""Date expressions for day-first text, yyyyMMdd keys and calendars.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day-first date: one or two digit day and month, a four-digit year.
DAY_FIRST_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"
# The open-ended date of the order system.
OPEN_ENDED_TEXT = "31/12/9999"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_first_text(c: Column | str) -> Column:
    """The date part of a day-first text: trimmed, cut at the first space."""
    return F.substring_index(F.trim(_col(c)), " ", 1)


def parse_day_first(c: Column | str) -> Column:
    """Parse ``d/M/yyyy`` text (time after a space ignored) to a date.

    Values that are not a real calendar day in that form give NULL, so a
    caller can count or quarantine them instead of failing the job.
    """
    text = day_first_text(c)
    return F.when(text.rlike(DAY_FIRST_PATTERN), F.try_to_date(text, "d/M/yyyy"))


def date_key(d: Column | str) -> Column:
    """A date as its yyyyMMdd integer (9999-12-31 -> 99991231)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key_to_date(k: Column | str) -> Column:
    """The inverse of :func:`date_key`."""
    k = _col(k)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def shift_years(d: Column | str, years: int) -> Column:
    """Move a date by whole years; 29 February lands on the 28th."""
    return F.add_months(_col(d), 12 * years)


def latest_edit(line_date: Column | str, header_date: Column | str) -> Column:
    """The line's edit date when it is later than the header's, else the header's.

    A NULL line date yields the header date; a NULL header date yields NULL,
    even when the line has a date (``greatest`` would skip the NULL instead).
    """
    line_date, header_date = _col(line_date), _col(header_date)
    return F.when(line_date > header_date, line_date).otherwise(header_date)


def us_week(d: Column | str) -> Column:
    """US week of year: weeks start on Sunday and 1 January is in week 1."""
    d = _col(d)
    return (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast("int")
