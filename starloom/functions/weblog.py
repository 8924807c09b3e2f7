"""Combined log format: validation, field extraction, UTC time and device.

A line is valid when it is exactly ``host identity user [time zone]
"request" status bytes "referer" "user agent"`` with single spaces.  Quoted
fields may hold backslash escapes, which are kept as written.  The pattern
uses the unrolled ``[^"\\]*(?:\\.[^"\\]*)*`` form with possessive
quantifiers, so agents tens of thousands of characters long match in linear
time without deep regex recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'

# Groups: 1 host, 2 identity, 3 user, 4 time, 5 zone, 6 request, 7 status,
# 8 bytes, 9 referer, 10 user agent.
LOG_PATTERN = (
    r"^(\S+) (\S+) (\S+) "
    r"\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}) ([+-]\d{4}|0000)\] "
    + _QUOTED
    + r" (\d{3}) (\d+|-) "
    + _QUOTED
    + " "
    + _QUOTED
    + r"\z"
)
LOG_FIELDS = (
    "host",
    "identity",
    "remote_user",
    "time_text",
    "zone",
    "request",
    "status_text",
    "bytes_text",
    "referer",
    "user_agent",
)
# What stands outside the quoted fields of a line, with one quote between the time and the status.
UNQUOTED_PATTERN = (
    r"^\S++ \S++ \S++ \[\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} (?:[+-]\d{4}|0000)\] "
    r'" \d{3} (?:\d++|-) \z'
)
MONTHS = "janfebmaraprmayjunjulaugsepoctnovdec"

_SEP = "\u0000"


def quoted_parts(line: Column) -> Column:
    """A line cut at its quotes; NULL when it holds a backslash, as a quote may then belong to a field."""
    return F.when(~F.contains(line, F.lit("\\")), F.split(line, '"', -1))


def unquoted_text(parts: Column) -> Column:
    """What stands outside the quoted fields, NULL when the quotes do not lie as in a valid line."""
    as_valid = (F.size(parts) == 7) & (parts.getItem(4) == " ") & (parts.getItem(6) == "")
    return F.when(as_valid, F.concat(parts.getItem(0), F.lit('"'), parts.getItem(2)))


def unquoted_words(text: Column) -> Column:
    """The words of :func:`unquoted_text`, NULL when it is not that of a valid line."""
    return F.when(text.rlike(UNQUOTED_PATTERN), F.split(text, " ", -1))


def log_fields(line: Column, parts: Column, words: Column) -> Column:
    """The ten pattern groups of a line as an array, NULL when it does not match.

    ``parts`` are the line's :func:`quoted_parts`, ``words`` its
    :func:`unquoted_words`, both computed in earlier projections so that each
    is made once.  Only a line whose quotes do not tell its fields needs the
    whole pattern: its groups are joined by NUL and split, or extracted one by
    one when the line itself holds a NUL.  That extraction is written once for
    all groups, as the JVM leaves a method uncompiled when its code is too long.
    """
    plain = F.array(
        *[words.getItem(i) for i in range(3)],
        F.substring(words.getItem(3), 2, 20),
        F.substring_index(words.getItem(4), "]", 1),
        parts.getItem(1), words.getItem(6), words.getItem(7), parts.getItem(3), parts.getItem(5),
    )
    joined = F.regexp_replace(line, LOG_PATTERN, _SEP.join(f"${i}" for i in range(1, len(LOG_FIELDS) + 1)))
    one_by_one = F.transform(
        F.sequence(F.lit(1), F.lit(len(LOG_FIELDS))),
        lambda i: F.call_function("regexp_extract", line, F.lit(LOG_PATTERN), i),
    )
    matched = F.when(F.instr(line, _SEP) > 0, one_by_one).otherwise(F.split(joined, _SEP, -1))
    return F.when(words.isNotNull(), plain).when((parts.isNull() | (F.size(parts) != 7)) & line.rlike(LOG_PATTERN), matched)


def log_time_utc(time_text: Column, zone: Column) -> Column:
    """The UTC instant of a log time, NULL when there is no such time or zone.

    The text has the form that :data:`LOG_PATTERN` demands, so its parts are
    read by position, at a fraction of the cost of a date format.  The
    unsigned zone ``0000`` means UTC; zones lie within 18 hours of it.
    """
    def number(start: int, length: int = 2) -> Column:
        return F.substring(time_text, start, length).cast("int")

    month = F.instr(F.lit(MONTHS), F.lower(F.substring(time_text, 4, 3)))
    offset = zone_offset_minutes(zone)
    exists = (month % 3 == 1) & (number(19) < 60) & (F.abs(offset) <= 18 * 60) & (F.substring(zone, -2, 2) < "60")
    local = F.try_make_timestamp(
        number(8, 4), ((month + 2) / 3).cast("int"), number(1), number(13), number(16), number(19), F.lit("UTC")
    )
    return F.when(exists, F.timestamp_seconds(F.unix_seconds(local) - offset * 60))


def zone_offset_minutes(zone: Column) -> Column:
    """A written zone as minutes east of UTC (0 for ``0000``)."""
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(zone, -4, 2).cast("int")
    minutes = F.substring(zone, -2, 2).cast("int")
    return (sign * (hours * 60 + minutes)).cast("int")


def device_of(user_agent: Column | str) -> Column:
    """Device name: the text in the agent's first parentheses, cut at ``;``.

    With ``o``, ``c`` and ``s`` the 1-based positions of the first ``(``,
    ``)`` and ``;`` (0 when absent), ``e`` is ``s`` when the text strictly
    between ``o`` and ``c`` holds a ``;``, else ``c``.  The device is the
    untrimmed text strictly between ``o`` and ``e`` when ``c > o`` and
    ``e > o``; otherwise it is NULL and the hit still counts.
    """
    ua = F.col(user_agent) if isinstance(user_agent, str) else user_agent
    o = F.instr(ua, "(")
    c = F.instr(ua, ")")
    s = F.instr(ua, ";")
    inner = F.substr(ua, o + 1, c - o - 1)
    e = F.when(F.instr(inner, ";") > 0, s).otherwise(c)
    return F.when((c > o) & (e > o), F.substr(ua, o + 1, e - o - 1))
