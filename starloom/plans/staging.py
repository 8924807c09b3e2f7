"""Staging: the lead sheet and the access log, with quarantines.

Every function returns DataFrames; writing them is the caller's choice.
Bad input never stops a load: it is split off with a reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import parse_day_first
from starloom.functions.text import blank_to_null
from starloom.functions.weblog import (
    LOG_FIELDS, log_fields, log_time_utc, quoted_parts, unquoted_text, unquoted_words, zone_offset_minutes,
)

LEAD_TEXT_COLUMNS = ["first_name", "last_name", "full_name", "document", "campaign"]
STAGED_LEAD_COLUMNS = ["first_name", "last_name", "full_name", "document", "birth_date", "campaign"]
STAGED_HIT_COLUMNS = ["file_name", "line_no", "remote_host", "remote_user", "received_at", "user_agent"]
PARSED_LOG_COLUMNS = [
    "file_name", "line_no", "host", "identity", "remote_user", "received_at",
    "zone_offset_minutes", "request", "status", "bytes", "referer", "user_agent",
]


def classify_leads(raw: DataFrame) -> DataFrame:
    """Lead rows with blank cells as NULL, a parsed birth date and a reject reason.

    A row is rejected when its first name is missing or its birth date text
    is present but not a real ``d/M/yyyy`` date, or when the sheet's reader
    found it ``malformed``.  ``reject_reason`` is NULL for accepted rows.
    """
    broken = F.col("malformed") if "malformed" in raw.columns else F.lit(None).cast("string")
    cleaned = raw.select(
        broken.alias("malformed"),
        *[blank_to_null(c).alias(c) for c in LEAD_TEXT_COLUMNS],
        blank_to_null("birth_date").alias("birth_date_text"),
    )
    birth = parse_day_first("birth_date_text")
    reason = F.when(F.col("malformed").isNotNull(), F.lit("malformed row")).when(
        F.col("first_name").isNull(), F.lit("missing first name")
    ).when(
        F.col("birth_date_text").isNotNull() & birth.isNull(), F.lit("invalid birth date")
    )
    return cleaned.select(
        "first_name", "last_name", "full_name", "document",
        birth.alias("birth_date"), "campaign", "birth_date_text", reason.alias("reject_reason"),
        *(["malformed"] if "malformed" in raw.columns else []),
    )


def stage_leads(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the lead sheet into staged rows and quarantined rows.

    Accepted rows keep their text exactly (apart from blank cells becoming
    NULL); repeated rows stay repeated.  The quarantine keeps the original
    birth date text and the reason.
    """
    classified = classify_leads(raw)
    accepted = classified.where(F.col("reject_reason").isNull()).select(STAGED_LEAD_COLUMNS)
    rejected = classified.where(F.col("reject_reason").isNotNull()).select(
        "first_name", "last_name", "full_name", "document", "birth_date_text", "campaign", "reject_reason"
    )
    return accepted, rejected


def classify_log_lines(lines: DataFrame) -> DataFrame:
    """Every log line with its parsed fields and a ``valid`` flag.

    ``lines`` has ``file_name``, ``line_no`` and ``line``.  A line is valid
    when it matches the combined format and its time parses; fields of an
    invalid line are NULL, and so is a byte count beyond 64 bits.
    """
    # Each step has its own projection, so that a line is cut and matched once;
    # the fields are then read from one array.
    source = ["file_name", "line_no", "line"]
    cut = lines.select(*source, quoted_parts(F.col("line")).alias("_parts"))
    unquoted = cut.select(*source, "_parts", unquoted_text(F.col("_parts")).alias("_unquoted"))
    words = unquoted.select(*source, "_parts", unquoted_words(F.col("_unquoted")).alias("_words"))
    split = words.select(*source, log_fields(F.col("line"), F.col("_parts"), F.col("_words")).alias("_fields"))
    with_parts = split.select(
        "file_name", "line_no", "line",
        *[F.col("_fields").getItem(i).alias(f"_{n}") for i, n in enumerate(LOG_FIELDS)],
    )
    received = log_time_utc(F.col("_time_text"), F.col("_zone"))
    out = with_parts.select(
        "file_name",
        "line_no",
        "line",
        F.col("_host").alias("host"),
        F.col("_identity").alias("identity"),
        F.col("_remote_user").alias("remote_user"),
        received.alias("received_at"),
        zone_offset_minutes(F.col("_zone")).alias("zone_offset_minutes"),
        F.col("_request").alias("request"),
        F.col("_status_text").cast("int").alias("status"),
        F.when(F.col("_bytes_text") != "-", F.col("_bytes_text")).try_cast("long").alias("bytes"),
        F.col("_referer").alias("referer"),
        F.col("_user_agent").alias("user_agent"),
    )
    return out.withColumn("valid", F.col("received_at").isNotNull())


def rows_where(classified: DataFrame, flag: Column, columns: list[str]) -> DataFrame:
    """Keep the rows of :func:`classify_log_lines` where ``flag`` holds.

    A plain filter on ``valid`` would be pushed below the parsing projection
    with the parse expression substituted in, running the regex a second
    time per line.  Packing valid rows into a one-element array and
    exploding it keeps the filter above the parse: it only tests the
    generated column.
    """
    packed = F.when(flag, F.array(F.struct(*[F.col(c) for c in columns])))
    return (
        classified.select(F.explode_outer(packed).alias("_hit"))
        .where(F.col("_hit").isNotNull())
        .select([F.col(f"_hit.{c}").alias(c) for c in columns])
    )


def parse_access_log(lines: DataFrame) -> DataFrame:
    """The nine fields of each valid line, with typed status, bytes and UTC time."""
    return rows_where(classify_log_lines(lines), F.col("valid"), PARSED_LOG_COLUMNS)


def stage_weblogs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split log lines into staged hits and quarantined malformed lines.

    Identical lines are separate hits and all stay.  The quarantine keeps
    file name, line number and the raw line.
    """
    classified = classify_log_lines(lines).withColumnRenamed("host", "remote_host")
    staged = rows_where(classified, F.col("valid"), STAGED_HIT_COLUMNS)
    rejected = rows_where(
        classified.withColumn("reject_reason", F.lit("malformed line")),
        ~F.col("valid"),
        ["file_name", "line_no", "line", "reject_reason"],
    )
    return staged, rejected


def _quoted(c: Column) -> Column:
    return F.concat(F.lit('"'), c, F.lit('"'))


def render_log_lines(parsed: DataFrame) -> DataFrame:
    """Render parsed hits as combined-format lines ``(file_name, line_no, line)``.

    The time is written in the hit's own zone as a signed ``+hhmm`` offset
    (UTC as ``+0000``); bytes NULL is written ``-``.  Parsing a rendered line
    gives back the same fields and UTC instant.
    """
    offset = F.col("zone_offset_minutes")
    local = F.timestamp_seconds(F.unix_seconds("received_at") + offset.cast("long") * 60)
    magnitude = F.abs(offset)
    zone = F.concat(
        F.when(offset < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad((magnitude / 60).cast("int").cast("string"), 2, "0"),
        F.lpad((magnitude % 60).cast("string"), 2, "0"),
    )
    stamp = F.concat(F.lit("["), F.date_format(local, "dd/MMM/yyyy:HH:mm:ss"), F.lit(" "), zone, F.lit("]"))
    line = F.concat_ws(
        " ",
        "host",
        "identity",
        "remote_user",
        stamp,
        _quoted(F.col("request")),
        F.col("status").cast("string"),
        F.coalesce(F.col("bytes").cast("string"), F.lit("-")),
        _quoted(F.col("referer")),
        _quoted(F.col("user_agent")),
    )
    return parsed.select("file_name", "line_no", line.alias("line"))
