"""Web-traffic reports straight from parsed log lines.

Inputs are the parsed lines of :func:`starloom.plans.staging.parse_access_log`
(or the classified lines, where invalid lines count too).  Small lookups
with a fixed size (HTTP status codes) are broadcast; everything else is a
plain aggregation with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.text import text_key
from starloom.functions.weblog import device_of
from starloom.plans.facts import utc_day
from starloom.plans.reports import approx_distinct


def hits_by_status_class(parsed: DataFrame, http_status: DataFrame) -> DataFrame:
    """Hits per status with its description, type and share of all valid hits.

    The status lookup holds at most the 900 three-digit codes, so it is
    broadcast.  The share divides by a total taken over the per-status rows.
    """
    per_status = parsed.groupBy("status").agg(F.count(F.lit(1)).alias("hits"))
    lookup = http_status.select("status", "status_description", "status_type")
    joined = per_status.join(F.broadcast(lookup), "status", "left")
    total = F.sum("hits").over(Window.partitionBy())
    return joined.select(
        "status", "status_description", "status_type", "hits",
        (F.col("hits") / total).cast("double").alias("share"),
    )


def traffic_by_hour(parsed: DataFrame) -> DataFrame:
    """Hits, distinct named users and error hits per UTC weekday and hour."""
    ts = F.col("received_at")
    day = utc_day(ts)
    hour = ((F.unix_seconds(ts) % 86400 + 86400) % 86400 / 3600).cast("int")
    return parsed.select(
        F.dayofweek(day).alias("day_of_week"),
        hour.alias("hour_of_day"),
        "remote_user",
        "status",
    ).groupBy("day_of_week", "hour_of_day").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct(F.when(F.col("remote_user") != "-", F.col("remote_user"))).alias("users"),
        F.count_if(F.col("status") >= 400).alias("error_hits"),
    )


def error_hits_by_day(parsed: DataFrame, http_status: DataFrame) -> DataFrame:
    """Client and server errors per UTC day, by the status lookup's type."""
    lookup = http_status.select("status", "status_type")
    typed = parsed.select(utc_day("received_at").alias("visit_day"), "status").join(
        F.broadcast(lookup), "status", "left"
    )
    out = typed.groupBy("visit_day").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("status_type") == "client_error").alias("client_errors"),
        F.count_if(F.col("status_type") == "server_error").alias("server_errors"),
        F.count_if(F.col("status_type").isNull()).alias("unknown_codes"),
    )
    return out.withColumn(
        "error_share", ((F.col("client_errors") + F.col("server_errors")) / F.col("hits")).cast("double")
    )


def unattributed_hits_by_day(parsed: DataFrame, customers: DataFrame) -> DataFrame:
    """Per UTC day, hits of anonymous users and of usernames no customer has.

    Hits are counted per (day, user key) first; only those rows meet the
    set of known usernames, in a left join on the key.
    """
    known = (
        customers.where(F.col("username").isNotNull())
        .select(text_key("username").alias("user_key"))
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    per_user = parsed.groupBy(
        utc_day("received_at").alias("visit_day"),
        (F.col("remote_user") == "-").alias("_anonymous"),
        text_key("remote_user").alias("user_key"),
    ).agg(F.count(F.lit(1)).alias("hits"))
    flagged = per_user.join(known, "user_key", "left")
    return flagged.groupBy("visit_day").agg(
        F.sum(F.when(F.col("_anonymous"), F.col("hits")).otherwise(0)).cast("long").alias("anonymous"),
        F.sum(F.when(~F.col("_anonymous") & F.col("_known").isNull(), F.col("hits")).otherwise(0))
        .cast("long")
        .alias("unknown_users"),
        F.sum("hits").cast("long").alias("total"),
    )


def device_of_user_agent(parsed: DataFrame) -> DataFrame:
    """Every distinct user agent of valid lines, its device and hit count.

    The device is derived once per distinct agent, after aggregation.
    """
    per_agent = parsed.groupBy("user_agent").agg(F.count(F.lit(1)).alias("hits"))
    return per_agent.select("user_agent", device_of("user_agent").alias("device"), "hits")


def log_file_audit(classified: DataFrame) -> DataFrame:
    """Per log file: lines, invalid lines, late and early lines, event-time span.

    The file's day is the yyyyMMdd in its name; late lines fall before it,
    early lines after it (by UTC day).  A name without a date has neither.
    """
    file_day = F.try_to_date(F.regexp_extract("file_name", r"(\d{8})", 1), "yyyyMMdd")
    day = utc_day("received_at")
    valid = F.col("valid")
    return classified.select("file_name", "valid", "received_at", file_day.alias("_file_day"), day.alias("_day")).groupBy(
        "file_name"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~valid).alias("invalid"),
        F.count_if(valid & (F.col("_day") < F.col("_file_day"))).alias("late"),
        F.count_if(valid & (F.col("_day") > F.col("_file_day"))).alias("early"),
        F.min(F.when(valid, F.col("received_at"))).alias("min_received_at"),
        F.max(F.when(valid, F.col("received_at"))).alias("max_received_at"),
    )


def approx_daily_unique_hosts(parsed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Hits and HLL-sketch estimates of distinct hosts and users per UTC day."""
    return parsed.groupBy(utc_day("received_at").alias("visit_day")).agg(
        F.count(F.lit(1)).alias("hits"),
        approx_distinct("host", lg_config_k).alias("unique_hosts"),
        approx_distinct("remote_user", lg_config_k).alias("unique_users"),
    )


def approx_top_user_agents(parsed: DataFrame, share: float = 0.01) -> DataFrame:
    """User agents carrying at least ``share`` of all valid hits.

    First pass: counts per 64-bit agent hash, so only longs are shuffled,
    and only hashes holding at least ``share`` of the hits survive; at most
    ``1/share`` of them exist, which bounds the broadcast.  Second pass:
    exact counts of the agents behind those hashes.
    """
    agents = parsed.select("user_agent", F.xxhash64("user_agent").alias("_h"))
    total = agents.count()
    threshold = share * total
    heavy = (
        agents.groupBy("_h")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= F.lit(threshold))
        .select("_h")
    )
    candidates = agents.join(F.broadcast(heavy), "_h", "left_semi")
    return (
        candidates.groupBy("user_agent")
        .agg(F.count(F.lit(1)).cast("double").alias("hits_estimate"))
        .where(F.col("hits_estimate") >= F.lit(threshold))
    )
