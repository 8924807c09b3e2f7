"""Sessions of web visitors: runs of hits without a long pause.

A visitor may send a large share of all hits, so no task holds a visitor's
whole history.  Hits are looked at hour by hour; one small row per visitor
and hour then tells each hour which session it continues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import materialize

VISITOR = ["visitor", "host_key", "agent_key"]


def web_sessions(parsed_log: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """One row per session: its visitor, first and last hit, hits, hosts and failed hits.

    A visitor is a user in lower case; hits without a user (``-``) belong to
    one visitor per host and agent.  A hit at most ``pause_seconds`` after
    the one before continues its session.  Identical hits each count.
    """
    anonymous = F.col("remote_user") == "-"
    hits = parsed_log.select(
        F.lower("remote_user").alias("visitor"),
        F.when(anonymous, F.col("host")).otherwise("").alias("host_key"),
        F.when(anonymous, F.col("user_agent")).otherwise("").alias("agent_key"),
        "host",
        F.unix_seconds("received_at").alias("at"),
        (F.col("status") >= 400).cast("int").alias("failed"),
    )
    # One row per second and host is enough to tell sessions apart.
    seconds = hits.groupBy(*VISITOR, "host", "at").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("failed").alias("failed")
    ).withColumn("hour", F.floor(F.col("at") / 3600))
    in_hour = Window.partitionBy(*VISITOR, "hour").orderBy("at")
    gap = F.col("at") - F.lag("at").over(in_hour)
    # The latest start within the hour up to each hit; NULL where the hour's first run goes on.
    started = seconds.withColumn("start", F.when(gap > pause_seconds, F.col("at")))
    up_to_hit = in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    started = materialize(started.withColumn("start", F.last("start", ignorenulls=True).over(up_to_hit)), "session-hits")

    hours = started.groupBy(*VISITOR, "hour").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max("start").alias("inner_start")
    )
    by_hour = Window.partitionBy(*VISITOR).orderBy("hour")
    pause = F.col("first") - F.lag("last").over(by_hour)
    opened = F.when(pause.isNull() | (pause > pause_seconds), F.col("first"))
    hours = hours.withColumn("opened", opened)
    before = F.last(F.coalesce("inner_start", "opened"), ignorenulls=True).over(
        by_hour.rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = hours.select(*VISITOR, "hour", F.coalesce("opened", before).alias("carried"))

    sessions = (
        started.join(carried, [*VISITOR, "hour"])
        .groupBy(*VISITOR, F.coalesce("start", "carried").alias("started"), "host")
        .agg(F.max("at").alias("ended"), F.sum("hits").alias("hits"), F.sum("failed").alias("failed"))
        .groupBy(*VISITOR, "started")
        .agg(
            F.max("ended").alias("ended"), F.sum("hits").alias("hits"),
            F.count(F.lit(1)).alias("hosts"), F.sum("failed").alias("failed_hits"),
        )
    )
    unnamed = F.col("visitor") == "-"
    return sessions.select(
        "visitor",
        F.when(unnamed, F.col("host_key")).alias("remote_host"),
        F.when(unnamed, F.col("agent_key")).alias("user_agent"),
        F.timestamp_seconds("started").alias("started_at"),
        F.timestamp_seconds("ended").alias("ended_at"),
        "hits", "hosts", "failed_hits",
    )
