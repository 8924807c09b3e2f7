"""Exact numbers of active customers per day, extended day by day.

A customer counts on a day for a span of ``k`` days if its latest activity so
far is less than ``k`` days old.  Each activity therefore adds one from its own
day until the next one, or until ``k`` days later.  All that a later day needs
of the past is each customer's latest day; no earlier fact row is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_key_to_date

SPANS = (1, 7, 30)
KINDS = {"visitors": "visit", "buyers": "order"}


def activity_days(fact_webvisits: DataFrame, fact_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """One row per kind of activity, customer id and day."""
    visits = fact_webvisits.select("sk_customer", "visit_date").distinct().join(dim_customer.select("sk_customer", "customer_id"), "sk_customer")
    rows = [
        visits.select(F.lit("visit").alias("kind"), "customer_id", date_key_to_date("visit_date").alias("day")),
        fact_orders.select(F.lit("order").alias("kind"), "customer_id", date_key_to_date("order_date").alias("day")),
    ]
    return rows[0].unionByName(rows[1]).where("customer_id is not null and day is not null").distinct()


def latest_days(days: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """The latest day per kind and customer: what :func:`active_customers` needs when later days arrive."""
    known = days.select("kind", "customer_id", "day")
    known = known if before is None else known.unionByName(before)
    return known.groupBy("kind", "customer_id").agg(F.max("day").alias("day"))


def active_customers(days: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Customers active in the spans that end with each day of ``days``.

    ``days`` are rows of :func:`activity_days`; ``before`` holds the latest days
    of all earlier ones (:func:`latest_days`), none later than the first new day.
    """
    rows = days.select("kind", "customer_id", "day", F.lit(True).alias("new"))
    if before is not None:
        rows = rows.unionByName(before.withColumn("new", F.lit(False)))
    # At most one row per customer and day, so no customer fills a task.
    following = F.lead("day").over(Window.partitionBy("kind", "customer_id").orderBy("day", "new"))
    steps = []
    for span in SPANS:
        end = F.least(F.date_add("day", span), F.coalesce("next", F.date_add("day", span)))
        steps += [F.struct(F.lit(span).alias("span"), F.col("day").alias("on"), F.lit(1).alias("step"))]
        steps += [F.struct(F.lit(span).alias("span"), end.alias("on"), F.lit(-1).alias("step"))]
    changes = (
        rows.withColumn("next", following)
        .select("kind", "new", "day", F.explode(F.array(*steps)).alias("s"))
        .groupBy(F.col("s.on").alias("activity_day"))
        .agg(
            F.bool_or(F.col("new") & (F.col("day") == F.col("s.on"))).alias("shown"),
            *[
                F.sum(F.when((F.col("kind") == kind) & (F.col("s.span") == span), F.col("s.step")).otherwise(0)).alias(f"{name}_{span}")
                for name, kind in KINDS.items() for span in SPANS
            ],
        )
    )
    # One row per calendar day is left, few enough for one running sum.
    so_far = Window.orderBy("activity_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = [F.sum(f"{name}_{span}").over(so_far).alias(f"{name}_{span}") for name in KINDS for span in SPANS]
    return changes.select("activity_day", "shown", *counts).where("shown").drop("shown")
