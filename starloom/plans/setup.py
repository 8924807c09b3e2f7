"""Warehouse setup: namespaces, empty tables, the calendar and report views.

Everything here is safe to repeat: namespaces and tables are created only
when absent, the calendar is overwritten with the same rows, and views are
replaced.  Tables live under one root folder, given by the caller.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import schemas
from starloom.functions.dates import parse_day_first
from starloom.plans.facts import utc_day


@dataclass(frozen=True)
class Namespaces:
    """Catalog databases for the order-system copy, staging and the warehouse."""

    source: str = "starloom_source"
    staging: str = "starloom_staging"
    warehouse: str = "starloom_dw"


STAGING_TABLES = {"stg_marketinglead": schemas.STG_MARKETINGLEAD, "stg_weblogs": schemas.STG_WEBLOGS}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_warehouse(
    spark: SparkSession, root: str, ns: Namespaces = Namespaces(), order_buckets: int | None = None
) -> None:
    """Create the three namespaces and every table, empty, where absent.

    Both facts are partitioned by month; orders lie in ``order_buckets``
    buckets by order id (default: one per core of the cluster).
    """
    root = root.rstrip("/")
    buckets = order_buckets or spark.sparkContext.defaultParallelism
    layouts = {
        "fact_orders": f"PARTITIONED BY (fact_month) CLUSTERED BY (order_id) INTO {buckets} BUCKETS",
        "fact_webvisits": "PARTITIONED BY (fact_month)",
    }
    groups = [
        (ns.source, "source", schemas.SOURCES),
        (ns.staging, "staging", STAGING_TABLES),
        (ns.warehouse, "warehouse", schemas.WAREHOUSE),
    ]
    for db, folder, tables in groups:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/{folder}'")
        for name, schema in tables.items():
            month = ", `fact_month` int" if name in layouts else ""
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {db}.{name} ({_ddl(schema)}{month}) USING parquet "
                f"{layouts.get(name, '')} LOCATION '{root}/{folder}/{name}'"
            )


def write_calendar(spark: SparkSession, calendar: DataFrame, ns: Namespaces = Namespaces()) -> None:
    """Replace the calendar table's rows (the same rows on a repeat)."""
    calendar.select(schemas.DIM_DATE.fieldNames()).write.insertInto(f"{ns.warehouse}.dim_date", overwrite=True)


def days_outside_calendar(calendar: DataFrame, order_headers: DataFrame, staged_hits: DataFrame) -> DataFrame:
    """Order days and log days that the calendar does not cover, with row counts.

    They are reported, never added: a fact row on such a day finds no
    calendar row in the monthly report.
    """
    order_days = order_headers.select(
        F.lit("order_headers").alias("source"), parse_day_first("order_date").alias("day")
    )
    log_days = staged_hits.select(F.lit("access_log").alias("source"), utc_day("received_at").alias("day"))
    days = order_days.unionByName(log_days).where(F.col("day").isNotNull())
    counted = days.groupBy("source", "day").agg(F.count(F.lit(1)).alias("rows"))
    covered = calendar.select(F.col("the_date").alias("day"))
    return counted.join(covered, "day", "left_anti").select("source", "day", "rows")


def monthly_sales_sql(as_of: str, ns: Namespaces = Namespaces()) -> str:
    """Sales by month of the year before the date ``as_of`` (an SQL expression), from that year's months only."""
    dw = ns.warehouse
    return f"""
            SELECT d.the_month_name, d.the_year,
                   CAST(SUM(f.quantity * f.unit_price) AS DECIMAL(38,2)) AS sales_value,
                   COUNT(DISTINCT f.order_id) AS no_orders
            FROM {dw}.fact_orders f JOIN {dw}.dim_date d ON f.order_date = d.sk_date
            WHERE f.fact_month BETWEEN (year({as_of}) - 1) * 100 + 1 AND (year({as_of}) - 1) * 100 + 12
            GROUP BY d.the_month_name, d.the_year"""


def report_views_sql(ns: Namespaces = Namespaces()) -> dict[str, str]:
    """Spark SQL of the three published reports, as views over the warehouse.

    The monthly report covers the year before today; ties in the top-k
    reports go to the smaller key, NULL last.
    """
    dw = ns.warehouse
    return {
        "sales_by_month_last_year": monthly_sales_sql("current_date()", ns),
        "most_popular_devices": f"""
            SELECT CAST(ROW_NUMBER() OVER (ORDER BY visits DESC, device ASC NULLS LAST) AS INT) AS rank_no,
                   device, visits
            FROM (
              SELECT device, SUM(no_visits) AS visits FROM {dw}.fact_webvisits GROUP BY device
              ORDER BY visits DESC, device ASC NULLS LAST
              LIMIT 5
            )""",
        "top_products_in_top_country": f"""
            WITH top AS (
              SELECT lower(rtrim(c.country)) AS country_key, SUM(v.no_visits) AS visits
              FROM {dw}.fact_webvisits v JOIN {dw}.dim_customer c ON v.sk_customer = c.sk_customer
              GROUP BY lower(rtrim(c.country))
              ORDER BY visits DESC, country_key ASC NULLS LAST
              LIMIT 1
            )
            SELECT CAST(ROW_NUMBER() OVER (ORDER BY qty_ordered DESC NULLS LAST, product_id) AS INT) AS rank_no,
                   product_id, qty_ordered
            FROM (
              SELECT f.product_id, SUM(f.quantity) AS qty_ordered
              FROM {dw}.fact_orders f
              JOIN {dw}.dim_customer c ON f.sk_customer = c.sk_customer
              JOIN top t ON lower(rtrim(c.country)) = t.country_key
              GROUP BY f.product_id
              ORDER BY qty_ordered DESC NULLS LAST, product_id
              LIMIT 100
            )""",
    }


def register_report_views(spark: SparkSession, ns: Namespaces = Namespaces()) -> None:
    """Create or replace the report views in the warehouse namespace.

    The monthly report of any other year is the session's table function
    ``sales_by_month(as_of)``.
    """
    for name, sql in report_views_sql(ns).items():
        spark.sql(f"CREATE OR REPLACE VIEW {ns.warehouse}.{name} AS {sql}")
    columns = "the_month_name STRING, the_year INT, sales_value DECIMAL(38,2), no_orders BIGINT"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION sales_by_month(as_of DATE) RETURNS TABLE({columns}) "
        f"RETURN {monthly_sales_sql('as_of', ns)}"
    )


def setup_warehouse(
    spark: SparkSession,
    root: str,
    calendar: DataFrame,
    ns: Namespaces = Namespaces(),
) -> None:
    """Create namespaces and tables, write the calendar, register the views."""
    create_warehouse(spark, root, ns)
    write_calendar(spark, calendar, ns)
    register_report_views(spark, ns)
