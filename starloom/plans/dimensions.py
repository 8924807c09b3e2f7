"""Dimension loads: calendar, companies, customers, products and leads.

Each load is a pure function ``(current dimension, sources) -> next
dimension``; ``None`` stands for an empty dimension (a first load).  Stored rows and their surrogate keys never change; only rows
with an unseen natural key are added (insert-if-absent), so a rerun on the
same sources adds nothing.  Dimensions that grow with the data are joined
without broadcast hints; adaptive execution broadcasts them at run time
when their measured size is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.dates import date_key, parse_day_first, us_week
from starloom.functions.text import text_key
from starloom.operators.keys import insert_if_absent
from starloom.operators.maintenance import update_matched


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty warehouse table with its schema (planned on the JVM, no Python rows)."""
    schema = schemas.WAREHOUSE[name]
    return spark.range(0).select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def build_dim_date(spark: SparkSession, start: str = "2010-01-01", years: int = 30) -> DataFrame:
    """The calendar: one row per day from ``start`` for ``years`` years.

    Days come from ``spark.range`` (no recursion); weeks are the US week
    (Sunday start, 1 January in week 1) and the ISO week; weekday 1 is
    Sunday.  The default covers 2010-01-01 to 2039-12-31, 10,957 days.
    """
    first = dt.date.fromisoformat(start)
    end_year = first.year + years
    try:
        end = first.replace(year=end_year)
    except ValueError:  # 29 February start
        end = first.replace(year=end_year, day=28)
    days = (end - first).days
    d = F.col("the_date")
    calendar = spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("the_date"))
    return calendar.select(
        date_key(d).alias("sk_date"),
        d,
        F.dayofmonth(d).alias("the_day"),
        F.date_format(d, "EEEE").alias("the_day_name"),
        us_week(d).alias("the_week"),
        F.weekofyear(d).alias("the_iso_week"),
        F.dayofweek(d).alias("the_day_of_week"),
        F.month(d).alias("the_month"),
        F.date_format(d, "MMMM").alias("the_month_name"),
        F.quarter(d).alias("the_quarter"),
        F.year(d).alias("the_year"),
        F.trunc(d, "month").alias("the_first_of_month"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("the_last_of_year"),
        F.dayofyear(d).alias("the_day_of_year"),
    )


def load_dim_companies(dim: DataFrame | None, companies: DataFrame) -> DataFrame:
    """Add companies whose tax id is not yet in the dimension, as given."""
    source = companies.select("cuit", "company_name", "company_type")
    return insert_if_absent(dim, source, {"cuit": F.col("cuit")}, "sk_company", schemas.DIM_COMPANIES.fieldNames())


def load_dim_customer(dim: DataFrame | None, customers: DataFrame, dim_companies: DataFrame) -> DataFrame:
    """Resolve each customer's company, parse the birth date, add unseen people.

    A person is identified by name and document text keys and birth date,
    not by customer id: a rename adds a row, a change in case or trailing
    spaces does not.  Customers whose company is missing are skipped and
    load on a later run once it arrives.
    """
    resolved = customers.join(dim_companies.select("sk_company", "cuit"), "cuit").select(
        "sk_company",
        "customer_id",
        "full_name",
        parse_day_first("birth_date").alias("birth_date"),
        "document",
        "cuit",
        "country",
        "username",
    )
    key = {
        "name": text_key("full_name"),
        "birth": F.col("birth_date"),
        "document": text_key("document"),
    }
    return insert_if_absent(dim, resolved, key, "sk_customer", schemas.DIM_CUSTOMER.fieldNames())


def load_dim_products(dim: DataFrame | None, products: DataFrame, dim_companies: DataFrame) -> DataFrame:
    """Resolve each product's supplier and add unseen product-supplier pairs.

    Validity dates become yyyyMMdd keys (``31/12/9999`` -> 99991231).  A
    repriced product keeps its stored price.
    """
    resolved = products.join(dim_companies.select("sk_company", "cuit"), "cuit").select(
        F.col("sk_company").alias("sk_supplier_company"),
        "product_id",
        "product_name",
        F.col("cuit").alias("supplier_cuit"),
        "unit_price",
        "size",
        date_key(parse_day_first("valid_from")).alias("valid_from"),
        date_key(parse_day_first("valid_to")).alias("valid_to"),
    )
    key = {"product_id": F.col("product_id"), "supplier_cuit": F.col("supplier_cuit")}
    return insert_if_absent(dim, resolved, key, "sk_product", schemas.DIM_PRODUCTS.fieldNames())


def _person_key(df: DataFrame) -> list:
    return [
        text_key(df["full_name"]).alias("_name"),
        text_key(df["document"]).alias("_doc"),
        df["birth_date"].alias("_birth"),
    ]


def insert_leads(dim: DataFrame | None, staged: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Add staged leads whose person key is new, flagged if already customers.

    A lead matches a customer on name and document text keys and birth date
    (NULLs never match); a lead matching several customer rows loads once
    per match.  A known lead seen in another campaign is ignored.
    """
    leads = staged.select(*staged.columns, *_person_key(staged))
    customers = dim_customer.select("sk_customer", *_person_key(dim_customer))
    matched = leads.join(customers, ["_name", "_doc", "_birth"], "left").select(
        *schemas.STG_MARKETINGLEAD.fieldNames(),
        "sk_customer",
        F.col("sk_customer").isNotNull().alias("converted_user"),
    )
    key = {
        "name": text_key("full_name"),
        "document": text_key("document"),
        "birth": F.col("birth_date"),
    }
    return insert_if_absent(
        dim, matched, key, "sk_prospective_customer", schemas.DIM_MARKETINGLEAD.fieldNames()
    )


def convert_leads(dim: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Convert unconverted leads who have become customers.

    Each such lead takes the lowest matching customer key and the converted
    flag; converted leads never revert, and no row is added or removed.
    """
    open_leads = dim.where(F.col("sk_customer").isNull()).select(
        "sk_prospective_customer", *_person_key(dim)
    )
    customers = dim_customer.select("sk_customer", *_person_key(dim_customer))
    matches = (
        open_leads.join(customers, ["_name", "_doc", "_birth"])
        .groupBy("sk_prospective_customer")
        .agg(F.min("sk_customer").alias("sk_customer"))
        .withColumn("converted_user", F.lit(True))
    )
    return update_matched(dim, matches, ["sk_prospective_customer"], ["sk_customer", "converted_user"])


def load_dim_marketinglead(dim: DataFrame | None, staged: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Insert unseen leads, then convert earlier leads who became customers."""
    return convert_leads(insert_leads(dim, staged, dim_customer), dim_customer)
