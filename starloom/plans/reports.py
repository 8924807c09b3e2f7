"""Reports over the warehouse: sales, products, devices, countries, leads.

Every report is a DataFrame plan over fact and dimension DataFrames.  Top-k
reports sort only the aggregated groups and keep ``k`` rows
(``TakeOrderedAndProject``); ranks are then numbered over those ``k`` rows.
Ties are broken by the smaller key, NULL last, so results are repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_key_to_date
from starloom.functions.text import text_key
from starloom.operators.keys import materialize

REVENUE_TYPE = "decimal(38,2)"


def revenue() -> Column:
    """Sum of quantity x unit price over lines where both are known."""
    return F.sum(F.col("quantity") * F.col("unit_price")).cast(REVENUE_TYPE)


def ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank_no") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order``, numbered 1..k in that order."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *df.columns)


def _as_date(as_of) -> dt.date:
    if as_of is None:
        return dt.date.today()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


def only_active(fact_orders: DataFrame, active_only: bool) -> DataFrame:
    return fact_orders.where(F.col("order_status") == "Active") if active_only else fact_orders


def sales_by_month(fact_orders: DataFrame, dim_date: DataFrame, as_of=None, active_only: bool = False) -> DataFrame:
    """Revenue and distinct orders per month of the year before ``as_of``.

    Lines join the calendar on their order day key; days outside it are
    absent.  Inactive lines count unless ``active_only``.  The year's
    calendar (at most 366 rows) is broadcast, and the fact is filtered on
    its own day-key range first so a month-partitioned fact prunes files.
    """
    year = _as_date(as_of).year - 1
    calendar = dim_date.where(F.col("the_year") == year).select("sk_date", "the_month_name", "the_year")
    lines = only_active(fact_orders, active_only).where(
        F.col("order_date").between(year * 10000 + 101, year * 10000 + 1231)
    )
    joined = lines.join(F.broadcast(calendar), lines["order_date"] == calendar["sk_date"])
    return joined.groupBy("the_month_name", "the_year").agg(
        revenue().alias("sales_value"), F.count_distinct("order_id").alias("no_orders")
    )


def visits_with_country(fact_webvisits: DataFrame, dim_customer: DataFrame) -> DataFrame:
    customers = dim_customer.select("sk_customer", "customer_id", "country", text_key("country").alias("country_key"))
    return fact_webvisits.join(customers, "sk_customer")


def visits_by_country(fact_webvisits: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Visits, visiting customers and visit days per customer country key."""
    return visits_with_country(fact_webvisits, dim_customer).groupBy("country_key").agg(
        F.min("country").alias("country"),
        F.sum("no_visits").cast("long").alias("visits"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("visit_date").alias("days"),
    )


def top_country(fact_webvisits: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """The one country group with the most visits: ``(country_key, country, visits)``."""
    per_country = visits_with_country(fact_webvisits, dim_customer).groupBy("country_key").agg(
        F.min("country").alias("country"), F.sum("no_visits").cast("long").alias("visits")
    )
    return per_country.orderBy(F.desc("visits"), F.asc_nulls_last("country_key")).limit(1)


def top_products(lines: DataFrame, k: int) -> DataFrame:
    """The ``k`` products with the greatest ordered quantity, suppliers merged."""
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("qty_ordered"))
    return ranked(per_product, [F.desc_nulls_last("qty_ordered"), F.asc("product_id")], k)


def top_products_in_top_country(
    fact_orders: DataFrame,
    fact_webvisits: DataFrame,
    dim_customer: DataFrame,
    k: int = 100,
    active_only: bool = False,
) -> DataFrame:
    """Best sellers among customers of the country with the most visits.

    The top country is one row, so it is broadcast; an equality join on its
    key finds nothing when the top group is the NULL country.
    """
    top = top_country(fact_webvisits, dim_customer).select("country_key")
    customers = dim_customer.select("sk_customer", text_key("country").alias("country_key")).join(
        F.broadcast(top), "country_key", "left_semi"
    )
    lines = only_active(fact_orders, active_only).join(customers, "sk_customer", "left_semi")
    return top_products(lines, k)


def top_devices(fact_webvisits: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` devices with the most visits; NULL device is one group."""
    per_device = fact_webvisits.groupBy("device").agg(F.sum("no_visits").cast("long").alias("visits"))
    return ranked(per_device, [F.desc("visits"), F.asc_nulls_last("device")], k)


def monthly_sales_history(fact_orders: DataFrame) -> DataFrame:
    """Revenue, orders, lines and inactive lines per month of the stored order day."""
    month = fact_orders.select(
        (F.col("order_date") / 10000).cast("int").alias("order_year"),
        ((F.col("order_date") / 100) % 100).cast("int").alias("order_month"),
        "order_id", "quantity", "unit_price", "order_status",
    )
    return month.groupBy("order_year", "order_month").agg(
        revenue().alias("sales_value"),
        F.count_distinct("order_id").alias("no_orders"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("order_status") == "Inactive").alias("inactive_lines"),
    )


def approx_distinct(column: str, lg_config_k: int = 14) -> Column:
    """Estimated distinct count from a DataSketches HLL sketch.

    The sketch keeps exact coupons while a group is small and switches to
    HLL registers (about 0.8% relative error at ``lg_config_k=14``) as it
    grows; sketches are mergeable, so partial aggregation is bounded per
    group.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_config_k)).cast("double")


def approx_distinct_orders_by_month(fact_orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Monthly revenue with an HLL-sketch estimate of distinct orders."""
    month = fact_orders.select(
        (F.col("order_date") / 10000).cast("int").alias("order_year"),
        ((F.col("order_date") / 100) % 100).cast("int").alias("order_month"),
        "order_id", "quantity", "unit_price",
    )
    return month.groupBy("order_year", "order_month").agg(
        revenue().alias("sales_value"),
        approx_distinct("order_id", lg_config_k).alias("no_orders"),
    )


def approx_order_value_quantiles(
    fact_orders: DataFrame, quantiles: tuple = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of order value per order year.

    An order's value sums its priced lines; its year is that of its least
    stored order day over all lines, priced or not.  ``percentile_approx`` keeps a bounded sketch per year,
    so a year with many orders never gathers them in one task.
    """
    orders = (
        fact_orders.groupBy("order_id")
        .agg(revenue().alias("order_value"), F.min("order_date").alias("first_day"))
        .where("order_value is not null")
        .select((F.col("first_day") / 10000).cast("int").alias("order_year"), "order_value")
    )
    per_year = orders.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("order_value", list(quantiles), accuracy).alias("_values"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return per_year.select(
        "order_year", "orders", F.arrays_zip(qs.alias("q"), F.col("_values").alias("v")).alias("_pairs")
    ).select(
        "order_year",
        F.explode("_pairs").alias("_p"),
        "orders",
    ).select(
        "order_year",
        F.col("_p.q").alias("q"),
        "orders",
        F.col("_p.v").cast(REVENUE_TYPE).alias("order_value"),
    )


def top_products_per_country(fact_orders: DataFrame, dim_customer: DataFrame, k: int = 10) -> DataFrame:
    """Per customer country, the ``k`` products ordered in the greatest quantity.

    Quantities are summed per (country, product) first, so the ranking window
    runs over one row per product and country, not over order lines.
    """
    customers = dim_customer.select("sk_customer", text_key("country").alias("country_key")).where(
        F.col("country_key").isNotNull()
    )
    per_product = (
        fact_orders.join(customers, "sk_customer")
        .groupBy("country_key", "product_id")
        .agg(F.sum("quantity").cast("long").alias("qty_ordered"))
    )
    order = Window.partitionBy("country_key").orderBy(F.desc_nulls_last("qty_ordered"), F.asc("product_id"))
    return (
        per_product.withColumn("rank_no", F.row_number().over(order).cast("int"))
        .where(F.col("rank_no") <= k)
        .select("country_key", "rank_no", "product_id", "qty_ordered")
    )


def sales_by_supplier(fact_orders: DataFrame) -> DataFrame:
    """Revenue, quantity, orders and products per supplier."""
    return fact_orders.groupBy("supplier_cuit").agg(
        revenue().alias("sales_value"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.count_distinct("order_id").alias("no_orders"),
        F.count_distinct("product_id").alias("products"),
    )


def sales_by_buyer_company(fact_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue, orders and customers per buying company (the customer's company)."""
    customers = dim_customer.select("sk_customer", "cuit")
    return (
        fact_orders.join(customers, "sk_customer")
        .groupBy("cuit")
        .agg(
            revenue().alias("sales_value"),
            F.count_distinct("order_id").alias("no_orders"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def customer_sales_summary(fact_orders: DataFrame) -> DataFrame:
    """Orders, lines, revenue, first and last order day per customer id."""
    return fact_orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        revenue().alias("sales_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct(F.when(F.col("order_status") == "Active", F.col("order_id"))).alias("active_orders"),
    )


def top_customers_by_revenue(fact_orders: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customer ids with the greatest revenue."""
    per_customer = fact_orders.groupBy("customer_id").agg(
        revenue().alias("sales_value"), F.count_distinct("order_id").alias("no_orders")
    ).where(F.col("sales_value").isNotNull())
    ranked_rows = ranked(per_customer, [F.desc("sales_value"), F.asc("customer_id")], k)
    return ranked_rows.select("rank_no", "customer_id", "sales_value", "no_orders")


def top_products_overall(fact_orders: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` products ordered in the greatest quantity over all customers."""
    return top_products(fact_orders, k)


def customer_monthly_activity(
    fact_orders: DataFrame, fact_webvisits: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Visits next to orders and revenue per customer id and month.

    Both facts are aggregated per (customer id, month) before they meet, so
    the full outer join is between two already small tables.
    """
    visits = (
        fact_webvisits.join(dim_customer.select("sk_customer", "customer_id"), "sk_customer")
        .groupBy("customer_id", (F.col("visit_date") / 100).cast("int").alias("activity_month"))
        .agg(F.sum("no_visits").cast("long").alias("visits"))
    )
    orders = fact_orders.groupBy(
        "customer_id", (F.col("order_date") / 100).cast("int").alias("activity_month")
    ).agg(F.count_distinct("order_id").alias("orders"), revenue().alias("sales_value"))
    both = visits.join(orders, ["customer_id", "activity_month"], "full_outer")
    return both.select(
        "customer_id",
        "activity_month",
        F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.col("sales_value").cast(REVENUE_TYPE).alias("sales_value"),
    )


def visitors_without_orders(
    fact_webvisits: DataFrame, fact_orders: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Customer ids with visits but no order line: a follow-up list for sales."""
    customers = dim_customer.select("sk_customer", "customer_id")
    visits = fact_webvisits.join(customers, "sk_customer").groupBy("customer_id").agg(
        F.sum("no_visits").cast("long").alias("visits"),
        F.count_distinct("visit_date").alias("days"),
        F.max("visit_date").alias("last_visit_date"),
    )
    no_orders = visits.join(fact_orders.select("customer_id"), "customer_id", "left_anti")
    names = dim_customer.groupBy("customer_id").agg(F.min("username").alias("username"))
    return no_orders.join(names, "customer_id", "left").select(
        "customer_id", "username", "visits", "days", "last_visit_date"
    )


def daily_visits_by_device(fact_webvisits: DataFrame) -> DataFrame:
    """Visits per UTC day and device; NULL device is one group."""
    return fact_webvisits.groupBy("visit_date", "device").agg(F.sum("no_visits").cast("long").alias("visits"))


def dropped_late_visits(recounted: DataFrame, incremental: DataFrame) -> DataFrame:
    """Per visit day, hits the incremental visit load dropped as late.

    Both facts are summed per (customer, day) first; a customer-day lost
    hits when its incremental total is below the recount.
    """
    full = recounted.groupBy("visit_date", "sk_customer").agg(F.sum("no_visits").alias("counted"))
    loaded = incremental.groupBy("visit_date", "sk_customer").agg(F.sum("no_visits").alias("loaded"))
    per_pair = full.join(loaded, ["visit_date", "sk_customer"], "left").select(
        "visit_date", "sk_customer", "counted", F.coalesce("loaded", F.lit(0)).alias("loaded")
    )
    return per_pair.groupBy("visit_date").agg(
        F.sum("counted").cast("long").alias("counted"),
        F.sum("loaded").cast("long").alias("loaded"),
        (F.sum("counted") - F.sum("loaded")).cast("long").alias("dropped"),
        F.count_if(F.col("loaded") < F.col("counted")).alias("customer_days"),
    )


def lead_conversion_by_campaign(dim_marketinglead: DataFrame) -> DataFrame:
    """Leads, distinct people, converted leads and conversion rate per campaign."""
    person = F.struct(
        text_key("full_name").alias("n"), text_key("document").alias("d"), F.col("birth_date").alias("b")
    )
    # count(DISTINCT struct) counts a struct with NULL fields, so NULL parts compare equal.
    return dim_marketinglead.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_distinct(person).alias("people"),
        F.count_if(F.col("converted_user")).alias("converted"),
    ).select(
        "campaign", "leads", "people", "converted",
        (F.col("converted") / F.col("leads")).cast("double").alias("conversion_rate"),
    )


def sales_by_lead_campaign(dim_marketinglead: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Revenue from customers each campaign converted.

    A customer reached by two campaigns counts in both, and each of their
    order lines counts once per campaign.
    """
    reached = (
        dim_marketinglead.where(F.col("converted_user") & F.col("sk_customer").isNotNull())
        .select("campaign", "sk_customer")
        .distinct()
    )
    lines = fact_orders.select("sk_customer", "order_id", "quantity", "unit_price")
    return (
        reached.join(lines, "sk_customer", "left")
        .groupBy("campaign")
        .agg(
            F.count_distinct("sk_customer").alias("customers"),
            F.count_distinct(F.when(F.col("order_id").isNotNull(), F.col("sk_customer"))).alias("buyers"),
            revenue().alias("sales_value"),
            F.count_distinct("order_id").alias("no_orders"),
        )
    )


def order_month(day_key: str = "order_date") -> Column:
    """The yyyyMM month of a yyyyMMdd day key."""
    return F.floor(F.col(day_key) / 100).cast("int")


def sales_by_campaign_month(dim_marketinglead: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Revenue of the customers each campaign converted, per month of their orders.

    Shows how long a campaign keeps paying off.  A customer reached by two
    campaigns counts in both.  Order lines are summed per customer, month and
    order before they meet the campaigns.
    """
    reached = (
        dim_marketinglead.where(F.col("converted_user") & F.col("sk_customer").isNotNull())
        .select("campaign", "sk_customer")
        .distinct()
    )
    orders = fact_orders.groupBy("sk_customer", order_month().alias("order_month"), "order_id").agg(
        revenue().alias("value")
    )
    return reached.join(orders, "sk_customer").groupBy("campaign", "order_month").agg(
        F.count_distinct("sk_customer").alias("buyers"),
        F.count_distinct("order_id").alias("no_orders"),
        F.sum("value").cast(REVENUE_TYPE).alias("sales_value"),
    )


def customer_retention(fact_orders: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again later, and for how much.

    Lines become one row per customer and month first, so the window that
    finds a customer's first month sees months, not lines.  Lines without an
    order day belong to no month and are left out.
    """
    months = (
        fact_orders.where(F.col("order_date").isNotNull())
        .groupBy("customer_id", order_month().alias("month"))
        .agg(revenue().alias("value"))
    )
    first = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))

    def number(month: str) -> Column:
        return F.floor(F.col(month) / 100) * 12 + F.col(month) % 100

    later = (number("month") - number("cohort_month")).cast("int")
    per_month = first.groupBy("cohort_month", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("value").cast(REVENUE_TYPE).alias("sales_value")
    )
    # Every customer of a cohort buys in its first month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return per_month.withColumn("cohort_size", size).select(
        "cohort_month", "months_later", "cohort_size", "buyers",
        (F.col("buyers") / F.col("cohort_size")).alias("retention"), "sales_value",
    )


def products_bought_together(fact_orders: DataFrame) -> DataFrame:
    """Pairs of products held by the same order, and their lift over chance.

    Repeated lines of a product count once per order.  Lift is the share of
    orders with both products over the share expected if they were
    independent.
    """
    baskets = materialize(fact_orders.select("order_id", "product_id").distinct(), "baskets")
    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    left = baskets.select("order_id", F.col("product_id").alias("product_a"))
    right = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        left.join(right, "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_both"))
    )
    all_orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    counted = pairs.join(held.toDF("product_a", "orders_a"), "product_a").join(
        held.toDF("product_b", "orders_b"), "product_b"
    )
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return counted.select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b",
        (F.col("orders_both") * F.lit(float(all_orders)) / chance).alias("lift"),
    )


def visit_to_order_lag(fact_webvisits: DataFrame, fact_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per visiting customer: first visit day, first order day on or after it, days between.

    Both facts are reduced per customer id before they meet (first visit;
    order days per customer), so no order line meets a visit row.
    ``first_order_after`` and ``lag_days`` are NULL when no order followed.
    """
    first_visit = (
        fact_webvisits.join(dim_customer.select("sk_customer", "customer_id"), "sk_customer")
        .groupBy("customer_id")
        .agg(F.min("visit_date").alias("first_visit_date"))
    )
    order_days = fact_orders.select("customer_id", "order_date").distinct()
    later = first_visit.join(order_days, "customer_id", "left").where(
        F.col("order_date").isNull() | (F.col("order_date") >= F.col("first_visit_date"))
    )
    per_customer = later.groupBy("customer_id", "first_visit_date").agg(
        F.min("order_date").alias("first_order_after")
    )
    # Customers whose every order came before the first visit.
    per_customer = first_visit.join(per_customer.drop("first_visit_date"), "customer_id", "left")
    return per_customer.select(
        "customer_id",
        "first_visit_date",
        "first_order_after",
        F.datediff(date_key_to_date("first_order_after"), date_key_to_date("first_visit_date")).alias("lag_days"),
    )
