"""Ready-to-run jobs: each takes a SparkSession and a folder of source tables.

Every job reads the Parquet source tables of ``source_dir`` (companies,
customers, products, order_headers, order_lines, marketing_leads,
access_log, http_status), builds what it needs of the warehouse with the
default load options and returns its result as a DataFrame.  Warehouse
tables are built once per folder and Spark application (see
:func:`starloom.plans.warehouse.warehouse`), so a session answering many
reports loads the warehouse once.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.config import apply_session_defaults, checkpoint_root
from starloom.operators.keys import assign_surrogate_keys, materialize
from starloom.plans import refresh
from starloom.plans.setup import Namespaces, days_outside_calendar, setup_warehouse, write_calendar
from starloom.plans.versions import open_warehouse
from starloom.plans import activity, audits, cascades, months, networks, reports, sessions, traffic
from starloom.plans import dimensions as dims
from starloom.plans import facts
from starloom.plans.dimensions import empty_table
from starloom.plans.warehouse import OrderLoadOptions, warehouse
from starloom.sources.files import write_log_lines
from starloom.sources.tables import read_source_table, read_sources

# Reporting date of the monthly sales reports: the year before it is reported.
DEFAULT_AS_OF = "2026-06-30"
# The two daily extracts that changes are looked for in.
PREVIOUS_EXTRACT, CURRENT_EXTRACT = "2021-01-10", "2021-01-11"


def _w(spark: SparkSession, source_dir: str):
    return warehouse(spark, source_dir)


# ------------------------------------------------------------------ staging


def stage_marketing_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted rows of the lead sheet, text kept, birth dates parsed.

    Writes the staging table and the quarantine of rejected rows (with
    their reason) below the warehouse folder and returns the staged rows.
    """
    w = _w(spark, source_dir)
    folder = f"{_warehouse_root(spark)}/staging-{uuid.uuid4().hex}"
    w.staged_leads.write.parquet(f"{folder}/stg_marketinglead")
    w.classified_leads.where(F.col("reject_reason").isNotNull()).write.parquet(f"{folder}/quarantine")
    return spark.read.schema(w.staged_leads.schema).parquet(f"{folder}/stg_marketinglead")


def stage_weblogs(spark: SparkSession, source_dir: str) -> DataFrame:
    """One staged hit per valid access-log line: host, user, UTC time, agent.

    Writes the staged hits table and the quarantine of malformed lines (file
    name, line number, raw line) below the warehouse folder and returns the
    staged hits.
    """
    w = _w(spark, source_dir)
    folder = f"{_warehouse_root(spark)}/staging-{uuid.uuid4().hex}"
    w.staged_hits.write.parquet(f"{folder}/stg_weblogs")
    w.classified_log.where(~F.col("valid")).select("file_name", "line_no", "line").write.parquet(
        f"{folder}/quarantine"
    )
    return spark.read.schema(w.staged_hits.schema).parquet(f"{folder}/stg_weblogs")


def parse_access_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine fields of every valid access-log line, typed."""
    return _w(spark, source_dir).parsed_log


def render_access_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed hits rendered back into combined-format lines, appended to a log folder."""
    from starloom.plans.staging import render_log_lines

    lines = render_log_lines(_w(spark, source_dir).parsed_log)
    write_log_lines(lines, f"{_warehouse_root(spark)}/rendered-logs-{uuid.uuid4().hex}")
    return lines


# --------------------------------------------------------------- dimensions


def _warehouse_root(spark: SparkSession) -> str:
    """Folder of the catalog warehouse, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/starloom-warehouse"


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set up the warehouse and return the default calendar (2010-01-01 to 2039-12-31).

    Creates the namespaces and empty tables where absent, writes the
    calendar, records order and log days the calendar misses in the
    ``calendar_gaps`` table and registers the report views.  Safe to repeat.
    """
    w = _w(spark, source_dir)
    ns = Namespaces()
    setup_warehouse(spark, _warehouse_root(spark), w.dim_date, ns)
    gaps = days_outside_calendar(w.dim_date, w.source("order_headers"), w.staged_hits)
    gaps.write.mode("overwrite").saveAsTable(f"{ns.warehouse}.calendar_gaps")
    return spark.table(f"{ns.warehouse}.dim_date")


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily refreshes into the lasting warehouse of a source folder.

    Runs once for each order extract not older than the last one loaded, in
    date order, so each day extends the one before and a repeat changes
    nothing.  Returns the last run's rows, quarantined source rows, violations
    and publish flag per table.
    """
    w = _w(spark, source_dir)
    name = f"starloom_{hashlib.md5(source_dir.rstrip('/').encode()).hexdigest()[:8]}"
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"
    ns = Namespaces(source=f"{name}_source", staging=f"{name}_staging", warehouse=f"{name}_dw")
    version = open_warehouse(spark, root, ns)
    if spark.table(f"{ns.warehouse}.dim_date").isEmpty():
        write_calendar(spark, w.dim_date, ns)
    last = version.extract_date if version else None
    summary = None
    for day in w.extract_dates():
        if last is None or str(day) >= last:
            summary = refresh.refresh_warehouse(spark, source_dir, root, extract_date=day, ns=ns)
    return summary


def load_dim_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The company dimension after a first load."""
    return _w(spark, source_dir).dim_companies


def load_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension after a first load."""
    return _w(spark, source_dir).dim_customer


def load_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension after a first load."""
    return _w(spark, source_dir).dim_products


def load_dim_marketinglead(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lead dimension after a first load."""
    return _w(spark, source_dir).dim_marketinglead


def convert_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead conversion over a lead dimension loaded before any customer existed."""
    w = _w(spark, source_dir)
    leads = w.staged_leads.select(
        *w.staged_leads.columns, F.lit(None).cast("long").alias("sk_customer"),
        F.lit(False).alias("converted_user"),
    )
    stand_in = assign_surrogate_keys(leads, "sk_prospective_customer")
    converted = dims.convert_leads(stand_in, w.dim_customer)
    return converted.drop("sk_prospective_customer")


# -------------------------------------------------------------------- facts


def insert_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """First insert into an empty order fact from the latest extract only."""
    w = _w(spark, source_dir)
    latest = w.extract_dates()[-1]
    candidates = facts.order_line_candidates(
        w.source("order_headers").where(F.col("extract_date") == F.lit(latest)),
        w.source("order_lines").where(F.col("extract_date") == F.lit(latest)),
        w.dim_products,
        facts.customer_lookup(w.dim_customer),
    )
    return facts.insert_order_lines(None, candidates)


def load_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact after loading every extract in order."""
    return _w(spark, source_dir).fact_orders


def load_fact_orders_detect_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact when edits are detected by comparing the values."""
    return _w(spark, source_dir).fact_orders_with(OrderLoadOptions(detect="values"))


def load_fact_orders_pick_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact with each customer id resolved to its latest customer row."""
    return _w(spark, source_dir).fact_orders_with(OrderLoadOptions(pick="latest"))


def load_fact_webvisits(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visit fact of per-file loads, late hits of loaded customer-days dropped."""
    return _w(spark, source_dir).fact_webvisits


def load_fact_webvisits_recount(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visit fact recounted from every hit."""
    return _w(spark, source_dir).fact_webvisits_recount


def publish_facts_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store both facts by month and tell which months their latest load rewrote.

    The latest load of orders is that of the last extract, the latest of
    visits that of the last log file.
    """
    w = _w(spark, source_dir)
    *earlier, last = w.extract_dates()
    folder = f"{_warehouse_root(spark)}/facts-{uuid.uuid4().hex}"
    of_day = F.col("extract_date") == F.lit(last)

    def load_orders(fact: DataFrame | None) -> DataFrame:
        headers, lines = (w.source(name).where(of_day) for name in ("order_headers", "order_lines"))
        return facts.load_fact_orders(fact, headers, lines, w.dim_products, w.dim_customer)

    first_orders = w.fact_orders_after(earlier) if earlier else empty_table(spark, "fact_orders")
    orders = months.load_and_account(spark, months.FACT_ORDERS, first_orders, load_orders, f"{folder}/fact_orders")

    last_file = w.classified_log.agg(F.max("file_name")).first()[0]
    is_last = F.col("file_name") == F.lit(last_file)
    first_visits = facts.load_fact_webvisits(None, w.staged_hits.where(~is_last), w.dim_customer)
    visits = months.load_and_account(
        spark, months.FACT_WEBVISITS, first_visits,
        lambda fact: facts.load_fact_webvisits(fact, w.staged_hits.where(is_last), w.dim_customer), f"{folder}/fact_webvisits",
    )
    return orders.unionByName(visits)


def detect_deleted_orders(
    spark: SparkSession, source_dir: str, previous: str = PREVIOUS_EXTRACT, current: str = CURRENT_EXTRACT
) -> DataFrame:
    """Orders that vanished between two extracts."""
    w = _w(spark, source_dir)
    return audits.detect_deleted_orders(w.source("order_headers"), w.source("order_lines"), previous, current)


def order_line_changes(
    spark: SparkSession, source_dir: str, previous: str = PREVIOUS_EXTRACT, current: str = CURRENT_EXTRACT
) -> DataFrame:
    """Line ids inserted, deleted or updated between two extracts."""
    w = _w(spark, source_dir)
    return audits.order_line_changes(w.source("order_lines"), previous, current)


def unloaded_order_lines(spark: SparkSession, source_dir: str, extract: str = CURRENT_EXTRACT) -> DataFrame:
    """Order lines of an extract that never reach the order fact, and why."""
    w = _w(spark, source_dir)
    of_day = F.col("extract_date") == F.lit(extract).cast("date")
    return audits.unloaded_order_lines(
        w.source("order_headers").where(of_day), w.source("order_lines").where(of_day),
        w.source("customers"), w.source("products"), w.dim_customer, w.dim_products,
    )


# ------------------------------------------------------------------ reports


def _as_view(report: DataFrame, name: str) -> DataFrame:
    """Register a report as a view of the session."""
    report.createOrReplaceTempView(name)
    return report


def sales_by_month_last_year(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Revenue and distinct orders per month of the previous year, all lines."""
    w = _w(spark, source_dir)
    return _as_view(reports.sales_by_month(w.fact_orders, w.dim_date, as_of), "sales_by_month_last_year")


def sales_by_month_active_only(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Revenue and distinct orders per month of the previous year, Active lines."""
    w = _w(spark, source_dir)
    return reports.sales_by_month(w.fact_orders, w.dim_date, as_of, active_only=True)


def most_popular_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five devices with the most visits."""
    return _as_view(reports.top_devices(_w(spark, source_dir).fact_webvisits, 5), "most_popular_devices")


def top_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The country whose customers made the most visits."""
    w = _w(spark, source_dir)
    return reports.top_country(w.fact_webvisits, w.dim_customer).select("country", "visits")


def visits_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits, visiting customers and days per customer country."""
    w = _w(spark, source_dir)
    return reports.visits_by_country(w.fact_webvisits, w.dim_customer)


def top_products_in_top_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 best sellers in the most-visiting country."""
    w = _w(spark, source_dir)
    report = reports.top_products_in_top_country(w.fact_orders, w.fact_webvisits, w.dim_customer, 100)
    return _as_view(report, "top_products_in_top_country")


def top_products_in_top_country_active_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 best sellers in the most-visiting country, Active lines only."""
    w = _w(spark, source_dir)
    return reports.top_products_in_top_country(
        w.fact_orders, w.fact_webvisits, w.dim_customer, 100, active_only=True
    )


def monthly_sales_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders and lines per month of the whole history."""
    return reports.monthly_sales_history(_w(spark, source_dir).fact_orders)


def top_products_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best sellers of every customer country."""
    w = _w(spark, source_dir)
    return reports.top_products_per_country(w.fact_orders, w.dim_customer, 10)


def sales_by_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, quantity, orders and products per supplier."""
    return reports.sales_by_supplier(_w(spark, source_dir).fact_orders)


def sales_by_buyer_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders and customers per buying company."""
    w = _w(spark, source_dir)
    return reports.sales_by_buyer_company(w.fact_orders, w.dim_customer)


def customer_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, revenue and first and last order day per customer."""
    return reports.customer_sales_summary(_w(spark, source_dir).fact_orders)


def top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 customers with the greatest revenue."""
    return reports.top_customers_by_revenue(_w(spark, source_dir).fact_orders, 100)


def top_products_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 products ordered in the greatest quantity."""
    return reports.top_products_overall(_w(spark, source_dir).fact_orders, 100)


def customer_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits next to orders and revenue per customer and month."""
    w = _w(spark, source_dir)
    return reports.customer_monthly_activity(w.fact_orders, w.fact_webvisits_recount, w.dim_customer)


def visitors_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who visited but never ordered."""
    w = _w(spark, source_dir)
    return reports.visitors_without_orders(w.fact_webvisits_recount, w.fact_orders, w.dim_customer)


def daily_visits_by_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits per UTC day and device from the recounted visit fact."""
    return reports.daily_visits_by_device(_w(spark, source_dir).fact_webvisits_recount)


def dropped_late_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per visit day, hits the incremental visit load dropped as late."""
    w = _w(spark, source_dir)
    return reports.dropped_late_visits(w.fact_webvisits_recount, w.fact_webvisits)


def active_customers_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who visited or bought within the last day, week and 30 days, for each day with activity.

    Also stores each customer's latest days, from which later days go on.
    """
    w = _w(spark, source_dir)
    days = materialize(activity.activity_days(w.fact_webvisits_recount, w.fact_orders, w.dim_customer), "activity_days")
    activity.latest_days(days).write.parquet(f"{_warehouse_root(spark)}/latest-activity-{uuid.uuid4().hex}")
    return activity.active_customers(days)


def visit_to_order_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from each visiting customer's first web visit to their next order."""
    w = _w(spark, source_dir)
    return reports.visit_to_order_lag(w.fact_webvisits_recount, w.fact_orders, w.dim_customer)


def lead_conversion_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leads, people, conversions and conversion rate per campaign."""
    return reports.lead_conversion_by_campaign(_w(spark, source_dir).dim_marketinglead)


def sales_by_lead_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue from the customers each campaign converted."""
    w = _w(spark, source_dir)
    return reports.sales_by_lead_campaign(w.dim_marketinglead, w.fact_orders)


def sales_by_campaign_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of each campaign's converted customers, per order month."""
    w = _w(spark, source_dir)
    return reports.sales_by_campaign_month(w.dim_marketinglead, w.fact_orders)


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first-order month order again, by months later."""
    return reports.customer_retention(_w(spark, source_dir).fact_orders)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products in the same orders, with their lift over chance."""
    return reports.products_bought_together(_w(spark, source_dir).fact_orders)


def approx_distinct_orders_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with an estimated count of distinct orders."""
    return reports.approx_distinct_orders_by_month(_w(spark, source_dir).fact_orders)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per year."""
    return reports.approx_order_value_quantiles(_w(spark, source_dir).fact_orders)


# ------------------------------------------------------------------ traffic


def hits_by_status_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hits per HTTP status with its description, type and share."""
    return traffic.hits_by_status_class(_w(spark, source_dir).parsed_log, read_source_table(spark, source_dir, "http_status"))


def traffic_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hits, users and errors per UTC weekday and hour."""
    return traffic.traffic_by_hour(_w(spark, source_dir).parsed_log)


def error_hits_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client and server errors per UTC day."""
    return traffic.error_hits_by_day(_w(spark, source_dir).parsed_log, read_source_table(spark, source_dir, "http_status"))


def unattributed_hits_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hits per UTC day that no customer can be credited with."""
    return traffic.unattributed_hits_by_day(_w(spark, source_dir).parsed_log, read_source_table(spark, source_dir, "customers"))


def device_of_user_agent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct user agent with its device and hits."""
    return traffic.device_of_user_agent(_w(spark, source_dir).parsed_log)


def log_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, invalid, late and early lines and time span per log file."""
    return traffic.log_file_audit(_w(spark, source_dir).classified_log)


def approx_daily_unique_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hits and estimated distinct hosts and users per UTC day."""
    return traffic.approx_daily_unique_hosts(_w(spark, source_dir).parsed_log)


def approx_top_user_agents(spark: SparkSession, source_dir: str) -> DataFrame:
    """User agents with at least one percent of valid hits."""
    return traffic.approx_top_user_agents(_w(spark, source_dir).parsed_log, 0.01)


def web_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of every web visitor, ended by a pause of over 30 minutes."""
    return sessions.web_sessions(_w(spark, source_dir).parsed_log)


def host_country_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits from networks of another country than the customer's."""
    w = _w(spark, source_dir)
    lookup = read_source_table(spark, source_dir, "host_networks")
    return networks.host_country_mismatch(w.fact_webvisits, w.dim_customer, lookup)


# ------------------------------------------------------------------- audits


def _sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    apply_session_defaults(spark)
    return read_sources(spark, source_dir)


def source_not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of required source columns."""
    return audits.source_not_null_violations(_sources(spark, source_dir))


def source_length_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source text longer than its declared width."""
    return audits.source_length_violations(_sources(spark, source_dir), _w(spark, source_dir).parsed_log)


def duplicate_source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys held by several source rows, with their versions."""
    return audits.duplicate_source_keys(_sources(spark, source_dir))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows whose references find nothing."""
    return audits.orphan_references(_sources(spark, source_dir))


def date_text_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every day-first date text column."""
    return audits.date_text_audit(_sources(spark, source_dir))


def customer_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids recorded under several names."""
    return audits.customer_name_variants(read_source_table(spark, source_dir, "customers"))


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer records grouped into persons by shared id, document or username."""
    apply_session_defaults(spark)
    return audits.customer_identity_groups(read_source_table(spark, source_dir, "customers"))


def multi_supplier_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with several suppliers and their price range."""
    return audits.multi_supplier_products(read_source_table(spark, source_dir, "products"))


def cascade_rekey_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the versions of each customer and product, and carry the changed keys into both facts.

    Returns how many rows of each fact moved from which key to which.
    """
    w = _w(spark, source_dir)
    tables = cascades.Sales(w.dim_products, w.dim_customer, w.fact_orders, w.fact_webvisits)
    return cascades.merge_versions(tables)[1]


def lead_conversion_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion scores of unconverted leads, each from a model fitted on other people."""
    from starloom.plans.propensity import lead_conversion_propensity as fit_and_score

    return fit_and_score(_w(spark, source_dir).dim_marketinglead)


def warehouse_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key, NULL, width and reference violations of the loaded warehouse."""
    w = _w(spark, source_dir)
    names = ["dim_companies", "dim_customer", "dim_products", "dim_marketinglead", "fact_orders", "fact_webvisits"]
    return audits.warehouse_quality_report({n: getattr(w, n) for n in names})


# Every job of this module: public functions taking (spark, source_dir).
__all__ = [
    name for name, obj in list(globals().items())
    if callable(obj) and getattr(obj, "__module__", None) == __name__ and not name.startswith("_")
]
