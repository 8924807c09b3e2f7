"""Physical plans: no Python UDFs, no cartesian products, filters reach the scans."""

import pytest

from starloom import jobs

REPORTS = [
    "sales_by_month_last_year", "most_popular_devices", "top_country", "visits_by_country",
    "top_products_in_top_country", "monthly_sales_history", "top_products_per_country", "sales_by_supplier",
    "sales_by_buyer_company", "customer_sales_summary", "top_customers_by_revenue", "top_products_overall",
    "customer_monthly_activity", "visitors_without_orders", "daily_visits_by_device", "dropped_late_visits",
    "lead_conversion_by_campaign", "sales_by_lead_campaign", "hits_by_status_class", "traffic_by_hour",
    "error_hits_by_day", "unattributed_hits_by_day", "device_of_user_agent", "log_file_audit",
    "source_not_null_violations", "source_length_violations", "duplicate_source_keys", "orphan_references",
    "date_text_audit", "customer_name_variants", "multi_supplier_products", "warehouse_quality_report",
    "detect_deleted_orders", "order_line_changes", "approx_distinct_orders_by_month",
    "approx_order_value_quantiles", "approx_daily_unique_hosts", "stage_weblogs", "parse_access_log",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_monthly_report_prunes_the_fact_scan(spark, data_dir):
    df = jobs.sales_by_month_last_year(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,20250101)" in plan
    assert "BroadcastHashJoin" in plan


def test_log_filters_do_not_rerun_the_pattern(spark, data_dir):
    from starloom.plans.staging import stage_weblogs
    from starloom.sources.tables import read_source_table

    staged, rejected = stage_weblogs(read_source_table(spark, f"{data_dir}/sf0.001", "access_log"))
    for df in (staged, rejected):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
        assert filters and not any("regexp" in f or "RLIKE" in f for f in filters)


def test_order_update_does_not_shuffle_the_fact(spark, data_dir):
    from pyspark.sql import functions as F

    from starloom.operators.maintenance import soft_delete
    from starloom.plans import facts
    from starloom.plans.warehouse import warehouse

    w = warehouse(spark, f"{data_dir}/sf0.001")
    first, second = w.extract_dates()[:2]
    fact = w.fact_orders_after([first])
    headers = w.source("order_headers").where(F.col("extract_date") == F.lit(second))
    lines = w.source("order_lines").where(F.col("extract_date") == F.lit(second))
    candidates = facts.order_line_candidates(headers, lines, w.dim_products, facts.customer_lookup(w.dim_customer))
    for detect in ("header", "values"):
        updated = facts.update_order_lines(soft_delete(fact, headers, "order_id"), candidates, detect)
        plan = updated._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(sk_order_line" not in plan
        assert "BroadcastHashJoin" in plan
