"""Approximate reports against exact answers, and the propensity model on held-out leads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from starloom import jobs
from starloom.plans import propensity
from starloom.plans.reference_sql import (
    APPROX_DAILY_UNIQUE_HOSTS_EXACT_SQL,
    APPROX_DISTINCT_ORDERS_BY_MONTH_EXACT_SQL,
)
from starloom.plans.warehouse import warehouse

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_orders_within_five_percent(spark, data_dir, folder):
    source_dir = f"{data_dir}/{folder}"
    got = {(r[0], r[1]): r for r in jobs.approx_distinct_orders_by_month(spark, source_dir).collect()}
    _, exact = duckdb_rows(source_dir, APPROX_DISTINCT_ORDERS_BY_MONTH_EXACT_SQL)
    assert len(got) == len(exact)
    for year, month, sales, orders in exact:
        row = got[(year, month)]
        assert row["sales_value"] == sales
        assert abs(row["no_orders"] - orders) <= 0.05 * orders


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_unique_hosts_within_five_percent(spark, data_dir, folder):
    source_dir = f"{data_dir}/{folder}"
    got = {r["visit_day"]: r for r in jobs.approx_daily_unique_hosts(spark, source_dir).collect()}
    _, exact = duckdb_rows(source_dir, APPROX_DAILY_UNIQUE_HOSTS_EXACT_SQL)
    assert len(got) == len(exact)
    for day, hits, hosts, users in exact:
        row = got[day]
        assert row["hits"] == hits
        assert abs(row["unique_hosts"] - hosts) <= 0.05 * hosts
        assert abs(row["unique_users"] - users) <= 0.05 * users


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_are_order_values_of_the_right_rank(spark, data_dir, folder):
    source_dir = f"{data_dir}/{folder}"
    fact = warehouse(spark, source_dir).fact_orders
    values = (
        fact.groupBy("order_id")
        .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("v"), F.min("order_date").alias("d"))
        .where("v is not null")
        .select((F.col("d") / 10000).cast("int").alias("y"), "v")
        .collect()
    )
    by_year = {}
    for y, v in values:
        by_year.setdefault(y, []).append(v)
    rows = jobs.approx_order_value_quantiles(spark, source_dir).collect()
    assert len(rows) == 3 * len(by_year)
    for r in rows:
        ordered = sorted(by_year[r["order_year"]])
        assert r["orders"] == len(ordered)
        assert r["order_value"] in ordered
        n = len(ordered)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == r["order_value"]]
        target = r["q"] * n
        assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_user_agents(spark, data_dir, folder):
    source_dir = f"{data_dir}/{folder}"
    parsed = warehouse(spark, source_dir).parsed_log
    total = parsed.count()
    exact = {r[0]: r[1] for r in parsed.groupBy("user_agent").count().collect()}
    got = {r[0]: r[1] for r in jobs.approx_top_user_agents(spark, source_dir).collect()}
    for agent, n in exact.items():
        if n >= 0.01 * total:
            assert agent in got
        if n < 0.009 * total:
            assert agent not in got
    for agent, est in got.items():
        assert abs(est - exact[agent]) <= 0.001 * total


def test_propensity_ranks_leads_of_better_campaigns_higher(spark):
    # Made-up leads: four in five of one campaign convert, one in five of the other.
    rows = [
        (i, f"Person {i}", "Good" if i % 2 else "Poor", f"D{i}", dt.date(1980, 1, 1), "X", (i // 2) % 5 < (4 if i % 2 else 1))
        for i in range(600)
    ]
    leads = spark.createDataFrame(
        rows, "sk_prospective_customer long, full_name string, campaign string, document string, birth_date date, "
        "last_name string, converted_user boolean",
    )
    features = propensity.lead_features(leads)
    held_out = propensity.score(propensity.fit_propensity(features.where("fold = 0")), features.where("fold = 1")).collect()
    positives = [r["score"] for r in held_out if r["converted"]]
    negatives = [r["score"] for r in held_out if not r["converted"]]
    wins = sum((p > n) + 0.5 * (p == n) for p in positives for n in negatives)
    assert wins / (len(positives) * len(negatives)) > 0.7
    scored = propensity.lead_conversion_propensity(leads).collect()
    assert len(scored) == sum(not r[-1] for r in rows)
    assert min(r["score"] for r in scored if r["campaign"] == "Good") > max(r["score"] for r in scored if r["campaign"] == "Poor")
