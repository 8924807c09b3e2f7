"""A warehouse that outlives its session, refreshed from a lead sheet and text logs.

All names, documents and log lines are made up for the tests.
"""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from starloom import schemas
from starloom.plans import facts, months, reports
from starloom.plans.dimensions import build_dim_date
from starloom.plans.refresh import Inputs, _joins_in_place, refresh_in_runs, refresh_warehouse
from starloom.plans.setup import Namespaces, write_calendar
from starloom.plans.versions import open_warehouse, read_version
from test_setup_and_sources import _write_sources

NAMES = ("standing_source", "standing_staging", "standing_dw")
HIT = '10.0.0.{n} - ana [{day}/Nov/2025:10:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "M ({device}; L)"\n'

READ_AGAIN = """
import sys
from pyspark.sql import SparkSession
from starloom.plans.setup import Namespaces
from starloom.plans.versions import open_warehouse
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
ns = Namespaces(*sys.argv[2:])
open_warehouse(spark, sys.argv[1], ns)
for table in ("fact_orders", "fact_webvisits", "dim_customer"):
    for row in spark.table(f"{ns.warehouse}.{table}").collect():
        print("ROW", table, row[0])
print("ROW devices", spark.table(f"{ns.warehouse}.most_popular_devices").first()["device"])
"""


@pytest.fixture(scope="module")
def standing(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("standing")
    _write_sources(spark, str(folder / "tables"), extra_line=True)
    (folder / "sheets").mkdir()
    (folder / "sheets/leads.csv").write_text(
        "FirstName,LastName,fullname,Document,BirthDate,campaign\nAna,,Ana,D10,01/02/1980,Spring\nBo,,Bo,D11,01/02/1981,Spring,one,too many\n"
    )
    (folder / "logs").mkdir()
    (folder / "logs/access-20251101-web00.log").write_text(HIT.format(n=1, day="01", device="X11") + "garbage\n" + HIT.format(n=2, day="01", device="d" * 81))
    inputs = Inputs(str(folder / "tables"), str(folder / "sheets"), str(folder / "logs"))
    ns = Namespaces(*NAMES)
    runs = refresh_in_runs(spark, inputs, str(folder / "root"), ["2021-01-10", "2021-01-11", "2021-01-11"], ns).collect()
    return folder, inputs, ns, {(r["run_no"], r["table_name"]): r for r in runs}


def test_each_run_is_accounted_for(spark, standing):
    folder, _, ns, runs = standing
    assert [runs[n, "fact_orders"]["inserted"] for n in (1, 2, 3)] == [1, 1, 0]
    assert [runs[n, "fact_orders"]["rows_after"] for n in (1, 2, 3)] == [1, 2, 2]
    assert [runs[n, "fact_webvisits"]["quarantined"] for n in (1, 2, 3)] == [1, 0, 0]
    assert all(r["changed"] == 0 for r in runs.values()) and all(r["inserted"] == 0 for (n, _), r in runs.items() if n == 3)
    assert spark.table(f"{ns.warehouse}.fact_webvisits").first()["device"] == "X11"
    reasons = {r["reject_reason"] for r in spark.read.parquet(f"{folder}/root/quarantine/access_log").collect()}
    assert reasons == {"malformed line", "text too wide"}
    lead = spark.read.parquet(f"{folder}/root/quarantine/marketing_leads").first()
    assert lead["reject_reason"] == "malformed row" and lead["malformed"].endswith("too many")


def test_another_process_finds_the_tables(spark, standing):
    folder, _, ns, _ = standing
    env = os.environ | {"PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    command = [sys.executable, "-c", READ_AGAIN, f"{folder}/root", *NAMES]
    found = subprocess.run(command, env=env, capture_output=True, text=True, cwd=folder, timeout=300).stdout
    rows = {line for line in found.splitlines() if line.startswith("ROW")}
    here = {f"ROW {t} {r[0]}" for t in ("fact_orders", "fact_webvisits", "dim_customer") for r in spark.table(f"{ns.warehouse}.{t}").collect()}
    assert rows == here | {"ROW devices X11"}


def test_files_and_tables_give_the_same_warehouse(spark, standing):
    folder, _, ns, _ = standing
    other = Namespaces("tables_source", "tables_staging", "tables_dw")
    refresh_warehouse(spark, str(folder / "tables"), f"{folder}/root_tables", ns=other)
    for table in ("dim_companies", "dim_customer", "dim_products", "dim_marketinglead", "fact_orders", "fact_webvisits"):
        columns = schemas.WAREHOUSE[table].fieldNames()[1:]
        left, right = (spark.table(f"{n.warehouse}.{table}").select(columns) for n in (ns, other))
        assert left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty(), table


def test_monthly_sales_of_any_date_read_one_year(spark, standing):
    folder, _, ns, _ = standing
    open_warehouse(spark, f"{folder}/root", ns)
    write_calendar(spark, build_dim_date(spark), ns)
    found = spark.sql("SELECT * FROM sales_by_month(DATE'2022-06-30')")
    expected = reports.sales_by_month(spark.table(f"{ns.warehouse}.fact_orders"), build_dim_date(spark), "2022-06-30")
    assert found.collect() == expected.collect() != []
    scan = next(line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "fact_orders" in line)
    assert "fact_month" in scan.split("PartitionFilters: [")[1].split("]")[0]


def test_order_loads_do_not_shuffle_the_stored_fact(spark, standing):
    folder, inputs, ns, _ = standing
    stored = months.tracked(spark.table(f"{ns.warehouse}.fact_orders"), schemas.FACT_ORDERS.fieldNames())
    source = {n: spark.read.parquet(f"{inputs.source_dir}/{n}.parquet") for n in ("order_headers", "order_lines")}
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with _joins_in_place(spark):
            customers, products = (spark.table(f"{ns.warehouse}.{t}") for t in ("dim_customer", "dim_products"))
            loaded = facts.load_fact_orders(stored, source["order_headers"], source["order_lines"], products, customers)
            plan = loaded._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    scans = [i for i, line in enumerate(plan) if "FileScan" in line and ".fact_orders" in line]
    assert scans and any("SortMergeJoin" in line for line in plan)
    for i in scans:
        depth = len(plan[i]) - len(plan[i].lstrip(" :+-"))
        for line in reversed(plan[:i]):
            indent = len(line) - len(line.lstrip(" :+-"))
            if indent < depth:
                assert "Exchange" not in line
                depth = indent


def test_months_without_changes_keep_their_files(spark, standing):
    folder, inputs, ns, _ = standing
    before = read_version(spark, f"{folder}/root")
    lines = spark.read.parquet(f"{inputs.source_dir}/order_lines.parquet")
    headers = spark.read.parquet(f"{inputs.source_dir}/order_headers.parquet")
    # A new order in another month.
    (headers.unionByName(headers.limit(1).withColumns({"order_id": F.lit(2).cast("long"), "order_date": F.lit("05/03/2017"), "extract_date": F.lit("2021-01-12").cast("date")}))
     .unionByName(headers.where("extract_date = '2021-01-11'").withColumn("extract_date", F.lit("2021-01-12").cast("date"))).write.parquet(f"{folder}/more/order_headers.parquet"))
    (lines.unionByName(lines.limit(1).withColumns({"order_id": F.lit(2).cast("long"), "order_line_id": F.lit(21).cast("long"), "extract_date": F.lit("2021-01-12").cast("date")}))
     .write.parquet(f"{folder}/more/order_lines.parquet"))
    for name in ("companies", "customers", "products", "marketing_leads", "access_log"):
        spark.read.parquet(f"{inputs.source_dir}/{name}.parquet").write.parquet(f"{folder}/more/{name}.parquet")
    refresh_warehouse(spark, Inputs(f"{folder}/more", inputs.lead_sheets, inputs.log_folder), f"{folder}/root", ns=ns)
    after = read_version(spark, f"{folder}/root")
    assert after.facts["fact_orders"].keys() - before.facts["fact_orders"].keys() == {202203}
    assert before.facts["fact_orders"].items() <= after.facts["fact_orders"].items()
    assert before.facts["fact_webvisits"] == after.facts["fact_webvisits"]
    assert spark.table(f"{ns.warehouse}.fact_orders").count() == 3
