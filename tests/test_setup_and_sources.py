"""Sources (CSV sheets, text logs), warehouse setup and the publishing refresh.

File contents below are made up for the tests.
"""

import os
import uuid

import pytest

from starloom import schemas
from starloom.plans.dimensions import build_dim_date
from starloom.plans.refresh import refresh_warehouse
from starloom.plans.setup import Namespaces, setup_warehouse
from starloom.plans.staging import parse_access_log, render_log_lines
from starloom.sources.files import read_leads_csv, read_log_lines, read_lookup_csv, write_log_lines


def test_lead_csv_with_byte_order_mark(spark, scratch):
    path = os.path.join(scratch, "leads.csv")
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write("FirstName,LastName,fullname,Document,BirthDate,campaign\n")
        f.write("Renée,O'Neil,Renée O'Neil,DN1,1/2/1980,Spring\n")
        f.write("Ana,,Ana,,,Fall\n")
    rows = read_leads_csv(spark, path).collect()
    assert rows[0]["first_name"] == "Renée" and rows[0]["last_name"] == "O'Neil"
    assert rows[1]["last_name"] is None and rows[1]["birth_date"] is None
    assert read_leads_csv(spark, path).columns == ["first_name", "last_name", "full_name", "document", "birth_date", "campaign"]


def test_latin1_lookup(spark, scratch):
    path = os.path.join(scratch, "status.csv")
    with open(path, "w", encoding="latin-1") as f:
        f.write("status,status_description,status_type\n200,OK,success\n418,Théière,client_error\n")
    rows = read_lookup_csv(spark, path, schemas.HTTP_STATUS).collect()
    assert [(r["status"], r["status_description"]) for r in rows] == [(200, "OK"), (418, "Théière")]


def test_log_folder_round_trip(spark, scratch, data_dir):
    source = spark.read.parquet(f"{data_dir}/sf0.001/access_log.parquet")
    folder = os.path.join(scratch, "logs")
    write_log_lines(source, folder, lines_per_part=500)  # several part files per log file
    back = read_log_lines(spark, folder)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, source.select("file_name", "line_no", "line").collect()))
    rendered = render_log_lines(parse_access_log(source))
    again = parse_access_log(rendered)
    cols = ["file_name", "line_no", "host", "remote_user", "received_at", "request", "status", "bytes", "user_agent"]
    assert sorted(map(tuple, again.select(cols).collect())) == sorted(map(tuple, parse_access_log(source).select(cols).collect()))


def _namespaces():
    tag = uuid.uuid4().hex[:8]
    return Namespaces(source=f"t_src_{tag}", staging=f"t_stg_{tag}", warehouse=f"t_dw_{tag}")


def test_setup_is_safe_to_repeat(spark, scratch):
    ns = _namespaces()
    calendar = build_dim_date(spark)
    for _ in range(2):
        setup_warehouse(spark, scratch, calendar, ns)
    assert spark.table(f"{ns.warehouse}.dim_date").count() == 10957
    assert spark.table(f"{ns.warehouse}.fact_orders").count() == 0
    tables = {r.tableName for r in spark.sql(f"SHOW TABLES IN {ns.warehouse}").collect()}
    assert {"dim_date", "fact_orders", "fact_webvisits", "sales_by_month_last_year",
            "most_popular_devices", "top_products_in_top_country"} <= tables
    assert spark.table(f"{ns.warehouse}.most_popular_devices").count() == 0
    assert {r.tableName for r in spark.sql(f"SHOW TABLES IN {ns.staging}").collect() if not r.isTemporary} == {"stg_marketinglead", "stg_weblogs"}


def _write_sources(spark, folder, extra_line=False, extra_log=()):
    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    from datetime import date
    from decimal import Decimal

    put("companies", [(1, "Acme", "Supplier"), (2, "Buyer", "Customer")], schemas.COMPANIES)
    put("customers", [(10, "Ana", "1/2/1980", "D10", 2, "Chile", "ana")], schemas.CUSTOMERS)
    put("products", [(100, "Lamp", 1, Decimal("5.00"), "M", "01/01/2015", "31/12/9999")], schemas.PRODUCTS)
    headers = [(1, 10, "10/01/2016", "10/01/2016", date(2021, 1, 10)), (1, 10, "10/01/2016", "10/01/2016", date(2021, 1, 11))]
    lines = [(11, 1, 100, 2, Decimal("5.00"), "10/01/2016", 1, date(2021, 1, 10)),
             (11, 1, 100, 2, Decimal("5.00"), "10/01/2016", 1, date(2021, 1, 11))]
    if extra_line:
        lines.append((12, 1, 100, 1, Decimal("5.00"), "10/01/2016", 1, date(2021, 1, 11)))
    put("order_headers", headers, schemas.ORDER_HEADERS)
    put("order_lines", lines, schemas.ORDER_LINES)
    put("marketing_leads", [("Ana", None, "Ana", "D10", "01/02/1980", "Spring")], schemas.MARKETING_LEADS)
    log = '10.0.0.1 - ana [01/Nov/2025:10:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "M (X11; L)"'
    put("access_log", [("access-20251101-web00.log", 1, log), *extra_log], schemas.ACCESS_LOG)
    put("http_status", [(200, "OK", "success")], schemas.HTTP_STATUS)


def test_refresh_publishes_clean_runs_and_reruns_change_nothing(spark, scratch):
    ns = _namespaces()
    src = os.path.join(scratch, "src")
    _write_sources(spark, src)
    root = os.path.join(scratch, "wh")
    setup_warehouse(spark, root, build_dim_date(spark), ns)
    first = refresh_warehouse(spark, src, root, ns=ns)
    assert all(r["published"] for r in first.collect())
    snapshot = {t: sorted(map(tuple, spark.table(f"{ns.warehouse}.{t}").collect()))
                for t in ["dim_companies", "dim_customer", "fact_orders", "fact_webvisits", "dim_marketinglead"]}
    refresh_warehouse(spark, src, root, ns=ns).collect()
    for t, rows in snapshot.items():
        assert sorted(map(tuple, spark.table(f"{ns.warehouse}.{t}").collect())) == rows, t

    _write_sources(spark, src, extra_line=True)
    refresh_warehouse(spark, src, root, ns=ns).collect()
    assert spark.table(f"{ns.warehouse}.fact_orders").count() == 2
    assert spark.table(f"{ns.warehouse}.most_popular_devices").first()["device"] == "X11"


def test_refresh_quarantines_rows_that_are_too_wide(spark, scratch):
    ns = _namespaces()
    src = os.path.join(scratch, "src")
    _write_sources(spark, src)
    # A customer whose name is longer than its declared width.
    long_name = spark.createDataFrame([(10, "A" * 81, "1/2/1980", "D10", 2, "Chile", "ana")], schemas.CUSTOMERS)
    long_name.write.mode("overwrite").parquet(f"{src}/customers.parquet")
    root = os.path.join(scratch, "wh")
    setup_warehouse(spark, root, build_dim_date(spark), ns)
    summary = {r["table_name"]: r for r in refresh_warehouse(spark, src, root, ns=ns).collect()}
    assert summary["dim_customer"]["quarantined"] == 1
    assert all(r["published"] for r in summary.values())
    assert spark.table(f"{ns.warehouse}.dim_customer").count() == 0
    assert spark.read.parquet(f"{root}/quarantine/customers").count() == 1


def test_refresh_refuses_to_publish_with_violations(spark, scratch):
    ns = _namespaces()
    src = os.path.join(scratch, "src")
    _write_sources(spark, src)
    root = os.path.join(scratch, "wh")
    setup_warehouse(spark, root, build_dim_date(spark), ns)
    # Two stored companies share a surrogate key.
    twice = spark.createDataFrame([(1, 901, "A", "Supplier"), (1, 902, "B", "Supplier")], schemas.DIM_COMPANIES)
    twice.write.insertInto(f"{ns.warehouse}.dim_companies")
    summary = {r["table_name"]: r for r in refresh_warehouse(spark, src, root, ns=ns).collect()}
    assert summary["dim_companies"]["violations"] >= 1
    assert not any(r["published"] for r in summary.values())
    assert spark.table(f"{ns.warehouse}.dim_customer").count() == 0


def test_line_numbers_survive_split_files(spark, scratch):
    folder = os.path.join(scratch, "big")
    os.makedirs(folder)
    # Made-up lines; each file is far larger than the split size set below.
    for f in range(2):
        with open(os.path.join(folder, f"access-2025110{f + 1}-web00.log"), "w") as out:
            out.write("\n".join(f"file {f} line {i + 1} " + "x" * (i % 50) for i in range(20000)) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = read_log_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 10
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 40000
    for r in rows:
        f = int(r["file_name"][14]) - 1
        assert r["line"].startswith(f"file {f} line {r['line_no']} ")


def test_refresh_options(spark, scratch):
    ns = _namespaces()
    src = os.path.join(scratch, "src")
    _write_sources(spark, src)
    root = os.path.join(scratch, "wh")
    setup_warehouse(spark, root, build_dim_date(spark), ns)
    refresh_warehouse(spark, src, root, ns=ns, late="recount").collect()
    first = spark.table(f"{ns.warehouse}.fact_webvisits").collect()
    # A made-up late hit for the loaded customer-day arrives in the next day's file.
    late = '10.0.0.1 - ana [01/Nov/2025:23:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "M (X11; L)"'
    src = os.path.join(scratch, "src_next")
    _write_sources(spark, src, extra_log=[("access-20251102-web00.log", 1, late)])
    refresh_warehouse(spark, src, root, ns=ns, late="recount").collect()
    second = spark.table(f"{ns.warehouse}.fact_webvisits").collect()
    assert [r["no_visits"] for r in first] == [1] and [r["no_visits"] for r in second] == [2]
    assert second[0]["sk_webvisit"] == first[0]["sk_webvisit"]

    bad = spark.createDataFrame([("x.log", 1, "garbage")], schemas.ACCESS_LOG)
    bad.write.mode("append").parquet(f"{src}/access_log.parquet")
    with pytest.raises(ValueError):
        refresh_warehouse(spark, src, root, ns=ns, on_error="raise")
