"""Incremental loads over two runs, on small tables built here.

All names, documents and ids below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom import jobs, schemas
from starloom.operators.keys import assign_surrogate_keys
from starloom.plans import dimensions as dims
from starloom.plans import facts
from starloom.plans.staging import stage_leads, stage_weblogs

COMPANIES = "cuit bigint, company_name string, company_type string"
CUSTOMERS = "customer_id bigint, full_name string, birth_date string, document string, cuit bigint, country string, username string"
PRODUCTS = "product_id bigint, product_name string, cuit bigint, unit_price decimal(26,2), size string, valid_from string, valid_to string"
HEADERS = "order_id bigint, customer_id bigint, order_date string, last_edited_when string"
LINES = ("order_line_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(26,2), "
         "last_edited_when string, supplier_cuit bigint")


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_surrogate_keys_are_dense_and_independent_of_partitioning(spark):
    base = spark.range(1000).select((F.col("id") * 7 % 1000).alias("v"))
    for parts in (1, 3, 16):
        keyed = assign_surrogate_keys(base.repartition(parts), "k", 41)
        rows = keyed.collect()
        assert sorted(r["k"] for r in rows) == list(range(42, 1042))
        assert sorted(r["v"] for r in rows) == list(range(1000))


def test_an_empty_batch_gets_no_keys(spark):
    assert assign_surrogate_keys(spark.range(0).toDF("v"), "k", 5, ["v"]).collect() == []


def test_ordered_keys_do_not_depend_on_partitioning(spark):
    base = spark.range(500).select((F.col("id") * 37 % 500).alias("v"), (F.col("id") % 7).alias("w"))
    seen = []
    for parts in (1, 4, 13):
        keyed = assign_surrogate_keys(base.repartition(parts), "k", 0, [F.col("w"), F.col("v")])
        seen.append(sorted((r["k"], r["w"], r["v"]) for r in keyed.collect()))
    assert seen[0] == seen[1] == seen[2]
    assert [(w, v) for _, w, v in seen[0]] == sorted((w, v) for _, w, v in seen[0])


def test_dimension_loads_over_two_runs(spark):
    companies = _df(spark, [(1, "Acme", "Supplier"), (2, "Buyer SA", "Customer"), (2, "Buyer SA", "Customer")], COMPANIES)
    dim_c = dims.load_dim_companies(None, companies)
    assert dim_c.count() == 3  # repeated source rows each load
    keys = [r["sk_company"] for r in dim_c.collect()]
    assert len(set(keys)) == 3 and min(keys) > 0

    renamed = _df(spark, [(1, "Acme Renamed", "Supplier"), (3, "New Co", "Customer")], COMPANIES)
    dim_c2 = dims.load_dim_companies(dim_c, renamed)
    got = {(r["cuit"], r["company_name"]) for r in dim_c2.collect()}
    assert (1, "Acme") in got and (1, "Acme Renamed") not in got and (3, "New Co") in got
    assert dims.load_dim_companies(dim_c2, renamed).count() == dim_c2.count()  # rerun adds nothing
    before = {r["cuit"]: r["sk_company"] for r in dim_c.collect() if r["cuit"] == 1}
    after = {r["cuit"]: r["sk_company"] for r in dim_c2.collect() if r["cuit"] == 1}
    assert before == after

    single = _df(spark, [(1, "Acme", "Supplier"), (2, "Buyer SA", "Customer")], COMPANIES)
    dim_single = dims.load_dim_companies(None, single)
    people = _df(spark, [
        (10, "Ana O'Neil", "1/2/1980", "D10", 2, "Chile", "ana"),
        (11, "Luis Paz", "03/04/1975", "D11", 9, "Peru", "luis"),  # company 9 not loaded yet
    ], CUSTOMERS)
    dim_p = dims.load_dim_customer(None, people, dim_single)
    assert {r["customer_id"] for r in dim_p.collect()} == {10}
    assert dim_p.where("customer_id = 10").first()["full_name"] == "Ana O'Neil"
    assert dim_p.first()["birth_date"] == dt.date(1980, 2, 1)

    later = _df(spark, [
        (10, "ANA O'NEIL  ", "01/02/1980", "d10", 2, "Chile", "ana"),  # case and trailing spaces only
        (10, "Ana Pérez", "1/2/1980", "D10", 2, "Chile", "ana"),       # a real rename
        (11, "Luis Paz", "03/04/1975", "D11", 9, "Peru", "luis"),
    ], CUSTOMERS)
    companies_later = dims.load_dim_companies(dim_single, _df(spark, [(9, "Late Co", "Customer")], COMPANIES))
    dim_p2 = dims.load_dim_customer(dim_p, later, companies_later)
    names = sorted(r["full_name"] for r in dim_p2.collect())
    assert names == ["Ana O'Neil", "Ana Pérez", "Luis Paz"]


P = Decimal("5.00")


def _dims(spark):
    companies = dims.load_dim_companies(None, _df(spark, [(1, "Acme", "Supplier"), (2, "Buyer", "Customer")], COMPANIES))
    customers = dims.load_dim_customer(
        None, _df(spark, [(10, "Ana", "1/2/1980", "D10", 2, "Chile", "ana")], CUSTOMERS), companies
    )
    products = dims.load_dim_products(
        None, _df(spark, [(100, "Lamp", 1, Decimal("5.00"), "M", "01/01/2015", "31/12/9999")], PRODUCTS), companies
    )
    return companies, customers, products


def _run(spark, fact, headers, lines, products, customers, detect="header"):
    out = facts.load_fact_orders(
        fact, _df(spark, headers, HEADERS), _df(spark, lines, LINES), products, customers, detect=detect
    )
    return spark.createDataFrame(out.collect(), schemas.FACT_ORDERS)


def test_products_keep_open_ended_dates(spark):
    _, _, products = _dims(spark)
    row = products.first()
    assert (row["valid_from"], row["valid_to"], row["supplier_cuit"]) == (20150101, 99991231, 1)


def test_order_fact_two_runs(spark):
    _, customers, products = _dims(spark)
    h1 = [(1, 10, "10/01/2016", "10/01/2016"), (2, 10, "29/02/2016", "01/03/2016"), (3, 10, "05/05/2017", None),
          (4, 10, "06/06/2017", "06/06/2017")]
    l1 = [(11, 1, 100, 2, P, "12/01/2016", 1), (12, 1, 100, 3, P, None, 1), (21, 2, 100, 1, P, "01/03/2016", 1),
          (31, 3, 100, 4, P, "07/05/2017", 1), (41, 4, 100, 1, P, "06/06/2017", 1),
          (42, 4, 100, 1, P, "06/06/2017", None)]  # a NULL supplier never matches
    fact1 = _run(spark, None, h1, l1, products, customers)
    rows = {r["order_line_id"]: r for r in fact1.collect()}
    assert set(rows) == {11, 12, 21, 31, 41}
    assert rows[11]["last_edited_when"] == 20210112 and rows[12]["last_edited_when"] == 20210110
    assert rows[21]["order_date"] == 20210228  # 29 February moves to the 28th
    assert rows[31]["last_edited_when"] is None  # NULL header edit date
    assert all(r["order_status"] == "Active" for r in rows.values())

    # Second extract: order 2 vanished; order 1's header moves on and both lines change;
    # order 4 changes a line under the same header date; line 31 is gone but its order stays.
    h2 = [(1, 10, "10/01/2016", "11/01/2021"), (3, 10, "05/05/2017", None), (4, 10, "06/06/2017", "06/06/2017")]
    l2 = [(11, 1, 100, 7, P, "11/01/2021", 1), (12, 1, 100, 8, P, "11/01/2021", 1),
          (41, 4, 100, 9, P, "06/06/2017", 1)]
    fact2 = {r["order_line_id"]: r for r in _run(spark, fact1, h2, l2, products, customers).collect()}
    assert fact2[21]["order_status"] == "Inactive"
    assert fact2[31]["order_status"] == "Active"
    assert (fact2[11]["quantity"], fact2[12]["quantity"]) == (7, 8)
    assert fact2[11]["last_edited_when"] == 20260111
    assert fact2[41]["quantity"] == 1  # missed: the header date did not move
    assert fact2[11]["sk_order_line"] == rows[11]["sk_order_line"]

    by_values = {r["order_line_id"]: r for r in _run(spark, fact1, h2, l2, products, customers, "values").collect()}
    assert by_values[41]["quantity"] == 9  # caught by comparing values

    rerun = _run(spark, spark.createDataFrame(list(fact2.values()), schemas.FACT_ORDERS), h2, l2, products, customers)
    assert sorted(map(tuple, rerun.collect())) == sorted(map(tuple, fact2.values()))


def test_leads_convert_on_a_later_run(spark):
    companies, customers, _ = _dims(spark)
    raw = _df(spark, [
        ("Ana", None, "Ana", "D10", "01/02/1980", "Spring"),
        ("Mia", "O'Hara", "Mia O'Hara", "L1", "02/02/1990", "Spring"),
        ("Mia", "O'Hara", "Mia O'Hara", "L1", "02/02/1990", "Spring"),     # repeated in one file
        ("  ", "X", "X", "L2", "01/01/1990", "Spring"),                     # no first name
        ("Bo", "Y", "Bo Y", "L3", "31/02/1988", "Spring"),                  # not a real date
        ("Cy", "", "Cy", "L4", "", "Fall"),                                 # blank cells
    ], schemas.MARKETING_LEADS)
    staged, rejected = stage_leads(raw)
    assert staged.count() == 4 and rejected.count() == 2
    assert staged.where("first_name = 'Cy'").first()["last_name"] is None
    leads = dims.load_dim_marketinglead(None, staged, customers)
    got = {(r["full_name"], r["converted_user"]) for r in leads.collect()}
    assert ("Ana", True) in got and ("Mia O'Hara", False) in got
    assert leads.where("full_name = \"Mia O'Hara\"").count() == 2

    # Mia becomes a customer; her lead also shows up in another campaign.
    new_customers = dims.load_dim_customer(
        customers, _df(spark, [(12, "mia o'hara ", "2/2/1990", "l1", 2, "Chile", "mia")], CUSTOMERS), companies
    )
    again = _df(spark, [("Mia", "O'Hara", "Mia O'Hara", "L1", "02/02/1990", "Autumn")], schemas.MARKETING_LEADS)
    leads2 = dims.load_dim_marketinglead(leads, stage_leads(again)[0], new_customers)
    assert leads2.count() == leads.count()
    mia = leads2.where("full_name = \"Mia O'Hara\"").collect()
    assert all(r["converted_user"] for r in mia)
    assert {r["sk_prospective_customer"] for r in mia} == {
        r["sk_prospective_customer"] for r in leads.where("full_name = \"Mia O'Hara\"").collect()
    }


# Log lines are made up for the test.
def _log(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _hit(user, hour, host="10.0.0.1", agent="M (X11; L)"):
    return f'{host} - {user} [01/Nov/2025:{hour:02d}:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "{agent}"'


def test_visits_drop_late_hits_and_recount(spark):
    _, customers, _ = _dims(spark)
    first = [("access-20251101-web00.log", 1, _hit("ana", 1)), ("access-20251101-web00.log", 2, _hit("ANA", 2)),
             ("access-20251101-web00.log", 3, _hit("-", 3)), ("access-20251101-web00.log", 4, _hit("ghost", 4))]
    late = [("access-20251102-web00.log", 1, _hit("ana", 23, host="10.0.0.2"))]
    hits1, _ = stage_weblogs(_log(spark, first))
    fact1 = facts.load_fact_webvisits(None, hits1, customers)
    rows = fact1.collect()
    assert [(r["username"], r["visit_date"], r["device"], r["no_visits"]) for r in rows] == [("ana", 20251101, "X11", 2)]

    hits_all, _ = stage_weblogs(_log(spark, first + late))
    fact2 = facts.load_fact_webvisits(fact1, hits_all, customers)
    assert fact2.count() == 1  # the late hit of a loaded customer-day is dropped
    in_one_pass = facts.load_fact_webvisits(None, hits_all, customers)
    assert in_one_pass.count() == 1

    recount = facts.recount_fact_webvisits(fact1, hits_all, customers).collect()
    assert sorted(r["no_visits"] for r in recount) == [1, 2]
    kept = [r for r in recount if r["remote_host"] == "10.0.0.1"][0]
    assert kept["sk_webvisit"] == rows[0]["sk_webvisit"]


def test_cascades(spark):
    from starloom.operators.maintenance import cascade_delete, cascade_rekey

    fact = spark.createDataFrame([(1, 10, 100), (2, 11, 100), (3, 12, 101), (4, None, 102)],
                                 "sk bigint, sk_customer bigint, sk_product bigint")
    deleted = spark.createDataFrame([(11,), (11,)], "sk_customer bigint")
    kept = cascade_delete(fact, deleted, "sk_customer")
    assert sorted(r["sk"] for r in kept.collect()) == [1, 3, 4]
    mapping = spark.createDataFrame([(10, 12)], "sk_customer bigint, new_key bigint")
    moved = {r["sk"]: r["sk_customer"] for r in cascade_rekey(fact, mapping, "sk_customer").collect()}
    assert moved == {1: 12, 2: 11, 3: 12, 4: None}


def test_refreshes_build_on_each_other(spark, data_dir):
    source_dir = f"{data_dir}/sf0.001"
    first = jobs.refresh_warehouse(spark, source_dir).collect()
    assert all(r.published and r.violations == 0 for r in first)
    again = jobs.refresh_warehouse(spark, source_dir).collect()
    assert [(r.table_name, r.rows, r.published) for r in again] == [(r.table_name, r.rows, True) for r in first]
