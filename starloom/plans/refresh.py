"""The daily refresh: stage, load dimensions, load facts, check, publish.

A refresh reads the published warehouse, computes what changes from the
sources, writes that to new folders, checks it, and only then replaces the
version file that names the folders of all tables (see
:mod:`starloom.plans.versions`).  Readers never see a half-written refresh, a
failed check leaves the published tables as they are, and months of facts
without a new or changed row keep their files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.weblog import device_of
from starloom.operators.keys import materialize, max_key
from starloom.operators.quality import rows_too_wide, rows_with_null
from starloom.plans import dimensions as dims
from starloom.plans import facts, months
from starloom.plans.audits import warehouse_quality_report
from starloom.plans.setup import Namespaces
from starloom.plans.staging import STAGED_LEAD_COLUMNS, classify_leads, classify_log_lines
from starloom.plans.versions import Version, open_warehouse, register, write_version
from starloom.sources.files import list_files, log_file_name, read_leads_csv, read_log_lines
from starloom.sources.tables import read_source_table

DIMENSIONS = ["dim_companies", "dim_customer", "dim_products", "dim_marketinglead"]
MONTHLY = {fact.name: fact for fact in (months.FACT_ORDERS, months.FACT_WEBVISITS)}
LOADED_TABLES = [*DIMENSIONS, *MONTHLY]


@dataclass(frozen=True)
class Inputs:
    """Where a refresh reads from.

    ``source_dir`` holds Parquet tables.  With ``lead_sheets`` (CSV files) or
    ``log_folder`` (rotated text logs), leads or log lines come from there.
    Files that an earlier refresh has staged are not read again.
    """

    source_dir: str
    lead_sheets: str | None = None
    log_folder: str | None = None


@contextmanager
def _joins_in_place(spark: SparkSession) -> Iterator[None]:
    """Let joins on more columns than the order id use a fact bucketed by that alone."""
    key = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def too_wide(df: DataFrame) -> Column:
    """Whether a text of the row exceeds its declared width in the warehouse."""
    known = [(c, n) for c, n in schemas.WAREHOUSE_WIDTHS.items() if c in df.columns]
    return reduce(lambda a, b: a | b, [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in known], F.lit(False))


def judge_lines(raw: DataFrame) -> DataFrame:
    """Parsed log lines with their reject reason and whether a text is too wide.

    Accepted lines go on as hits; what only the quarantine needs, such as the
    raw text, is NULL for them.
    """
    lines = classify_log_lines(raw).withColumnRenamed("host", "remote_host").withColumn("device", device_of("user_agent"))
    reason = F.when(~F.col("valid"), F.lit("malformed line"))
    lines = lines.withColumns({"reject_reason": reason, "too_wide": too_wide(lines)})
    bad = F.col("too_wide") | F.col("reject_reason").isNotNull()
    kept = [*schemas.STG_WEBLOGS.fieldNames(), "valid", "reject_reason", "too_wide"]
    return lines.select([F.col(c) if c in kept else F.when(bad, F.col(c)).alias(c) for c in lines.columns])


def _unstaged(spark: SparkSession, names: DataFrame, version: Version | None) -> DataFrame:
    """The rows of ``names`` whose ``file_name`` no published refresh has staged."""
    if not version or not version.staged:
        return names
    staged = spark.read.parquet(*[f"{folder}/files" for folder in version.staged])
    return names.join(staged, "file_name", "left_anti")


def _new_leads(spark: SparkSession, inputs: Inputs, version: Version | None) -> tuple[DataFrame | None, DataFrame | None]:
    """Lead rows not staged before (None without new sheets), and the names of their sheets."""
    if inputs.lead_sheets is None:
        return read_source_table(spark, inputs.source_dir, "marketing_leads"), None
    names = _unstaged(spark, list_files(spark, inputs.lead_sheets).select(F.col("path").alias("file_name")), version)
    paths = [r["file_name"] for r in names.collect()]
    return (read_leads_csv(spark, paths, malformed=True) if paths else None), names


def _new_lines(spark: SparkSession, inputs: Inputs, version: Version | None) -> tuple[DataFrame, DataFrame]:
    """Log lines of files not staged before, and the names of these files."""
    if inputs.log_folder is None:
        lines = read_source_table(spark, inputs.source_dir, "access_log")
        names = materialize(_unstaged(spark, lines.select("file_name").distinct(), version), "new_log_files")
        # The names alone tell whether there is any line to read.
        return lines.where("false") if names.isEmpty() else _unstaged(spark, lines, version), names
    files = list_files(spark, inputs.log_folder).select("path", log_file_name(F.col("path")).alias("file_name"))
    new = _unstaged(spark, files, version)
    paths = [r["path"] for r in new.collect()]
    lines = read_log_lines(spark, paths) if paths else read_source_table(spark, inputs.source_dir, "access_log").where("false")
    return lines, new.select("file_name").distinct()


def _current(spark: SparkSession, ns: Namespaces, name: str) -> DataFrame | None:
    """The published table as a load takes it, None while it is empty (a first load)."""
    table = spark.table(f"{ns.warehouse}.{name}")
    if max_key(table, schemas.SURROGATE_KEYS[name]) == 0:
        return None
    return months.tracked(table, schemas.WAREHOUSE[name].fieldNames())


def _measured_write(name: str, rows: DataFrame, path: str) -> dict[str, int]:
    """Write a dimension; counts and checks are taken while it is written, not by reading it again."""
    columns = schemas.WAREHOUSE[name].fieldNames()
    rows = rows if months.is_tracked(rows) else months.untracked(rows)
    seen = Observation(f"{name} written")
    rows.observe(
        seen,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(months.is_new()).alias("inserted"),
        F.count_if(months.is_changed(columns)).alias("changed"),
        rows_with_null(rows, schemas.WAREHOUSE_REQUIRED.get(name, [])).alias("not_null"),
        rows_too_wide(rows.select(columns), schemas.WAREHOUSE_WIDTHS).alias("width"),
    ).select(columns).write.parquet(path)
    return seen.get


def refresh_warehouse(
    spark: SparkSession,
    inputs: Inputs | str,
    root: str,
    extract_date=None,
    ns: Namespaces = Namespaces(),
    detect: str = "header",
    pick: str = "all",
    year_shift: int = 5,
    late: str = "drop",
    on_error: str = "reject",
) -> DataFrame:
    """Run one daily refresh of the warehouse below ``root``.

    Leads and log lines are staged once.  Rows that staging rejects, and source
    rows with a text (or a derived device) wider than its column in the
    warehouse, are appended to ``<root>/quarantine`` with their reason and the
    run, and load nowhere; with ``on_error='raise'`` the former stop the refresh
    before anything is written.  Orders come from the extract of
    ``extract_date`` (default: the latest).  Visits: ``late='drop'`` adds
    customer-days not loaded before and drops later hits for loaded ones;
    ``late='recount'`` recounts every hit staged so far, keeping the stored
    keys.

    Returns one row per loaded table: the rows it holds, those inserted and
    changed, source rows ``rejected`` by staging and ``quarantined`` as too
    wide, violations found before publishing, and whether it was published.
    """
    if late not in ("drop", "recount"):
        raise ValueError(f"late must be 'drop' or 'recount', not {late!r}")
    if on_error not in ("reject", "raise"):
        raise ValueError(f"on_error must be 'reject' or 'raise', not {on_error!r}")
    inputs = Inputs(inputs) if isinstance(inputs, str) else inputs
    root = root.rstrip("/")
    version = open_warehouse(spark, root, ns)
    run = uuid.uuid4().hex
    folder = f"{root}/runs/{run}"
    src = {n: read_source_table(spark, inputs.source_dir, n) for n in ("companies", "customers", "products", "order_headers", "order_lines")}
    if extract_date is None:
        extract_date = src["order_headers"].agg(F.max("extract_date")).first()[0]

    # Staging: each input row is read and judged once; all else reads the judged copies.
    raw_leads, sheets = _new_leads(spark, inputs, version)
    raw_lines, log_files = _new_lines(spark, inputs, version)
    judged = {}
    if raw_leads is not None:
        leads = classify_leads(raw_leads)
        judged["marketing_leads"] = materialize(leads.withColumn("too_wide", too_wide(leads)), "judged_leads")
    judged["access_log"] = materialize(judge_lines(raw_lines), "judged_lines")
    if on_error == "raise" and any(rows.where("reject_reason is not null").limit(1).count() for rows in judged.values()):
        raise ValueError("rejected lead rows or malformed log lines; nothing was written")
    for name in ("companies", "customers", "products"):
        wide = too_wide(src[name])
        judged[name] = src[name].where(wide).withColumns({"reject_reason": F.lit(None).cast("string"), "too_wide": F.lit(True)})
        src[name] = src[name].where(~wide)

    rejected, quarantined = {}, {}
    targets = {"marketing_leads": "dim_marketinglead", "access_log": "fact_webvisits", "companies": "dim_companies", "customers": "dim_customer", "products": "dim_products"}
    for name, rows in judged.items():
        bad = rows.where("too_wide or reject_reason is not null")
        seen = Observation(f"{name} quarantined")
        bad.observe(
            seen,
            F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
            F.count_if(F.col("reject_reason").isNull()).alias("quarantined"),
        ).withColumns(
            {"reject_reason": F.coalesce("reject_reason", F.lit("text too wide")), "run_id": F.lit(run)}
        ).drop("too_wide", "valid").write.mode("append").parquet(f"{root}/quarantine/{name}")
        rejected[targets[name]], quarantined[targets[name]] = seen.get["rejected"], seen.get["quarantined"]

    accepted = F.col("reject_reason").isNull() & ~F.col("too_wide")
    hits = judged["access_log"].where(accepted).select(schemas.STG_WEBLOGS.fieldNames())
    hits.write.parquet(f"{folder}/hits")
    names = log_files if sheets is None else log_files.unionByName(sheets)
    names.write.parquet(f"{folder}/files")
    spark.sql(f"ALTER TABLE {ns.staging}.stg_weblogs SET LOCATION '{folder}/hits'")
    staged_leads = None
    if "marketing_leads" in judged:
        judged["marketing_leads"].where(accepted).select(STAGED_LEAD_COLUMNS).write.parquet(f"{folder}/leads")
        spark.sql(f"ALTER TABLE {ns.staging}.stg_marketinglead SET LOCATION '{folder}/leads'")
        staged_leads = spark.read.schema(schemas.STG_MARKETINGLEAD).parquet(f"{folder}/leads")
    staged = [*(version.staged if version else []), folder]
    # A recount needs the hits of all runs, a plain load only the new ones.
    read_hits = spark.read.schema(schemas.STG_WEBLOGS)
    staged_hits = read_hits.parquet(*[f"{f}/hits" for f in (staged if late == "recount" else [folder])])

    # Dimensions.
    measured: dict[str, dict[str, int]] = {}
    new: dict[str, DataFrame] = {}

    def write_dimension(name: str, rows: DataFrame) -> DataFrame:
        measured[name] = _measured_write(name, rows, f"{folder}/{name}")
        new[name] = spark.read.schema(schemas.WAREHOUSE[name]).parquet(f"{folder}/{name}")
        return new[name]

    companies = write_dimension("dim_companies", dims.load_dim_companies(_current(spark, ns, "dim_companies"), src["companies"]))
    customers = write_dimension("dim_customer", dims.load_dim_customer(_current(spark, ns, "dim_customer"), src["customers"], companies))
    products = write_dimension("dim_products", dims.load_dim_products(_current(spark, ns, "dim_products"), src["products"], companies))
    stored_leads = _current(spark, ns, "dim_marketinglead")
    if staged_leads is None:
        staged_leads = spark.createDataFrame([], schemas.STG_MARKETINGLEAD)
    write_dimension("dim_marketinglead", dims.load_dim_marketinglead(stored_leads, staged_leads, customers))

    # Facts: only months with new or changed rows are written.
    buckets = version.order_buckets if version else spark.sparkContext.defaultParallelism
    of_day = F.col("extract_date") == F.lit(extract_date)
    stored = {name: _current(spark, ns, name) for name in MONTHLY}
    load_visits = facts.load_fact_webvisits if late == "drop" else facts.recount_fact_webvisits
    new_months: dict[str, dict[int, str]] = {}
    with _joins_in_place(spark):
        loaded = {
            "fact_orders": facts.load_fact_orders(
                stored["fact_orders"], src["order_headers"].where(of_day), src["order_lines"].where(of_day), products, customers,
                detect=detect, pick=pick, year_shift=year_shift,
            ),
            "fact_webvisits": load_visits(stored["fact_webvisits"], staged_hits, customers),
        }
        for name, fact in MONTHLY.items():
            table = spark.table(f"{ns.warehouse}.{name}")
            before = table if stored[name] is not None else None
            new_months[name], counts = months.store_load(spark, fact, before, loaded[name], f"{root}/facts/{name}", run, buckets)
            written = months.read_months(spark, fact, f"{root}/facts/{name}", new_months[name])
            new[name] = table.where("false") if written is None else written
            inserted, changed = (sum(c[i] for c in counts.values()) for i in (0, 1))
            measured[name] = {"rows": table.count() + inserted, "inserted": inserted, "changed": changed}

    # Months that stay were checked when they were written.
    report = materialize(warehouse_quality_report(new, measured), "quality_report")
    report.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{root}/quality_reports")
    violations = {r["table_name"]: r["v"] for r in report.groupBy("table_name").agg(F.sum("violations").alias("v")).collect()}
    publish = sum(violations.values()) == 0
    if publish:
        old = version or Version(run)
        version = replace(
            old, run=run, extract_date=str(extract_date), order_buckets=buckets, staged=staged,
            dimensions={name: f"{folder}/{name}" for name in DIMENSIONS},
            facts={name: {**old.facts.get(name, {}), **new_months[name]} for name in MONTHLY},
        )
        write_version(spark, root, version)
        register(spark, version, ns)
    rows = [
        (name, measured[name]["rows"], measured[name]["inserted"], measured[name]["changed"], rejected.get(name, 0),
         quarantined.get(name, 0), int(violations[name]), publish)
        for name in LOADED_TABLES
    ]
    counts = ["rows", "inserted", "changed", "rejected", "quarantined", "violations"]
    return spark.createDataFrame(rows, f"table_name string, {', '.join(f'{c} bigint' for c in counts)}, published boolean")


def refresh_in_runs(spark: SparkSession, inputs: Inputs, root: str, extracts: list[str], ns: Namespaces = Namespaces()) -> DataFrame:
    """Refresh once for each order extract, in the given order, and account for what each run did.

    Returns a row per run and table: rows inserted, stored rows changed, source
    rows set aside as too wide and the size of the table after the run.
    """
    runs = None
    for number, day in enumerate(extracts, 1):
        summary = refresh_warehouse(spark, inputs, root, extract_date=day, ns=ns).select(
            F.lit(number).alias("run_no"), "table_name", "inserted", "changed", "quarantined", F.col("rows").alias("rows_after")
        )
        runs = summary if runs is None else runs.unionByName(summary)
    return runs
