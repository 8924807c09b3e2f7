"""The warehouse as one refresh over a folder of source tables.

:class:`WarehouseBuild` loads each table on first use, in dependency order
(companies before customers and products, customers before leads, orders
and visits), and materialises it to the shared checkpoint folder, so the
reports that read a table reuse one stored copy instead of recomputing its
lineage.  Order-fact variants are cached per option set and share the dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.config import apply_session_defaults
from starloom.operators.keys import materialize
from starloom.plans import dimensions as dims
from starloom.plans import facts
from starloom.plans.staging import STAGED_LEAD_COLUMNS, classify_leads, classify_log_lines, stage_weblogs
from starloom.schemas import SOURCES
from starloom.sources.tables import read_source_table

# Bytes of compressed source files for each shuffle partition; in memory they take some ten times as much.
SOURCE_BYTES_PER_PARTITION = 4 << 20


@dataclass(frozen=True)
class OrderLoadOptions:
    """Variants of the order-fact load.

    ``detect``: how edits are found ('header' or 'values').  ``pick``: which
    customer rows an order's customer id resolves to ('all' or 'latest').
    ``year_shift``: years added to order and edit dates.
    """

    detect: str = "header"
    pick: str = "all"
    year_shift: int = 5


class WarehouseBuild:
    """Staging, dimensions and facts built from one source folder."""

    def __init__(
        self, spark: SparkSession, source_dir: str, calendar_start: str = "2010-01-01", calendar_years: int = 30
    ):
        apply_session_defaults(spark)
        self.spark = spark
        self.source_dir = source_dir
        self.calendar_start = calendar_start
        self.calendar_years = calendar_years
        self._fact_orders: dict[tuple, DataFrame] = {}

    def source(self, name: str) -> DataFrame:
        return read_source_table(self.spark, self.source_dir, name)

    # ------------------------------------------------------------ staging

    @cached_property
    def classified_leads(self) -> DataFrame:
        """Every lead row, cleaned, with its reject reason (NULL when accepted)."""
        return classify_leads(self.source("marketing_leads"))

    @cached_property
    def staged_leads(self) -> DataFrame:
        return self.classified_leads.where(F.col("reject_reason").isNull()).select(STAGED_LEAD_COLUMNS)

    @cached_property
    def classified_log(self) -> DataFrame:
        """Every log line with its fields and validity; raw text kept for bad lines."""
        classified = classify_log_lines(self.source("access_log"))
        return materialize(classified.withColumn("line", F.when(~F.col("valid"), F.col("line"))))

    @cached_property
    def parsed_log(self) -> DataFrame:
        return self.classified_log.where("valid").drop("valid", "line")

    @cached_property
    def staged_hits(self) -> DataFrame:
        return self.parsed_log.select(
            "file_name", "line_no", F.col("host").alias("remote_host"), "remote_user", "received_at", "user_agent"
        )

    def hits_to_count(self) -> DataFrame:
        """The staged hits for a load that reads them once.

        They come straight from the log, as storing every parsed line costs more
        than parsing it, unless another table has stored them already.
        """
        if "classified_log" in vars(self):
            return self.staged_hits
        return stage_weblogs(self.source("access_log"))[0]

    # --------------------------------------------------------- dimensions

    @cached_property
    def dim_date(self) -> DataFrame:
        return materialize(dims.build_dim_date(self.spark, self.calendar_start, self.calendar_years))

    @cached_property
    def dim_companies(self) -> DataFrame:
        return dims.load_dim_companies(None, self.source("companies"))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dims.load_dim_customer(None, self.source("customers"), self.dim_companies)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dims.load_dim_products(None, self.source("products"), self.dim_companies)

    @cached_property
    def dim_marketinglead(self) -> DataFrame:
        return dims.load_dim_marketinglead(None, self.staged_leads, self.dim_customer)

    # -------------------------------------------------------------- facts

    def extract_dates(self) -> list:
        """Extract days present in the order system, oldest first (a few values)."""
        rows = self.source("order_headers").select("extract_date").distinct().collect()
        return sorted(r[0] for r in rows if r[0] is not None)

    def fact_orders_after(self, runs: list, options: OrderLoadOptions | None = None) -> DataFrame:
        """The order fact after loading the given extract days in order."""
        o = options or OrderLoadOptions()
        cache_key = (tuple(runs), o)
        if cache_key in self._fact_orders:
            return self._fact_orders[cache_key]
        fact = None
        headers, lines = self.source("order_headers"), self.source("order_lines")
        for day in runs:
            fact = materialize(
                facts.load_fact_orders(
                    fact,
                    headers.where(F.col("extract_date") == F.lit(day)),
                    lines.where(F.col("extract_date") == F.lit(day)),
                    self.dim_products,
                    self.dim_customer,
                    detect=o.detect,
                    pick=o.pick,
                    year_shift=o.year_shift,
                )
            )
        self._fact_orders[cache_key] = fact
        return fact

    def fact_orders_with(self, options: OrderLoadOptions) -> DataFrame:
        """The order fact after every extract, oldest first, with the given options."""
        return self.fact_orders_after(self.extract_dates(), options)

    @cached_property
    def fact_orders(self) -> DataFrame:
        """The order fact after every extract with the default options."""
        return self.fact_orders_with(OrderLoadOptions())

    @cached_property
    def fact_webvisits(self) -> DataFrame:
        """Visit fact of per-file loads that drop late hits of loaded customer-days."""
        return facts.load_fact_webvisits(None, self.hits_to_count(), self.dim_customer)

    @cached_property
    def fact_webvisits_recount(self) -> DataFrame:
        """Visit fact recounted from the full hit history."""
        return facts.recount_fact_webvisits(None, self.hits_to_count(), self.dim_customer)


_BUILDS: dict[tuple, WarehouseBuild] = {}


def _source_state(spark: SparkSession, source_dir: str) -> tuple:
    """Name, size and time of every file of the source tables."""
    path = spark._jvm.org.apache.hadoop.fs.Path(source_dir)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for table in system.listStatus(path):
        for file in system.listStatus(table.getPath()) if table.isDirectory() else [table]:
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


def shuffle_partitions(source_state: tuple, at_least: int) -> int:
    """Partitions in which a shuffle of the largest source table fits the memory of its tasks."""
    sizes = [sum(size for path, size, _ in source_state if f"/{name}.parquet" in path) for name in SOURCES]
    return max(at_least, max(sizes) // SOURCE_BYTES_PER_PARTITION)


def warehouse(spark: SparkSession, source_dir: str) -> WarehouseBuild:
    """The warehouse of a source folder, built once per Spark application and state of the sources."""
    state = _source_state(spark, source_dir)
    # Adaptive execution merges partitions that turn out small, but splits none that are too large to sort in memory.
    partitions = shuffle_partitions(state, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), state)
    build = _BUILDS.get(key)
    if build is None:
        build = _BUILDS[key] = WarehouseBuild(spark, source_dir)
    return build
