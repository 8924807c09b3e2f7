"""Fact tables stored by month, of which a load replaces only the months it changes.

Every month lies in a folder of its own, written once and never touched
again: ``<folder>/run=<id>/fact_month=<yyyyMM>``.  A load marks the stored rows
first (:func:`tracked`), so that its result tells new and changed rows from
the others without a join; only months with such rows are written anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import schemas
from starloom.operators.keys import materialize

MONTH = "fact_month"
_STORED = "_stored"


@dataclass(frozen=True)
class MonthlyFact:
    """A fact table by month of its day key; ``bucket_by`` keeps rows of one value in one file of a month."""

    name: str
    day: str
    bucket_by: str | None = None

    @property
    def key(self) -> str:
        return schemas.SURROGATE_KEYS[self.name]

    @property
    def columns(self) -> list[str]:
        return schemas.WAREHOUSE[self.name].fieldNames()

    def month(self) -> Column:
        """The month of a row as yyyyMM, 0 without a day."""
        return F.coalesce(F.floor(F.col(self.day) / 100), F.lit(0)).cast("int")


FACT_ORDERS = MonthlyFact("fact_orders", "order_date", bucket_by="order_id")
FACT_WEBVISITS = MonthlyFact("fact_webvisits", "visit_date")


def _fingerprint(columns: list[str]) -> Column:
    # NULLs are hashed as such, or a value that moves to the next column would go unnoticed.
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])


def tracked(table: DataFrame, columns: list[str]) -> DataFrame:
    """The stored rows as a load takes them, each with a fingerprint of its columns."""
    return table.select(*columns, _fingerprint(columns).alias(_STORED))


def untracked(loaded: DataFrame) -> DataFrame:
    """The result of a first load in the same form: every row is new."""
    return loaded.withColumn(_STORED, F.lit(None).cast("long"))


def is_tracked(loaded: DataFrame) -> bool:
    return _STORED in loaded.columns


def is_new() -> Column:
    """Whether the load added a row of its result."""
    return F.col(_STORED).isNull()


def is_changed(columns: list[str]) -> Column:
    """Whether a stored row differs after the load in any column."""
    return F.col(_STORED).isNotNull() & (F.col(_STORED) != _fingerprint(columns))


def changed_rows(fact: MonthlyFact, loaded: DataFrame) -> DataFrame:
    """New and changed rows of a load's result, written once, with their month and ``added``."""
    loaded = loaded if is_tracked(loaded) else untracked(loaded)
    rows = loaded.where(is_new() | is_changed(fact.columns))
    return materialize(rows.select(*fact.columns, fact.month().alias(MONTH), is_new().alias("added")), "changed_rows")


def replaced_months(fact: MonthlyFact, stored: DataFrame, changes: DataFrame, months: list[int]) -> DataFrame:
    """All rows of the given months after a load: the stored ones not in ``changes``, and those."""
    keys = [c for c in (fact.bucket_by, fact.key) if c]
    kept = stored.where(F.col(MONTH).isin(months)).join(changes.where(~F.col("added")).select(keys), keys, "left_anti")
    return kept.select(*fact.columns, MONTH).unionByName(changes.select(*fact.columns, MONTH))


def write_months(fact: MonthlyFact, rows: DataFrame, folder: str, run: str, buckets: int = 0) -> str:
    """Write rows with their month below ``folder``; returns the folder of the run.

    With ``buckets``, each month is bucketed by ``fact.bucket_by``, one file a
    bucket, so that joins on that column read the table as it lies.
    """
    path = f"{folder.rstrip('/')}/run={run}"
    if not (buckets and fact.bucket_by):
        rows.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(path)
        return path
    # Bucketed files can only be written through the catalog; the entry goes, the files stay.
    name = f"{fact.name}_{run}"
    dealt = rows.repartition(buckets, fact.bucket_by)
    dealt.write.bucketBy(buckets, fact.bucket_by).partitionBy(MONTH).option("path", path).saveAsTable(name)
    rows.sparkSession.sql(f"DROP TABLE {name}")
    return path


def read_months(spark: SparkSession, fact: MonthlyFact, folder: str, months: dict[int, str]) -> DataFrame | None:
    """The fact from the folders of its months, with the month as a column that prunes them."""
    if not months:
        return None
    schema = T.StructType([*schemas.WAREHOUSE[fact.name], T.StructField(MONTH, T.IntegerType())])
    return spark.read.schema(schema).option("basePath", folder).parquet(*months.values()).select(*fact.columns, MONTH)


def count_changes(changes: DataFrame) -> dict[int, tuple[int, int]]:
    """Rows added and changed, by month."""
    counts = changes.groupBy(MONTH).agg(F.count_if("added").alias("added"), F.count_if(~F.col("added")).alias("changed"))
    return {r[MONTH]: (r["added"], r["changed"]) for r in counts.collect()}


def store_load(
    spark: SparkSession, fact: MonthlyFact, stored: DataFrame | None, loaded: DataFrame, folder: str, run: str, buckets: int = 0
) -> tuple[dict[int, str], dict[int, tuple[int, int]]]:
    """Write the months that a load changed; returns their folders and what was added and changed in each.

    The rows of a first load are all new: they are written to their months at
    once and counted there.
    """
    if stored is None:
        path = write_months(fact, loaded.select(*fact.columns, fact.month().alias(MONTH)), folder, run, buckets)
        written = spark.read.schema(f"{fact.key} bigint, {MONTH} int").parquet(path)
        counts = {r[MONTH]: (r["count"], 0) for r in written.groupBy(MONTH).count().collect()}
        return {month: f"{path}/{MONTH}={month}" for month in counts}, counts
    changes = changed_rows(fact, loaded)
    counts = count_changes(changes)
    if not counts:
        return {}, {}
    path = write_months(fact, replaced_months(fact, stored, changes, sorted(counts)), folder, run, buckets)
    return {month: f"{path}/{MONTH}={month}" for month in counts}, counts


def load_and_account(
    spark: SparkSession, fact: MonthlyFact, first: DataFrame, load: Callable[[DataFrame | None], DataFrame], folder: str
) -> DataFrame:
    """Store ``first`` by month, run ``load`` on the stored fact, and tell what it did to each month.

    Returns a row for every month with a stored row after the load; those not
    ``rewritten`` keep their files.
    """
    kept, counts = store_load(spark, fact, None, first, folder, uuid.uuid4().hex)
    stored = read_months(spark, fact, folder, kept)
    loaded = load(None if stored is None else tracked(stored, fact.columns))
    done = store_load(spark, fact, stored, loaded, folder, uuid.uuid4().hex)[1]
    before = {month: added for month, (added, _) in counts.items()}
    rows = []
    for month in sorted(before.keys() | done.keys()):
        added, changed = done.get(month, (0, 0))
        held = before.get(month, 0)
        rows.append((fact.name, month, held, added, changed, held + added, month in done))
    counted = "rows_before bigint, inserted bigint, changed bigint, rows_after bigint"
    return spark.createDataFrame(rows, f"fact_table string, fact_month int, {counted}, rewritten boolean")
