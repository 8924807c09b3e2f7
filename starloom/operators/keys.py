"""Surrogate keys and insert-if-absent loads.

Parquet tables have no identity columns, so keys are assigned here.  A new
batch is sorted on its natural key and written to the shared checkpoint
folder: its files and row order are then fixed, so recomputing a lost
partition gives every row the same key.  A key is the previous maximum plus
the number of new rows in earlier files plus the row's index in its own
file.  Only one count per file reaches the driver, so no data passes
through a single task or the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.config import scratch_path


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage: executors lost later re-read the written files
    instead of recomputing from the sources.  The plan runs once (an eager
    ``checkpoint`` would run it twice unless cached), and later scans of the
    copy get column pruning and filter pushdown.  The copy's partitions and
    row order are fixed by its files.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def max_key(table: DataFrame, key: str) -> int:
    """The greatest key of a table, 0 when it is empty (one value to the driver)."""
    value = table.agg(F.max(key)).first()[0]
    return int(value or 0)


def assign_surrogate_keys(
    new_rows: DataFrame, key: str, start_after: int = 0, order_by: list | None = None
) -> DataFrame:
    """Give ``new_rows`` distinct keys ``start_after + 1 .. start_after + n``.

    With ``order_by`` the batch is range partitioned and sorted on those
    columns before it is written, so keys follow that order and do not
    depend on how the input happened to be partitioned: rebuilding from the
    same data gives the same keys.  Each write task writes one file named
    after its task index (``part-00000``, ``part-00001``, ...); a row's key
    is the previous maximum plus the rows of lower-indexed files plus its
    Parquet row index in its own file.  One count per file reaches the
    driver and the key is a plain expression over the written copy, so
    downstream reads are ordinary scans.  The key column is placed first.
    Stored keys are never touched; callers pass their current maximum as
    ``start_after``.
    """
    spark = new_rows.sparkSession
    if order_by:
        # No fixed partition count: adaptive execution coalesces neighbouring
        # ranges to its target size, and write tasks keep range order.
        new_rows = new_rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    path = scratch_path(spark, "keys")
    new_rows.write.option("maxRecordsPerFile", 0).parquet(path)
    fixed = spark.read.schema(new_rows.schema).parquet(path)
    file_index = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("int")
    counts = dict(fixed.groupBy(file_index.alias("f")).agg(F.count(F.lit(1))).collect())
    offsets, running = [], 0
    for f in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(f, 0)
    # One literal for all files, so that the plan stays small however many were written.
    offset = F.get(F.split(F.lit(",".join(map(str, offsets or [0]))), ",").cast("array<long>"), file_index)
    return fixed.select(
        (F.lit(start_after).cast("long") + offset + F.col("_metadata.row_index") + 1).alias(key),
        *[F.col(c) for c in fixed.columns],
    )


def insert_if_absent(
    target: DataFrame | None,
    source: DataFrame,
    key_exprs: dict[str, Column],
    surrogate_key: str,
    columns: list[str] | None = None,
) -> DataFrame:
    """The table with the source rows whose natural key it lacks, see :func:`absent_rows`."""
    new_rows = absent_rows(target, source, key_exprs, surrogate_key, columns)
    return new_rows if target is None else target.unionByName(new_rows)


def absent_rows(
    target: DataFrame | None,
    source: DataFrame,
    key_exprs: dict[str, Column],
    surrogate_key: str,
    columns: list[str] | None = None,
    never_null: Sequence[str] = (),
) -> DataFrame:
    """Source rows whose natural key is absent from ``target``, with new surrogate keys.

    ``key_exprs`` maps a name to an expression over the table columns that
    forms the natural key (for example a text key of a name).  Only the
    target is checked, so repeated source rows each load.  Keys compare
    NULL-safe, so a rerun on the same source adds nothing.  ``target=None``
    is an empty table (a first load); ``columns`` then gives the table's
    column order.  Columns that only the target has are NULL.  Keys named in
    ``never_null`` are known to hold a value, so a target bucketed by them is
    read as it lies.
    """
    if target is None:
        cols = columns or [surrogate_key] + [c for c in source.columns if c != surrogate_key]
        values = [c for c in cols if c != surrogate_key]
        keyed = assign_surrogate_keys(source.select(values), surrogate_key, 0, _key_order(key_exprs, values))
        return keyed.select(cols)
    names = list(key_exprs)
    # No distinct: an anti-join needs none, and it would cost a shuffle of the target.
    stored_keys = target.select([e.alias(n) for n, e in key_exprs.items()])
    candidates = source.select("*", *[e.alias(f"_k_{n}") for n, e in key_exprs.items()])
    cond = None
    for n in names:
        left, right = candidates[f"_k_{n}"], stored_keys[n]
        term = left == right if n in never_null else left.eqNullSafe(right)
        cond = term if cond is None else cond & term
    new_rows = candidates.join(stored_keys, cond, "left_anti").drop(*[f"_k_{n}" for n in names])
    start = max_key(target, surrogate_key)
    values = [c for c in target.columns if c != surrogate_key]
    new_rows = new_rows.withColumns({c: F.lit(None).cast(target.schema[c].dataType) for c in values if c not in source.columns})
    keyed = assign_surrogate_keys(new_rows.select(values), surrogate_key, start, _key_order(key_exprs, values))
    return keyed.select(target.columns)


def _key_order(key_exprs: dict[str, Column], values: list[str]) -> list[Column]:
    """Natural key first, then every other column: a total order up to identical rows."""
    return [*key_exprs.values(), *[F.col(c) for c in values]]
