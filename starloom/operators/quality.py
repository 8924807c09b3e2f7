"""Constraint checks, each returning its violations as data.

Parquet tables accept NULLs and duplicate keys despite their declaration, so
these checks stand in for NOT NULL, varchar widths, primary and foreign keys.
Each check is one aggregation pass over its table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: ``row_count`` and ``<col>`` = NULL count of each column."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )


def rows_with_null(df: DataFrame, columns: Sequence[str]) -> Column:
    """Aggregate: rows where any of ``columns`` is NULL."""
    if not columns:
        return F.lit(0).cast("long")
    any_null = None
    for c in columns:
        term = F.col(c).isNull()
        any_null = term if any_null is None else any_null | term
    return F.count_if(any_null)


def rows_too_wide(df: DataFrame, widths: dict[str, int]) -> Column:
    """Aggregate: rows with any text longer (in characters) than its width."""
    present = [(c, n) for c, n in widths.items() if c in df.columns]
    if not present:
        return F.lit(0).cast("long")
    too_long = None
    for c, n in present:
        term = F.coalesce(F.length(c) > n, F.lit(False))
        too_long = term if too_long is None else too_long | term
    return F.count_if(too_long)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, with their row counts."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def missing_references(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``key`` is absent from ``parent``."""
    return child.where(F.col(key).isNotNull()).join(parent.select(key), key, "left_anti")
