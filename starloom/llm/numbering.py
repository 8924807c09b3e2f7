"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(
    df: DataFrame, group: str, order: list[Column], name: str, buckets: int = 1024, ranges: Column | None = None
) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, in hashed order.

    With ``ranges``, a whole number that never falls along ``order``, the
    numbers follow ``order`` itself, and each range of a group is numbered by
    one task.

    The hash of ``order`` deals every group into ``buckets`` ranges, so a
    group holding a third of all rows is still numbered by many tasks: rows
    are counted per range, and a row's number is the count of earlier ranges
    plus its place in its own.  Rows that tie on every ``order`` column get
    distinct numbers in an arbitrary order.  NULL is a group of its own.
    """
    hashed = F.xxhash64(*order)
    dealt = F.pmod(hashed, F.lit(buckets)) if ranges is None else ranges
    # As a structure, a NULL group equals itself, and both sides are dealt out alike.
    keys = [F.struct(F.col(group)).alias("_group"), dealt.cast("long").alias("_range")]
    counts = df.select(*keys).groupBy("_group", "_range").count()
    before = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_group", "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_group", "_range").orderBy(*([hashed] if ranges is None else []), *order))
    return (
        df.select("*", *keys)
        .withColumn("_place", place)
        .join(starts, ["_group", "_range"])
        .select(*df.columns, (F.col("_start") + F.col("_place") - 1).cast("long").alias(name))
    )
