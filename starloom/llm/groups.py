"""Groups of any size: connected components, blocks of large groups, whole groups in a task."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import materialize


def connected_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group`` (its component's least id) for links given as two columns of longs.

    Rounds of pointing each node's neighbours at the least of them turn
    every component into a star.  Only two numbers a round reach the driver.
    Ids without a link, or linked to themselves only, are left out.
    """
    a, b = links.columns
    first = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    stars = materialize(first.where("high <> low").distinct(), "links")
    before = None
    while before != (now := stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()):
        before = now
        both = stars.union(stars.select("low", "high")).toDF("node", "next")
        least = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("next > node").select(F.col("next").alias("high"), F.col("least").alias("low"))
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        stars = materialize(small.where("high <> low").union(least).distinct(), "links")
    return stars.select(F.col("high").alias("id"), F.col("low").alias("group")).union(
        stars.select("low", "low").distinct()
    )


def in_blocks(df: DataFrame, size: Column, member: Column, rows: int) -> DataFrame:
    """Spread groups of more than ``rows`` rows over several tasks that together see every pair.

    A group is cut into blocks, and each pair of blocks becomes a ``part``.  A
    row is repeated once for each block of its group; ``block`` tells which
    one it is in.  Smaller groups stay whole, in part 0.
    """
    blocks = F.ceil(size / rows).cast("int")
    spread = df.withColumn("_blocks", blocks).withColumn("block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    met = spread.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    part = F.least("block", "_other") * F.col("_blocks") + F.greatest("block", "_other")
    return met.withColumn("part", part.cast("int")).drop("_blocks", "_other")


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of a partition sorted by ``keys``, never parting a group between two frames."""
    rest = None
    for frame in frames:
        if not len(frame):
            continue
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        last = (frame[keys] == frame[keys].iloc[-1]).all(axis=1)
        if not last.all():
            yield frame[~last].reset_index(drop=True)
        rest = frame[last].reset_index(drop=True)
    if rest is not None:
        yield rest
