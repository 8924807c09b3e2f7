"""Shards chosen by descending a weighted hash tree of regions, racks and shards.

At every level a row draws one hash value for each child, scaled by the
child's weight, and follows the greatest.  A child's draw depends only on the
row's key and the child's own name and weight, so a change of weight moves
rows only within the subtrees whose weight changes, and a new region takes
rows from the others without moving any row between them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.numbering import number_within


@dataclass(frozen=True)
class Shard:
    """One leaf of the tree: its number, where it stands and its weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, racks_per_region: int = 3, shards_per_rack: int = 4) -> list[Shard]:
    """``shards`` equal shards; each full region is followed by a new one."""
    per_region = racks_per_region * shards_per_rack
    return [
        Shard(n, f"region{n // per_region}", f"rack{n % per_region // shards_per_rack}")
        for n in range(shards)
    ]


def _follow(key: Column, path: str, children: dict[str | int, float]) -> Column:
    """The child with the greatest draw; a child wins in proportion to its weight."""
    if len(children) == 1:
        return F.lit(next(iter(children)))

    def draw(name: str | int, weight: float) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((F.lit(float(weight)) / -F.log(unit)).alias("draw"), F.lit(name).alias("child"))

    return F.array_max(F.array(*[draw(name, weight) for name, weight in children.items()]))["child"]


def place_rows(df: DataFrame, key: str, tree: list[Shard], shard: str = "shard") -> DataFrame:
    """Add ``region``, ``rack`` and ``shard``, chosen level by level.

    Only the key and the tree decide them; equal keys, and all NULL keys,
    share a shard.  Shards without weight get no rows.  Columns of ``df``
    called like the new ones are replaced.
    """
    regions: dict[str, float] = {}
    racks: dict[str, dict[str, float]] = {}
    leaves: dict[tuple[str, str], dict[int, float]] = {}
    for s in tree:
        if s.weight > 0:
            regions[s.region] = regions.get(s.region, 0.0) + s.weight
            in_region = racks.setdefault(s.region, {})
            in_region[s.rack] = in_region.get(s.rack, 0.0) + s.weight
            leaves.setdefault((s.region, s.rack), {})[s.number] = s.weight
    if not regions:
        raise ValueError("the tree needs a shard of positive weight")
    by, region, rack = F.col(key), F.col("region"), F.col("rack")
    in_rack = [
        F.when((region == r) & (rack == k), _follow(by, f"{r}/{k}", numbers)) for (r, k), numbers in leaves.items()
    ]
    return (
        df.drop(*({"region", "rack", shard} - {key}))
        .withColumn("region", _follow(by, "", regions))
        .withColumn("rack", F.coalesce(*[F.when(region == r, _follow(by, r, k)) for r, k in racks.items()]))
        .withColumn(shard, F.coalesce(*in_rack))
    )


def shard_rows(
    df: DataFrame,
    key: str,
    tree: list[Shard],
    shard: str = "shard",
    slot: str = "slot",
    order: list[str] | None = None,
    range_size: int = 1024,
) -> DataFrame:
    """`place_rows`, and each row's gapless place ``slot`` in its shard, from 0.

    Slots follow the hash of the key, or the columns ``order``.  The first of
    these holds whole numbers; rows are numbered in ranges of ``range_size``
    of them.  Rows with equal or NULL keys get slots of their own.  An empty
    table stays empty.
    """
    placed = place_rows(df.drop(slot), key, tree, shard)
    if order is None:
        return number_within(placed, shard, [F.col(key)], slot)
    return number_within(placed, shard, [F.col(c) for c in order], slot, ranges=F.floor(F.col(order[0]) / range_size))
