"""Interleave sources by target weight with proportionate-fair deadlines.

Sources take turns of half a block each.  With weight w, turn k of a source may
start at floor(k / w) and is due by ceil((k + 1) / w), counted in turns of the
mix.  Taking the due turn with the earliest deadline keeps each source less
than one turn away from its exact share at every point.

The mix is cut into spans.  The turns that each source has had at the end of
a span follow from its unrounded weight by the same rule; then every span is
laid out by itself.  Both steps stray by less than a turn, so a source is
always less than a block away from its exact share, however long the mix is.
The number of spans and their length grow with the square root of the data.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import ceil, floor, isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.numbering import number_within


def apportion(
    weights: dict[str | None, float], cycle: int, before: dict[str | None, int] | None = None
) -> dict[str | None, int]:
    """The turns each source has had after ``cycle`` of them: its exact share, rounded up or down.

    Rounded up are those whose next turn is due first.  ``before`` holds the
    turns at an earlier point.
    """
    live = {s: w for s, w in weights.items() if w > 0}
    total = sum(live.values())
    exact = {s: w / total * cycle for s, w in live.items()}
    # The small allowance is for rounding errors of the shares.
    parts = {s: max((before or {}).get(s, 0), floor(x + 1e-9)) for s, x in exact.items()}
    waiting = sorted((s for s, x in exact.items() if parts[s] < x - 1e-9), key=lambda s: ((parts[s] + 1) / live[s], str(s)))
    for s in waiting[: max(0, cycle - sum(parts.values()))]:
        parts[s] += 1
    return parts


def fair_cycle(parts: dict[str | None, int]) -> list[str | None]:
    """The source of each turn of one cycle: earliest deadline first among released turns."""
    cycle = sum(parts.values())
    waiting = [(k * cycle // n, -(-(k + 1) * cycle // n), str(s), s) for s, n in parts.items() for k in range(n)]
    waiting.sort(key=lambda b: b[:3], reverse=True)
    ready: list[tuple[int, str, int, str | None]] = []
    order = []
    for now in range(cycle):
        while waiting and waiting[-1][0] <= now:
            _, due, name, source = waiting.pop()
            heapq.heappush(ready, (due, name, len(waiting), source))
        order.append(heapq.heappop(ready)[3])
    return order


def cut_spans(
    weights: dict[str | None, float], turns: dict[str | None, int], size: int, first_end: int
) -> tuple[list[tuple[int, dict[str | None, tuple[int, int]]]], int]:
    """Spans of about ``size`` turns, and the turns before ``first_end``, where a span ends.

    A span is its place in the mix and, for each source in it, the first turn
    and their number.  A source that ends leaves its later turns out.
    """
    whole = sum(weights.values())
    live = {s: w / whole for s, w in weights.items()}
    had = dict.fromkeys(live, 0)
    spans, now, place, on_target = [], 0, 0, 0
    while left := sum(w for s, w in live.items() if had[s] < turns.get(s, 0)):
        until = now + ceil(size / left)
        if now < first_end:
            until = min(until, first_end)
        after = apportion(live, until, had)
        parts = {s: (n, min(after[s], turns.get(s, 0)) - n) for s, n in had.items() if n < min(after[s], turns.get(s, 0))}
        if parts:
            spans.append((place, parts))
        place += sum(n for _, n in parts.values())
        now, had = until, after
        if now <= first_end:
            on_target = place
    return spans, on_target


def _lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The place of every turn of the given spans."""
    for batch in batches:
        for span in batch.to_pylist():
            following = dict(zip(span["sources"], span["firsts"]))
            order = fair_cycle(dict(zip(span["sources"], span["counts"])))
            turns = []
            for source in order:
                turns.append(following[source])
                following[source] += 1
            places = range(span["place"], span["place"] + len(order))
            yield pa.RecordBatch.from_arrays(
                [pa.array(order, pa.int32()), pa.array(turns, pa.int64()), pa.array(places, pa.int64())],
                names=["_source", "_turn", "_place"],
            )


def mix_sources(
    df: DataFrame,
    weights: dict[str | None, float],
    source: str = "source",
    key: str = "doc_id",
    block_rows: int = 16,
    cycle: int = 200,
) -> DataFrame:
    """Add ``mix_block`` and ``mix_row``: each row's turn in the mix and its place there.

    Ordered by the two, the rows follow the target weights for as long as
    every source lasts (``on_target``), each source less than ``block_rows``
    rows (two or more) away from its exact share; a source that ends leaves
    its turns out, and the others keep their proportions to each other.
    Every row appears once.  Within a source, rows follow the hash of
    ``key``.  Sources without a positive weight, and NULL unless ``weights``
    names None, come after all others.  At least ``cycle`` turns are laid out
    together.  Clashing columns are replaced.
    """
    spark = df.sparkSession
    kept = df.drop("mix_block", "mix_row", "on_target")
    turn_rows = max(1, block_rows // 2)
    live = {s: w for s, w in weights.items() if w > 0}
    # One count for each source.
    rows = dict(kept.groupBy(source).count().collect())
    turns = {s: -(-rows.get(s, 0) // turn_rows) for s in live}
    size = max(cycle, isqrt(sum(turns.values()) * len(live)))
    # The first source without a full turn limits the part that is on target.
    first_end = min((floor(rows.get(s, 0) // turn_rows * sum(live.values()) / w + 1e-9) for s, w in live.items()), default=0)
    spans, end = cut_spans(live, turns, size, first_end)
    number = {s: i for i, s in enumerate(live)}
    table = [(at, [number[s] for s in parts], *map(list, zip(*parts.values()))) for at, parts in spans]
    schedule = spark.createDataFrame(table, "place long, sources array<int>, firsts array<long>, counts array<long>").mapInArrow(
        _lay_out, "_source int, _turn long, _place long"
    )
    names = spark.createDataFrame(list(number.items()), "_name string, _no int")
    numbered = number_within(kept, source, [F.col(key)], "_number")
    # One row for each source.
    placed = numbered.join(F.broadcast(names), numbered[source].eqNullSafe(names["_name"]), "left").withColumns(
        {"_source": F.coalesce("_no", F.lit(-1)), "_turn": F.floor(F.col("_number") / turn_rows)}
    )
    placed = placed.join(schedule, ["_source", "_turn"], "left")
    return placed.select(
        *[F.col(c) for c in kept.columns],
        F.coalesce("_place", F.lit(2**62) + F.col("_turn")).cast("long").alias("mix_block"),
        F.pmod("_number", F.lit(turn_rows)).cast("int").alias("mix_row"),
        F.coalesce(F.col("_place") < end, F.lit(False)).alias("on_target"),
    )


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """The rows in files that, read in order, give the mix."""
    order = ["mix_block", "mix_row"]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order)


def tempered_weights(df: DataFrame, source: str = "source", exponent: float = 0.5) -> dict[str | None, float]:
    """Each source's share raised to ``exponent``: lifts small sources, holds back large ones.

    The driver receives one count for each source.
    """
    counts = {r[0]: r[1] for r in df.groupBy(source).count().collect()}
    total = sum(counts.values()) or 1
    return {s: (n / total) ** exponent for s, n in counts.items()}
