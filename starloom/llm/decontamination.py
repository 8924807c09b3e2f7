"""Find benchmark items in documents, also when their numbers, names or units were changed.

Both sides are turned into templates: numbers, names and units become typed
placeholders.  Windows of template words are joined by hash.  Where an item
and a document line up, a changed value of the item must stand for one value
of the document throughout; windows with a value that does not are chance.
Windows whose words and values are all the same count in any case.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import windows
from starloom.operators.keys import materialize

UNITS = frozenset(
    "% $ € £ mm cm m km in ft yd mi mg g kg t lb oz ml l s sec min h hr ms kb mb gb tb w kw v hz mph kph "
    "seconds minutes hours days weeks months years meters metres miles feet inches grams pounds liters litres "
    "dollars euros cents percent degrees".split()
)
_NAME, _NUMBER, _UNIT, _ENDS = 1, 2, 4, 8
_FLAGS = 15
# Scripts written without spaces: each character counts as a word.
_UNSPACED = re.compile("([\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff])")
_EDGES = string.punctuation + "«»“”‘’„…–—¿¡"


@dataclass(frozen=True)
class Templates:
    """Window width in template words, the share of an item's windows that makes a leak, filter size."""

    width: int = 6
    least_share: float = 0.3
    filter_bits: int = 1 << 22


class _Words(dict):
    """A hash of each word's lower-case form, its four lowest bits telling what kind of word it is."""

    def __missing__(self, raw: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        word = raw.strip(_EDGES) or raw
        kind = 0
        if word[0].isdigit():
            kind = _NUMBER
        elif word.lower() in UNITS:
            kind = _UNIT
        elif len(word) > 1 and word[0].isupper() and word[1:].islower():
            kind = _NAME
        if raw[-1] in ".!?:":
            kind |= _ENDS
        value = self[raw] = xxhash.xxh3_64_intdigest(word.lower()) & ~_FLAGS | kind
        return value


def template(text: str | None, words: _Words) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray]:
    """Template hashes (placeholders are 1, 2 and 4), where each starts, the words themselves and their hashes.

    A capital marks a name only inside a sentence.  Names in a row are one
    placeholder; a unit counts only after a number.
    """
    text = text or ""
    raw = (text if text.isascii() else _UNSPACED.sub(r" \1 ", text)).split()
    codes = np.fromiter(map(words.__getitem__, raw), np.uint64, len(raw))
    kind = (codes & np.uint64(_FLAGS)).astype(np.uint8)
    before = np.concatenate([[_ENDS], kind[:-1]]).astype(np.uint8) if len(raw) else kind
    name = (kind & _NAME > 0) & (before & _ENDS == 0)
    number = kind & _NUMBER > 0
    unit = (kind & _UNIT > 0) & (before & _NUMBER > 0)
    exact = codes & ~np.uint64(_FLAGS)
    codes = exact.copy()
    codes[name], codes[number], codes[unit] = _NAME, _NUMBER, _UNIT
    follows = name & np.concatenate([[False], name[:-1]]) if len(raw) else name
    starts = np.flatnonzero(~follows)
    return codes[starts], starts, raw, exact


def _text_windows(text: str | None, words: _Words, widths: list[int], wanted: np.ndarray | None = None, whole: bool = False):
    """Position, width, hash, placeholder values and ``whole`` for each window that is half literal words or more.

    A width below zero stands for windows of that many exact words, without placeholders.
    """
    codes, starts, raw, exact = template(text, words)
    literal = np.concatenate([[0], np.cumsum(codes > _FLAGS)])
    for width in widths:
        found = windows(codes if width > 0 else exact, abs(width))
        good = np.ones(len(found), bool)
        if width > 0 and len(found):
            good = 2 * (literal[width:] - literal[:-width]) >= width
        if wanted is not None:
            good &= wanted[found.astype(np.int64) % len(wanted)]
        for at in np.flatnonzero(good):
            # Empty for exact words, whose width is below zero.
            slots = [i for i in range(at, at + width) if codes[i] <= _FLAGS]
            ends = [starts[i + 1] if i + 1 < len(starts) else len(raw) for i in slots]
            values = [" ".join(raw[starts[i] : end]).strip(_EDGES).lower() for i, end in zip(slots, ends)]
            yield int(at), width, int(found[at].astype(np.int64)), values, whole


def _item_windows(text: str | None, words: _Words, width: int):
    """The windows by which an item is known; a template shorter than ``width`` is a single window.

    An item with fewer than two of them is also known by its exact words: it
    may be made of names and numbers, or begin with a name that is a
    placeholder only inside a sentence.  ``whole`` marks items that must be
    there from end to end.
    """
    codes, _, raw, _ = template(text, words)
    if not len(codes):
        return
    whole = len(codes) < width
    found = list(_text_windows(text, words, [min(width, len(codes))], whole=whole))
    yield from found
    if len(found) < 2:
        yield from _text_windows(text, words, [-min(width, len(raw))], whole=whole)


def _window_rows(df: DataFrame, key: str, text: str, side: str, find: Callable[[str | None, _Words], Iterable[tuple]]) -> DataFrame:
    """A row for each window that ``find`` gives for a text.

    Position, placeholder values and ``whole`` are named after the ``side``.
    """
    kind = df.schema[key].dataType.simpleString()
    names = [f"{side}_at", "width", "window", f"{side}_values", f"{side}_whole"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for batch in batches:
            rows = [(i, *window) for i, value in enumerate(batch.column(1)) for window in find(value.as_py(), words)]
            of, at, width, hashes, values, whole = zip(*rows) if rows else ((),) * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of, pa.int32())), pa.array(at, pa.int32()), pa.array(width, pa.int32()),
                 pa.array(hashes, pa.int64()), pa.array(values, pa.list_(pa.string())), pa.array(whole, pa.bool_())],
                names=[key, *names],
            )

    at, width, window, values, whole = names
    return df.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, {at} int, {width} int, {window} long, {values} array<string>, {whole} boolean"
    )


def _hash_filter(item_windows: DataFrame, bits: int) -> np.ndarray:
    """Which hash remainders the items have: a bitmap of fixed size, whatever their number."""
    slot = F.pmod("window", F.lit(bits)) + 1
    parts = (
        item_windows.groupBy(F.bitmap_bucket_number(slot).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .collect()
    )
    out = np.zeros(bits, bool)
    for part, held in parts:
        page = np.unpackbits(np.frombuffer(held, np.uint8), bitorder="little").astype(bool)
        out[(part - 1) * len(page) : part * len(page)] = page
    return out


def _slots(item_values: str, doc_values: str) -> Column:
    """Pairs of an item's value and the document's; a full name that ends in the item's name is the same."""

    def pair(item: Column, doc: Column) -> Column:
        same = F.endswith(doc, F.concat(F.lit(" "), item))
        return F.struct(item.alias("item"), F.when(same, item).otherwise(doc).alias("doc"))

    return F.zip_with(item_values, doc_values, pair)


def _differs(slot: Column) -> Column:
    return slot["item"] != slot["doc"]


def _unclear_values(slots: Column) -> Column:
    """The item's values that stand for several of the document, given distinct pairs."""
    values = F.sort_array(slots["item"])
    # Equal values are neighbours once sorted.
    again = F.zip_with(values, F.slice(values, F.lit(2), F.size(values)), lambda a, b: F.when(a == b, a))
    return F.array_distinct(F.filter(again, lambda v: v.isNotNull()))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    item_key: str = "item_id",
    text: str = "text",
    how: Templates = Templates(),
) -> DataFrame:
    """One row per document and benchmark item found in it.

    ``share`` is the part of the item's windows that the document holds,
    ``changed`` tells whether a number, name or unit differs.  An item shorter
    than a window is looked for as a whole.  Items made mostly of placeholders
    are found by their exact words.  NULL and empty texts match nothing.  Repeated documents or items count
    once per key.  Columns other than keys and texts are not read.
    """
    items = items.select(F.col(item_key).alias("item"), F.col(text).alias("text")).where("item is not null")
    known = _window_rows(items, "item", "text", "item", lambda value, words: _item_windows(value, words, how.width))
    known = materialize(known.dropDuplicates(["item", "item_at", "width", "window"]), "item-windows")
    # At most two for each length up to that of a window.
    widths = sorted(r.width for r in known.select("width").distinct().collect())
    counts = known.groupBy("item", "width").agg(F.count_distinct("item_at").alias("n_windows"), F.bool_or("item_whole").alias("whole"))
    wanted = docs.sparkSession.sparkContext.broadcast(_hash_filter(known, how.filter_bits))

    held = _window_rows(docs, key, text, "doc", lambda value, words: _text_windows(value, words, widths, wanted.value))
    lined = (
        held.join(known, ["width", "window"])
        .withColumn("slots", _slots("item_values", "doc_values"))
        .groupBy(key, "item", "width", (F.col("doc_at") - F.col("item_at")).alias("offset"))
        .agg(F.collect_set(F.struct("item_at", "slots")).alias("windows"))
        .withColumn("unclear", _unclear_values(F.array_distinct(F.flatten("windows.slots"))))
    )
    agrees = F.filter("windows", lambda w: ~F.exists(w["slots"], lambda s: _differs(s) & F.array_contains("unclear", s["item"])))
    changed = F.exists("windows", lambda w: F.exists(w["slots"], _differs))
    return (
        lined.select(key, "item", "width", changed.alias("changed"), F.array_distinct(agrees["item_at"]).alias("held"))
        .select(key, "item", "width", "changed", F.size("held").alias("n"), F.explode("held").alias("item_at"))
        .groupBy(key, "item", "width")
        # A window of the item counts once, however often the document repeats it.
        .agg(F.count_distinct("item_at").alias("n"), F.max("n").alias("most"), F.bool_or("changed").alias("changed"))
        .join(counts, ["item", "width"])
        .withColumn("share", F.least(F.lit(1.0), F.col("n") / F.col("n_windows")))
        .where(F.when(F.col("whole"), F.col("most") == F.col("n_windows")).otherwise(F.col("share") >= how.least_share))
        .groupBy(key, "item")
        .agg(F.max("share").alias("share"), F.bool_or("changed").alias("changed"))
        .select(key, F.col("item").alias(item_key), F.round("share", 4).alias("share"), "changed")
    )


def without_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id") -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found, whether or not they have a key."""
    # Never NULL; rows that share it have the same text.
    named = docs.withColumn("_row", F.struct(F.col(key), F.xxhash64("text").alias("text_hash")))
    return named.join(find_leaks(named, items, "_row", item_key).select("_row"), "_row", "left_anti").select(docs.columns)
