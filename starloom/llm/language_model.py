"""A Katz backoff language model over pairs of words, fitted and evaluated at corpus scale.

The probability of a word after another is its discounted count there; the
discounts follow Good and Turing.  What they free backs off: a word never seen
after the other takes its own discounted share of all words, times a weight
of the word before, and an unknown word takes what the known ones leave.
Every context counts one more than it was seen, so something is always left,
and all probabilities after a word add up to one.

Words are told apart by 64-bit hashes; a text boundary is a word of its own,
before the first word and after the last.  Counted pairs lie in buckets by
their second word, so that a bucket also knows how often its words occur.  The
few words too frequent for one bucket are spread by the word before; their
counts are handed out, as there are never more of them than buckets.  To be
scored, the pairs of all texts go to the same buckets, packed into arrays, and
only sums per text and the contexts backed off from come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.keys import materialize

# Counts up to this one are discounted; greater ones are taken as they are.
DISCOUNTED = 5
# Text read at a time (bytes), and the texts in it (their numbers fit 16 bits).
_PIECE, _PIECE_TEXTS = 8_000_000, 32_000
_BOUNDARY = np.uint64(0x5DEECE66D1CE4E5B)
_FACTOR = 0x9E3779B97F4A7C15
_PAIRS = T.StructType().add("bucket", "long").add("words", T.ArrayType(T.LongType())).add("befores", T.ArrayType(T.LongType())).add("numbers", T.ArrayType(T.IntegerType()))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """A random value for each byte, A-Z as a-z, and whether it parts words."""
    values = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    return values, space


_VALUES, _SPACE = _byte_tables()


def _scrambled(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different ones stay different."""
    out = (values ^ (values >> np.uint64(32))) * np.uint64(_FACTOR)
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def _pair_hashes(words: np.ndarray, befores: np.ndarray) -> np.ndarray:
    return _scrambled(_scrambled(words) + befores)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int = 500_000) -> np.ndarray:
    """Hash the words data[start:end]: polynomials of their bytes, from running sums over many words."""
    out = np.empty(len(starts), np.uint64)
    for low in range(0, len(starts), step):
        first, last = starts[low : low + step], ends[low : low + step]
        origin, size = first[0], int(last[-1] - first[0])
        powers = np.full(size + 1, _FACTOR, np.uint64)
        inverse = np.full(size + 1, pow(_FACTOR, -1, 2**64), np.uint64)
        powers[0] = inverse[0] = 1
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_VALUES[data[origin : origin + size]] * np.cumprod(powers)[:-1], out=sums[1:])
        out[low : low + step] = (sums[last - origin] - sums[first - origin]) * np.cumprod(inverse)[first - origin]
    return _scrambled(out)


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The token hashes of all texts, a boundary after each, and the number of the text each is from."""
    binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    held = binary.buffers()[2]
    data = np.frombuffer(held if held and held.size else b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (cut[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (cut[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    words = np.diff(np.searchsorted(starts, offsets))
    tokens = np.full(len(starts) + len(texts), _BOUNDARY)
    tokens[np.arange(len(starts)) + np.repeat(np.arange(len(texts)), words)] = _word_hashes(data, starts, ends)
    return tokens, np.repeat(np.arange(len(texts)), words + 1)


def _pieces(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Batches cut into pieces of bounded text; a longer text is a piece of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        piece = (np.cumsum(sizes) - sizes) // _PIECE
        cuts = np.flatnonzero(np.diff(piece, prepend=-1))
        for low, high in zip(cuts, [*cuts[1:], batch.num_rows]):
            for start in range(low, high, _PIECE_TEXTS):
                yield batch.slice(start, min(_PIECE_TEXTS, high - start))


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    values = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(values))


@dataclass(frozen=True)
class Layout:
    """Which bucket a pair is in; ``frequent`` words (sorted, with their counts) are spread over all."""

    buckets: int
    frequent: np.ndarray
    frequent_counts: np.ndarray

    def bucket(self, words: np.ndarray, befores: np.ndarray) -> np.ndarray:
        spread = np.isin(words, self.frequent)
        key = np.where(spread, _pair_hashes(words, befores), words)
        return ((key >> np.uint64(32)) * np.uint64(self.buckets)) >> np.uint64(32)

    def pack(self, words: np.ndarray, befores: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
        """One list of each column for every bucket met, sorted by word."""
        bucket = self.bucket(words, befores)
        order = np.lexsort((words, bucket))
        bucket = bucket[order]
        ends = np.append(np.flatnonzero(np.diff(bucket)) + 1, len(bucket))
        return bucket[ends - 1].astype(np.int64), [_lists(column[order], ends) for column in (words, befores, numbers)]


@dataclass(frozen=True)
class Discounts:
    """The share of a count that stays, by count; unlisted counts stay whole."""

    kept: np.ndarray

    @classmethod
    def of(cls, having: dict[int, int]) -> Discounts:
        """Good and Turing's discounts from how many items have each count, as Katz scales them.

        Where these numbers are too few or uneven to give a share between 0 and
        1, a count r keeps r / (r + 1).
        """
        n = [0, *(having.get(r, 0) for r in range(1, DISCOUNTED + 2))]
        last = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
        kept = np.ones(DISCOUNTED + 1)
        for r in range(1, DISCOUNTED + 1):
            share = ((r + 1) * n[r + 1] / (r * n[r]) - last) / (1 - last) if n[r] and last < 1 else 0.0
            kept[r] = share if 0 < share < 1 else r / (r + 1)
        return cls(kept)

    def apply(self, counts: np.ndarray) -> np.ndarray:
        return counts * np.where(counts <= DISCOUNTED, self.kept[np.minimum(counts, DISCOUNTED)], 1.0)


@dataclass(frozen=True)
class Summary:
    """The few numbers of a corpus that every task needs."""

    tokens: int
    vocabulary: int
    layout: Layout
    word_discounts: Discounts
    pair_discounts: Discounts
    unknown: float

    def word_share(self, counts: np.ndarray) -> np.ndarray:
        """The probability of words by their count, whatever came before."""
        return np.where(counts > 0, self.word_discounts.apply(counts) / (self.tokens + 1), self.unknown)


@dataclass(frozen=True)
class KatzModel:
    """Counts of a corpus: ``pairs`` by bucket and the backoff ``weights`` of words, both as tables."""

    summary: Summary
    pairs: DataFrame
    weights: DataFrame


def _having(counts: DataFrame) -> dict[int, int]:
    """How many rows have each small count."""
    small = counts.where(F.col("count") <= DISCOUNTED + 1).groupBy("count").agg(F.count(F.lit(1)).alias("having"))
    return {r["count"]: r["having"] for r in small.collect()}


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a table and free the disk of the shuffles behind it at once, not at some later time."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return materialize(df, name)
    finally:
        conf.set(key, before)


def _word_counts(texts: DataFrame, column: str) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches, column):
            words, counts = np.unique(tokenize(piece.column(column))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "count"])

    counted = texts.select(column).mapInArrow(count, "word long, count long")
    return _written(counted.groupBy("word").agg(F.sum("count").alias("count")), "word-counts")


def _in_order(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the values, and where each distinct one starts in it."""
    order = np.argsort(values)
    return order, np.flatnonzero(np.diff(values[order], prepend=values[order[:1]] + np.uint64(1)))


def _numpy(row: pa.Scalar) -> np.ndarray:
    values = row.values.to_numpy(zero_copy_only=False)
    return values.view(np.uint64) if values.dtype == np.int64 else values


def _pair_counts(texts: DataFrame, column: str, layout: Layout) -> DataFrame:
    """Every pair with its count, merged bucket by bucket; a row holds whole words."""

    def merged(words: np.ndarray, befores: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order, starts = _in_order(_pair_hashes(words, befores))
        first = order[starts]
        return words[first], befores[first], np.add.reduceat(counts[order], starts).astype(np.int32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches, column):
            tokens = tokenize(piece.column(column))[0]
            befores = np.concatenate([[_BOUNDARY], tokens[:-1]])
            bucket, lists = layout.pack(*merged(tokens, befores, np.ones(len(tokens), np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(bucket), *lists], names=["bucket", "words", "befores", "numbers"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _by_bucket(batches):
            parts = [[_numpy(batch.column(c)[i]) for c in ("words", "befores", "numbers")] for batch, i in rows]
            words, befores, counts = merged(*(np.concatenate(column) for column in zip(*parts)))
            order = np.argsort(words)
            ends = np.array([len(words)])
            lists = [_lists(column[order], ends) for column in (words, befores, counts)]
            yield pa.RecordBatch.from_arrays([pa.array([bucket]), *lists], names=["bucket", "words", "befores", "numbers"])

    counted = texts.select(column).mapInArrow(count, _PAIRS)
    return _written(counted.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(merge, _PAIRS), "pair-counts")


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple[pa.RecordBatch, int]]]]:
    """Rows sorted by bucket, one bucket after the other."""
    rows = ((batch, i) for batch in batches for i in range(batch.num_rows))
    return groupby(rows, lambda row: row[0].column("bucket")[row[1]].as_py())


def _counts_of_words(layout: Layout, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of a bucket and the frequent ones, sorted, with their counts in the corpus."""
    order, starts = _in_order(words)
    found, sums = words[order][starts], np.add.reduceat(counts[order].astype(np.int64), starts) if len(words) else counts
    own = ~np.isin(found, layout.frequent)
    found, sums = np.concatenate([found[own], layout.frequent]), np.concatenate([sums[own], layout.frequent_counts])
    order = np.argsort(found)
    return found[order], sums[order]


def fit_katz(texts: DataFrame, column: str = "text", bucket_tokens: int = 1_000_000) -> KatzModel:
    """Fit the model on every text of a column; NULL is an empty text, repeated rows count each time.

    ``bucket_tokens`` bounds the pairs that one task holds at a time.
    """
    words = _word_counts(texts, column)
    total = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count("word").alias("words")).first()
    having = _having(words)
    word_discounts = Discounts.of(having)
    buckets = max(1, -(-total["tokens"] // bucket_tokens))
    # Each holds more than its share of one bucket, so there are fewer than buckets.
    large = words.where(F.col("count") * buckets > total["tokens"]).collect() if buckets > 1 else []
    large = sorted((r["word"] % 2**64, r["count"]) for r in large)
    layout = Layout(buckets, np.array([w for w, _ in large], np.uint64), np.array([c for _, c in large], np.int64))

    pairs = _pair_counts(texts, column, layout)
    small = F.filter("numbers", lambda n: n <= DISCOUNTED + 1)
    pair_discounts = Discounts.of(_having(pairs.select(F.explode(small).alias("count"))))

    freed = sum(r * having.get(r, 0) * (1 - word_discounts.kept[r]) for r in range(1, DISCOUNTED + 1))
    unknown = (1 + freed) / (total["tokens"] + 1)
    summary = Summary(total["tokens"], total["words"], layout, word_discounts, pair_discounts, unknown)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each word before, the discounted counts seen after it, and the share of these words anywhere."""
        for batch in batches:
            for i in range(batch.num_rows):
                after, befores, counts = (_numpy(batch.column(c)[i]) for c in ("words", "befores", "numbers"))
                found, sums = _counts_of_words(layout, after, counts)
                share = summary.word_share(sums[np.searchsorted(found, after)])
                order, starts = _in_order(befores)
                values = [np.add.reduceat(v[order], starts) for v in (pair_discounts.apply(counts), share)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(befores[order][starts].view(np.int64)), *map(pa.array, values)], names=["before", "seen", "share"]
                )

    sums = pairs.mapInArrow(contexts, "before long, seen double, share double").groupBy("before").agg(F.sum("seen").alias("seen"), F.sum("share").alias("share"))
    weight = F.log10((F.col("count") + 1 - F.col("seen")) / (1 - F.col("share")))
    weights = words.join(sums, F.col("word") == F.col("before")).select("before", weight.alias("weight"))
    return KatzModel(summary, pairs, _written(weights, "backoff-weights"))


def score_texts(docs: DataFrame, key: str, model: KatzModel, column: str = "text", passes: int = 2) -> DataFrame:
    """The log10 probability (``score``) of each text, boundary included.

    Returns one row per distinct ``key``, NULL too, with its tokens, those that
    the model knows and the sum of log10(count + 1) over them: texts that share
    a key are scored as one document made of them all, and other columns are
    left out.  NULL is an empty text.  The texts are read ``passes`` times, and
    each time only the pairs of some buckets move, which bounds the disk needed.
    """
    key_type = docs.schema[key].dataType
    summary, layout = model.summary, model.summary.layout

    def spread(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches, column):
            tokens, places = tokenize(piece.column(column))
            befores = np.concatenate([[_BOUNDARY], tokens[:-1]])
            now = layout.bucket(tokens, befores) % np.uint64(passes) == turn
            if not now.any():
                continue
            bucket, lists = layout.pack(tokens[now], befores[now], places[now].astype(np.int32))
            keys = piece.column(key)
            sent = pa.ListArray.from_arrays(
                np.arange(0, len(keys) * len(bucket) + 1, len(keys), dtype=np.int32), pa.concat_arrays([keys] * len(bucket))
            )
            yield pa.RecordBatch.from_arrays([pa.array(bucket), *lists, sent], names=["bucket", "words", "befores", "numbers", "keys"])

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by_bucket(batches):
            pairs, values = np.empty(0, np.uint64), np.empty(0)
            found, counts = layout.frequent, layout.frequent_counts
            for batch, i in rows:
                words, befores, numbers = (_numpy(batch.column(c)[i]) for c in ("words", "befores", "numbers"))
                if not batch.column("keys")[i].is_valid:
                    # The counts of the bucket come first.
                    order = np.argsort(hashes := _pair_hashes(words, befores))
                    pairs, values = hashes[order], np.log10(summary.pair_discounts.apply(numbers[order]))
                    found, counts = _counts_of_words(layout, words, numbers)
                    continue
                yield from _sums(batch.column("keys")[i].values, numbers, befores, *_look_up(words, befores, pairs, values, found, counts, summary.word_share))

    schema = T.StructType().add("key", key_type).add("before", "long").add("tokens", "long").add("known", "long").add("logs", "double").add("score", "double")
    sent_schema = T.StructType([*_PAIRS, T.StructField("keys", T.ArrayType(key_type))])
    counts = model.pairs.withColumn("keys", F.lit(None).cast(T.ArrayType(key_type)))
    parts = None
    for turn in range(passes):
        sent = docs.select(key, column).mapInArrow(partial(spread, turn=turn), sent_schema)
        both = counts.where(F.col("bucket") % passes == turn).unionByName(sent)
        dealt = both.repartition("bucket").sortWithinPartitions("bucket", F.col("keys").isNotNull())
        part = _written(dealt.mapInArrow(evaluate, schema), "text-scores")
        parts = part if parts is None else parts.union(part)
    backed_off = parts.where("before is not null").join(model.weights, "before").select("key", "tokens", "known", "logs", F.col("weight").alias("score"))
    sums = [F.sum(c).alias(c) for c in ("tokens", "known", "logs", "score")]
    return parts.where("before is null").drop("before").union(backed_off).groupBy(F.col("key").alias(key)).agg(*sums)


def _look_up(
    words: np.ndarray, befores: np.ndarray, pairs: np.ndarray, values: np.ndarray, found: np.ndarray, counts: np.ndarray, share: Callable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The corpus count of each word, whether its pair was seen, and its log10 share without the part of the context."""

    def at(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.minimum(np.searchsorted(table, wanted), max(len(table) - 1, 0))
        return place, table[place] == wanted if len(table) else np.zeros(len(wanted), bool)

    place, known = at(found, words)
    count = np.where(known, counts[place], 0) if len(found) else np.zeros(len(words), np.int64)
    place, seen = at(pairs, _pair_hashes(words, befores))
    value = np.log10(share(count))
    value[seen] = values[place[seen]]
    return count, seen, value


def _sums(keys: pa.Array, places: np.ndarray, befores: np.ndarray, count: np.ndarray, seen: np.ndarray, value: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What the tokens of one bucket add to each text, then the contexts of those backed off."""
    logs = np.log10(count + 1.0)
    # After a word, its count plus one divides every probability; over a text these
    # words are its tokens, as a boundary comes first instead of last.
    sums = [np.bincount(places, w, len(keys)) for w in (None, count > 0, logs, value - logs)]
    met = np.flatnonzero(sums[0])
    names = ["key", "before", "tokens", "known", "logs", "score"]
    integers = [pa.array(s[met].astype(np.int64)) for s in sums[:2]]
    yield pa.RecordBatch.from_arrays(
        [keys.take(pa.array(met)), pa.nulls(len(met), pa.int64()), *integers, *(pa.array(s[met]) for s in sums[2:])], names=names
    )
    n = int((~seen).sum())
    zeros = [pa.array(np.zeros(n, dtype)) for dtype in (np.int64, np.int64, np.float64, np.float64)]
    yield pa.RecordBatch.from_arrays([keys.take(pa.array(places[~seen])), pa.array(befores[~seen].view(np.int64)), *zeros], names=names)
