"""Find texts whose sets of word 5-grams are similar, by Jaccard coefficient.

Texts that share a band of MinHash values are compared value by value.  After
each batch of values, the posterior probability that the pair reaches the
threshold is worked out from the matches so far, and the pair is dropped once
it falls below a tolerance.  The pairs that remain join texts into families;
within each family, every pair is verified on the 5-grams themselves.

Equal texts are one node throughout, so copies never multiply the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.groups import connected_groups, in_blocks, whole_groups
from starloom.llm.words import WordHashes, windows
from starloom.operators.keys import materialize


@dataclass(frozen=True)
class Similarity:
    """What counts as similar, and how candidates are searched.

    With 25 bands of 5 values, a pair at the threshold of 0.8 shares a band
    with a probability of 0.99995.
    """

    threshold: float = 0.8
    words: int = 5
    bands: int = 25
    band_values: int = 5
    tolerance: float = 1e-5
    bucket_rows: int = 4000
    family_rows: int = 500

    @property
    def values(self) -> int:
        return self.bands * self.band_values


def text_shingles(text: str | None, hashes: WordHashes, width: int) -> tuple[int, np.ndarray]:
    """A text's identity and its distinct windows; a shorter text is one window."""
    words = (text or "").lower().split()
    each = hashes.of(words)
    runs = np.unique(windows(each, min(width, max(len(words), 1))))
    identity = windows(each, len(words))[0] if len(words) <= 8 and words else _fold(each)
    return int(identity.astype(np.int64)), runs


def _fold(each: np.ndarray) -> np.uint64:
    """One hash of all words in order."""
    place = np.arange(1, len(each) + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
    mixed = (each ^ place) * np.uint64(0x9E3779B97F4A7C15)
    return np.bitwise_xor.reduce(mixed ^ (mixed >> np.uint64(31)), initial=np.uint64(len(each)))


def min_values(shingles: np.ndarray, count: int) -> np.ndarray:
    """``count`` MinHash values of 32 bits."""
    draw = np.random.default_rng(20)
    factors = draw.integers(1, 2**32, count, dtype=np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 2**32, count, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 2048):
        part = short[at : at + 2048]
        np.minimum(least, (factors[:, None] * part + shifts[:, None]).min(axis=1), out=least)
    return least


def sketch_texts(df: DataFrame, key: str, text: str, how: Similarity) -> DataFrame:
    """``key``, the text's identity, its MinHash values and a hash of each band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            ids, sketches, bands = [], [], []
            for value in batch.column(1):
                identity, shingles = text_shingles(value.as_py(), hashes, how.words)
                ids.append(identity)
                values = min_values(shingles, how.values)
                sketches.append(values.astype(np.uint16).tobytes())
                banded = values.astype(np.uint64).reshape(how.bands, how.band_values).T
                bands.append([_fold(column).astype(np.int64) for column in banded.T] if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.int64()), pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["key", "text_id", "values", "bands"],
            )

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(run, f"key {kind}, text_id long, values binary, bands array<long>")


def least_matches(how: Similarity) -> dict[int, int]:
    """For each number of compared values, the matches below which a pair is dropped.

    With a uniform prior, m matches among n values leave a probability of
    P(Binomial(n + 1, threshold) <= m) that the coefficient reaches the threshold.
    """
    needed = {}
    t = how.threshold
    for n in range(how.band_values * 5, how.values + 1, how.band_values * 5):
        reached = 0.0
        for m in range(n + 1):
            reached += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            if reached >= how.tolerance:
                break
        needed[n] = m
    return needed


def likely_links(frames: Iterator[pd.DataFrame], how: Similarity) -> Iterator[pd.DataFrame]:
    """Join the texts of each bucket that are likely similar; a forest, not all pairs."""
    needed = least_matches(how)
    for frame in whole_groups(frames, ["band", "bucket", "part"]):
        ids = frame["text_id"].to_numpy()
        values = np.frombuffer(b"".join(frame["values"]), np.uint16).reshape(len(frame), -1)
        group = frame.groupby(["band", "bucket", "part"], sort=False).ngroup().to_numpy()
        root = np.arange(len(ids))
        for step in range(1, len(ids)):
            left = np.flatnonzero(group[:-step] == group[step:])
            if not len(left):
                break
            left = left[root[left] != root[left + step]]
            matches, seen = np.zeros(len(left), int), 0
            for n, least in needed.items():
                matches += (values[left, seen:n] == values[left + step, seen:n]).sum(axis=1)
                stay = matches >= least
                left, matches, seen = left[stay], matches[stay], n
            for i in left:
                a, b = root[i], root[i + step]
                if a != b:
                    # Rows of a bucket lie together, so only they can share the root.
                    lo, hi = np.searchsorted(group, [group[i], group[i] + 1])
                    span = root[lo:hi]
                    span[span == max(a, b)] = min(a, b)
        moved = root != np.arange(len(ids))
        yield pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})


def verified_links(frames: Iterator[pd.DataFrame], how: Similarity) -> Iterator[pd.DataFrame]:
    """For each text of a family: how many others are similar, and the least text reached through them."""
    for frame in whole_groups(frames, ["family", "part"]):
        for _, family in frame.groupby(["family", "part"], sort=False):
            sets = [np.frombuffer(s, np.uint64) for s in family["shingles"]]
            sizes = np.array([len(s) for s in sets])
            near = _common(sets) >= how.threshold * (sizes[:, None] + sizes) / (1 + how.threshold) - 1e-6
            block = family["block"].to_numpy()
            if (block != block[0]).any():
                # Pairs within one block are counted where the block meets itself.
                near &= block[:, None] != block
            np.fill_diagonal(near, False)
            root = np.arange(len(sets))
            while True:
                reached = np.minimum(root, np.where(near, root, len(sets)).min(axis=1))
                if (reached == root).all():
                    break
                root = reached
            ids = family["text_id"].to_numpy()
            yield pd.DataFrame({"text_id": ids, "n_links": near.sum(axis=1), "reached": ids[root]})


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[element] > 1
    number = np.cumsum(held > 1) - 1
    owner, column = owner[shared], number[element[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for at in range(0, int((held > 1).sum()), width):
        lo, hi = np.searchsorted(column, [at, at + width])
        member = np.zeros((len(sets), width), np.float32)
        member[owner[lo:hi], column[lo:hi] - at] = 1
        out += member @ member.T
    return out


def similar_documents(df: DataFrame, key: str = "doc_id", text: str = "text", how: Similarity = Similarity()) -> DataFrame:
    """One row per document: ``key``, ``text_id``, ``class_id`` and ``n_links``.

    Words are parted by white space and compared in lower case.  Documents
    with the same words share a ``text_id``; ``n_links`` counts the other
    texts similar to a document's own, and ``class_id`` is shared by all
    documents that links or equal words connect.  NULL, empty and blank
    texts are copies of each other without links; a text of fewer than five
    words is one window.  Repeated rows and keys each get a row.  Only
    ``key`` and ``text`` are read.
    """
    docs = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sketches = materialize(sketch_texts(docs, "key", "text", how), "sketches")
    texts = materialize(
        sketches.groupBy("text_id").agg(F.first("values").alias("values"), F.first("bands").alias("bands")), "texts"
    )
    buckets = texts.select("text_id", F.posexplode("bands").alias("band", "bucket"))
    sizes = buckets.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = buckets.join(sizes, ["band", "bucket"]).join(texts.select("text_id", "values"), "text_id")
    by = ["band", "bucket", "part"]
    met = in_blocks(shared, F.col("size"), F.col("text_id"), how.bucket_rows).select("text_id", "values", *by)
    likely = met.repartition(*by).sortWithinPartitions(*by).mapInPandas(
        lambda frames: likely_links(frames, how), "a long, b long"
    )
    families = connected_groups(likely).toDF("text_id", "family")
    members = families.join(families.groupBy("family").agg(F.count(F.lit(1)).alias("size")), "family")

    # One document stands for all with the same words.
    chosen = sketches.join(members, "text_id").groupBy("text_id").agg(
        F.min("key").alias("key"), F.first("family").alias("family"), F.first("size").alias("size")
    )
    # The members grow with the documents, so they are merged at every size.
    texts_of = docs.join(materialize(chosen, "family-members").hint("merge"), "key").dropDuplicates(["text_id"])
    width = how.words

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [text_shingles(t.as_py(), hashes, width)[1].tobytes() for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.binary())], names=["text_id", "family", "size", "shingles"])

    sets = texts_of.select("text_id", "family", "size", "text").mapInArrow(
        shingle, "text_id long, family long, size long, shingles binary"
    )
    by = ["family", "part"]
    met = in_blocks(sets, F.col("size"), F.col("text_id"), how.family_rows).drop("size")
    verified = materialize(
        met.repartition(*by).sortWithinPartitions(*by).mapInPandas(
            lambda frames: verified_links(frames, how), "text_id long, n_links long, reached long"
        ),
        "verified-links",
    )
    classes = connected_groups(verified.select("text_id", "reached")).toDF("text_id", "class_id")
    links = verified.groupBy("text_id").agg(F.sum("n_links").alias("n_links")).join(classes, "text_id", "left")
    return sketches.select("key", "text_id").join(links, "text_id", "left").select(
        F.col("key").alias(key),
        "text_id",
        F.coalesce("class_id", "text_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def one_per_class(df: DataFrame, key: str = "doc_id", text: str = "text", how: Similarity = Similarity()) -> DataFrame:
    """One row of ``df`` for each class: the one with the least key, NULL keys last.

    Rows with equal or NULL keys are told apart by a number of their own.
    """
    # Written first, as the numbers would change if the rows were read anew.
    numbered = materialize(df.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    row = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("name"), F.col("_row").alias("row"))
    found = similar_documents(numbered.select(row.alias("_id"), text), "_id", text, how)
    least = found.groupBy("class_id").agg(F.min("_id").alias("_id")).select(F.col("_id.row").alias("_row"))
    return numbered.join(materialize(least, "kept-rows").hint("merge"), "_row", "left_semi").select(df.columns)
