"""Compression of vectors to short codes, with nearest entries found by Orchard's search.

A vector is cut into parts, and each part is stored as the number of the
nearest entry of that part's codebook.  The codebooks start from given
vectors and move to the mean of the parts that chose them, round by round.
All values are whole numbers, so codes and codebooks do not depend on how the
rows are spread over tasks.

Orchard's search keeps, for every entry, the others sorted by their distance
from it.  It follows the list of the best entry so far, jumps to the list of
a better one once found, and stops where the list is more than twice as far
from the entry as the vector: nothing beyond can be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.vectors import matrix

# Distances between values below this size fit into 64 bits for parts of up to 512 values.
LARGEST_VALUE = 2**25


@dataclass(frozen=True)
class Codebook:
    """The entries for one part of the vectors, each with its neighbours by distance."""

    entries: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray) -> Codebook:
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(-1)
        neighbours = np.argsort(gaps, axis=1, kind="stable")
        return cls(entries, neighbours, np.take_along_axis(gaps, neighbours, 1))

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row and its squared distance; ties go to the lower number.

        All rows search side by side, each with its own place in the lists.
        """
        best = np.zeros(len(parts), np.int64)
        distance = ((parts - self.entries[0]) ** 2).sum(1)
        place = np.zeros(len(parts), np.int64)
        visited = np.zeros((len(parts), len(self.entries)), bool)
        visited[:, 0] = True
        open_rows = np.arange(len(parts))
        while True:
            open_rows = open_rows[place[open_rows] < len(self.entries)]
            # Both sides are squared, so twice the distance is four times its square.
            near = self.gaps[best[open_rows], place[open_rows]] <= 4 * distance[open_rows]
            open_rows = open_rows[near]
            if not len(open_rows):
                return best, distance
            entry = self.neighbours[best[open_rows], place[open_rows]]
            place[open_rows] += 1
            new = ~visited[open_rows, entry]
            rows, entry = open_rows[new], entry[new]
            visited[rows, entry] = True
            found = ((parts[rows] - self.entries[entry]) ** 2).sum(1)
            better = (found < distance[rows]) | ((found == distance[rows]) & (entry < best[rows]))
            rows = rows[better]
            best[rows], distance[rows], place[rows] = entry[better], found[better], 0


def _cut(rows: np.ndarray, parts: int) -> list[np.ndarray]:
    return np.array_split(rows.astype(np.int64), parts, axis=1)


def learn_codebooks(vectors: DataFrame, column: str, first: np.ndarray, parts: int = 8, rounds: int = 6) -> list[Codebook]:
    """Codebooks for each of ``parts`` consecutive parts, from the whole-number vectors ``first``.

    ``vectors`` holds whole-number arrays of one length, below
    ``LARGEST_VALUE``; each round reads it once, so pass a written table.  An
    entry moves to the mean of its parts, rounded down; one without parts
    stays.  Only a sum per codebook value reaches the driver.
    """
    books = [Codebook.of(part) for part in _cut(first, parts)]
    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = [np.zeros_like(book.entries) for book in books]
            members = [np.zeros(len(book.entries), np.int64) for book in books]
            for batch in batches:
                if batch.num_rows:
                    for k, part in enumerate(_cut(matrix(batch, column), parts)):
                        chosen = books[k].nearest(part)[0]
                        np.add.at(sums[k], chosen, part)
                        members[k] += np.bincount(chosen, minlength=len(members[k]))
            for k, (total, count) in enumerate(zip(sums, members)):
                used = np.flatnonzero(count)
                yield pa.RecordBatch.from_pydict(
                    {"part": np.full(len(used), k, np.int32), "entry": used.astype(np.int32), "members": count[used], "sums": list(total[used])},
                    schema=pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("members", pa.int64()), ("sums", pa.list_(pa.int64()))]),
                )

        summed = vectors.select(column).mapInArrow(add_up, "part int, entry int, members long, sums array<long>")
        cells = summed.select("part", "entry", "members", F.posexplode("sums").alias("place", "value"))
        means = cells.groupBy("part", "entry", "place").agg(F.sum("value").alias("total"), F.sum("members").alias("members"))
        entries = [book.entries.copy() for book in books]
        for row in means.collect():
            entries[row["part"]][row["entry"], row["place"]] = row["total"] // row["members"]
        books = [Codebook.of(part) for part in entries]
    return books


def encode_vectors(vectors: DataFrame, column: str, books: list[Codebook]) -> DataFrame:
    """Add ``code``, the chosen entry of each part, and ``error``, the squared distance to them in all.

    Columns of ``vectors`` with these names are replaced.  Rows are encoded one
    by one: repeated rows get the same code, and no row is dropped.
    """
    keep = [c for c in vectors.columns if c not in ("code", "error")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [book.nearest(part) for book, part in zip(books, _cut(matrix(batch, column), len(books)))]
                codes = np.stack([chosen for chosen, _ in found], 1).astype(np.int32)
                error = np.sum([distance for _, distance in found], axis=0)
                lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, len(books), dtype=np.int32), codes.ravel())
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], lists, pa.array(error)], names=[*keep, "code", "error"])

    return vectors.mapInArrow(encode, vectors.select(keep).schema.add("code", T.ArrayType(T.IntegerType())).add("error", "long"))


def decode_vectors(coded: DataFrame, books: list[Codebook], name: str = "decoded") -> DataFrame:
    """Add ``name``: the vector that each ``code`` stands for."""
    table = F.lit([[[int(v) for v in entry] for entry in book.entries] for book in books])
    chosen = F.transform("code", lambda entry, part: F.get(F.get(table, part), entry))
    return coded.withColumn(name, F.flatten(chosen))
