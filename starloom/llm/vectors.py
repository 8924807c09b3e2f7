"""Vectors as whole-number or float arrays: cleaning, and matrices from Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, column: str, limit: float = float("inf")) -> DataFrame:
    """Rows whose vector is whole: no NULL, NaN or infinite entry, none of ``limit`` or more in size.

    Empty vectors go too, and so do those of another length than most (the
    longer one on a tie).  Only one count per length reaches the driver.
    """

    def sound(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double")) < F.lit(float(limit)), F.lit(False))

    whole = df.where((F.size(column) > 0) & F.forall(column, sound))
    lengths = whole.groupBy(F.size(column).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(column) == F.lit(usual["length"] if usual else 0))


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """The vectors of an Arrow batch, all of one length, as the rows of a matrix."""
    lists = batch.column(column)
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
