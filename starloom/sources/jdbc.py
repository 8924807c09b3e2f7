"""Relational sources and sinks over JDBC.

Reads are split into parallel ranges of a numeric column, so each executor
reads one slice over its own connection; writes go out in batches per
partition.  The database driver must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas

# Column that splits each order-system table into parallel ranges.
SPLIT_COLUMNS = {
    "companies": "cuit",
    "customers": "customer_id",
    "products": "product_id",
    "order_headers": "order_id",
    "order_lines": "order_line_id",
}


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``split_column``.

    ``lower`` and ``upper`` only set the stride; rows outside them are still
    read (by the first and last range).
    """
    return spark.read.jdbc(
        url, table, column=split_column, lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=properties or {},
    )


def split_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None):
    """The least and greatest value of a split column, asked of the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return (row["lo"] or 0), (row["hi"] or 0)


def extract_sources(
    spark: SparkSession, url: str, partitions: int = 16, properties: dict | None = None
) -> dict[str, DataFrame]:
    """The five order-system tables, each read in parallel ranges, typed as declared."""
    out = {}
    for name, column in SPLIT_COLUMNS.items():
        lo, hi = split_bounds(spark, url, name, column, properties)
        df = read_jdbc(spark, url, name, column, int(lo), int(hi) + 1, partitions, properties)
        schema = schemas.SOURCES[name]
        out[name] = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields
                               if f.name in df.columns])
    return out


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 10_000,
    partitions: int | None = None,
    properties: dict | None = None,
) -> None:
    """Append ``df`` to ``table``, batching inserts per partition.

    ``partitions`` caps the number of concurrent connections.
    """
    out = df.coalesce(partitions) if partitions else df
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    out.write.jdbc(url, table, mode="append", properties=props)
