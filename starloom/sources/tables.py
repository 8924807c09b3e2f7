"""Source tables stored as Parquet, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas


def read_source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one source table (``<source_dir>/<name>.parquet``).

    Columns are cast to the declared schema by name, so a file written with
    a narrower integer or a different column order still reads the same.
    Casting after the scan keeps projection and filter pushdown intact.
    """
    schema = (schemas.SOURCES | schemas.LOOKUPS)[name]
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_sources(spark: SparkSession, source_dir: str, names=None) -> dict[str, DataFrame]:
    """All (or the named) source tables of a folder, by name."""
    names = names or list(schemas.SOURCES)
    return {n: read_source_table(spark, source_dir, n) for n in names}
