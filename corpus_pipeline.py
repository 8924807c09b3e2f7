"""From raw documents to shards of training data.

Each stage takes the documents that the one before it kept.  `run` writes
every stage's result under the session's checkpoint folder and reads it back,
so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontamination, mixing, quality_rules, sharding, similarity_join
from starloom.operators.keys import materialize
from starloom.plans.staging import rows_where


def clean_by_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove failing lines, then the documents that lost too much or fail as a whole.

    Other columns keep their values, also those called like a measure.
    """
    # Packed, so that no measure takes the place of a column.
    packed = docs.select("text", F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("_document"))
    # A plain filter would be pushed below and repeat all measures.
    kept = rows_where(quality_rules.clean_lines(packed), F.col("kept"), ["clean_text", "_document"])
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text")}
    return kept.select(*[new.get(c, F.col("_document").getField(c)).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each class of similar ones."""
    return similarity_join.one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item, even with other names, numbers or units."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put the documents in an order that lifts small sources; all of them stay."""
    return mixing.in_mix_order(mixing.mix_sources(docs, mixing.tempered_weights(docs)).drop("on_target"))


def assign_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Give every document its region, rack and shard, and its place there in the order of the mix."""
    order = ["mix_block", "mix_row"]
    return sharding.shard_rows(docs, "doc_id", sharding.even_tree(24), order=order).drop(*order)


STAGES = [
    ("quality_rules", clean_by_rules),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_by_weight),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), f"corpus-{name}")
    return docs
