"""Session settings and the shared folder used to cut lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day boundaries for log times and
# adaptive execution so shuffle partitions coalesce and skewed joins split.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sorted keys need no finer ranges; samples of them go through the driver.
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "20",
}
# A table is broadcast, through the driver, up to this size.  Sizes are those of
# compressed files, which grow many times in memory.
BROADCAST_BYTES = 1 << 20


def apply_session_defaults(spark: SparkSession) -> None:
    """Pin the settings the warehouse semantics depend on, and keep growing tables off the driver."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    if spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold() > BROADCAST_BYTES:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(BROADCAST_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    The folder named by ``spark.checkpoint.dir`` (or already set on the
    SparkContext) is used as is.  Without one, a folder below the session's
    warehouse serves, which every executor reaches as well.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if not current.isDefined():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
        current = sc._jsc.sc().getCheckpointDir()
    return current.get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"
