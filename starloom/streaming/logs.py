"""Streaming pickup and counting of rotated access-log files.

The log folder is read with ``readStream.text``; each rotated file is
picked up once, and progress lives in the checkpoint folder, so a stopped
query resumes where it left off.  Sinks are written per micro-batch under
``batch_id=<n>`` with overwrite, so a batch replayed after a failure
replaces its own output instead of adding it twice (exactly-once output on
top of the at-least-once delivery of ``foreachBatch``).

Counting queries keep their running totals in the state store and emit
updated keys each batch (update mode); :func:`latest_counts` reads the
newest value of every key.  Without a watermark every late line counts, at
the price of state that grows with the number of keys; with
``late_tolerance`` days are tumbling event-time windows and state older
than the tolerance is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import date_key
from starloom.functions.text import text_key
from starloom.functions.weblog import device_of
from starloom.operators.keys import materialize, max_key
from starloom.plans.staging import STAGED_HIT_COLUMNS, classify_log_lines, rows_where
from starloom.plans.facts import load_fact_webvisits, utc_day
from starloom.plans.months import is_new, tracked, untracked
from starloom.schemas import FACT_WEBVISITS
from starloom.sources.files import log_file_name, number_lines, scan_with_positions

# The state store provider used when the session has none configured.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb_state(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, "", "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"):
        try:
            spark.conf.set(key, ROCKSDB_PROVIDER)
        except Exception:
            # The provider cannot change once a stateful query has run in
            # this session; the configured one is kept.
            pass


def _log_stream(spark: SparkSession, log_dir: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.format("text")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(log_dir)


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Every row a batch-partitioned sink holds (the ``batch_id`` column dropped)."""
    return spark.read.schema(schema).parquet(folder)


def latest_counts(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """The newest value of every key in an update-mode sink folder.

    Each batch holds the keys it changed with their running totals; the
    value of the highest batch id wins.  ``max_by`` aggregates partially, so
    no key's history is gathered in one task.
    """
    history = spark.read.parquet(folder)
    values = [c for c in history.columns if c not in keys and c != "batch_id"]
    latest = history.groupBy(*keys).agg(
        *[F.max_by(F.col(c), F.col("batch_id")).alias(c) for c in values]
    )
    return latest


def _parsed_once(numbered: DataFrame) -> DataFrame:
    """A batch's hits and malformed lines, written once so that both sinks read the same parse.

    The raw text is kept for malformed lines only.
    """
    classified = classify_log_lines(numbered).withColumnRenamed("host", "remote_host")
    raw = F.when(~F.col("valid"), F.col("line"))
    return materialize(classified.select("valid", *STAGED_HIT_COLUMNS, raw.alias("line")), "stream_lines")


def ingest_new_logs(
    spark: SparkSession,
    log_dir: str,
    staged_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stage every new rotated log file: valid lines as hits, bad ones quarantined.

    Line numbers come from the scan itself (split start and position), so
    each micro-batch numbers its files without gathering a file in one task.
    Returns the started query; with ``available_now`` it stops once every
    file present has been processed.
    """
    lines = _log_stream(spark, log_dir, files_per_batch).select("value", "_metadata")

    def stage(batch: DataFrame, batch_id: int) -> None:
        # Inside a micro-batch the input is a plain file scan again, so scan
        # positions follow file order within each split.
        numbered = number_lines(scan_with_positions(batch))
        lines = _parsed_once(numbered)
        _write_batch(lines.where("valid").select(STAGED_HIT_COLUMNS), staged_dir, batch_id)
        rejected = lines.where("not valid").select("file_name", "line_no", "line", F.lit("malformed line").alias("reject_reason"))
        _write_batch(rejected, quarantine_dir, batch_id)

    writer = lines.writeStream.foreachBatch(stage).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_fact_webvisits(
    spark: SparkSession,
    log_dir: str,
    dim_customer: DataFrame,
    fact_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Load the visit fact as log files arrive, each whole and in the order of their names.

    The result is that of the daily load: the first file with a customer-day
    decides its hits, later ones are dropped.  What earlier batches stored is
    the state, so nothing is kept beside the fact itself; a batch that is
    replayed after a stop replaces its own rows and looks only at those before
    it.  Malformed lines go to ``quarantine_dir``.  Read the fact with
    :func:`read_batches`.
    """
    customers = materialize(dim_customer.select("sk_customer", "username"), "stream_customers")
    columns = FACT_WEBVISITS.fieldNames()

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = _parsed_once(number_lines(scan_with_positions(batch)))
        _write_batch(lines.where("not valid").select("file_name", "line_no", "line"), quarantine_dir, batch_id)
        hits = lines.where("valid")
        earlier = None
        if batch_id > 0:
            # Only days that the batch brings are looked up; the files of others are skipped by their statistics.
            day = date_key(utc_day("received_at"))
            first, last = hits.agg(F.min(day), F.max(day)).first()
            stored = spark.read.schema(T.StructType([*FACT_WEBVISITS, T.StructField("batch_id", T.LongType())])).parquet(fact_dir)
            earlier = tracked(stored.where(F.col("batch_id") < batch_id), columns)
            start_after = max_key(earlier, "sk_webvisit")
            earlier = earlier.where(F.col("visit_date").between(first or 0, last or 0))
        rows = load_fact_webvisits(earlier, hits, customers) if earlier is not None else untracked(load_fact_webvisits(None, hits, customers))
        new_rows = rows.where(is_new()).select(columns)
        if earlier is not None:
            # Keys go on from the whole fact, not from the days looked up.
            shift = start_after - max_key(earlier, "sk_webvisit")
            new_rows = new_rows.withColumn("sk_webvisit", F.col("sk_webvisit") + F.lit(shift))
        _write_batch(new_rows.sortWithinPartitions("visit_date"), fact_dir, batch_id)

    lines = _log_stream(spark, log_dir, files_per_batch).select("value", "_metadata")
    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _named_hits(spark: SparkSession, log_dir: str, files_per_batch: int | None) -> DataFrame:
    """Valid hits of named users in the stream, with their username key and device."""
    text = _log_stream(spark, log_dir, files_per_batch)
    lines = text.select(
        log_file_name(F.col("_metadata.file_path")).alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )
    hits = rows_where(classify_log_lines(lines), F.col("valid"), ["remote_user", "received_at", "user_agent"])
    return hits.where(F.col("remote_user") != "-").select(
        text_key("remote_user").alias("user_key"), "received_at", device_of("user_agent").alias("device")
    )


def _customers_by_user(dim_customer: DataFrame) -> DataFrame:
    """A fixed snapshot of customer keys by username, written once when a query starts."""
    named = dim_customer.where(F.col("username").isNotNull())
    return materialize(named.select("sk_customer", text_key("username").alias("user_key")), "stream_customers")


def _start_counts(
    counts: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool, state_partitions: int | None
) -> StreamingQuery:
    """Start an update-mode count with ``state_partitions`` state-store partitions.

    The number is read from the session when a query first starts and is
    then fixed by its checkpoint, so it is set only around ``start``.
    Default: the cluster's default parallelism.
    """
    spark = counts.sparkSession
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: _write_batch(df, out_dir, batch_id))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def stream_daily_visits(
    spark: SparkSession,
    log_dir: str,
    dim_customer: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    late_tolerance: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running hit counts per (customer, UTC day, device) as log files arrive.

    Days are one-day tumbling windows on the UTC event time, so late lines
    count in their own day whatever file brings them.  Read the result with
    ``latest_counts(spark, out_dir, ["sk_customer", "visit_date", "device"])``.
    """
    _use_rocksdb_state(spark)
    hits = _named_hits(spark, log_dir, files_per_batch)
    if late_tolerance:
        hits = hits.withWatermark("received_at", late_tolerance)
    # Counted per username first, so only changed totals meet the customers.
    counts = hits.groupBy("user_key", F.window("received_at", "1 day").alias("day"), "device").agg(
        F.count(F.lit(1)).alias("hits")
    )
    out = counts.join(_customers_by_user(dim_customer), "user_key").select("sk_customer", utc_day(F.col("day.start")).alias("visit_date"), "device", "hits")
    return _start_counts(out, out_dir, checkpoint_dir, available_now, state_partitions)


def stream_device_counts(
    spark: SparkSession,
    log_dir: str,
    dim_customer: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running total of attributed visits per device as log files arrive.

    Read the result with ``latest_counts(spark, out_dir, ["device"])``.
    """
    _use_rocksdb_state(spark)
    hits = _named_hits(spark, log_dir, files_per_batch).join(_customers_by_user(dim_customer), "user_key")
    counts = hits.groupBy("device").agg(F.count(F.lit(1)).alias("visits"))
    return _start_counts(counts, out_dir, checkpoint_dir, available_now, state_partitions)


