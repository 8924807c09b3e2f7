"""File sources: the lead sheet, lookup CSVs and rotated text logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header of the lead sheet, in file order.
LEAD_CSV_COLUMNS = ["FirstName", "LastName", "fullname", "Document", "BirthDate", "campaign"]
_LEAD_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LEAD_CSV_COLUMNS])
_LEAD_NAMES = ["first_name", "last_name", "full_name", "document", "birth_date", "campaign"]


def read_leads_csv(spark: SparkSession, path: str | list[str], malformed: bool = False) -> DataFrame:
    """Read the lead sheet as six text columns (UTF-8, header, optional BOM).

    Types are never inferred: dates stay text until staging parses them.
    With ``malformed``, a seventh column of that name holds the raw text of
    rows with too many or too few cells, for the quarantine.
    """
    schema = T.StructType([*_LEAD_CSV_SCHEMA, T.StructField("malformed", T.StringType())]) if malformed else _LEAD_CSV_SCHEMA
    df = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "malformed")
        .schema(schema)
        .csv(path)
    )
    return df.select([F.col(c).alias(n) for c, n in zip(LEAD_CSV_COLUMNS, _LEAD_NAMES)] + df.columns[6:])


def read_lookup_csv(
    spark: SparkSession, path: str, schema: T.StructType, encoding: str = "ISO-8859-1"
) -> DataFrame:
    """Read a lookup CSV (status codes, users) with a fixed schema and encoding."""
    return (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("enforceSchema", False)
        .schema(schema)
        .csv(path)
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Give each text line its 1-based line number within its log file.

    ``lines`` must come straight from a text scan with ``file_name``,
    ``file_path``, ``block_start`` and ``pos`` columns, where ``pos`` is
    ``monotonically_increasing_id()`` taken on the scan, so it grows in file
    order within each split.  A part of a log file written by
    :func:`write_log_lines` names its first line in its path, so it is
    numbered without the others.  A line's number follows from that, the
    lines in earlier splits of the part and its place in its own split.
    Only one row per split is aggregated and broadcast; no file is gathered in
    one task, and the lines themselves are not shuffled.
    """
    split_key = ["file_name", "file_path", "block_start"]
    splits = lines.groupBy(*split_key).agg(
        F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n")
    )
    before = (
        Window.partitionBy("file_name", "first_line")
        .orderBy("file_path", "block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    named = F.nullif(F.regexp_extract("file_path", r"/first_line=(\d+)/", 1), F.lit(""))
    splits = splits.withColumn("first_line", F.coalesce(named.cast("long"), F.lit(1)))
    splits = splits.withColumn("lines_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return lines.join(
        F.broadcast(splits.select(*split_key, "first_pos", "first_line", "lines_before")), split_key
    ).select(
        "file_name",
        (F.col("first_line") + F.col("lines_before") + F.col("pos") - F.col("first_pos")).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )


def log_file_name(path: Column) -> Column:
    """The log file a path belongs to.

    A folder written by :func:`write_log_lines` holds each log file as part
    files below ``file_name=<name>/``; otherwise the file's own name is the
    log file name.
    """
    partitioned = F.regexp_extract(path, r"/file_name=([^/]+)/(?:first_line=\d+/)?[^/]+$", 1)
    return F.when(partitioned != "", partitioned).otherwise(F.regexp_extract(path, r"([^/]+)$", 1))


def scan_with_positions(text_df: DataFrame) -> DataFrame:
    """Attach log file name, path, split start and scan position to a text scan."""
    return text_df.select(
        log_file_name(F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value"),
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file below a folder (or matching a pattern) as ``path``; none is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("path")


def read_log_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read rotated log files as ``(file_name, line_no, line)`` rows."""
    return number_lines(scan_with_positions(spark.read.text(path)))


def write_log_lines(lines: DataFrame, folder: str, lines_per_part: int = 1_000_000, compression: str = "none") -> None:
    """Append lines as text, in sub-folders ``file_name=<name>/first_line=<number>``.

    ``lines`` has ``file_name``, ``line_no`` and ``line``.  Each stretch of
    ``lines_per_part`` lines is written by one task as one file, so a large
    log file is spread over several, and :func:`read_log_lines` numbers them
    back as given, together or one at a time.  ``compression`` names a codec
    of Spark's text files; a compressed part is read by one task.
    """
    first = (F.floor((F.col("line_no") - 1) / lines_per_part) * lines_per_part + 1).cast("long")
    (
        lines.withColumn("first_line", first)
        .repartition("file_name", "first_line")
        .sortWithinPartitions("file_name", "first_line", "line_no")
        .select("file_name", "first_line", "line")
        .write.mode("append")
        .option("compression", compression)
        .partitionBy("file_name", "first_line")
        .text(folder)
    )
