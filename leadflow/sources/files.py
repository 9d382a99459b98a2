"""Readers for raw files in a lake folder.

These produce the same row shapes as the lake tables, so every plan runs
unchanged on either: report lines from gzip call reports, whole log files,
the historical billing CSV, and the file listing itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HISTORY_CSV_SCHEMA = ("callerid bigint, delivery_code string, practice string, caller_name string, "
                      "how_sent string, toll bigint, call_date string, lead_delivery_date string, "
                      "processed string, af_acct int, af_prac_id int")


def _decoded_path() -> Column:
    """The source file's path as text. Spark reports it as a URI, with
    spaces and other characters percent-encoded; a literal '+' is escaped
    first so that decoding keeps it."""
    uri = F.col("_metadata.file_path")
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Files below ``root`` (recursively) whose name matches ``glob``, with
    modification time and size. File contents are never read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(
        "path", F.col("modificationTime").alias("modification_time"), "length")


def read_report_lines(spark: SparkSession, paths) -> DataFrame:
    """``(file_path, line_no, line)`` for every line of text report files.

    Lines are read one at a time, also from gzip files, and large plain files
    are split over tasks. A line's number is its place in its part of the file
    plus the lines of the parts before, which are counted first.
    """
    lines = spark.read.text(paths, lineSep="\n").select(
        _decoded_path().alias("file_path"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("id"), F.regexp_replace("value", r"\r$", "").alias("line"))
    before = Window.partitionBy("file_path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file_path", "part").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("lines")) \
                 .withColumn("before", F.coalesce(F.sum("lines").over(before), F.lit(0)))
    return lines.join(parts, ["file_path", "part"]).select(
        "file_path", (F.col("id") - F.col("first") + F.col("before")).cast("int").alias("line_no"), "line")


def read_log_files(spark: SparkSession, paths) -> DataFrame:
    """``(file_path, content)``, one row per log file."""
    return spark.read.text(paths, wholetext=True).select(_decoded_path().alias("file_path"),
                                                        F.col("value").alias("content"))


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """The historical billing extract: a headered CSV whose quoted fields may
    span lines."""
    return spark.read.csv(path, header=True, schema=HISTORY_CSV_SCHEMA, escape='"', multiLine=True)
