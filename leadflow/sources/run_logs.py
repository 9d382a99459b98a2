"""Refresh log files.

A record ends in ``==>>`` and a newline and holds eight ``|``-separated
fields: time ``yyyy.MM.dd/HH.mm.ss``, logger, module, process, thread,
function, ``[LEVEL]`` and message. Messages may hold pipes and newlines, so
a record splits into at most eight fields. Some files open with a header
record of field names; an unterminated tail is an incomplete write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.temporal import LOG_STAMP, parse_wall_clock

RECORD_END = "==>>\n"


def parse_run_logs(logs: DataFrame) -> DataFrame:
    """One typed row per complete log record."""
    pieces = F.split(F.col("content"), F.lit(RECORD_END), -1)
    # The piece after the last terminator is an unterminated tail (empty when
    # the file ends cleanly); it is never a record.
    complete = F.slice(pieces, 1, F.size(pieces) - 1)
    # A header record (first field 'asctime') is dropped before numbering,
    # so the position among the remaining records is the record number.
    body = F.filter(complete, lambda r: F.substring_index(r, "|", 1) != "asctime")
    records = logs.select("file_path", F.posexplode(body).alias("record_no", "record"))
    fields = F.split(F.col("record"), r"\|", 8)
    numbered = records.select(
        "file_path", "record_no", F.get(fields, 0).alias("f0"),
        F.get(fields, 1).alias("logger"), F.get(fields, 2).alias("module"),
        F.get(fields, 3).alias("process_text"), F.get(fields, 4).alias("thread_text"),
        F.get(fields, 5).alias("func_name"), F.get(fields, 6).alias("level_text"),
        F.get(fields, 7).alias("message"))
    level = F.regexp_extract(F.col("level_text"), r"^\[(.*)\]$", 1)
    return numbered.select(
        "file_path", "record_no", parse_wall_clock(F.col("f0"), [LOG_STAMP]).alias("logged_at"),
        "logger", "module", F.col("process_text").try_cast("bigint").alias("process"),
        F.col("thread_text").try_cast("bigint").alias("thread"), "func_name",
        F.when(F.col("level_text").rlike(r"^\[.*\]$"), level).otherwise(F.col("level_text")).alias("level"),
        "message")


def refresh_error_summary(logs: DataFrame) -> DataFrame:
    """Log records per day and level, with tracebacks and files."""
    recs = parse_run_logs(logs)
    return (recs.groupBy(F.to_date("logged_at").alias("log_date"), "level")
                .agg(F.count(F.lit(1)).alias("records"),
                     F.count(F.when(F.col("message").startswith("Traceback"), 1)).alias("tracebacks"),
                     F.countDistinct("file_path").alias("files")))
