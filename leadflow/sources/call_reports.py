"""Carrier daily call reports, one row per text line.

A report is a gzip tab-separated file: a title line, an account/date banner
and a column header, then one line per call; a ``TOTAL`` line closes it. A
report with no calls holds a single line saying so. The lake delivers the
files already split into ``(file_path, line_no, line)`` rows, so every file
parses in parallel and no file has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import empty_to_null, file_name
from leadflow.lake import stored

EMPTY_REPORT_MARKER = "No records found for report"
BANNER_LINES = 3

# 0-based tab-separated positions of the kept fields; 0 (row id), 1 (trunk)
# and 8 (release text) are not used.
FIELD_POSITIONS = {
    "connected_date": 2,
    "connected_time": 3,
    "number_orig": 4,
    "number_dial": 5,
    "number_term": 6,
    "duration": 7,
    "dispo_code": 9,
    "state": 10,
}

# Account number written in a report's file name, as in 'Acct 4087 - ...'.
FILE_ACCOUNT_PATTERN = r"(\d{4,5}) - "

# Date fields that mark a line as a total or filler line instead of a call.
SENTINEL_DATES = (" ", "TOTAL")

RAW_CALL_KEY = ("connected_date", "connected_time", "number_orig", "number_dial")
LINE_ORDER = ("file_path", "line_no")


def file_account(path_col) -> F.Column:
    """Account in a call report's file name, or NULL."""
    return F.regexp_extract(file_name(path_col), FILE_ACCOUNT_PATTERN, 1).try_cast("int")


def empty_report_paths(lines: DataFrame) -> DataFrame:
    """``file_path`` of each report whose line 0, up to its first tab, says
    that it holds no records."""
    first_cell = F.substring_index(F.col("line"), "\t", 1)
    return (lines.where((F.col("line_no") == 0) & first_cell.contains(EMPTY_REPORT_MARKER))
                 .select("file_path"))


def empty_report_files(lines: DataFrame) -> DataFrame:
    """Reports sent with no records, with their account and line count."""
    empties = empty_report_paths(lines).distinct()
    counts = (lines.join(empties, "file_path", "left_semi")
                   .groupBy("file_path").agg(F.count(F.lit(1)).alias("line_count")))
    return counts.select("file_path", file_account("file_path").alias("file_acct"), "line_count")


def parse_call_reports(lines: DataFrame) -> DataFrame:
    """Data lines of non-empty reports split into named text fields.

    Banner lines are skipped; total and blank-date lines are kept. A missing
    or empty field is NULL; other text is unchanged. The list of empty reports
    is stored first: it is short, so the raw lines needn't be shuffled by file
    to leave them out.
    """
    fields = F.split(F.col("line"), "\t", -1)
    data = (lines.where(F.col("line_no") >= BANNER_LINES)
                 .join(stored(empty_report_paths(lines), "empty-reports"), "file_path", "left_anti"))
    return data.select(
        "file_path", "line_no",
        file_account("file_path").alias("file_acct"),
        *[empty_to_null(F.get(fields, F.lit(pos))).alias(name)
          for name, pos in FIELD_POSITIONS.items()])


def is_sentinel(date_col) -> F.Column:
    """True for total and blank-date lines (date field missing, empty, one
    space or 'TOTAL')."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.coalesce(d, F.lit("")).isin("", *SENTINEL_DATES)


def call_lines(lines: DataFrame) -> DataFrame:
    """Parsed data lines less total and blank-date lines."""
    parsed = parse_call_reports(lines)
    return parsed.where(~is_sentinel("connected_date"))
