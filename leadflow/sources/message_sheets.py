"""Answering-service message workbooks, one row per spreadsheet row.

Every sheet starts with a title row (row 0) and a header row (row 1); data
follows. Sheets of the same feed differ in column order and set, so cells
bind to columns by header text, never by position. The lake delivers rows as
``(file_path, sheet_name, row_no, cells)``; the header of each sheet is joined
back to its data rows, which keeps every sheet's rows spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import file_name

TITLE_ROW = 0
HEADER_ROW = 1
SHEET_KEY = ("file_path", "sheet_name")

# Account number in a workbook's file name, as in 'Messages 2022-09-01_2311.xlsx'.
FILE_ACCOUNT_PATTERN = r"_(\d+)\."


def workbook_account(path_col) -> Column:
    """Integer in the first '_<digits>.' of the file name, or NULL."""
    return F.regexp_extract(file_name(path_col), FILE_ACCOUNT_PATTERN, 1).try_cast("int")


def sheet_headers(rows: DataFrame) -> DataFrame:
    """``(file_path, sheet_name, header)`` with the header cells of each sheet."""
    return (rows.where(F.col("row_no") == HEADER_ROW)
                .select(*SHEET_KEY, F.col("cells").alias("header")))


def data_rows_with_header(rows: DataFrame) -> DataFrame:
    """Data rows (row 2 on) with their sheet's header cells alongside.

    A sheet without a header row yields no data rows.
    """
    data = rows.where(F.col("row_no") > HEADER_ROW).select(*SHEET_KEY, "row_no", "cells")
    return data.join(sheet_headers(rows), list(SHEET_KEY), "inner")


def data_rows_with_cells(rows: DataFrame, wanted: dict[str, str]) -> DataFrame:
    """Data rows with a text column per entry of ``wanted`` (column name to
    header text), as :func:`cell` finds it.

    Columns are located once per sheet, not once per row.
    """
    places = sheet_headers(rows).select(*SHEET_KEY, *[_place(text).alias(f"_at_{name}") for name, text in wanted.items()])
    data = rows.where(F.col("row_no") > HEADER_ROW).select(*SHEET_KEY, "row_no", "cells")
    return data.join(places, list(SHEET_KEY), "inner").select(
        *SHEET_KEY, "row_no", *[F.get("cells", F.col(f"_at_{name}")).alias(name) for name in wanted])


def _place(header_text: str) -> Column:
    return (F.array_position(F.col("header"), F.lit(header_text)) - 1).cast("int")


def cell(header_text: str) -> Column:
    """The cell under the first header equal to ``header_text``; NULL when the
    sheet has no such column or the row is shorter."""
    return F.get(F.col("cells"), _place(header_text))


def parse_message_sheets(rows: DataFrame) -> DataFrame:
    """One row per non-null data cell whose header is not blank."""
    bound = data_rows_with_header(rows)
    exploded = bound.select(*SHEET_KEY, "row_no", "header",
                            F.posexplode("cells").alias("pos", "value"))
    named = exploded.withColumn("header", F.get(F.col("header"), F.col("pos")))
    return (named.where(F.col("value").isNotNull() & F.col("header").isNotNull()
                        & (F.col("header") != ""))
                 .select(*SHEET_KEY, "row_no", "header", "value",
                         workbook_account("file_path").alias("acct")))
