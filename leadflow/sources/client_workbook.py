"""The client workbook: its sheets as the practice directory and toll tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import empty_to_null, strict_integer
from leadflow.sources.message_sheets import cell

DIRECTORY_SHEET = "master"
TOLL_SHEET = "phone_map"

DIRECTORY_TYPES = {"af_practice": "string", "af_prac_id": "int", "af_acct": "int", "lead_ref_id": "bigint",
                   "client_id": "bigint", "lead_company": "string", "status": "string", "lead_email_form": "string"}
TOLL_TYPES = {"account": "int", "toll": "bigint"}


def named_sheet(rows: DataFrame, sheet: str, types: dict[str, str]) -> DataFrame:
    """Typed data rows of one sheet, found by the header texts in its first row.

    Other columns are ignored; a column the sheet lacks, empty text and numbers
    that do not fit their type are NULL. ``sheet_row`` is the row's place.
    """
    own = rows.where(F.col("sheet_name") == sheet)
    header = own.where(F.col("row_no") == 0).select("file_path", F.col("cells").alias("header"))
    return own.where(F.col("row_no") > 0).join(header, "file_path").select(
        F.col("row_no").alias("sheet_row"),
        *[(empty_to_null(cell(name)) if kind == "string" else strict_integer(cell(name), kind)).alias(name)
          for name, kind in types.items()])


def practice_directory(rows: DataFrame) -> DataFrame:
    """The directory sheet in the shape of the ``practice_directory`` feed."""
    return named_sheet(rows, DIRECTORY_SHEET, DIRECTORY_TYPES)


def toll_accounts(rows: DataFrame) -> DataFrame:
    """The toll sheet in the shape of the ``toll_accounts`` feed."""
    return named_sheet(rows, TOLL_SHEET, TOLL_TYPES)
