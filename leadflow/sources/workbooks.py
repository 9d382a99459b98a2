"""Answering-service workbooks read from the file lake.

Each workbook is one task's input (a file is the unit of decoding); the rows
it yields then flow through the same plans as the lake's sheet-row table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.sources.workbook_decode import decode_partition

SHEET_ROWS_SCHEMA = "file_path string, sheet_name string, row_no int, cells array<string>"


def read_workbook_rows(spark: SparkSession, root: str, glob: str = "*.xlsx") -> DataFrame:
    """``(file_path, sheet_name, row_no, cells)`` for every row of every sheet
    of the workbooks below ``root`` whose name matches ``glob``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                  .option("pathGlobFilter", glob).load(root)
                  .select(F.col("path").alias("file_path"), "content"))
    return files.mapInPandas(decode_partition, SHEET_ROWS_SCHEMA)
