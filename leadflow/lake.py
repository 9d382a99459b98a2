"""Access to the input tables of one data root.

Every raw feed is a Parquet table named after the feed under one root folder
(``<root>/<name>.parquet``). Reading goes through here so that jobs declare
which columns they need and Spark prunes the rest at the scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from leadflow.session import work_root

CALL_REPORT_LINES = "call_report_lines"
MESSAGE_SHEET_ROWS = "message_sheet_rows"
FORM_SUBMISSIONS = "form_submissions"
BILLING_HISTORY = "billing_history"
INBOUND_CALLS = "inbound_calls"
FEED_FILES = "feed_files"
LOG_FILES = "log_files"
PRACTICE_DIRECTORY = "practice_directory"
TOLL_ACCOUNTS = "toll_accounts"
FORM_PAGES = "form_pages"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of ``root``."""
    return spark.read.parquet(table_path(root, name))


def remove_at_end(spark: SparkSession, made: str) -> None:
    """Have a folder that this application made itself removed when it ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(made)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared work folder and read it back.

    Spark then knows the table's size, so it broadcasts the table only when
    it is small; otherwise it shuffles it like any scan and can split a hot key.
    The folder is removed when the application ends.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    remove_at_end(spark, path)
    return spark.read.schema(df.schema).parquet(path)


class Lake:
    """Lazy handles on the input tables of one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def call_report_lines(self) -> DataFrame:
        return self.table(CALL_REPORT_LINES)

    @property
    def message_sheet_rows(self) -> DataFrame:
        return self.table(MESSAGE_SHEET_ROWS)

    @property
    def form_submissions(self) -> DataFrame:
        return self.table(FORM_SUBMISSIONS)

    @property
    def billing_history(self) -> DataFrame:
        return self.table(BILLING_HISTORY)

    @property
    def inbound_calls(self) -> DataFrame:
        return self.table(INBOUND_CALLS)

    @property
    def feed_files(self) -> DataFrame:
        return self.table(FEED_FILES)

    @property
    def log_files(self) -> DataFrame:
        return self.table(LOG_FILES)

    @property
    def practice_directory(self) -> DataFrame:
        return self.table(PRACTICE_DIRECTORY)

    @property
    def toll_accounts(self) -> DataFrame:
        return self.table(TOLL_ACCOUNTS)

    @property
    def form_pages(self) -> DataFrame:
        return self.table(FORM_PAGES)
