"""Input tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.lake import read_table


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pages")
