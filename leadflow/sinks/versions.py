"""Tables and documents that each run replaces, without touching earlier runs.

A run writes a new folder below ``<warehouse>/tables/<name>`` and then makes it
current. So a reader never sees a half-written table, and a failed run leaves
the earlier one in place. Of the versions that are no longer current, those
that this application wrote itself go when it ends; ``superseded_versions``
lists the others, for whoever owns the warehouse to remove.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.lake import remove_at_end
from leadflow.sinks import replace_table

VERSIONS = "name string, path string, written_at timestamp"
#: Current versions that this application wrote, by warehouse and name.
_own: dict[tuple[str, str], str] = {}


def new_version(df: DataFrame, warehouse: str, name: str, write: Callable[[DataFrame, str], str] = replace_table) -> str:
    """Write ``df`` as the current version of ``name``; returns its folder."""
    spark = df.sparkSession
    now = dt.datetime.now(dt.timezone.utc)
    path = write(df, f"{warehouse}/tables/{name}/{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}")
    spark.createDataFrame([(name, path, now)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{warehouse}/tables/_versions")
    if before := _own.get((warehouse, name)):
        remove_at_end(spark, before)
    _own[warehouse, name] = path
    return path


def _current(spark: SparkSession, warehouse: str) -> DataFrame:
    return spark.read.schema(VERSIONS).parquet(f"{warehouse}/tables/_versions") \
                .groupBy("name").agg(F.max_by("path", F.struct("written_at", "path")).alias("path"))


def current_version(spark: SparkSession, warehouse: str, name: str) -> str:
    """Folder of the newest version of ``name``."""
    try:
        row = _current(spark, warehouse).where(F.col("name") == name).first()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        row = None
    if row is None:
        raise RuntimeError(f"{name} has not been written in {warehouse}")
    return row.path


def superseded_versions(spark: SparkSession, warehouse: str) -> DataFrame:
    """name, path and written_at of every version that is no longer current."""
    return spark.read.schema(VERSIONS).parquet(f"{warehouse}/tables/_versions").join(_current(spark, warehouse), ["name", "path"], "left_anti")
