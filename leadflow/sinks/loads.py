"""Loads that keep what they reject and say how many rows went where."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from leadflow.lake import stored
from leadflow.sinks.versions import new_version


def counted(df: DataFrame, label: str, counts: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """``df`` stored, and a table (measure, rows) of how many rows meet each condition, counted while it is written."""
    seen = Observation(label)
    kept = stored(df.observe(seen, F.count(F.lit(1)).alias("rows"), *(F.count_if(c).alias(name) for name, c in counts.items())), label)
    return kept, df.sparkSession.createDataFrame(list(seen.get.items()), "measure string, rows long")


def write_load(accepted: DataFrame, warehouse: str, name: str, rejects: DataFrame, report: DataFrame) -> str:
    """Replace the table ``name``, its quarantine ``<name>_rejects`` and its
    counts ``<name>_report``; returns the table's folder."""
    new_version(rejects, warehouse, f"{name}_rejects")
    new_version(report, warehouse, f"{name}_report")
    return new_version(accepted, warehouse, name)
