"""Tables of other systems, read in parts through any Spark source.

Filters and column choices on the result reach the source where it takes them,
as databases do. Ranges of one column split the read; rows without a value in
it belong to the first range, so every row is read once.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

#: What the form leads' warehouse is asked for.
FORM_LEAD_COLUMNS = ("date_submitted", "af_acct", "lead_name", "lead_phone", "practice", "city", "af_msg_id", "send_to_emails")


class Ranges(NamedTuple):
    """``parts`` equal ranges of a numeric, date or timestamp column. The first and last are open, so the bounds leave out no row."""
    column: str
    lower: int | dt.date | dt.datetime
    upper: int | dt.date | dt.datetime
    parts: int


def read_remote(spark: SparkSession, source: str, options: dict[str, str], ranges: Ranges | None = None) -> DataFrame:
    """The table that ``options`` name in ``source``, for example ``jdbc`` with ``url`` and ``dbtable``.

    The options for ranges are those of Spark's ``jdbc`` source.
    """
    reader = spark.read.format(source).options(**options)
    if ranges:
        reader = reader.options(partitionColumn=ranges.column, lowerBound=str(ranges.lower), upperBound=str(ranges.upper), numPartitions=str(ranges.parts))
    return reader.load()
