"""The carrier database extract of recent calls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.plans.lookups import toll_lookup

WINDOW_DAYS = 10

INBOUND_COLUMNS = ("id", "connected", "duration_seconds", "number_orig", "number_dial",
                   "number_term", "disconnect", "zip", "state", "created", "call_date", "acct_af")


def load_inbound_window(inbound: DataFrame, toll_accounts: DataFrame, as_of: dt.date,
                        days: int = WINDOW_DAYS) -> DataFrame:
    """Calls connected strictly after midnight of ``as_of`` minus ``days``,
    shaped like report calls. The window is a plain comparison on the source
    column, so it reaches the scan (or a JDBC source) as a pushed filter."""
    # As text, since a Python datetime would pass through the driver's time zone.
    start = f"{as_of - dt.timedelta(days=days)} 00:00:00"
    recent = inbound.where(F.col("connected") > F.lit(start).cast("timestamp_ntz"))
    tolls = toll_lookup(toll_accounts).select(F.col("toll").alias("number_dial"),
                                               F.col("account").alias("acct_af"))
    return (recent.withColumn("duration_seconds", F.col("duration").cast("bigint"))
                  .withColumn("call_date", F.to_date("connected"))
                  .join(tolls, "number_dial", "left")
                  .select(*INBOUND_COLUMNS))
