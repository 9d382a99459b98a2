"""The one-off historical billing extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.temporal import (CENTRAL, ISO_DATE, ISO_MINUTES, ISO_SPACE_SECONDS,
                                         US_DATE, parse_date, parse_wall_clock,
                                         wall_clock_to_instant)

HISTORY_COLUMNS = ("callerid", "delivery_code", "practice", "caller_name", "how_sent", "toll",
                   "call_date", "lead_delivery_date", "processed", "af_acct", "af_prac_id")


def load_history(history: DataFrame, tz: str = CENTRAL) -> DataFrame:
    """Typed historical deliveries (``prior_billables``), one per input row.

    A missing delivery date takes the call date; ``processed`` is a Central
    wall clock read as an instant.
    """
    call_date = parse_date(F.col("call_date"), [ISO_DATE, US_DATE])
    delivered = F.when(F.col("lead_delivery_date").isNull(), call_date).otherwise(
        parse_date(F.col("lead_delivery_date"), [ISO_DATE]))
    processed = wall_clock_to_instant(
        parse_wall_clock(F.col("processed"), [ISO_SPACE_SECONDS, ISO_MINUTES]), tz)
    return history.select(
        "callerid", "delivery_code", "practice", "caller_name", "how_sent", "toll",
        call_date.alias("call_date"), delivered.alias("lead_delivery_date"),
        processed.alias("processed"), "af_acct", "af_prac_id")
