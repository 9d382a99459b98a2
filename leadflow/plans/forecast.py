"""Expected calls per account and hour of the coming week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HALF_LIFE_WEEKS = 8.0
PRIOR_WEEKS = 4.0


def call_volume_forecast(volume: DataFrame, half_life_weeks: float = HALF_LIFE_WEEKS,
                         prior_weeks: float = PRIOR_WEEKS) -> DataFrame:
    """Forecast the seven days after the last one in ``volume`` (calls per
    ``acct_af``, ``call_date`` and ``hour``; hours without a row had none).

    An hour is expected to repeat its account's average for that weekday and hour,
    where a week counts half as much as one ``half_life_weeks`` later. An
    account with little history leans on what all accounts share: its own mean,
    shaped like the common week, counts as ``prior_weeks`` weeks of calls.
    """
    first, last = volume.agg(F.min("call_date"), F.max("call_date")).first()
    days = (last - first).days if last else 0
    decay = 0.5 ** (1 / half_life_weeks)
    age = F.date_diff(F.lit(last).cast("date"), F.col("call_date"))

    # Weekdays are numbered by their distance before the last day; the decayed
    # number of weeks that had each is a geometric sum.
    weeks = [sum(decay ** (d / 7) for d in range(back, days + 1, 7)) for back in range(7)]
    weeks_of = F.get(F.array(*[F.lit(float(w)) for w in weeks]), F.col("back"))
    cells = (volume.where(F.col("acct_af").isNotNull())
                   .groupBy("acct_af", (age % 7).alias("back"), "hour")
                   .agg(F.sum(F.col("calls") * F.pow(F.lit(decay), age / 7)).alias("seen")))

    grid = (F.explode(F.sequence(F.lit(0), F.lit(6))).alias("back"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    accounts = cells.groupBy("acct_af").agg((F.sum("seen") / (24 * sum(weeks))).alias("mean"))
    slots = accounts.select("acct_af", "mean", grid[0]).select("*", grid[1])

    by_hour = cells.groupBy("hour").agg((F.sum("seen") / sum(weeks)).alias("hour_mean"))
    by_slot = cells.groupBy("back", "hour").agg(F.sum("seen").alias("slot_seen"))
    overall = accounts.agg(F.sum("mean").alias("overall"))
    common = (overall.select("overall", grid[0]).select("*", grid[1])
              .join(by_hour, "hour", "left").join(by_slot, ["back", "hour"], "left").na.fill(0.0, ["hour_mean", "slot_seen"])
              .select("back", "hour", ((F.col("slot_seen") + prior_weeks * F.col("hour_mean"))
                                       / (weeks_of + prior_weeks) / F.col("overall")).alias("shape")))

    expected = (F.coalesce("seen", F.lit(0.0)) + prior_weeks * F.col("mean") * F.col("shape")) / (weeks_of + prior_weeks)
    return (slots.join(common, ["back", "hour"]).join(cells, ["acct_af", "back", "hour"], "left")
                 .select("acct_af", F.date_add(F.lit(last).cast("date"), 7 - F.col("back")).alias("call_date"),
                         "hour", expected.alias("expected_calls")))
