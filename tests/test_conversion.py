"""The conversion model learns a planted signal and beats chance on held-out calls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadflow import jobs
from leadflow.plans.conversion import (call_conversion_model, conversion_features,
                                       fit_conversion_model, holdout_auc, score_calls)


def test_model_learns_hour_signal(spark):
    # Made-up calls: callers who call between 09:00 and 11:59 local time leave a lead.
    base = dt.datetime(2022, 9, 1, 14, 0, tzinfo=dt.timezone.utc)
    calls = []
    for i in range(3000):
        t = base + dt.timedelta(minutes=37 * i)
        calls.append((2000000000 + i, 8005550100 + i % 3, 3120000000, 60 + i % 300, 0, "TX",
                      t, t.date(), 4087))
    calls_df = spark.createDataFrame(
        calls, "number_orig bigint, number_dial bigint, number_term bigint, duration_seconds bigint, "
               "dispo_code int, state string, connected timestamp, call_date date, acct_af int")
    local_hour = F.hour(F.convert_timezone(F.lit("UTC"), F.lit("America/Chicago"),
                                           F.col("connected").cast("timestamp_ntz")))
    leads = (calls_df.where(local_hour.between(9, 11))
                     .select(F.col("acct_af").alias("af_acct"), F.col("number_orig").alias("callerid")))
    scored = call_conversion_model(calls_df, leads)
    assert scored.count() == 3000
    assert holdout_auc(scored) > 0.9


def test_training_share_does_not_depend_on_partitioning(spark, small_root):
    calls = jobs.load_calls(spark, small_root)
    leads = jobs.gather_leads(spark, small_root)
    a = conversion_features(calls, leads).where("in_training").select("connected", "number_orig", "number_dial")
    b = conversion_features(calls.repartition(3), leads).where("in_training").select(
        "connected", "number_orig", "number_dial")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert score_calls(fit_conversion_model(conversion_features(calls, leads)),
                       conversion_features(calls, leads)).count() == calls.count()
