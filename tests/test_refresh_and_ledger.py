"""Full refresh publishes only complete runs; the ledger appends once."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from leadflow import jobs
from leadflow.plans import reconcile, refresh
from leadflow.plans.ledger import LEDGER_SCHEMA, validate
from leadflow.sinks.buckets import write_buckets
from tests.compare import spark_rows


def rows(df):
    return spark_rows(df, df.columns)


@pytest.fixture(scope="module")
def warehouse(spark, small_root):
    folder = tempfile.mkdtemp(prefix="warehouse-")
    refresh.refresh(spark, small_root, folder)
    return folder


def test_refresh_returns_unique_billables_and_is_repeatable(spark, small_root, warehouse):
    first = refresh.published_run(spark, warehouse)
    second = refresh.refresh(spark, small_root, warehouse)
    assert refresh.published_run(spark, warehouse) == second
    for name in ("att_data", "af_message_data", "f_lead_email_form", "unique_billables",
                 "medical_master", "join_billables"):
        a = spark.read.parquet(f"{first}/{name}")
        b = spark.read.parquet(f"{second}/{name}")
        assert rows(a) == rows(b), name
    want = jobs.unique_billables(spark, small_root)
    got = refresh.published_table(spark, warehouse, "unique_billables")
    assert rows(got) == rows(want.select(*got.columns))


def test_calls_and_leads_are_joined_bucket_by_bucket(spark, small_root, warehouse):
    run = refresh.published_run(spark, warehouse)
    calls, leads = (spark.table(refresh._bucket_table(run, n)) for n in ("att_data", "gather_billables"))
    plan = reconcile.paired_in_buckets(calls, leads)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert rows(spark.read.parquet(f"{run}/join_billables")) == rows(jobs.reconcile_calls(spark, small_root))


def test_withheld_callers_are_paired_too(spark, tmp_path):
    # Made-up calls and leads for the test, withheld and missing numbers among them.
    calls = spark.createDataFrame([(n, 1, a) for n in (0, 0, 5, 6, None) for a in (7, None)], "number_orig long, number_dial long, acct_af int").selectExpr(
        "*", "date'2023-01-01' AS call_date", "timestamp'2023-01-01' AS connected", "'TX' AS state")
    leads = spark.createDataFrame([(n, a, 1) for n in (0, 0, 5, 8, None) for a in (7, None)], "callerid long, af_acct int, practice_id int").selectExpr(
        "*", *(f"CAST(null AS {t}) AS {c}" for c, t in (("lead_delivery_date", "date"), ("caller_phone", "string"), ("caller_name", "string"),
                                                       ("delivery_code", "string"), ("processed", "timestamp_ntz"), ("af_dispo", "string"), ("af_logs", "string"))))
    practices = spark.createDataFrame([(1, "A", 2, "C")], "practice_id int, af_practice string, lead_ref_id long, lead_company string")
    stored = [write_buckets(df, f"{tmp_path}/{name}", f"{name}_{tmp_path.name}".replace("-", "_"), keys, F.col(keys[0]).eqNullSafe(F.lit(0)), 4)
              for name, df, keys in (("calls", calls, ["number_orig", "acct_af"]), ("leads", leads, ["callerid", "af_acct"]))]
    got = reconcile.reconcile_bucketed_calls(*stored, practices)
    assert rows(got) == rows(reconcile.reconcile_calls(calls, leads, practices)) and got.count() == 4 + 1 + (10 - 3) + (10 - 3)


def test_other_sessions_can_query_the_published_views(spark, warehouse):
    refresh.publish_views(spark, warehouse)
    other = spark.newSession()
    for name in refresh.REPORTS:
        want = refresh.published_table(spark, warehouse, name)
        assert other.table(name).columns == want.columns and other.table(name).count() == want.count()
    found = {r.view: (r.rows, r.vintage) for r in refresh.published_views(spark).collect()}
    vintages = {r.feed: r.vintage for r in refresh.published_table(spark, warehouse, "feed_vintage").collect()}
    assert found == {**{view: (refresh.published_table(spark, warehouse, table).count(), None) for view, table in refresh.VIEWS.items()},
                     "unique_billables": (refresh.published_table(spark, warehouse, "unique_billables").count(), None),
                     "calls_vintage": (1, vintages["calls"]), "messages_vintage": (1, vintages["messages"])}


def test_failed_refresh_publishes_nothing(spark, warehouse, tmp_path):
    good = refresh.published_run(spark, warehouse)
    with pytest.raises(Exception):
        refresh.refresh(spark, str(tmp_path / "no-such-root"), warehouse)
    assert refresh.published_run(spark, warehouse) == good


def test_ledger_appends_each_billable_once(spark, small_root):
    first = jobs.append_billables_ledger(spark, small_root).count()
    again = jobs.append_billables_ledger(spark, small_root)
    assert again.count() == first
    assert again.select("id").distinct().count() == first
    for field in LEDGER_SCHEMA.fields:
        if not field.nullable and field.name != "id":
            assert again.where(F.col(field.name).isNull()).count() == 0


def test_ledger_validation_reports_missing_fields(spark):
    # Made-up ledger candidates for the test.
    cands = spark.createDataFrame(
        [(2025550101, 8005550100, 1001, 7, ["A"], None, "AF", 1),
         (2025550102, None, 1001, 7, None, None, "ZZ", 2)],
        "client_callerid bigint, toll_dialed bigint, campaign_id int, practice_id int, "
        "names array<string>, lead_delivery_date timestamp_ntz, lead_delivery_code string, id bigint")
    cands = cands.withColumn("lead_delivery_date", F.when(F.col("id") == 1, F.lit("2022-11-05 10:00:00").cast("timestamp_ntz")))
    valid, rejects = validate(cands)
    assert [r.id for r in valid.collect()] == [1]
    problems = rejects.collect()[0].problems
    assert "missing toll_dialed" in problems and "unknown lead_delivery_code" in problems


@pytest.mark.parametrize("sample", ["small_root", "odd_root"])
def test_ledger_and_rejects_hold_every_billable_once(spark, sample, request):
    root = request.getfixturevalue(sample)
    held = jobs.append_billables_ledger(spark, root).selectExpr("campaign_id AS af_acct", "client_callerid AS callerid", "practice_id", "id")
    billables = jobs.unique_billables(spark, root)
    key = ["af_acct", "callerid", "practice_id", "af_practice"]
    kept_out = jobs.ledger_rejects(spark, root).select(F.xxhash64(*key).alias("id"))
    ids = sorted(r.id for r in held.select("id").union(kept_out).collect())
    assert ids == sorted(r.id for r in billables.select(F.xxhash64(*key).alias("id")).collect())
