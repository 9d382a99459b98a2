"""Physical plans: pruning and filters reach the scans, dimension lookups are
broadcast at sample scale, and batch reports stay in the JVM."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from leadflow import jobs
from leadflow.functions.temporal import with_clock_change
from leadflow.lake import Lake
from leadflow.plans.calls import load_calls
from leadflow.plans.inbound import load_inbound_window
from leadflow.plans.messages import load_messages

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                    "MapInPandas", "PythonUDF", "FlatMapGroupsInPandasWithState")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(text: str) -> list[str]:
    return [line for line in text.splitlines() if "FileScan parquet" in line]


@pytest.mark.parametrize("name", ["unique_billables", "load_calls", "load_messages", "call_master",
                                  "reconcile_calls", "lead_source_call_asof", "toll_performance",
                                  "message_history_entries", "approx_distinct_callers"])
def test_batch_reports_stay_in_the_jvm(spark, small_root, name):
    text = plan_text(getattr(jobs, name)(spark, small_root))
    assert not any(op in text for op in PYTHON_OPERATORS)


def test_history_scan_reads_only_needed_columns(spark, small_root):
    text = plan_text(jobs.already_billed_leads(spark, small_root))
    history = [s for s in scans(text) if "billing_history" in s]
    assert history
    for s in history:
        schema = re.search(r"ReadSchema: struct<([^>]*)>", s).group(1)
        assert "how_sent" not in schema and "practice:" not in schema


def test_inbound_window_filter_reaches_the_scan(spark, small_root):
    lake = Lake(spark, small_root)
    text = plan_text(load_inbound_window(lake.inbound_calls, lake.toll_accounts, jobs.INBOUND_AS_OF))
    inbound = [s for s in scans(text) if "inbound_calls" in s]
    assert inbound and all("GreaterThan(connected" in s for s in inbound)


def test_call_lines_banner_filter_reaches_the_scan(spark, small_root):
    text = plan_text(jobs.parse_call_reports(spark, small_root))
    lines = [s for s in scans(text) if "call_report_lines" in s]
    assert any("GreaterThanOrEqual(line_no,3)" in s for s in lines)


def test_dimension_lookups_are_broadcast_at_sample_scale(spark, small_root):
    text = plan_text(jobs.unique_billables(spark, small_root))
    assert "BroadcastHashJoin" in text
    lake = Lake(spark, small_root)
    text = plan_text(load_calls(lake.call_report_lines, lake.toll_accounts))
    assert "BroadcastHashJoin" in text


def test_headers_are_searched_once_per_sheet(spark):
    rows = spark.createDataFrame([("a_1.xlsx", "s", 1, ["Date/Time"]), ("a_1.xlsx", "s", 2, ["2022-09-01 10:00:00"])],
                                 "file_path string, sheet_name string, row_no int, cells array<string>")
    loaded = load_messages(rows)
    above, join, below = loaded._jdf.queryExecution().optimizedPlan().toString().partition("Join Inner")
    condition = below.partition("\n")[0]
    assert join and "array_position" not in above + condition
    assert [str(r.connected) for r in loaded.collect()] == ["2022-09-01 10:00:00"]


def test_filter_on_clock_change_converts_each_wall_clock_once(spark):
    walls = spark.createDataFrame([("2022-11-06 01:30:00",), ("2022-03-13 02:30:00",), ("2022-09-01 10:00:00",), (None,)], "text string")
    typed = walls.select("text", F.col("text").try_cast("timestamp_ntz").alias("wall"))
    kept = with_clock_change(typed, "wall", "change").where("change IS NULL").select("text")
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("timestampdiff") == 1
    assert {r.text for r in kept.collect()} == {"2022-09-01 10:00:00", None}


def test_call_master_never_pairs_calls_with_leads(spark, small_root):
    text = plan_text(jobs.call_master(spark, small_root))
    assert "FullOuter" not in text and "CartesianProduct" not in text


def test_no_report_uses_a_cartesian_product(spark, small_root):
    for name in ("reconcile_calls", "lead_source_call_asof", "inbound_report_reconciliation",
                 "form_option_coverage", "already_billed_leads"):
        text = plan_text(getattr(jobs, name)(spark, small_root))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


@pytest.mark.parametrize("name", ["feed_freshness", "top_practices_per_account"])
def test_top_k_limits_each_task_before_the_shuffle(spark, small_root, name):
    text = plan_text(getattr(jobs, name)(spark, small_root))
    assert re.search(r"WindowGroupLimit .*Partial", text)
    assert re.search(r"WindowGroupLimit .*Final", text)
