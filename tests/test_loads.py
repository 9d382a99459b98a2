"""Loads keep what they reject, and count every row once."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadflow import jobs
from leadflow.functions.domains import STATE_CODES
from leadflow.lake import read_table
from leadflow.plans import calls, messages
from leadflow.session import work_root
from leadflow.sinks.versions import current_version, new_version, superseded_versions
from tests.compare import spark_rows


def table(spark, name):
    return spark.read.parquet(current_version(spark, work_root(spark), name))


def test_accepted_and_rejected_calls_are_all_calls(spark, odd_root):
    accepted = jobs.load_calls(spark, odd_root)
    lines = read_table(spark, odd_root, "call_report_lines")
    rejects, report = table(spark, "att_data_rejects"), {r.measure: r.rows for r in table(spark, "att_data_report").collect()}
    assert accepted.count() + rejects.count() == calls.first_call_lines(lines).count() == report["rows"]
    assert (report["accepted"], report["rejected"]) == (accepted.count(), rejects.count()) and rejects.count() > 0
    assert sum(n for m, n in report.items() if m.startswith("rejected: ")) == report["rejected"]
    want = calls.load_calls(lines, read_table(spark, odd_root, "toll_accounts"))
    assert spark_rows(accepted, want.columns) == spark_rows(want, want.columns)
    audit = calls.call_cast_rejects(lines).select("file_path", "line_no").union(calls.dst_ambiguous_calls(lines).select("file_path", "line_no"))
    assert set(rejects.select("file_path", "line_no").collect()) == set(audit.collect())


def test_messages_report_unknown_states_and_rejected_cells(spark, odd_root):
    loaded = jobs.load_messages(spark, odd_root)
    strange = loaded.where(F.col("statecheck").isNotNull() & ~F.col("statecheck").isin(STATE_CODES))
    assert {tuple(r) for r in table(spark, "af_message_data_states").collect()} == {tuple(r) for r in strange.groupBy("statecheck").count().collect()}
    report = {r.measure: r.rows for r in table(spark, "af_message_data_report").collect()}
    assert (report["rows"], report["with unknown states"]) == (loaded.count(), strange.count()) and strange.count() > 0
    want = messages.message_cast_rejects(read_table(spark, odd_root, "message_sheet_rows"))
    assert spark_rows(table(spark, "af_message_data_rejects"), want.columns) == spark_rows(want, want.columns)


def test_replaced_versions_are_listed_and_stay_readable(spark, tmp_path):
    first = new_version(spark.range(3), str(tmp_path), "numbers")
    second = new_version(spark.range(5), str(tmp_path), "numbers")
    assert current_version(spark, str(tmp_path), "numbers") == second
    assert [r.path for r in superseded_versions(spark, str(tmp_path)).collect()] == [first]
    assert spark.read.parquet(first).count() == 3
