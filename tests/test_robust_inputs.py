"""Inputs that are laid out or written unusually give the same results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadflow import jobs
from leadflow.functions.temporal import spreadsheet_serial_to_wall_clock
from leadflow.lake import read_table
from leadflow.operators.components import connected_components
from leadflow.plans.messages import HISTORY_LINE
from leadflow.session import work_root
from leadflow.sinks.versions import current_version
from leadflow.sources.form_pages import extract_form_options
from leadflow.streaming import leads as lead_streams


def test_stream_reads_a_table_of_part_files(spark, small_root, tmp_path):
    for name in ("form_submissions", "practice_directory"):
        read_table(spark, small_root, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert lead_streams.stream_form_ingest(spark, str(tmp_path)).count() == jobs.load_form_leads(spark, small_root).count()


def test_serial_days_out_of_range_are_null(spark):
    # Made-up spreadsheet cells for the test.
    rows = [("44869.5",), ("20221104",), ("2145551234",), ("9" * 40,), ("x",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(spreadsheet_serial_to_wall_clock("c")).collect()]
    assert got == [dt.datetime(2022, 11, 4, 12), None, None, None, None, None]


def test_option_values_with_other_attributes_and_quotes(spark):
    # A made-up page for the test.
    page = """<select name="clinic_choice"><option data-value="9" value="A">a</option><option value='B "b"'>b</option>
              <option selected value="C">c</option></select>"""
    got = extract_form_options(spark.createDataFrame([(1, page)], "page_id long, html string")).collect()
    assert [r.label for r in got] == ["A", 'B "b"', "C"]


def test_history_text_keeps_its_last_characters(spark):
    line = "2022-11-04 10:00 AB: called back\r"   # made up for the test
    got = spark.createDataFrame([(line,)], "x string").select(F.regexp_extract("x", HISTORY_LINE, 7)).first()[0]
    assert got == "called back\r"


def test_components_of_a_long_chain(spark):
    chain = [((i * 7919) % 1000, ((i + 1) * 7919) % 1000) for i in range(999)]
    got = connected_components(spark.createDataFrame([(0,)], "node long"), spark.createDataFrame(chain, "src long, dst long"))
    assert {r.component for r in got.collect()} == {0} and got.count() == 1000


@pytest.mark.parametrize("job, name", [("load_history", "prior_billables"), ("load_practices", "d_practice"), ("parse_run_logs", "run_logs")])
def test_loads_leave_their_table_and_a_rerun_replaces_it(spark, small_root, job, name):
    rows = getattr(jobs, job)(spark, small_root).count()
    first = current_version(spark, work_root(spark), name)
    getattr(jobs, job)(spark, small_root)
    second = current_version(spark, work_root(spark), name)
    assert first != second and spark.read.parquet(second).count() == rows
