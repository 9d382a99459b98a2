"""Ranges and filters reach a source that isn't a file, and every row arrives once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.datasource import DataSource, DataSourceReader, GreaterThan, InputPartition

from leadflow import jobs
from leadflow.lake import read_table
from leadflow.plans.inbound import load_inbound_window
from leadflow.sources.remote import Ranges, read_remote
from tests.compare import spark_rows


class CallTable(DataSource):
    """Calls 0 to 99, one an hour, made up for the test. ``state`` tells the range and the filters that a row was read with."""

    @classmethod
    def name(cls):
        return "call_table"

    def schema(self):
        return ("id long, connected timestamp_ntz, duration int, number_orig long, number_dial long, number_term long, "
                "disconnect timestamp_ntz, zip string, state string, created timestamp_ntz")

    def reader(self, schema):
        class Reader(DataSourceReader):
            least = None

            def __init__(self, options):
                self.options = options

            def pushFilters(self, filters):
                for f in filters:
                    if isinstance(f, GreaterThan) and f.attribute == ("connected",):
                        self.least = f.value
                    else:
                        yield f

            def partitions(self):
                low, high, parts = (int(self.options[k]) for k in ("lowerBound", "upperBound", "numPartitions"))
                step = (high - low) // parts
                return [InputPartition((low + i * step if i else 0, low + (i + 1) * step if i < parts - 1 else 100)) for i in range(parts)]

            def read(self, partition):
                for i in range(*partition.value):
                    at = dt.datetime(2023, 3, 20) + dt.timedelta(hours=i)
                    if self.least is None or at > self.least.replace(tzinfo=None):
                        yield i, at, 1, 2, 3, 4, None, None, f"{partition.value[0]} {self.least is not None}", at

        return Reader(self.options)


def test_window_and_ranges_reach_the_source(spark):
    spark.dataSource.register(CallTable)
    setting = "spark.sql.python.filterPushdown.enabled"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "true")
        calls = read_remote(spark, "call_table", {}, Ranges("id", 20, 80, 3))
        assert sorted(r.id for r in calls.collect()) == list(range(100))
        tolls = spark.createDataFrame([(1, 7, 3)], "sheet_row int, account int, toll long")
        recent = load_inbound_window(calls, tolls, dt.date(2023, 4, 1)).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(r.id for r in recent) == list(range(49, 100))
    assert {r.state for r in recent} == {"40 True", "60 True"}


def test_form_leads_from_another_source(spark, odd_root, tmp_path):
    submissions = read_table(spark, odd_root, "form_submissions")
    submissions.selectExpr("*", "1 AS other").write.orc(f"{tmp_path}/forms")
    got = jobs.load_remote_form_leads(spark, read_table(spark, odd_root, "practice_directory"), "orc", {"path": f"{tmp_path}/forms"})
    want = jobs.load_form_leads(spark, odd_root)
    assert spark_rows(got, want.columns) == spark_rows(want, want.columns)
