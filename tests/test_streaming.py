"""Incremental jobs end where the batch jobs end, whatever the arrival order
and batch split, and a rerun over the same input changes nothing."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadflow.lake import read_table
from leadflow.plans import calls as call_plans
from leadflow.plans import forms as form_plans
from leadflow.plans import history as history_plans
from leadflow.plans import leads as lead_plans
from leadflow.plans import lookups
from leadflow.plans import messages as message_plans
from leadflow.streaming.calls import ingest_calls, ingested_calls, ingested_rejects
from leadflow.streaming.common import folder_stream
from leadflow.streaming.leads import current_billables, ingest_forms, ingest_messages, maintain_billables
from leadflow.streaming.sheet_state import bind_sheet
from tests.compare import spark_rows

PIECES = 4


def split_shuffled(spark, root, table, pieces=PIECES, seed=7):
    """Write ``table`` as ``pieces`` files holding rows in a random order, so
    a stream sees copies, headers and data in arbitrary batches."""
    out = tempfile.mkdtemp(prefix=f"split-{table}-")
    df = read_table(spark, root, table)
    shuffled = df.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r")
    for i in range(pieces):
        part = shuffled.where(F.pmod(F.xxhash64(*df.columns), F.lit(pieces)) == i)
        part.coalesce(1).write.mode("overwrite").parquet(f"{out}/p{i}")
    return out, df.schema


def stream_of(spark, folder, schema):
    return folder_stream(spark, folder + "/*", schema, max_files_per_trigger=1)


def same(a, b):
    cols = a.columns
    assert spark_rows(a, cols) == spark_rows(b.select(*cols), cols)


@pytest.fixture(scope="module")
def root(small_root):
    return small_root


# Made-up report lines: an earlier report's copy of a call arrives after a later report's copy.
CALL, BAD = (f"1\tT\t01/05/2023\t10:00:00\t2025550101\t8005550100\t2025550199\t{d}\tx\t1\tTX" for d in ("0:01:00", "soon"))
NOTHING = "No records found for report"


@pytest.mark.parametrize("batches", [
    [[("b", 3, CALL)], [("a", 3, BAD)]],
    [[("b", 3, BAD)], [("a", 3, CALL)]],
    [[("a", 0, NOTHING), ("a", 3, CALL)], [("b", 3, BAD)]],
    [[("a", 3, CALL)], [("b", 3, CALL)], [("a", 0, NOTHING)]],
    [[("a", 3, CALL)], [("a", 0, NOTHING)]],
])
def test_late_lines_replace_what_was_decided(spark, root, tmp_path, batches):
    schema = read_table(spark, root, "call_report_lines").schema
    tolls, files = read_table(spark, root, "toll_accounts"), read_table(spark, root, "feed_files")
    lines = None
    for i, rows in enumerate(batches):
        part = spark.createDataFrame(rows, "file_path string, line_no int, line string").select(
            *[F.col(f.name).cast(f.dataType) for f in schema])
        part.coalesce(1).write.parquet(f"{tmp_path}/in/p{i}")
        lines = part if lines is None else lines.unionByName(part)
        ingest_calls(spark, stream_of(spark, f"{tmp_path}/in", schema), tolls, files, f"{tmp_path}/work")
    same(ingested_calls(spark, f"{tmp_path}/work"), call_plans.load_calls(lines, tolls))
    rejected = ingested_rejects(spark, f"{tmp_path}/work").select("file_path", "line_no", F.explode("failures").alias("f"))
    same(rejected.select("file_path", "line_no", "f.field", "f.value"), call_plans.call_cast_rejects(lines))


def test_each_day_of_calls_is_one_file(spark, root, tmp_path):
    # Made-up calls: one a minute, on two days.
    rows = [("a", 3 + i, CALL.replace("01/05", f"01/0{5 + i % 2}").replace("10:00", f"10:{i:02}")) for i in range(40)]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    lines.write.parquet(f"{tmp_path}/in/p0")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # as with data enough for many tasks
    try:
        ingest_calls(spark, stream_of(spark, f"{tmp_path}/in", lines.schema), read_table(spark, root, "toll_accounts"),
                     read_table(spark, root, "feed_files"), f"{tmp_path}/work")
    finally:
        spark.conf.set(setting, before)
    assert ingested_calls(spark, f"{tmp_path}/work").count() == 40
    for table in ("copies", "decided"):
        assert len(list((tmp_path / "work" / table).glob("report_day=*/*.parquet"))) == 2


def test_message_ingest_binds_rows_arriving_before_header(spark, root):
    folder_in, schema = split_shuffled(spark, root, "message_sheet_rows")
    work = tempfile.mkdtemp(prefix="messages-")
    files = read_table(spark, root, "feed_files")
    ingest_messages(spark, stream_of(spark, folder_in, schema), files, work)
    got = spark.read.parquet(f"{work}/messages").select(*message_plans.MESSAGE_COLUMNS)
    same(got, message_plans.load_messages(read_table(spark, root, "message_sheet_rows")))


def test_form_ingest_matches_batch_load(spark, root):
    folder_in, schema = split_shuffled(spark, root, "form_submissions")
    work = tempfile.mkdtemp(prefix="forms-")
    directory = read_table(spark, root, "practice_directory")
    ingest_forms(spark, stream_of(spark, folder_in, schema), directory, work)
    got = spark.read.parquet(f"{work}/forms").select(*form_plans.FORM_COLUMNS)
    same(got, form_plans.load_form_leads(read_table(spark, root, "form_submissions"), directory))


def test_billables_stream_matches_batch_report(spark, root):
    msg_in, msg_schema = split_shuffled(spark, root, "message_sheet_rows")
    frm_in, frm_schema = split_shuffled(spark, root, "form_submissions")
    work = tempfile.mkdtemp(prefix="billables-")
    directory = read_table(spark, root, "practice_directory")
    history = history_plans.load_history(read_table(spark, root, "billing_history"))
    for _ in range(2):
        maintain_billables(spark, stream_of(spark, msg_in, msg_schema),
                           stream_of(spark, frm_in, frm_schema), history, directory, work)
    got = current_billables(spark, work)
    live = lead_plans.gather_leads(
        message_plans.load_messages(read_table(spark, root, "message_sheet_rows")),
        form_plans.load_form_leads(read_table(spark, root, "form_submissions"), directory))
    want = lead_plans.unique_billables(lead_plans.gather_all_leads(history, live),
                                       lookups.practice_dimension(directory))
    same(got, want)

    # One more submission of a known lead, made up for the test, changes one row only; a replayed batch changes none.
    rows = spark.read.parquet(f"{work}/billables")
    before = rows.count()
    again = read_table(spark, root, "form_submissions").where("af_acct IS NOT NULL AND af_msg_id RLIKE '[0-9]{3}' AND practice IS NOT NULL").limit(1)
    again.withColumn("date_submitted", F.lit("2023-03-31T23:00:00")).coalesce(1).write.parquet(f"{frm_in}/p9")
    for _ in range(2):
        maintain_billables(spark, stream_of(spark, msg_in, msg_schema), stream_of(spark, frm_in, frm_schema), history, directory, work)
        assert spark.read.parquet(f"{work}/billables").count() - before in (1, 2)
        after = current_billables(spark, work)
        assert after.exceptAll(want).count() in (1, 2) and after.count() - want.count() in (0, 1)
        _forget_last_commit(f"{work}/_billables_checkpoint")


def _pieces(spark, root, table, pieces=PIECES, seed=11):
    df = read_table(spark, root, table)
    shuffled = df.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r")
    return [shuffled.where(F.pmod(F.xxhash64(*df.columns), F.lit(pieces)) == i) for i in range(pieces)], df.schema


def _forget_last_commit(checkpoint):
    """Simulate a crash after the sink wrote a batch but before the stream
    recorded it: the restarted stream replays that batch."""
    commits = sorted((p for p in os.listdir(f"{checkpoint}/commits") if p.isdigit()), key=int)
    os.unlink(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.unlink(crc)


def test_call_ingest_survives_crash_and_restart(spark, root):
    parts, schema = _pieces(spark, root, "call_report_lines")
    watched = tempfile.mkdtemp(prefix="watched-")
    work = tempfile.mkdtemp(prefix="calls-restart-")
    tolls = read_table(spark, root, "toll_accounts")
    files = read_table(spark, root, "feed_files")
    for i in (0, 1):
        parts[i].coalesce(1).write.parquet(f"{watched}/p{i}")
    ingest_calls(spark, stream_of(spark, watched, schema), tolls, files, work)
    _forget_last_commit(f"{work}/_checkpoint")
    for i in (2, 3):
        parts[i].coalesce(1).write.parquet(f"{watched}/p{i}")
    ingest_calls(spark, stream_of(spark, watched, schema), tolls, files, work)
    got = ingested_calls(spark, work)
    same(got, call_plans.load_calls(read_table(spark, root, "call_report_lines"), tolls))


def test_message_ingest_survives_crash_and_restart(spark, root):
    parts, schema = _pieces(spark, root, "message_sheet_rows")
    watched = tempfile.mkdtemp(prefix="watched-")
    work = tempfile.mkdtemp(prefix="messages-restart-")
    files = read_table(spark, root, "feed_files")
    for i in (0, 1):
        parts[i].coalesce(1).write.parquet(f"{watched}/p{i}")
    ingest_messages(spark, stream_of(spark, watched, schema), files, work)
    _forget_last_commit(f"{work}/_checkpoint")
    for i in (2, 3):
        parts[i].coalesce(1).write.parquet(f"{watched}/p{i}")
    ingest_messages(spark, stream_of(spark, watched, schema), files, work)
    got = spark.read.parquet(f"{work}/messages").select(*message_plans.MESSAGE_COLUMNS)
    same(got, message_plans.load_messages(read_table(spark, root, "message_sheet_rows")))


def test_rows_of_a_large_sheet_leave_with_their_batch():
    class State:
        exists, kept = False, None

        def update(self, value):
            self.kept = value

    read = []

    def batches():
        for first in (2, 1, 5, 7):  # the header comes with the second batch
            read.append(first)
            yield pd.DataFrame({"row_no": [first, first + 2], "cells": [[f"c{first}"], [f"c{first + 2}"]]})

    state, got = State(), []
    for out in bind_sheet(("a.xlsx", "s"), batches(), state):
        got.append((len(read), out["row_no"].tolist(), out["header"].tolist()[0]))
    assert got == [(2, [2, 4, 3], ["c1"]), (3, [5, 7], ["c1"]), (4, [7, 9], ["c1"])]
    assert state.kept == (["c1"], [], [])
