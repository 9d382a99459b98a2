"""Raw-file readers and writers round-trip through real files in a fresh
folder."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import time

from pyspark.sql import functions as F

from leadflow import jobs
from leadflow.lake import read_table
from leadflow.plans import calls as call_plans
from leadflow.sinks import replace_table, write_document, write_text_lines
from leadflow.sources import files as raw_files
from leadflow.sources.form_pages import extract_form_options
from leadflow.sources.json_docs import read_practice_map
from leadflow.sources.run_logs import parse_run_logs
from tests.compare import spark_rows


def test_gzip_reports_read_back_as_lines(spark, small_root, tmp_path):
    lines = read_table(spark, small_root, "call_report_lines").collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(r.file_path, {})[r.line_no] = r.line
    folder = tmp_path / "carrier"
    folder.mkdir()
    names = {}
    for path, rows in by_file.items():
        name = path.rsplit("/", 1)[-1]
        text = "\n".join(rows[i] for i in sorted(rows)) + "\n"
        with gzip.open(folder / name, "wt", encoding="utf-8") as f:
            f.write(text)
        names[str(folder / name)] = path
    read = raw_files.read_report_lines(spark, str(folder / "*.tab.gz"))
    got = {(names[r.file_path.replace("file:", "")], r.line_no, r.line) for r in read.collect()}
    assert got == {(r.file_path, r.line_no, r.line) for r in lines}
    tolls = read_table(spark, small_root, "toll_accounts")
    typed = call_plans.load_calls(read, tolls)
    want = call_plans.load_calls(read_table(spark, small_root, "call_report_lines"), tolls)
    assert spark_rows(typed, typed.columns) == spark_rows(want, typed.columns)


def test_lines_of_split_and_zipped_files_keep_their_numbers(spark, tmp_path):
    body = [f"{i}\t{'x' * (i % 90)}" for i in range(60_000)] + ["", "last"]
    (tmp_path / "plain.tab").write_text("\r\n".join(body))
    with gzip.open(tmp_path / "zipped.tab.gz", "wt") as f:
        f.write("\n".join(body) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
        lines = raw_files.read_report_lines(spark, str(tmp_path))
        assert "wholetext" not in lines._jdf.queryExecution().toString().lower()
        got = lines.collect()
        parts = spark.read.text(str(tmp_path)).select("_metadata.file_block_start").distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert parts > 5
    for name in ("plain.tab", "zipped.tab.gz"):
        assert [(r.line_no, r.line) for r in sorted(got, key=lambda r: r.line_no) if r.file_path.endswith(name)] == list(enumerate(body))


def test_documents_state_their_own_columns_and_types(spark):
    # A made-up document of another table.
    text = """{"tblnm": "t", "astype": {"when": "date", "big": "bigint", "a.b": "double", "no": "boolean"}, "pre_sql": [],
               "map": {"when": {"0": "2023-01-02"}, "big": {"0": 9007199254740993, "2": 1}, "a.b": {"2": 1.5}, "no": {"2": false}, "unstated": {"7": 1}}}"""
    got = read_practice_map(spark.createDataFrame([(text,)], "document string").where("document IS NOT NULL"))
    assert got.dtypes == [("when", "date"), ("big", "bigint"), ("a.b", "double"), ("no", "boolean")]
    assert {tuple(r) for r in got.collect() if any(v is not None for v in r)} == {(dt.date(2023, 1, 2), 9007199254740993, None, None), (None, 1, 1.5, False)}


def test_form_options_in_any_quoting(spark):
    # A made-up form for the test.
    page = """<select data-name="clinic_choice" id=x><option value="no"></select><SELECT id='s' name=clinic_choice data-x><option value=B>b</option>
        <option selected data-value="z" value='it"s'>c<option value = "A &amp; C"
        >d<option label="e">e<option value="">f</select><select name="clinic_choices"><option value=g></select>"""
    got = extract_form_options(spark.createDataFrame([(1, page)], "page_id long, html string")).orderBy("position").collect()
    assert [r.label for r in got] == ["B", 'it"s', "A &amp; C"]


def test_file_listing_matches_glob_and_skips_content(spark, tmp_path):
    (tmp_path / "a").mkdir()
    for name in ("Acct 4087 - DAILY CALL DETAIL 2022-11-05.tab.gz", "README.txt", "x.tab.gz.part"):
        (tmp_path / "a" / name).write_bytes(b"0123456789")
    stamp = time.time() - 3600
    os.utime(tmp_path / "a" / "README.txt", (stamp, stamp))
    got = raw_files.list_files(spark, str(tmp_path), "*DAILY CALL DETAIL*.tab.gz").collect()
    assert [r.path.rsplit("/", 1)[-1] for r in got] == ["Acct 4087 - DAILY CALL DETAIL 2022-11-05.tab.gz"]
    assert got[0].length == 10


def test_log_folder_reads_as_log_files(spark, medium_root, tmp_path):
    logs = read_table(spark, medium_root, "log_files").collect()
    for r in logs:
        (tmp_path / r.file_path.rsplit("/", 1)[-1]).write_text(r.content)
    read = raw_files.read_log_files(spark, str(tmp_path))
    assert sorted(r.content for r in read.collect()) == sorted(r.content for r in logs)
    assert parse_run_logs(read).count() == jobs.parse_run_logs(spark, medium_root).count()


def test_history_csv_reads_back(spark, small_root, tmp_path):
    history = read_table(spark, small_root, "billing_history")
    history.coalesce(1).write.csv(str(tmp_path / "h"), header=True, escape='"',
                                  ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    back = raw_files.read_history_csv(spark, str(tmp_path / "h"))
    assert spark_rows(back, back.columns) == spark_rows(history, back.columns)


def test_replace_table_runs_hooks_and_replaces(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_table(spark.range(3), path)
    replace_table(spark.range(5), path,
                  after_sql=["CREATE OR REPLACE TEMP VIEW hook_view AS SELECT * FROM parquet.`{path}`"])
    assert spark.sql("SELECT count(*) FROM hook_view").first()[0] == 5


def test_documents_and_option_files_are_written(spark, small_root, tmp_path):
    write_document(jobs.export_toll_map(spark, small_root), str(tmp_path / "tolls"))
    texts = [p for p in os.listdir(tmp_path / "tolls") if p.startswith("part-")]
    assert len(texts) == 1
    options = jobs.extract_form_options(spark, small_root)
    write_text_lines(options, str(tmp_path / "options"), "label", partition_by="page_id",
                     order_by=["position"])
    for page in options.select("page_id").distinct().collect():
        folder = tmp_path / "options" / f"page_id={page.page_id}"
        lines = []
        for part in sorted(p for p in os.listdir(folder) if p.startswith("part-")):
            lines += (folder / part).read_text().splitlines()
        want = [r.label for r in options.where(F.col("page_id") == page.page_id).orderBy("position").collect()]
        assert lines == want
