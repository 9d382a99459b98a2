"""Reports without an SQL statement, checked against brute force, exact round
trips or their stated tolerances."""

from __future__ import annotations

import datetime as dt
import html
import json
import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from leadflow import jobs
from leadflow.lake import read_table
from tests.compare import spark_rows


def rows(df):
    return spark_rows(df, df.columns)


def test_distinct_caller_estimates_within_tolerance(spark, medium_root):
    calls = jobs.load_calls(spark, medium_root).where(F.col("number_orig") != 0)
    exact = {(r.acct_af, r.month): (r.calls, r.callers) for r in calls.groupBy(
        "acct_af", F.date_format("call_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("calls"), F.countDistinct("number_orig").alias("callers")).collect()}
    est = {(r.acct_af, r.month): (r.calls, r.callers_estimate)
           for r in jobs.approx_distinct_callers(spark, medium_root).collect()}
    assert est.keys() == exact.keys()
    for key, (calls_n, callers) in exact.items():
        assert est[key][0] == calls_n
        if callers < 100:
            assert est[key][1] == callers
        else:
            assert abs(est[key][1] - callers) <= 0.05 * callers


def test_duration_quantiles_are_ranked_values(spark, medium_root):
    calls = jobs.load_calls(spark, medium_root).where(F.col("duration_seconds").isNotNull())
    groups = defaultdict(list)
    for r in calls.select("acct_af", "duration_seconds").collect():
        groups[r.acct_af].append(r.duration_seconds)
    for r in jobs.approx_duration_quantiles(spark, medium_root).collect():
        values = sorted(groups[r.acct_af])
        n = len(values)
        assert r.calls == n
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n, (r.acct_af, q, v)


def test_toll_document_round_trip(spark, small_root):
    doc = jobs.export_toll_map(spark, small_root).collect()
    assert len(doc) == 1
    parsed = json.loads(doc[0].document)
    lookup = {str(r.toll): r.account for r in jobs.toll_lookup(spark, small_root).collect()}
    assert parsed == lookup
    assert rows(jobs.toll_map_roundtrip(spark, small_root)) == rows(jobs.toll_lookup(spark, small_root))


def test_practice_document_shape_and_round_trip(spark, small_root):
    doc = json.loads(jobs.export_practice_map(spark, small_root).collect()[0].document)
    assert doc["tblnm"] == "d_practice" and doc["pre_sql"] == []
    names = ["af_practice", "practice_id", "af_acct", "client_id", "lead_ref_id", "lead_company",
             "status", "lead_email_form"]
    assert list(doc["astype"]) == names and list(doc["map"]) == names
    directory = sorted(read_table(spark, small_root, "practice_directory").collect(),
                       key=lambda r: r.sheet_row)
    src = {"practice_id": "af_prac_id"}
    for name in names:
        want = {str(i): getattr(r, src.get(name, name)) for i, r in enumerate(directory)
                if getattr(r, src.get(name, name)) is not None}
        assert doc["map"][name] == want
    assert rows(jobs.practice_map_roundtrip(spark, small_root)) == rows(jobs.load_practices(spark, small_root))


INFER = (("bigint", r"-?\d+(\.0)?"), ("double", r"-?(\d+(\.\d*)?|\.\d+)"),
         ("boolean", r"True|False"), ("timestamp", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"))


def test_column_types_against_brute_force(spark, small_root):
    cells = defaultdict(list)
    for r in jobs.parse_message_sheets(spark, small_root).collect():
        cells[r.header].append(r.value)
    want = {}
    for header, values in cells.items():
        kind = next((k for k, p in INFER if all(re.fullmatch(p, v) for v in values)), "string")
        want[header] = (kind, len(values), len(set(values)))
    got = {r.header: (r.inferred_type, r.non_null, r.distinct_values)
           for r in jobs.message_column_types(spark, small_root).collect()}
    assert got == want


def test_run_log_records_against_brute_force(spark, medium_root):
    want = []
    for r in read_table(spark, medium_root, "log_files").collect():
        records = r.content.split("==>>\n")[:-1]
        kept = [x for x in records if x.split("|", 1)[0] != "asctime"]
        for i, rec in enumerate(kept):
            f = rec.split("|", 7)
            want.append((r.file_path, i, dt.datetime.strptime(f[0], "%Y.%m.%d/%H.%M.%S"), f[1], f[2],
                         int(f[3]), int(f[4]), f[5], f[6][1:-1], f[7]))
    got = [tuple(x) for x in jobs.parse_run_logs(spark, medium_root).collect()]
    assert sorted(got) == sorted(want)


def test_form_option_coverage_against_brute_force(spark, small_root):
    pages = read_table(spark, small_root, "form_pages").collect()
    newest = max(pages, key=lambda p: (p.captured, p.page_id))
    body = re.search(r'<select\b[^>]*name="clinic_choice"[^>]*>(.*?)</select>', newest.html, re.S | re.I).group(1)
    values = [v for v in re.findall(r'<option\b[^>]*?\bvalue="([^"]*)"', body, re.S | re.I) if v.strip()]
    form = {html.unescape(v) if "&" in v else v for v in values}
    directory = {r.lead_email_form for r in read_table(spark, small_root, "practice_directory").collect()
                 if r.lead_email_form is not None}
    got = {r.label: (r.in_form, r.in_directory) for r in jobs.form_option_coverage(spark, small_root).collect()}
    assert got == {lab: (lab in form, lab in directory) for lab in form | directory}


def test_recipient_emails_against_brute_force(spark, small_root):
    want = defaultdict(lambda: [0, None])
    for r in jobs.load_form_leads(spark, small_root).where("practice_id IS NOT NULL").collect():
        emails = {p.strip().lower() for p in re.split(r"[,;]", r.send_to_emails or "")} - {""}
        if r.send_to_emails is None:
            continue
        for e in emails:
            w = want[(r.practice_id, e)]
            w[0] += 1
            w[1] = r.submitted if w[1] is None or (r.submitted is not None and r.submitted < w[1]) else w[1]
    got = {(r.practice_id, r.email): [r.submissions, r.first_submitted]
           for r in jobs.form_recipient_emails(spark, small_root).collect()}
    assert got == dict(want)


def test_operator_workload_against_entries(spark, small_root):
    entries = jobs.message_history_entries(spark, small_root).collect()
    want = defaultdict(lambda: [0, set()])
    for e in entries:
        w = want[(e.operator, e.entry_time.date() if e.entry_time else None)]
        w[0] += 1
        w[1].add((e.file_path, e.sheet_name, e.row_no))
    got = {(r.operator, r.entry_date): (r.entries, r.messages)
           for r in jobs.operator_daily_workload(spark, small_root).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}


def test_message_cast_rejects_against_brute_force(spark, small_root):
    typed = {"Date/Time", "Recording#", "PracticeID", "PostalCode", "Caller ID"}
    sheets = defaultdict(dict)
    for r in read_table(spark, small_root, "message_sheet_rows").collect():
        sheets[(r.file_path, r.sheet_name)][r.row_no] = list(r.cells)
    want = set()
    for (path, sheet), rws in sheets.items():
        header = rws.get(1)
        if header is None:
            continue
        for row_no, cells in rws.items():
            if row_no < 2:
                continue
            cell = {h: (cells[i] if i < len(cells) else None) for i, h in reversed(list(enumerate(header)))}
            if cell.get("Date/Time") is None:
                continue
            for h in typed:
                v = cell.get(h)
                if v is None:
                    continue
                if h == "Date/Time":
                    ok = bool(re.fullmatch(r"\d+(\.\d+)?", v))
                    if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", v):
                        try:
                            dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
                            ok = True
                        except ValueError:
                            ok = False
                else:
                    ok = bool(re.fullmatch(r"-?\d+(\.0)?", v))
                    if ok:
                        n = int(v[:-2] if v.endswith(".0") else v)
                        ok = -2**31 <= n < 2**31 if h != "Caller ID" else -2**63 <= n < 2**63
                if not ok:
                    want.add((path, sheet, row_no, h, v))
    got = {tuple(r) for r in jobs.message_cast_rejects(spark, small_root).collect()}
    assert got == want


SINGLE_DOCUMENT = {"export_practice_map", "export_toll_map"}
BATCH_REPORTS = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                       and getattr(getattr(jobs, n), "__module__", "") == "leadflow.jobs"
                       and n not in {"append_billables_ledger", "refresh_warehouse",
                                     "call_conversion_model"})


@pytest.fixture(scope="module")
def empty_root(spark, small_root, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for t in ("call_report_lines", "message_sheet_rows", "form_submissions", "billing_history",
              "inbound_calls", "feed_files", "log_files", "practice_directory", "toll_accounts",
              "form_pages"):
        read_table(spark, small_root, t).limit(0).write.parquet(str(root / f"{t}.parquet"))
    return str(root)


def test_delivery_latency_against_tied_leads(spark, small_root):
    tied = jobs.lead_source_call_asof(spark, small_root).collect()
    groups = defaultdict(list)
    for r in tied:
        groups[(r.af_acct, r.delivery_code)].append(r.lag_seconds)
    got = {(r.af_acct, r.delivery_code): r for r in jobs.lead_delivery_latency(spark, small_root).collect()}
    assert got.keys() == groups.keys()
    for key, lags in groups.items():
        known = sorted(x for x in lags if x is not None)
        r = got[key]
        assert (r.leads, r.with_call) == (len(lags), len(known))
        if known:
            n = len(known)
            for q, v in ((0.5, r.p50_lag_seconds), (0.9, r.p90_lag_seconds)):
                lo, hi = known.index(v) + 1, n - known[::-1].index(v)
                assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1
