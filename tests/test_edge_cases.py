"""Hand-built cases for the feed rules. All rows here are made up for the
tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadflow.plans import calls, forms, history, leads, lookups, messages, reconcile

TAB = "\t"
BANNER = ["Daily Call Detail Report", "Account 1001 - Report Date 11/04/2022",
          "Row\tTrunk\tDate\tTime\tOrig\tDialed\tTerm\tDuration\tRelease\tDispo\tState"]


def report(path, data):
    out = [(path, i, line) for i, line in enumerate(BANNER)]
    for j, fields in enumerate(data):
        out.append((path, len(BANNER) + j, TAB.join(fields)))
    return out


def call(date, time, orig, dial="8005550100", term="3125550150", dur="00:03:25", dispo="0", state="IL"):
    return ["1", "TF-1", date, time, orig, dial, term, dur, "Caller Hangup", dispo, state]


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def tolls_df(spark, rows=((2, 1001, 8005550100),)):
    return spark.createDataFrame(list(rows), "sheet_row int, account int, toll bigint")


def test_call_rules(spark):
    a = "/lake/c/Acct 1001 - DAILY CALL DETAIL 2022-11-04.tab.gz"
    b = "/lake/c/Acct 1001 - DAILY CALL DETAIL 2022-11-04 (1).tab.gz"
    e = "/lake/c/Acct 1002 - DAILY CALL DETAIL 2022-11-05.tab.gz"
    rows = report(a, [
        call("11/04/2022", "09:00:00", "2025550101", dur="00:03:25"),
        call("11/05/2022", "23:30:00", "2025550101"),
        call("11/06/2022", "01:30:00", "2025550102"),
        call("03/12/2023", "02:30:00", "2025550103"),
        call("11/05/2022", "10:00:00", "abc"),
        call("11/05/2022", "11:00:00", "0000000000", dial="8005550199", dur="", dispo=""),
        ["", "", "TOTAL", "", "", "", "", "", "", "", ""],
        ["", "", " ", "", "", "", "", "", "", "", ""],
    ]) + report(b, [call("11/04/2022", "09:00:00", "2025550101", dur="00:09:59")])
    rows.append((e, 0, "No records found for report Daily Call Detail (account 1002)"))
    lines = lines_df(spark, rows)
    got = {(r.number_orig, r.call_date.isoformat()): r for r in
           calls.load_calls(lines, tolls_df(spark)).collect()}
    # The re-sent copy sorts first in binary order (' ' before '.'), so its duration wins.
    assert got[(2025550101, "2022-11-04")].duration_seconds == 9 * 60 + 59
    late = got[(2025550101, "2022-11-05")]
    assert late.connected.astimezone(dt.timezone.utc) == dt.datetime(2022, 11, 6, 4, 30, tzinfo=dt.timezone.utc) \
        or late.connected == dt.datetime(2022, 11, 6, 4, 30)
    withheld = got[(0, "2022-11-05")]
    assert withheld.acct_af is None and withheld.duration_seconds is None and withheld.dispo_code is None
    assert len(got) == 3
    kinds = {r.wall_clock.isoformat(): r.kind for r in calls.dst_ambiguous_calls(lines).collect()}
    assert kinds == {"2022-11-06T01:30:00": "ambiguous", "2023-03-12T02:30:00": "nonexistent"}
    rejects = [(r.field, r.value) for r in calls.call_cast_rejects(lines).collect()]
    assert rejects == [("number_orig", "abc")]
    audit = {r.file_path: r for r in calls.call_report_audit(lines).collect()}
    assert (audit[a].sentinel_lines, audit[a].duplicate_lines, audit[a].rejected_lines,
            audit[a].kept_lines) == (2, 1, 3, 2)
    assert audit[b].kept_lines == 1 and audit[e].empty and audit[e].banner_lines == 0


SHEET = "/lake/m/Messages 2022-11-04_1001.xlsx"
HEADER_A = ["Date/Time", "Recording#", "Caller ID", "CallType", "Caller", "Phone", "PracticeID",
            "", "PostalCode", "_DISPOSITION", "History", "PracticeName", "Notes"]
HEADER_B = ["PracticeID", "Caller ID", "Date/Time", "CallType"]


def test_message_rules(spark):
    rows = [
        (SHEET, "Sheet1", 0, ["Message Detail"]),
        (SHEET, "Sheet1", 1, HEADER_A),
        (SHEET, "Sheet1", 2, ["2022-11-04 09:02:00", "100.0", "2025550101.0", "Yes", "Ann", "(202) 555-0101",
                              "7.0", "junk", "02134", "Sent", "2022-11-04 09:05 op1: Emailed | twice\nnot an entry",
                              "Alder Clinic", "n"]),
        (SHEET, "Sheet1", 3, ["44869.5", "x1", "Private", "Maybe", None, None, "0", None, "1.5"]),
        (SHEET, "Sheet1", 4, [None, None, None, None, "Total Messages: 2"]),
        (SHEET, "Sheet2", 1, HEADER_B),
        (SHEET, "Sheet2", 2, ["9", "2025550104", "2022-11-06 12:00:00", "No"]),
    ]
    df = spark.createDataFrame(rows, "file_path string, sheet_name string, row_no int, cells array<string>")
    got = sorted(messages.load_messages(df).collect(), key=lambda r: r.connected)
    assert len(got) == 3
    first, serial, other = got
    assert (first.recording_id, first.callerid, first.call_for_ad, first.practice_id, first.zipcode,
            first.client, first.acct) == (100, 2025550101, True, 7, 2134, "Alder Clinic", 1001)
    assert serial.connected == dt.datetime(2022, 11, 4, 12, 0) and serial.call_for_ad is None
    assert serial.callerid is None and serial.recording_id is None and serial.zipcode is None
    assert (other.practice_id, other.callerid, other.call_for_ad, other.ext) == (9, 2025550104, False, None)
    rejects = {(r.row_no, r.column_name, r.value) for r in messages.message_cast_rejects(df).collect()}
    assert rejects == {(3, "Recording#", "x1"), (3, "Caller ID", "Private"), (3, "PostalCode", "1.5")}
    entries = messages.message_history_entries(df).collect()
    assert [(e.entry_no, e.operator, e.action) for e in entries] == [(0, "op1", "Emailed | twice")]
    live = leads.gather_leads(messages.load_messages(df), forms.load_form_leads(
        spark.createDataFrame([], "date_submitted string, af_acct int, lead_name string, lead_phone string, "
                                  "practice string, city string, af_msg_id string, send_to_emails string"),
        spark.createDataFrame([], "sheet_row int, af_practice string, af_prac_id int, af_acct int, "
                                  "lead_ref_id bigint, client_id bigint, lead_company string, status string, "
                                  "lead_email_form string")))
    assert sorted(r.practice_id for r in live.collect()) == [7, 9]


DIRECTORY = [(2, "Alder", 1, 1001, 11, 91, "Alder Co", "Active", "Alder"),
             (3, "Birch", 2, 1002, 12, 92, None, "Closed", "Birch"),
             (4, "Birch East", 2, 1002, 13, 93, "Birch Co", None, "Alder"),
             (5, None, None, None, None, None, None, None, None)]
DIR_SCHEMA = ("sheet_row int, af_practice string, af_prac_id int, af_acct int, lead_ref_id bigint, "
              "client_id bigint, lead_company string, status string, lead_email_form string")
FORM_SCHEMA = ("date_submitted string, af_acct int, lead_name string, lead_phone string, practice string, "
               "city string, af_msg_id string, send_to_emails string")


def test_form_rules(spark):
    directory = spark.createDataFrame(DIRECTORY, DIR_SCHEMA)
    subs = spark.createDataFrame([
        ("2022-11-07 14:00:00", 1001, "Ann", "x", "Alder", "c", "(202) 555-0101", "a@x"),
        ("2022-11-07T15:00:00", 1002, "Bob", "x", "Birch", "c", "+1 202-555-0102", "b@x"),
        ("11/7/2022 3:05:09 PM", 1002, "Cy", "x", "birch", "c", "n/a", None),
        ("11/07/2022 16:10", 1002, None, "x", "Birch ", "c", "2025550104", None),
        ("11/07/2022 16:10", 1002, None, "x", "Birch ", "c", "2025550104", None),
    ], FORM_SCHEMA)
    got = forms.load_form_leads(subs, directory).orderBy("submitted").collect()
    assert [r.submitted for r in got] == [dt.datetime(2022, 11, 7, 14, 0), dt.datetime(2022, 11, 7, 15, 0),
                                          dt.datetime(2022, 11, 7, 15, 5, 9), dt.datetime(2022, 11, 7, 16, 10),
                                          dt.datetime(2022, 11, 7, 16, 10)]
    # 'Alder' is the label of sheet rows 2 and 4; the later row wins.
    assert [r.practice_id for r in got] == [2, 2, None, None, None]
    assert [r.af_msg_id for r in got] == [2025550101, 12025550102, None, 2025550104, 2025550104]
    unmatched = {r.practice: r.submissions for r in forms.unmatched_form_labels(subs, directory).collect()}
    assert unmatched == {"birch": 1, "Birch ": 2}
    assert forms.repeated_form_submissions(subs).collect()[0].copies == 2
    dims = lookups.practice_dimension(directory)
    assert dims.count() == 3
    check = lookups.practice_dimension_check(directory).collect()
    assert [(r.practice_id, r.rows, r.names) for r in check] == [(2, 2, ["Birch", "Birch East"])]


def test_billing_rules(spark):
    directory = spark.createDataFrame(DIRECTORY, DIR_SCHEMA)
    prior = spark.createDataFrame([
        (2025550101, "BB", "Alder", "Ann", "email", 8005550100, "2022-10-01", None, "2022-10-01 10:00", 1001, 1),
        (2025550103, "AF", "Birch", "Cy", "email", 8005550100, "11/3/2022", "2022-11-04", "2022-11-04 08:00:00", 1002, 2),
        (None, "AF", "Birch", "Dee", "email", None, "2022-10-02", "2022-10-02", "2022-10-02 08:00:00", 1002, 2),
    ], "callerid bigint, delivery_code string, practice string, caller_name string, how_sent string, toll bigint, "
       "call_date string, lead_delivery_date string, processed string, af_acct int, af_prac_id int")
    typed = history.load_history(prior).collect()
    assert typed[0].lead_delivery_date == dt.date(2022, 10, 1)
    assert typed[1].call_date == dt.date(2022, 11, 3)
    live = spark.createDataFrame([
        (1001, dt.date(2022, 11, 7), 1, 2025550101, "Ann B", "(202) 555-0101", dt.datetime(2022, 11, 7, 14), None, None, "IH"),
        (1001, dt.date(2022, 11, 4), 1, 2025550101, "Ann", "2025550101", dt.datetime(2022, 11, 4, 9, 2), "log", "Sent", "AF"),
        (1001, dt.date(2022, 11, 4), 1, 2025550101, "Ann", "2025550101", dt.datetime(2022, 11, 4, 9, 2), "log", "Sent", "AF"),
        (1002, dt.date(2022, 11, 3), 2, 2025550103, "Cy", None, dt.datetime(2022, 11, 3, 8), None, None, "AF"),
    ], "af_acct int, lead_delivery_date date, practice_id int, callerid bigint, caller_name string, "
       "caller_phone string, processed timestamp_ntz, af_logs string, af_dispo string, delivery_code string")
    spliced = leads.gather_all_leads(history.load_history(prior), live)
    assert spliced.count() == 5
    ub = {(r.af_acct, r.callerid, r.practice_id, r.af_practice): r for r in
          leads.unique_billables(spliced, lookups.practice_dimension(directory)).collect()}
    assert len(ub) == 3
    ann = ub[(1001, 2025550101, 1, "Alder")]
    assert ann.first_lead_delivery_date == dt.date(2022, 10, 1)
    assert ann.delivery_codes == ["AF", "BB", "IH"] and ann.caller_names == ["Ann", "Ann B"]
    assert ann.af_dispos == ["Sent"] and ann.processed[0] == dt.datetime(2022, 10, 1, 10, 0)
    # Practice 2 has two directory names, so its callers are billed once per name.
    assert sorted(r.af_practice for k, r in ub.items() if k[2] == 2) == ["Birch", "Birch East"]
    assert ub[(1002, None, 2, "Birch")].caller_phones is None
    clients = leads.client_billables(leads.unique_billables(spliced, lookups.practice_dimension(directory)),
                                     lookups.practice_dimension(directory))
    assert clients.count() == 1 + 2 * 2


def test_fast_call_master_equals_grouped_pairs(spark, medium_root):
    from leadflow import jobs
    from tests.compare import spark_rows
    c = jobs.load_calls(spark, medium_root)
    live = jobs.gather_leads(spark, medium_root)
    dims = jobs.load_practices(spark, medium_root)
    fast = reconcile.call_master(c, live, dims)
    plain = reconcile.call_master_from_pairs(reconcile.reconcile_calls(c, live, dims))
    assert spark_rows(fast, fast.columns) == spark_rows(plain, fast.columns)


def test_results_do_not_depend_on_partitioning(spark, small_root):
    from leadflow.lake import read_table
    from tests.compare import spark_rows
    lines = read_table(spark, small_root, "call_report_lines")
    tolls = read_table(spark, small_root, "toll_accounts")
    a = calls.load_calls(lines, tolls)
    b = calls.load_calls(lines.repartition(7).orderBy(F.rand(3)), tolls)
    assert spark_rows(a, a.columns) == spark_rows(b, a.columns)


def test_strict_loads_fail_on_untypeable_rows(spark):
    import pytest
    a = "/lake/c/Acct 1001 - DAILY CALL DETAIL 2022-11-06.tab.gz"
    clean = lines_df(spark, report(a, [call("11/06/2022", "09:00:00", "2025550101")]))
    assert calls.load_calls(clean, tolls_df(spark), strict=True).count() == 1
    dst = lines_df(spark, report(a, [call("11/06/2022", "01:30:00", "2025550101")]))
    assert calls.load_calls(dst, tolls_df(spark)).count() == 0
    with pytest.raises(Exception, match="cannot be loaded"):
        calls.load_calls(dst, tolls_df(spark), strict=True).collect()
    rows = spark.createDataFrame(
        [(SHEET, "S", 1, HEADER_B), (SHEET, "S", 2, ["x", "2025550104", "2022-11-06 12:00:00", "No"])],
        "file_path string, sheet_name string, row_no int, cells array<string>")
    assert messages.load_messages(rows).collect()[0].practice_id is None
    with pytest.raises(Exception, match="cannot be typed"):
        messages.load_messages(rows, strict=True).collect()
