"""Follow-up reports on billing and staffing against plain Python over the
tables they build on."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from leadflow import jobs
from leadflow.lake import Lake
from leadflow.plans import forecast, forms


@pytest.fixture(scope="module", params=["small_root", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def collected(df):
    return [r.asDict() for r in df.collect()]


def month(day):
    return f"{day:%Y-%m}"


def test_ineligible_leads_complete_the_leads(spark, root):
    lake = Lake(spark, root)
    want = Counter()
    for r in collected(jobs.load_messages(spark, root)):
        lacks = [n for n, bad in (("callerid", r["callerid"] is None), ("practice_id", not r["practice_id"])) if bad]
        if lacks:
            want["AF", r["acct"], r["connected"], r["practice_id"], r["client"], r["callerid"], tuple(lacks)] += 1
    for r in collected(forms.labelled_form_leads(lake.form_submissions, lake.practice_directory)):
        fields = {"af_acct": "af_acct", "caller_name": "lead_name", "callerid": "af_msg_id", "practice_id": "practice_id"}
        lacks = [n for n, c in fields.items() if r[c] is None]
        if lacks:
            want["IH", r["af_acct"], r["submitted"], r["practice_id"], r["practice"], r["af_msg_id"], tuple(lacks)] += 1
    got = Counter((r["delivery_code"], r["af_acct"], r["processed"], r["practice_id"], r["practice_text"],
                   r["callerid"], tuple(r["missing"])) for r in collected(jobs.ineligible_leads(spark, root)))
    assert got == want
    inputs = jobs.load_messages(spark, root).count() + jobs.load_form_leads(spark, root).count()
    assert sum(got.values()) + jobs.gather_leads(spark, root).count() == inputs


def test_ledger_rejects_name_all_missing_fields(spark, root):
    called = {(r["acct_af"], r["number_orig"]) for r in collected(jobs.load_calls(spark, root))
              if r["acct_af"] is not None and r["number_orig"] is not None}
    delivered = {(r["af_acct"], r["callerid"], r["af_prac_id"]) for r in collected(jobs.load_history(spark, root))
                 if r["toll"] is not None and r["lead_delivery_date"] and r["lead_delivery_date"] < dt.date(2022, 11, 4)}
    want = {}
    for r in collected(jobs.unique_billables(spark, root)):
        key = r["af_acct"], r["callerid"], r["practice_id"]
        lacks = [n for n, bad in (("client_callerid", key[1] is None),
                                  ("toll_dialed", key not in delivered and key[:2] not in called),
                                  ("campaign_id", key[0] is None), ("practice_id", key[2] is None),
                                  ("lead_delivery_code", not r["delivery_codes"])) if bad]
        if lacks:
            want[*key, r["af_practice"]] = lacks
    rows = collected(jobs.ledger_rejects(spark, root))
    assert {(r["af_acct"], r["callerid"], r["practice_id"], r["af_practice"]): r["missing_fields"] for r in rows} == want
    assert len(rows) == len(want) > 0


def test_funnel_counts_each_practice_and_month(spark, root):
    practices = defaultdict(set)
    for r in Lake(spark, root).practice_directory.collect():
        if r.af_prac_id is not None:
            practices[r.af_acct].add(r.af_prac_id)
    want = defaultdict(lambda: [0, 0, 0])
    for r in collected(jobs.load_calls(spark, root)):
        for practice in practices[r["acct_af"]] if r["acct_af"] is not None else ():
            want[practice, month(r["call_date"])][0] += 1
    for r in collected(jobs.gather_all_leads(spark, root)):
        want[r["practice_id"], month(r["lead_delivery_date"])][1] += 1
    for key in {(r["practice_id"], r["first_lead_delivery_date"], r["af_acct"], r["callerid"])
                for r in collected(jobs.unique_billables(spark, root))}:
        want[key[0], month(key[1])][2] += 1
    got = {(r["practice_id"], r["month"]): [r["calls"], r["leads"], r["billables"]]
           for r in collected(jobs.practice_lead_funnel(spark, root))}
    assert got == {k: v for k, v in want.items() if k[0] is not None}


def test_double_billings_group_numbers_of_one_person(spark, root):
    cluster = {r["number"]: r["cluster_id"] for r in collected(jobs.caller_identity_clusters(spark, root))}
    groups = defaultdict(dict)
    for r in collected(jobs.unique_billables(spark, root)):
        if None not in (r["af_acct"], r["practice_id"], r["callerid"]) and r["callerid"] in cluster:
            groups[r["af_acct"], r["practice_id"], cluster[r["callerid"]]][r["callerid"]] = r["first_lead_delivery_date"]
    want = {k: (sorted(v), len(v) - 1, min(v.values()), max(v.values())) for k, v in groups.items() if len(v) > 1}
    got = {(r["af_acct"], r["practice_id"], r["cluster_id"]):
           (r["callerids"], r["extra_billables"], r["first_billable_date"], r["last_billable_date"])
           for r in collected(jobs.suspected_double_billings(spark, root))}
    assert got == want


def test_each_client_gets_its_own_report(spark, root):
    want = defaultdict(Counter)
    for r in jobs.client_billables(spark, root).collect():
        want[r.client_company][repr(r)] += 1
    index = collected(jobs.client_report_files(spark, root))
    assert {r["client_company"]: r["leads"] for r in index} == {k: sum(v.values()) for k, v in want.items()}
    for r in index:
        if r["client_company"] is None:
            assert r["report_path"] is None
        else:
            report = spark.read.parquet(r["report_path"])
            assert Counter(map(repr, report.collect())) == want[r["client_company"]]


def test_forecast_of_calls_without_account_is_empty(spark):
    volume = spark.sql("SELECT CAST(NULL AS int) AS acct_af, DATE '2023-03-01' AS call_date, 9 AS hour, 4L AS calls")
    assert forecast.call_volume_forecast(volume).collect() == []


def test_forecast_from_one_call(spark):
    volume = spark.sql("SELECT 7 AS acct_af, DATE '2023-03-01' AS call_date, 9 AS hour, 1L AS calls")
    rows = forecast.call_volume_forecast(volume).collect()
    assert len(rows) == 7 * 24 and max(rows, key=lambda r: r.expected_calls).hour == 9
