"""One entry point per report: ``job(spark, root) -> DataFrame``.

``root`` is the folder holding the feed tables (``<root>/<table>.parquet``).
Each job reads only the tables it needs and returns a lazy DataFrame; nothing
is collected. Jobs that must persist state (ledger, refresh, streams,
iterative graph work) keep it under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.lake import Lake, stored
from leadflow.session import CHECKPOINT_KEY, work_root
from leadflow.sinks import write_document, write_text_lines
from leadflow.sinks.loads import counted, write_load
from leadflow.sinks.versions import new_version
from leadflow.streaming.common import job_folder
from leadflow.functions.domains import STATE_CODES, outside_domain
from leadflow.plans import (billing_reports, call_analytics, calls, conversion, files, forecast,
                            forms, history, identity, inbound, leads, ledger, lookups, messages,
                            reconcile, refresh)
from leadflow.sources import call_reports, client_workbook, form_pages, json_docs, message_sheets, remote, run_logs
from leadflow.sources.workbooks import read_workbook_rows

# Run date of the database extract: the day after the last live activity.
INBOUND_AS_OF = dt.date(2023, 4, 1)


# -- typed feeds ---------------------------------------------------------------

def _shared(df: DataFrame) -> DataFrame:
    """Materialise an input that a job reads several times.

    With a shared work folder configured (``spark.checkpoint.dir``) the
    frame is checkpointed there once, so later branches read the result
    instead of re-running its shuffles; otherwise it stays lazy.
    """
    spark = df.sparkSession
    if spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the current table ``name`` in the work folder and read it back."""
    spark = df.sparkSession
    path = new_version(df, work_root(spark), name)
    return spark.read.schema(df.schema).parquet(path)


def _calls(lake: Lake) -> DataFrame:
    return calls.load_calls(lake.call_report_lines, lake.toll_accounts)


def _messages(lake: Lake) -> DataFrame:
    return messages.load_messages(lake.message_sheet_rows)


def _forms(lake: Lake) -> DataFrame:
    return forms.load_form_leads(lake.form_submissions, lake.practice_directory)


def _history(lake: Lake) -> DataFrame:
    return history.load_history(lake.billing_history)


def _practices(lake: Lake) -> DataFrame:
    return lookups.practice_dimension(lake.practice_directory)


def _live_leads(lake: Lake) -> DataFrame:
    return leads.gather_leads(_messages(lake), _forms(lake))


def _all_leads(lake: Lake) -> DataFrame:
    return leads.gather_all_leads(_history(lake), _live_leads(lake))


def _unique_billables(lake: Lake) -> DataFrame:
    return leads.unique_billables(_all_leads(lake), _practices(lake))


def _record_vintage(lake: Lake, name: str, feed: str) -> None:
    new_version(files.feed_vintage(lake.feed_files).where(F.col("feed") == feed), work_root(lake.spark), f"{name}_vintage")


def load_calls(spark: SparkSession, root: str) -> DataFrame:
    """Typed, deduplicated calls with the toll map's account.

    Also replaces the quarantine table ``att_data_rejects`` (the first line of
    each call that could not be loaded, with the reason) and ``att_data_report``
    (calls accepted and rejected, by reason).
    """
    lake = Lake(spark, root)
    reason = F.col("reject_reason")
    judged, report = counted(calls.judged_calls(lake.call_report_lines, lake.toll_accounts), "judged-calls",
                             {"accepted": reason.isNull(), "rejected": reason.isNotNull(), **{f"rejected: {r}": reason == r for r in calls.REJECT_REASONS}})
    accepted = judged.where(reason.isNull()).select(*calls.CALL_COLUMNS)
    path = write_load(accepted, work_root(spark), "att_data", judged.where(reason.isNotNull()).select("file_path", "line_no", "reject_reason", "raw.*"), report)
    _record_vintage(lake, "att_data", "calls")
    return spark.read.schema(accepted.schema).parquet(path)


def load_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed answering-service messages bound by header name.

    Also replaces ``af_message_data_rejects`` (cells that could not be typed),
    ``af_message_data_states`` (states outside the known codes, with the number
    of messages; those messages stay) and ``af_message_data_report`` (counts).
    """
    lake = Lake(spark, root)
    strange = outside_domain("statecheck", STATE_CODES)
    judged, report = counted(messages.judged_messages(lake.message_sheet_rows), "judged-messages",
                             {"with rejected cells": F.size("failures") > 0, "with unknown states": strange})
    new_version(judged.where(strange).groupBy("statecheck").agg(F.count(F.lit(1)).alias("messages")), work_root(spark), "af_message_data_states")
    accepted = judged.select(*messages.MESSAGE_COLUMNS)
    path = write_load(accepted, work_root(spark), "af_message_data", messages.listed_failures(judged), report)
    _record_vintage(lake, "af_message_data", "messages")
    return spark.read.schema(accepted.schema).parquet(path)


def load_form_leads(spark: SparkSession, root: str) -> DataFrame:
    """Typed web-form submissions with resolved practice ids."""
    return _written(_forms(Lake(spark, root)), "f_lead_email_form")


def load_remote_form_leads(spark: SparkSession, directory: DataFrame, source: str, options: dict[str, str], ranges: remote.Ranges | None = None) -> DataFrame:
    """Form leads read from the warehouse that collects them, through any Spark source."""
    submissions = remote.read_remote(spark, source, options, ranges).select(*remote.FORM_LEAD_COLUMNS)
    return _written(forms.load_form_leads(submissions, directory), "f_lead_email_form")


def load_practices(spark: SparkSession, root: str) -> DataFrame:
    """The practice dimension."""
    lake = Lake(spark, root)
    _written(lookups.toll_lookup(lake.toll_accounts), "toll_lookup")
    return _written(_practices(lake), "d_practice")


def load_client_workbook(spark: SparkSession, path: str) -> DataFrame:
    """The practice dimension from the client workbook (.xlsx) at ``path``; also
    writes the toll lookup of its toll sheet."""
    rows = stored(read_workbook_rows(spark, path), "client-workbook")
    _written(lookups.toll_lookup(client_workbook.toll_accounts(rows)), "toll_lookup")
    return _written(lookups.practice_dimension(client_workbook.practice_directory(rows)), "d_practice")


def load_history(spark: SparkSession, root: str) -> DataFrame:
    """Typed historical deliveries."""
    return _written(_history(Lake(spark, root)), "prior_billables")


def load_inbound_window(spark: SparkSession, root: str, as_of: dt.date = INBOUND_AS_OF) -> DataFrame:
    """Carrier database calls of the ten days before ``as_of``."""
    lake = Lake(spark, root)
    _written(spark.sql("SELECT 'inbound_calls' AS feed, current_timestamp() AS vintage"), "inbound_calls_vintage")
    return _written(inbound.load_inbound_window(lake.inbound_calls, lake.toll_accounts, as_of), "inbound_calls")


# -- billing and reconciliation ---------------------------------------------------

def gather_leads(spark: SparkSession, root: str) -> DataFrame:
    """Eligible live leads of both channels."""
    return _live_leads(Lake(spark, root))


def gather_all_leads(spark: SparkSession, root: str) -> DataFrame:
    """History before the cutover spliced with live leads on or after it."""
    return _all_leads(Lake(spark, root)).orderBy(F.col("lead_delivery_date").asc_nulls_last())


def unique_billables(spark: SparkSession, root: str) -> DataFrame:
    """Each caller billed once per account and practice, newest first."""
    return _unique_billables(Lake(spark, root)).orderBy(
        F.col("first_lead_delivery_date").desc_nulls_first())


def client_billables(spark: SparkSession, root: str) -> DataFrame:
    """Unique billables of known practices as sent to clients."""
    lake = Lake(spark, root)
    return leads.client_billables(_unique_billables(lake), _practices(lake))


def reconcile_calls(spark: SparkSession, root: str) -> DataFrame:
    """Every call paired with every lead of the same caller and account."""
    lake = Lake(spark, root)
    return reconcile.reconcile_calls(_shared(_calls(lake)), _shared(_live_leads(lake)),
                                     _practices(lake)).orderBy(
        F.col("att_connected").asc_nulls_last())


def call_master(spark: SparkSession, root: str) -> DataFrame:
    """One row per call with the distinct details of its leads."""
    lake = Lake(spark, root)
    return reconcile.call_master(_shared(_calls(lake)), _shared(_live_leads(lake)), _practices(lake))


def unmatched_leads(spark: SparkSession, root: str) -> DataFrame:
    """Eligible live leads that no call matches."""
    lake = Lake(spark, root)
    return reconcile.unmatched_leads(_calls(lake), _live_leads(lake))


def calls_without_leads(spark: SparkSession, root: str) -> DataFrame:
    """Calls without any eligible live lead."""
    lake = Lake(spark, root)
    return reconcile.calls_without_leads(_calls(lake), _live_leads(lake))


def lead_source_call_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each lead with the latest earlier call of its caller and account."""
    lake = Lake(spark, root)
    return reconcile.lead_source_call_asof(_shared(_calls(lake)), _shared(_live_leads(lake)))


def unknown_practice_leads(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose practice id is not in the directory."""
    lake = Lake(spark, root)
    return leads.unknown_practice_leads(_all_leads(lake), lake.practice_directory)


def already_billed_leads(spark: SparkSession, root: str) -> DataFrame:
    """Live leads of callers already billed in history."""
    lake = Lake(spark, root)
    return leads.already_billed_leads(_history(lake), _live_leads(lake))


def cross_channel_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Callers delivered to one practice through both channels."""
    return leads.cross_channel_duplicates(_live_leads(Lake(spark, root)))


def history_cutover_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Rows each side of the history splice keeps or drops, per account."""
    lake = Lake(spark, root)
    return leads.history_cutover_overlap(_history(lake), _live_leads(lake))


def inactive_practice_leads(spark: SparkSession, root: str) -> DataFrame:
    """Practices receiving leads while not marked Active."""
    lake = Lake(spark, root)
    return leads.inactive_practice_leads(_live_leads(lake), lake.practice_directory)


def top_practices_per_account(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each account's five practices with the most unique billables."""
    return billing_reports.top_practices_per_account(_unique_billables(Lake(spark, root)), k)


def billable_counts_per_practice_month(spark: SparkSession, root: str) -> DataFrame:
    """Unique billables per practice and month of first delivery."""
    return billing_reports.billable_counts_per_practice_month(_unique_billables(Lake(spark, root)))


def client_monthly_invoice(spark: SparkSession, root: str) -> DataFrame:
    """Billable leads per client company and month."""
    lake = Lake(spark, root)
    return billing_reports.client_monthly_invoice(
        leads.client_billables(_unique_billables(lake), _practices(lake)))


def ineligible_leads(spark: SparkSession, root: str) -> DataFrame:
    """Messages and submissions that are no leads, with the fields they lack."""
    lake = Lake(spark, root)
    return leads.ineligible_leads(_messages(lake), forms.labelled_form_leads(lake.form_submissions, lake.practice_directory))


def ledger_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Unique billables kept out of the ledger, with the fields they lack."""
    lake = Lake(spark, root)
    return ledger.ledger_rejects(_unique_billables(lake), _calls(lake), _history(lake))


def practice_lead_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Calls, leads and unique billables per practice and month."""
    lake = Lake(spark, root)
    return billing_reports.practice_lead_funnel(_calls(lake), _shared(_all_leads(lake)), lake.practice_directory)


def suspected_double_billings(spark: SparkSession, root: str) -> DataFrame:
    """People billed under several numbers to one account and practice."""
    lake = Lake(spark, root)
    return billing_reports.suspected_double_billings(_all_leads(lake), identity.caller_identity_clusters(_live_leads(lake)))


def client_report_files(spark: SparkSession, root: str) -> DataFrame:
    """Write each client company's billables as a report of its own; returns
    where each report lies. A rerun writes a new set; the set it replaces goes when
    the application that wrote it ends."""
    lake = Lake(spark, root)
    billables = stored(leads.client_billables(_unique_billables(lake), _practices(lake)), "client-billables")
    path = new_version(billables, work_root(spark), "client_reports", billing_reports.write_client_reports)
    return billing_reports.client_report_index(billables, path)


# -- call audits and analytics ------------------------------------------------------

def parse_call_reports(spark: SparkSession, root: str) -> DataFrame:
    """Call report data lines split into named text fields."""
    return call_reports.parse_call_reports(Lake(spark, root).call_report_lines)


def empty_report_files(spark: SparkSession, root: str) -> DataFrame:
    """Call reports sent with no records."""
    return call_reports.empty_report_files(Lake(spark, root).call_report_lines)


def call_cast_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Call fields that cannot be typed."""
    return calls.call_cast_rejects(Lake(spark, root).call_report_lines)


def dst_ambiguous_calls(spark: SparkSession, root: str) -> DataFrame:
    """Call lines whose Central wall clock is skipped or repeated."""
    return calls.dst_ambiguous_calls(Lake(spark, root).call_report_lines)


def call_report_audit(spark: SparkSession, root: str) -> DataFrame:
    """How every line of every call report was accounted for."""
    return calls.call_report_audit(Lake(spark, root).call_report_lines)


def resent_call_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Calls reported more than once and whether their durations disagree."""
    return calls.resent_call_conflicts(Lake(spark, root).call_report_lines)


def late_reported_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls first reported in a later day's report."""
    lake = Lake(spark, root)
    return calls.late_reported_calls(lake.call_report_lines, lake.toll_accounts)


def filename_toll_account_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Calls whose toll account disagrees with the report's file name."""
    lake = Lake(spark, root)
    return calls.filename_toll_account_mismatch(lake.call_report_lines, lake.toll_accounts)


def unmapped_toll_calls(spark: SparkSession, root: str) -> DataFrame:
    """Tolls dialed that the toll map does not know."""
    lake = Lake(spark, root)
    return calls.unmapped_toll_calls(lake.call_report_lines, lake.toll_accounts)


def invalid_state_codes(spark: SparkSession, root: str) -> DataFrame:
    """Call and message states outside the state and territory codes."""
    lake = Lake(spark, root)
    kept = calls.typed_calls(lake.call_report_lines, lake.toll_accounts)
    bad_calls = kept.where(outside_domain("state", STATE_CODES)).select(
        F.lit("calls").alias("source"), "file_path", F.lit(None).cast("string").alias("sheet_name"),
        F.col("line_no").alias("position"), F.col("state").alias("value"))
    return bad_calls.unionByName(messages.invalid_message_states(lake.message_sheet_rows))


def toll_performance(spark: SparkSession, root: str) -> DataFrame:
    """Calls, callers and lead-producing calls per toll."""
    lake = Lake(spark, root)
    return call_analytics.toll_performance(_calls(lake), _live_leads(lake), lake.toll_accounts)


def call_lead_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of calls per account and day that became a lead."""
    lake = Lake(spark, root)
    return call_analytics.call_lead_match_rate(_calls(lake), _live_leads(lake))


def hourly_call_volume_local(spark: SparkSession, root: str) -> DataFrame:
    """Calls per account, local date and hour."""
    return call_analytics.hourly_call_volume_local(_calls(Lake(spark, root)))


def call_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected calls per account and hour of the week after the last call."""
    return forecast.call_volume_forecast(_shared(call_analytics.hourly_call_volume_local(_calls(Lake(spark, root)))))


def repeat_callers(spark: SparkSession, root: str) -> DataFrame:
    """Callers who called one account on two or more days."""
    return call_analytics.repeat_callers(_calls(Lake(spark, root)))


def approx_distinct_callers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct callers per account and month."""
    return call_analytics.approx_distinct_callers(_calls(Lake(spark, root)))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated duration percentiles per account."""
    return call_analytics.approx_duration_quantiles(_calls(Lake(spark, root)))


def sample_calls_for_review(spark: SparkSession, root: str, fraction: float = 0.01,
                            seed: int = 17) -> DataFrame:
    """Reproducible one-percent sample of calls."""
    return call_analytics.sample_calls_for_review(_calls(Lake(spark, root)), fraction, seed)


def inbound_report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Database calls against report calls per local date."""
    lake = Lake(spark, root)
    return call_analytics.inbound_report_reconciliation(_calls(lake), lake.inbound_calls)


# -- messages ---------------------------------------------------------------------

def parse_message_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Workbook data cells bound to their header text."""
    return message_sheets.parse_message_sheets(Lake(spark, root).message_sheet_rows)


def message_cast_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Workbook cells that cannot take their declared type."""
    return messages.message_cast_rejects(Lake(spark, root).message_sheet_rows)


def message_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Inferred type of each workbook column."""
    return messages.message_column_types(Lake(spark, root).message_sheet_rows)


def message_history_entries(spark: SparkSession, root: str) -> DataFrame:
    """Operator actions split out of message histories."""
    return messages.message_history_entries(Lake(spark, root).message_sheet_rows)


def operator_daily_workload(spark: SparkSession, root: str) -> DataFrame:
    """Operator actions and messages per operator and day."""
    return messages.operator_daily_workload(Lake(spark, root).message_sheet_rows)


def practice_name_domain(spark: SparkSession, root: str) -> DataFrame:
    """Sorted domain of practice names used by the answering service."""
    return messages.practice_name_domain(Lake(spark, root).message_sheet_rows)


def disposition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Message outcomes per account and disposition."""
    return messages.disposition_summary(Lake(spark, root).message_sheet_rows)


# -- forms, directory and lookups -------------------------------------------------------

def unmatched_form_labels(spark: SparkSession, root: str) -> DataFrame:
    """Submitted labels that resolve to no practice."""
    lake = Lake(spark, root)
    return forms.unmatched_form_labels(lake.form_submissions, lake.practice_directory)


def repeated_form_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Submissions that arrived more than once."""
    return forms.repeated_form_submissions(Lake(spark, root).form_submissions)


def form_recipient_emails(spark: SparkSession, root: str) -> DataFrame:
    """Distinct email recipients per practice."""
    lake = Lake(spark, root)
    return forms.form_recipient_emails(lake.form_submissions, lake.practice_directory)


def practice_dimension_check(spark: SparkSession, root: str) -> DataFrame:
    """Practice ids repeated in the directory."""
    return lookups.practice_dimension_check(Lake(spark, root).practice_directory)


def form_label_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Form label to practice id."""
    return lookups.form_label_lookup(Lake(spark, root).practice_directory)


def toll_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Toll to account."""
    return lookups.toll_lookup(Lake(spark, root).toll_accounts)


def extract_form_options(spark: SparkSession, root: str) -> DataFrame:
    """Drop-down labels of every captured form page, in page order."""
    options = form_pages.extract_form_options(Lake(spark, root).form_pages)
    new_version(options, work_root(spark), "form_options",
                lambda df, path: write_text_lines(df, path, "label", partition_by="page_id", order_by=["page_id", "position"]))
    return options


def form_option_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Newest form page labels against directory labels."""
    lake = Lake(spark, root)
    return form_pages.form_option_coverage(lake.form_pages, lake.practice_directory)


def export_practice_map(spark: SparkSession, root: str) -> DataFrame:
    """The directory as one column-oriented JSON document."""
    document = json_docs.export_practice_map(Lake(spark, root).practice_directory)
    new_version(document, work_root(spark), "practice_map", write_document)
    return document


def export_toll_map(spark: SparkSession, root: str) -> DataFrame:
    """The toll map as one JSON object."""
    document = json_docs.export_toll_map(lookups.toll_lookup(Lake(spark, root).toll_accounts))
    new_version(document, work_root(spark), "toll_map", write_document)
    return document


def practice_map_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The practice dimension rebuilt from its JSON document."""
    return json_docs.read_practice_map(export_practice_map(spark, root))


def toll_map_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The toll lookup rebuilt from its JSON object."""
    return json_docs.read_toll_map(export_toll_map(spark, root))


# -- files and logs -----------------------------------------------------------------------

def file_manifest(spark: SparkSession, root: str, lake_root: str = "/lake/",
                  glob: str = files.CALLS_GLOB) -> DataFrame:
    """Listed files under ``lake_root`` matching ``glob``."""
    return files.file_manifest(Lake(spark, root).feed_files, lake_root, glob)


def feed_vintage(spark: SparkSession, root: str) -> DataFrame:
    """Newest modification time and file count per feed."""
    return files.feed_vintage(Lake(spark, root).feed_files)


def feed_freshness(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Five newest files per feed, flagged fresh or stale at ``as_of``
    (default: now)."""
    at = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    return files.feed_freshness(Lake(spark, root).feed_files, at)


def parse_run_logs(spark: SparkSession, root: str) -> DataFrame:
    """Refresh log records, one typed row each."""
    return _written(run_logs.parse_run_logs(Lake(spark, root).log_files), "run_logs")


def refresh_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Log records per day and level with tracebacks."""
    return run_logs.refresh_error_summary(Lake(spark, root).log_files)


# -- identities, models, ledger and refresh --------------------------------------------------

def caller_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Phone numbers grouped into one identity per caller."""
    return identity.caller_identity_clusters(_live_leads(Lake(spark, root)))


def append_billables_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Append this root's validated unique billables to its ledger (kept
    under the shared work folder) and return the ledger."""
    lake = Lake(spark, root)
    typed_calls, live, past = _shared(_calls(lake)), _shared(_live_leads(lake)), _history(lake)
    deliveries = ledger.deliveries_with_toll(typed_calls, live, past)
    billables = leads.unique_billables(leads.gather_all_leads(past, live), _practices(lake))
    candidates = ledger.ledger_candidates(billables, deliveries, typed_calls, past, _practices(lake))
    folder = job_folder(spark, "billables_ledger", root)
    return ledger.append_to_ledger(spark, candidates, f"{folder}/billables", f"{folder}/rejects")


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of this root into its warehouse under the shared work
    folder; returns the published unique billables."""
    warehouse = job_folder(spark, "warehouse", root)
    refresh.refresh(spark, root, warehouse)
    refresh.publish_views(spark, warehouse)
    return refresh.published_table(spark, warehouse, "unique_billables")


def publish_reports(spark: SparkSession, root: str) -> DataFrame:
    """Refresh this root's warehouse, publish its reports under fixed names and
    return what another session finds there."""
    refresh_warehouse(spark, root)
    return refresh.published_views(spark)


def call_conversion_model(spark: SparkSession, root: str) -> DataFrame:
    """Every call scored with its probability of becoming an eligible lead."""
    lake = Lake(spark, root)
    return conversion.call_conversion_model(_calls(lake), _live_leads(lake))


def lead_delivery_latency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from call to lead delivery per account and channel."""
    lake = Lake(spark, root)
    tied = reconcile.lead_source_call_asof(_shared(_calls(lake)), _shared(_live_leads(lake)))
    return call_analytics.lead_delivery_latency(tied)


def call_disposition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Carrier disposition codes per account with lead outcomes."""
    lake = Lake(spark, root)
    return call_analytics.call_disposition_summary(_calls(lake), _live_leads(lake))
