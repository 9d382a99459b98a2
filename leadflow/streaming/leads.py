"""Incremental message, form and billing ingest.

Workbook rows may arrive before their sheet's header row, so binding cells to
headers is a stateful step per sheet: ``applyInPandasWithState`` keeps the
sheet's header once seen, plus any data rows still waiting for it, and emits
each data row exactly once with its header. The state of a sheet is its
header alone once the header has arrived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from leadflow.functions.text import file_name, matches_glob
from leadflow.lake import read_table
from leadflow.plans import forms as form_plans
from leadflow.plans import history as history_plans
from leadflow.plans import leads as lead_plans
from leadflow.plans import lookups
from leadflow.plans.files import MESSAGES_GLOB
from leadflow.plans.messages import MESSAGE_COLUMNS, typed_bound_rows
from leadflow.streaming.sheet_state import BOUND_SCHEMA, SHEET_STATE, bind_sheet
from leadflow.streaming.common import append_batch, job_folder, read_or_empty, run_to_completion, table_stream

def bind_headers(rows_stream: DataFrame) -> DataFrame:
    """Data rows of a streamed workbook feed, each with its sheet's header."""
    return (rows_stream.select("file_path", "sheet_name", "row_no", "cells")
                       .groupBy("file_path", "sheet_name")
                       .applyInPandasWithState(bind_sheet, BOUND_SCHEMA, SHEET_STATE, "append",
                                               GroupStateTimeout.NoTimeout))


def _vintage(feed_files: DataFrame, seen: DataFrame, glob: str, feed: str) -> DataFrame:
    return (feed_files.join(seen.withColumnRenamed("file_path", "path"), "path", "left_semi")
                      .where(matches_glob(file_name("path"), glob))
                      .agg(F.max("modification_time").alias("vintage"),
                           F.count(F.lit(1)).alias("files"))
                      .select(F.lit(feed).alias("feed"), "vintage", "files"))


def ingest_messages(spark: SparkSession, rows_stream: DataFrame, feed_files: DataFrame,
                    folder: str) -> str:
    """Append typed messages as workbook rows arrive; returns ``folder``."""
    bound = bind_headers(rows_stream)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_batch(typed_bound_rows(batch), f"{folder}/messages", batch_id)
        append_batch(batch.select("file_path").distinct(), f"{folder}/seen_files", batch_id)
        seen = read_or_empty(spark, f"{folder}/seen_files", "file_path string").select("file_path").distinct()
        _vintage(feed_files, seen, MESSAGES_GLOB, "messages").write.mode("overwrite").parquet(
            f"{folder}/vintage")
        batch.unpersist()

    run_to_completion(bound, handle, f"{folder}/_checkpoint")
    return folder


def stream_message_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The message table after ingesting every workbook row available."""
    folder = job_folder(spark, "stream_message_ingest", root)
    ingest_messages(spark, table_stream(spark, root, "message_sheet_rows"),
                    read_table(spark, root, "feed_files"), folder)
    return spark.read.parquet(f"{folder}/messages").select(*MESSAGE_COLUMNS)


def ingest_forms(spark: SparkSession, forms_stream: DataFrame, directory: DataFrame,
                 folder: str) -> str:
    """Append typed, resolved submissions as they arrive; returns ``folder``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(form_plans.load_form_leads(batch, directory), f"{folder}/forms", batch_id)

    run_to_completion(forms_stream, handle, f"{folder}/_checkpoint")
    return folder


def stream_form_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The typed form table after ingesting every submission available."""
    folder = job_folder(spark, "stream_form_ingest", root)
    ingest_forms(spark, table_stream(spark, root, "form_submissions"),
                 read_table(spark, root, "practice_directory"), folder)
    return spark.read.parquet(f"{folder}/forms").select(*form_plans.FORM_COLUMNS)


BILLABLES = ("first_lead_delivery_date date, af_acct int, callerid long, caller_names array<string>, practice_id int, af_practice string, "
             "caller_phones array<string>, lead_delivery_dates array<date>, delivery_codes array<string>, processed array<timestamp_ntz>, "
             "af_dispos array<string>, af_logs array<string>, batch_id int")
BILLING_KEY = ["af_acct", "callerid", "practice_id", "af_practice"]


def maintain_billables(spark: SparkSession, messages_stream: DataFrame, forms_stream: DataFrame,
                       history: DataFrame, directory: DataFrame, folder: str,
                       cutover: dt.date = lead_plans.CUTOVER) -> str:
    """Keep the unique billables current as leads arrive; read them with ``current_billables``.

    Leads are first appended to ``<folder>/leads``, history among them. A
    second stream aggregates that table by billing key. Spark's state store
    holds the first date and the details of every key and never drops any,
    so a batch reads and writes only the keys that its leads touch.
    """
    practices = lookups.practice_dimension(directory)
    lead_table = f"{folder}/leads"
    seeded = f"{folder}/_seeded"
    if read_or_empty(spark, seeded, "ok boolean").isEmpty():
        append_batch(lead_plans.gather_all_leads(history, _empty_live(spark), cutover), lead_table, -1)
        spark.createDataFrame([(True,)], "ok boolean").write.mode("overwrite").parquet(seeded)

    msg_leads = lead_plans.message_leads(typed_bound_rows(bind_headers(messages_stream)))
    frm_leads = lead_plans.form_leads(form_plans.load_form_leads(forms_stream, directory))
    live = msg_leads.unionByName(frm_leads).where(F.col("lead_delivery_date") >= F.lit(cutover)).select(*lead_plans.ALL_LEAD_COLUMNS)
    run_to_completion(live, lambda batch, batch_id: append_batch(batch, lead_table, batch_id), f"{folder}/_checkpoint")

    leads = spark.readStream.schema(T.StructType([*live.schema.fields, T.StructField("batch_id", T.IntegerType())])).parquet(lead_table).drop("batch_id")
    run_to_completion(lead_plans.unique_billables(leads, practices), lambda batch, batch_id: append_batch(batch, f"{folder}/billables", batch_id),
                      f"{folder}/_billables_checkpoint", output_mode="update")
    return folder


def current_billables(spark: SparkSession, folder: str) -> DataFrame:
    """The newest row of every billing key."""
    rows = read_or_empty(spark, f"{folder}/billables", BILLABLES)
    newest = F.max_by(F.struct(*lead_plans.BILLABLE_COLUMNS), "batch_id").alias("row")
    return rows.groupBy(*BILLING_KEY).agg(newest).select("row.*")


def _empty_live(spark: SparkSession) -> DataFrame:
    schema = ("af_acct int, lead_delivery_date date, practice_id int, callerid bigint, "
              "caller_name string, caller_phone string, processed timestamp_ntz, af_logs string, "
              "af_dispo string, delivery_code string")
    return spark.createDataFrame([], schema)


def stream_unique_billables(spark: SparkSession, root: str) -> DataFrame:
    """Unique billables after every lead available has been merged."""
    folder = job_folder(spark, "stream_unique_billables", root)
    maintain_billables(spark, table_stream(spark, root, "message_sheet_rows"),
                       table_stream(spark, root, "form_submissions"),
                       history_plans.load_history(read_table(spark, root, "billing_history")),
                       read_table(spark, root, "practice_directory"), folder)
    return current_billables(spark, folder)
