"""Incremental call ingest: report lines arrive in any order and any split.

Persisted tables under the job folder:

* ``copies``: per raw ``(date, time, caller, toll)`` text and report file, the
  first line seen so far, partitioned by the raw date;
* ``empty_files`` and ``seen_files``: appended once per batch;
* ``decided``: per raw text, the line that counts, partitioned by the raw date.
  Its ``status`` is ``call`` (with the typed columns), ``reject`` (a failed cast
  or a clock-change wall clock) or ``empty`` (only empty reports hold the call);
* ``vintage``: newest modification time among the report files seen.

A batch merges its lines into the dates they fall in and decides only those
dates anew, together with the dates of earlier lines whose report turns out to
be empty. Every raw text keeps its row whatever its status, so a date that
loses its last call is replaced like any other. Calls, rejects and hourly
counts are read from ``decided``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.temporal import CENTRAL, with_clock_change
from leadflow.functions.text import empty_to_null, file_name, matches_glob
from leadflow.lake import read_table
from leadflow.operators.relational import keep_first
from leadflow.plans import calls as call_plans
from leadflow.plans.files import CALLS_GLOB
from leadflow.plans.lookups import toll_lookup
from leadflow.sources.call_reports import (BANNER_LINES, FIELD_POSITIONS, LINE_ORDER, RAW_CALL_KEY,
                                           empty_report_paths, file_account, is_sentinel)
from leadflow.streaming.common import (append_batch, job_folder, overwrite_partitions,
                                       read_or_empty, run_to_completion, table_stream,
                                       touched_values)

PART = "report_day"
PATHS = "file_path string"
DECIDED = ("number_orig bigint, number_dial bigint, number_term bigint, duration_seconds bigint, dispo_code int, "
           "state string, connected timestamp, call_date date, acct_af int, file_path string, line_no bigint, "
           "failures array<struct<field: string, value: string>>, clock_change string, status string, "
           f"{PART} string")


def _copies(lines: DataFrame) -> DataFrame:
    fields = F.split(F.col("line"), "\t", -1)
    parsed = (lines.where(F.col("line_no") >= BANNER_LINES)
                   .select("file_path", "line_no",
                           *[empty_to_null(F.get(fields, F.lit(p))).alias(n)
                             for n, p in FIELD_POSITIONS.items()]))
    data = parsed.where(~is_sentinel("connected_date"))
    return data.withColumn(PART, F.regexp_replace("connected_date", r"[^0-9A-Za-z]", "-"))


def _first_per_day(copies: DataFrame, keys: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """The first line per ``keys``, which hold the raw date. A task takes whole
    days, so one shuffle serves both this and the write, which makes one file a day."""
    return keep_first(copies.repartition(PART), (PART, *keys), order)


def _decide(copies: DataFrame, empty: DataFrame, tolls: DataFrame) -> DataFrame:
    """The line that counts per raw call key: the first of a report that isn't empty."""
    marked = (copies.join(empty.withColumn("in_empty", F.lit(True)), "file_path", "left")
                    .withColumn("in_empty", F.coalesce("in_empty", F.lit(False))))
    first = _first_per_day(marked, RAW_CALL_KEY, ("in_empty", *LINE_ORDER))
    checked = (first.withColumn("file_acct", file_account("file_path"))
                    .withColumn("failures", call_plans.field_failures())
                    .withColumn("wall_clock", call_plans.wall_clock_of(F.col("connected_date"),
                                                                     F.col("connected_time"))))
    checked = call_plans.with_reject_reason(
        with_clock_change(checked, "wall_clock", "clock_change", CENTRAL))
    status = F.when(F.col("in_empty"), "empty").when(F.col("reject_reason").isNotNull(), "reject").otherwise("call")
    is_call = F.col("status") == "call"
    split = checked.withColumn("status", status).withColumns(
        {c: F.when(is_call, F.col(c)) for c in (*FIELD_POSITIONS, "wall_clock")}
        | {c: F.when(~is_call, F.col(c)) for c in ("failures", "clock_change")})
    return (call_plans.typed_columns(split, "failures", "clock_change", "status", PART).join(tolls, "number_dial", "left")
            .select(*call_plans.CALL_COLUMNS, "file_path", "line_no", "failures", "clock_change", "status", PART))


def ingest_calls(spark: SparkSession, lines_stream: DataFrame, toll_accounts: DataFrame,
                 feed_files: DataFrame, folder: str) -> str:
    """Run the call ingest over everything available; returns ``folder``."""
    tolls = toll_lookup(toll_accounts).select(F.col("toll").alias("number_dial"),
                                               F.col("account").alias("acct_af"))
    copies_path, empty_path, seen_path = (f"{folder}/{x}" for x in ("copies", "empty_files", "seen_files"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        newly_empty = empty_report_paths(batch).distinct().persist()
        append_batch(newly_empty, empty_path, batch_id)
        append_batch(batch.select("file_path").distinct(), seen_path, batch_id)
        new = _copies(batch)
        schema = new.schema
        earlier = read_or_empty(spark, copies_path, schema)
        days = touched_values(new, PART)
        emptied = [] if newly_empty.isEmpty() else touched_values(earlier.join(newly_empty, "file_path", "left_semi"), PART)
        if days:
            merged = _first_per_day(earlier.where(F.col(PART).isin(days)).unionByName(new),
                                    (*RAW_CALL_KEY, "file_path"), ("line_no",))
            overwrite_partitions(merged.select(*schema.names), copies_path, [PART])
        if days or emptied:
            copies = spark.read.schema(schema).parquet(copies_path).where(F.col(PART).isin(days + emptied))
            empty = read_or_empty(spark, empty_path, PATHS).select("file_path").distinct()
            overwrite_partitions(_decide(copies, empty, tolls), f"{folder}/decided", [PART])
        seen = read_or_empty(spark, seen_path, PATHS).select("file_path").distinct()
        vintage = (feed_files.join(seen.withColumnRenamed("file_path", "path"), "path", "left_semi")
                             .where(matches_glob(file_name("path"), CALLS_GLOB))
                             .agg(F.max("modification_time").alias("vintage"),
                                  F.count(F.lit(1)).alias("files"))
                             .select(F.lit("calls").alias("feed"), "vintage", "files"))
        vintage.write.mode("overwrite").parquet(f"{folder}/vintage")
        newly_empty.unpersist()

    run_to_completion(lines_stream, handle, f"{folder}/_checkpoint")
    return folder


def ingested_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The typed calls of an ingest folder."""
    return read_or_empty(spark, f"{folder}/decided", DECIDED).where("status = 'call'").select(*call_plans.CALL_COLUMNS)


def ingested_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of an ingest folder that can't be loaded, with their failing fields and clock change."""
    return (read_or_empty(spark, f"{folder}/decided", DECIDED).where("status = 'reject'")
            .select("file_path", "line_no", "failures", "clock_change"))


def hourly_counts(calls: DataFrame) -> DataFrame:
    """Calls, and those of withheld callers, per account and UTC hour."""
    return (calls.groupBy("acct_af", F.window("connected", "1 hour").start.alias("window_start"))
                 .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("number_orig") == 0).alias("withheld")))


def _run(spark: SparkSession, root: str, job: str, max_files_per_trigger=None) -> str:
    folder = job_folder(spark, job, root)
    stream = table_stream(spark, root, "call_report_lines", max_files_per_trigger)
    return ingest_calls(spark, stream, read_table(spark, root, "toll_accounts"),
                        read_table(spark, root, "feed_files"), folder)


def stream_call_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The call table after ingesting every report line available."""
    return ingested_calls(spark, _run(spark, root, "stream_call_ingest"))


def stream_hourly_call_counts(spark: SparkSession, root: str) -> DataFrame:
    """Calls per account and UTC hour window after ingesting every line."""
    return hourly_counts(ingested_calls(spark, _run(spark, root, "stream_hourly_call_counts")))
