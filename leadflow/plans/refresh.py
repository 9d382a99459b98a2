"""Full warehouse refresh.

Order: freshness report; directory and toll lookup; calls, messages, form
leads and history; feed vintages; then the five reports (gather_leads,
reconcile_calls, call_master, gather_all_leads, unique_billables) built from
the tables just written. Steps that don't need each other run together, so
the last tasks of one don't leave the cluster idle. Every run writes into its
own folder, and the run is published by appending one row to the publication
log only after every load and report has been written. Readers resolve tables through the latest
published run, so a failed or stopped run leaves the published tables as
they were, and a rerun over the same input writes identical tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.lake import Lake
from leadflow.plans import calls, files, forms, history, leads, lookups, messages, reconcile
from leadflow.sinks import replace_table
from leadflow.sinks.buckets import write_buckets

PUBLICATION_LOG = "_published"
#: Stored in buckets of these columns (caller and account), which the reports join.
BUCKETED = {"att_data": ["number_orig", "acct_af"], "gather_billables": ["callerid", "af_acct"]}
REPORTS = ("gather_billables", "join_billables", "medical_master", "gather_billables_all",
           "unique_billables")

#: Views named after the reports they show.
VIEWS = {"gather_leads": "gather_billables", "reconcile_calls": "join_billables", "call_master": "medical_master",
         "gather_all_leads": "gather_billables_all"}
VINTAGES = {"calls_vintage": "calls", "messages_vintage": "messages"}


def _run_id() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _bucket_table(run: str, name: str) -> str:
    """Catalog name of a run's bucketed table."""
    return f"{name}_{run.rpartition('/')[2]}".replace("-", "_").lower()


def _together(spark: SparkSession, *steps: Callable[[], DataFrame]) -> list[DataFrame]:
    """What the steps return, all run at the same time; raises what one raised once all have ended."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [run.result() for run in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def refresh(spark: SparkSession, root: str, warehouse: str, as_of: Column | None = None,
            run_id: str | None = None) -> str:
    """Run one full refresh of ``root`` into ``warehouse``; returns the run
    folder once it is published."""
    lake = Lake(spark, root)
    run = f"{warehouse}/runs/{run_id or _run_id()}"
    at = as_of if as_of is not None else F.current_timestamp()

    def write(name: str, df: DataFrame) -> DataFrame:
        if name in BUCKETED:
            return write_buckets(df, f"{run}/{name}", _bucket_table(run, name), BUCKETED[name], F.col(BUCKETED[name][0]).eqNullSafe(F.lit(0)))
        replace_table(df, f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    write("feed_freshness", files.feed_freshness(lake.feed_files, at))
    practices = write("d_practice", lookups.practice_dimension(lake.practice_directory))
    write("toll_lookup", lookups.toll_lookup(lake.toll_accounts))
    att, msgs, frms, prior, _ = _together(
        spark,
        lambda: write("att_data", calls.load_calls(lake.call_report_lines, lake.toll_accounts)),
        lambda: write("af_message_data", messages.load_messages(lake.message_sheet_rows)),
        lambda: write("f_lead_email_form", forms.load_form_leads(lake.form_submissions, lake.practice_directory)),
        lambda: write("prior_billables", history.load_history(lake.billing_history)),
        lambda: write("feed_vintage", files.feed_vintage(lake.feed_files)))

    live = write("gather_billables", leads.gather_leads(msgs, frms))

    def billables() -> DataFrame:
        spliced = write("gather_billables_all", leads.gather_all_leads(prior, live))
        return write("unique_billables", leads.unique_billables(spliced, practices))

    _together(spark,
              lambda: write("join_billables", reconcile.reconcile_bucketed_calls(att, live, practices)),
              lambda: write("medical_master", reconcile.call_master(att, live, practices)),
              billables)

    log = spark.createDataFrame([(run, dt.datetime.now(dt.timezone.utc))],
                                "run string, published_at timestamp")
    log.write.mode("append").parquet(f"{warehouse}/{PUBLICATION_LOG}")
    return run


def published_run(spark: SparkSession, warehouse: str) -> str:
    """Folder of the latest published run."""
    log = spark.read.parquet(f"{warehouse}/{PUBLICATION_LOG}")
    row = log.orderBy(F.col("published_at").desc(), F.col("run").desc()).select("run").first()
    if row is None:
        raise RuntimeError(f"nothing published in {warehouse}")
    return row[0]


def published_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A table of the latest published run."""
    return spark.read.parquet(f"{published_run(spark, warehouse)}/{name}")


def publish_views(spark: SparkSession, warehouse: str, schema: str | None = None) -> None:
    """Create the published reports and feed tables as lasting views of the
    catalog, in ``schema`` or the current one.

    Every session that shares the catalog can query them. Calls and leads keep
    their buckets where the catalog has the run's tables.
    """
    run = published_run(spark, warehouse)

    def view(name: str, source: str) -> None:
        spark.sql(f"CREATE OR REPLACE VIEW {schema + '.' if schema else ''}{name} AS SELECT * FROM {source}")

    for name in REPORTS + ("att_data", "af_message_data", "f_lead_email_form", "prior_billables",
                           "d_practice", "toll_lookup", "feed_vintage", "feed_freshness"):
        table = _bucket_table(run, name)
        source = table if name in BUCKETED and spark.catalog.tableExists(table) else f"parquet.`{run}/{name}`"
        view(name, source)
    for name, report in VIEWS.items():
        view(name, f"parquet.`{run}/{report}`")
    for name, feed in VINTAGES.items():
        view(name, f"parquet.`{run}/feed_vintage` WHERE feed = '{feed}'")


def published_views(spark: SparkSession) -> DataFrame:
    """Rows of each published report and the vintage of each feed, read by name in a session of its own."""
    other = spark.newSession()
    found = [other.table(name).agg(F.lit(name).alias("view"), F.count(F.lit(1)).alias("rows"),
                                   (F.max("vintage") if name in VINTAGES else F.lit(None).cast("timestamp")).alias("vintage"))
             for name in (*VIEWS, "unique_billables", *VINTAGES)]
    return reduce(DataFrame.unionByName, found)
