"""Invoicing and ranking reports over the unique billables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.temporal import month_text
from leadflow.operators.relational import top_k_per_group
from leadflow.plans.leads import first_deliveries
from leadflow.sinks import replace_table


def top_practices_per_account(billables: DataFrame, k: int = 5) -> DataFrame:
    """Each account's ``k`` practices with the most unique billables (ties by
    practice id). Counting first leaves one row per account and practice, and
    the ranking keeps at most ``k`` rows per account in each task before the
    shuffle."""
    counts = (billables.where(F.col("af_acct").isNotNull() & F.col("practice_id").isNotNull())
                       .groupBy("af_acct", "practice_id")
                       .agg(F.count(F.lit(1)).alias("billables")))
    ranked = top_k_per_group(counts, ["af_acct"],
                             [F.col("billables").desc(), F.col("practice_id").asc()], k)
    return ranked.select("af_acct", F.col("rank").cast("int").alias("rank"), "practice_id",
                         "billables")


def billable_counts_per_practice_month(billables: DataFrame) -> DataFrame:
    """Unique billables per practice and month of first delivery."""
    return (billables.groupBy("practice_id", "af_practice",
                              month_text("first_lead_delivery_date").alias("month"))
                     .agg(F.count(F.lit(1)).alias("billables"),
                          F.countDistinct("callerid").alias("callers"),
                          F.count(F.when(F.array_contains("delivery_codes", "IH"), 1)).alias("via_form")))


def client_monthly_invoice(client_rows: DataFrame) -> DataFrame:
    """Billable leads per client company and month."""
    return (client_rows.groupBy("client_lead_id", "client_company",
                                month_text("first_lead_delivery_date").alias("month"))
                       .agg(F.count(F.lit(1)).alias("leads"),
                            F.countDistinct("practice_id").alias("practices"),
                            F.min("first_lead_delivery_date").alias("first_date"),
                            F.max("first_lead_delivery_date").alias("last_date")))


def practice_lead_funnel(calls: DataFrame, all_leads: DataFrame, directory: DataFrame) -> DataFrame:
    """Calls to the practice's account, leads and unique billables per practice
    and month. Calls are counted per account before they meet the directory."""
    accounts = (directory.where(F.col("af_prac_id").isNotNull())
                         .select(F.col("af_prac_id").alias("practice_id"), "af_acct").distinct())
    called = (calls.groupBy(F.col("acct_af").alias("af_acct"), month_text("call_date").alias("month"))
                   .agg(F.count(F.lit(1)).alias("calls"))
                   .join(accounts, "af_acct").select("practice_id", "month", "calls"))
    delivered = (all_leads.groupBy("practice_id", month_text("lead_delivery_date").alias("month"))
                          .agg(F.count(F.lit(1)).alias("leads")))
    billed = (first_deliveries(all_leads)
              .groupBy("practice_id", month_text("first_lead_delivery_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("billables")))
    counts = (called.unionByName(delivered, allowMissingColumns=True)
                    .unionByName(billed, allowMissingColumns=True).where(F.col("practice_id").isNotNull()))
    return counts.groupBy("practice_id", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("calls", "leads", "billables")])


def suspected_double_billings(all_leads: DataFrame, identities: DataFrame) -> DataFrame:
    """Callers billed under two or more of their numbers (``identities``) to
    one account and practice."""
    linked = (identities.where(F.col("cluster_size") > 1)
                        .select(F.col("number").alias("callerid"), "cluster_id"))
    billed = first_deliveries(all_leads.dropna(subset=["af_acct", "callerid", "practice_id"]))
    return (billed.join(linked, "callerid")
                  .groupBy("af_acct", "practice_id", "cluster_id")
                  .agg(F.sort_array(F.collect_list("callerid")).alias("callerids"),
                       (F.count(F.lit(1)) - 1).alias("extra_billables"),
                       F.min("first_lead_delivery_date").alias("first_billable_date"),
                       F.max("first_lead_delivery_date").alias("last_billable_date"))
                  .where(F.col("extra_billables") > 0))


def report_folder(company: Column) -> Column:
    """Folder name of a company's report: its readable letters and digits, then
    a hash of the exact name, which keeps similar names apart."""
    readable = F.substring(F.regexp_replace(F.lower(company), "[^a-z0-9]+", "-"), 1, 40)
    return F.concat(readable, F.lit("-"), F.sha2(company, 256))


def write_client_reports(billables: DataFrame, path: str) -> str:
    """Write one folder ``report=<name>`` per client company below ``path``.

    Rows are dealt by company first, so that a company gets few files; adaptive
    execution splits a very large company over several tasks.
    """
    reports = (billables.where(F.col("client_company").isNotNull())
                        .withColumn("report", report_folder(F.col("client_company"))))
    return replace_table(reports.hint("rebalance", F.col("report")), path, partition_by=["report"])


def client_report_index(billables: DataFrame, path: str) -> DataFrame:
    """Rows and place of each company's report below ``path``; rows without a
    company have no report."""
    counts = billables.groupBy("client_company").agg(F.count(F.lit(1)).alias("leads"))
    return counts.withColumn("report_path", F.concat(F.lit(f"{path}/report="), report_folder(F.col("client_company"))))
