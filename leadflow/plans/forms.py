"""Typed web-form submissions and the audits around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.temporal import (ISO_SPACE_SECONDS, ISO_T_SECONDS, US_12H_SECONDS,
                                         US_24H_MINUTES, parse_wall_clock)
from leadflow.functions.text import phone_digits
from leadflow.plans.lookups import form_label_lookup

# Layouts the form backend has used for the submission time (Central wall clock).
SUBMITTED_LAYOUTS = (ISO_SPACE_SECONDS, ISO_T_SECONDS, US_12H_SECONDS, US_24H_MINUTES)

FORM_COLUMNS = ("submitted", "af_acct", "lead_name", "lead_phone", "city", "af_msg_id",
                "send_to_emails", "lead_delivery_date", "practice_id")


def submitted_time(col="date_submitted"):
    return parse_wall_clock(F.col(col), SUBMITTED_LAYOUTS)


def load_form_leads(forms: DataFrame, directory: DataFrame) -> DataFrame:
    """One typed row per submission, repeats kept (``f_lead_email_form``)."""
    return labelled_form_leads(forms, directory).select(*FORM_COLUMNS)


def labelled_form_leads(forms: DataFrame, directory: DataFrame) -> DataFrame:
    """Typed submissions with the drop-down label (``practice``) they named.

    The drop-down label resolves to a practice through the directory's form
    labels, matched exactly; an unknown label gives a NULL practice.
    """
    labels = form_label_lookup(directory).withColumnRenamed("label", "practice")
    typed = forms.select(
        submitted_time().alias("submitted"), "af_acct", "lead_name", "lead_phone", "city",
        phone_digits("af_msg_id").alias("af_msg_id"), "send_to_emails", "practice")
    return (typed.join(labels, "practice", "left")
                 .withColumn("lead_delivery_date", F.to_date("submitted")))


def unmatched_form_labels(forms: DataFrame, directory: DataFrame) -> DataFrame:
    """Submitted labels that equal no directory label, with how often each was
    submitted and when first."""
    known = (directory.where(F.col("lead_email_form").isNotNull())
                      .select(F.col("lead_email_form").alias("practice")).distinct())
    subs = forms.where(F.col("practice").isNotNull()).select(
        "practice", submitted_time().alias("submitted"))
    return (subs.join(known, "practice", "left_anti")
                .groupBy("practice")
                .agg(F.count(F.lit(1)).alias("submissions"),
                     F.min("submitted").alias("first_submitted")))


FORM_RAW_COLUMNS = ("date_submitted", "af_acct", "lead_name", "lead_phone", "practice", "city",
                    "af_msg_id", "send_to_emails")


def repeated_form_submissions(forms: DataFrame) -> DataFrame:
    """Submission contents that arrived two or more times."""
    return (forms.groupBy(*FORM_RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
                 .where(F.col("copies") >= 2))


def form_recipient_emails(forms: DataFrame, directory: DataFrame) -> DataFrame:
    """Distinct recipients each practice's form leads were sent to."""
    leads = load_form_leads(forms, directory).where(F.col("practice_id").isNotNull())
    pieces = F.split(F.col("send_to_emails"), "[,;]", -1)
    cleaned = F.transform(pieces, lambda p: F.lower(F.regexp_replace(p, r"^\s+|\s+$", "")))
    emails = F.array_distinct(F.filter(cleaned, lambda p: p != ""))
    return (leads.select("practice_id", "submitted", F.explode(emails).alias("email"))
                 .groupBy("practice_id", "email")
                 .agg(F.count(F.lit(1)).alias("submissions"),
                      F.min("submitted").alias("first_submitted")))
