"""The client directory and the toll map: dimension and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.operators.relational import distinct_sorted, last_wins_lookup

PRACTICE_COLUMNS = ("af_practice", "practice_id", "af_acct", "client_id", "lead_ref_id",
                    "lead_company", "status", "lead_email_form")

DIRECTORY_CELLS = ("af_practice", "af_prac_id", "af_acct", "lead_ref_id", "client_id",
                   "lead_company", "status", "lead_email_form")


def toll_lookup(toll_accounts: DataFrame) -> DataFrame:
    """One row per toll with the account of its latest sheet row."""
    return last_wins_lookup(toll_accounts, "toll", "account", "sheet_row")


def form_label_lookup(directory: DataFrame) -> DataFrame:
    """One row per web-form label with the practice of its latest sheet row.
    Every label is kept, also when a practice has several."""
    return last_wins_lookup(directory, "lead_email_form", "af_prac_id", "sheet_row",
                            key_alias="label", value_alias="practice_id")


def practice_dimension(directory: DataFrame) -> DataFrame:
    """Directory rows with at least one filled cell, ``af_prac_id`` renamed
    ``practice_id``. Repeated practice ids stay separate rows."""
    filled = None
    for c in DIRECTORY_CELLS:
        cond = F.col(c).isNotNull()
        filled = cond if filled is None else filled | cond
    return (directory.where(filled)
                     .select("af_practice", F.col("af_prac_id").alias("practice_id"), "af_acct",
                             "client_id", "lead_ref_id", "lead_company", "status",
                             "lead_email_form"))


def practice_dimension_check(directory: DataFrame) -> DataFrame:
    """Practice ids on two or more directory rows, with their names and
    accounts; such ids split or repeat billing rows."""
    return (directory.where(F.col("af_prac_id").isNotNull())
                     .groupBy(F.col("af_prac_id").alias("practice_id"))
                     .agg(F.count(F.lit(1)).alias("rows"),
                          distinct_sorted("af_practice").alias("names"),
                          distinct_sorted("af_acct").alias("accounts"))
                     .where(F.col("rows") >= 2))
