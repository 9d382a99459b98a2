"""Captured web-form pages: the practice drop-down."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import decode_basic_entities

SELECT_NAME = "clinic_choice"


#: An attribute of a tag, with a quoted value, a plain one or none.
ATTRIBUTE = r"""[^\s=>"']+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+))?"""

# The value attribute of an option tag, after any others. The tag may span lines.
OPTION_VALUE = rf"""(?is)<option(?:\s+(?!value\s*=){ATTRIBUTE})*\s+value\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""


def _select_pattern(name: str) -> str:
    quoted = re.sub(r"([^\w\s-])", r"\\\1", name)
    value = "|".join(f"{q}{quoted}{q}" for q in ('"', "'", ""))
    return rf"(?is)<select(?:\s+(?!name\s*=){ATTRIBUTE})*\s+name\s*=\s*(?:{value})(?=[\s>])[^>]*>(.*?)</select\s*>"


def extract_form_options(pages: DataFrame, select_name: str = SELECT_NAME) -> DataFrame:
    """Option values of the named drop-down of every page, in page order.

    Values are kept exactly as written (entities stay encoded); empty or
    white-space values are dropped and ``position`` counts the kept ones.
    """
    selects = F.regexp_extract_all(F.col("html"), F.lit(_select_pattern(select_name)), 1)
    values = F.flatten(F.transform(selects, lambda s: F.regexp_extract_all(s, F.lit(OPTION_VALUE), 1)))
    values = F.transform(values, lambda v: F.regexp_replace(v, r"""(?s)^(["'])(.*)\1$""", "$2"))
    kept = F.filter(values, lambda v: ~v.rlike(r"^\s*$"))
    return pages.select("page_id", F.posexplode(kept).alias("position", "label"))


def newest_page_labels(pages: DataFrame, select_name: str = SELECT_NAME) -> DataFrame:
    """Decoded option labels of the latest captured page (ties: highest id)."""
    newest = pages.groupBy().agg(
        F.max_by("page_id", F.struct("captured", "page_id")).alias("page_id"))
    opts = extract_form_options(pages.join(newest, "page_id", "left_semi"), select_name)
    return opts.select(decode_basic_entities("label").alias("label"))


def form_option_coverage(pages: DataFrame, directory: DataFrame,
                         select_name: str = SELECT_NAME) -> DataFrame:
    """Labels offered by the newest form page against the directory's labels."""
    form = newest_page_labels(pages, select_name).distinct().withColumn("in_form", F.lit(True))
    known = (directory.where(F.col("lead_email_form").isNotNull())
                      .select(F.col("lead_email_form").alias("label")).distinct()
                      .withColumn("in_directory", F.lit(True)))
    both = form.join(known, "label", "full")
    return both.select("label", F.coalesce("in_form", F.lit(False)).alias("in_form"),
                       F.coalesce("in_directory", F.lit(False)).alias("in_directory"))
