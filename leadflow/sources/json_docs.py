"""Column-oriented JSON documents for the directory and the toll map.

The practice document is ``{"tblnm", "astype", "pre_sql", "map"}`` where
``map`` holds, per column, the row index (as text) to the cell value, with
NULL cells omitted. The toll document is one object from toll number (as
text) to account.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Directory columns in document order: (output name, source column, type).
PRACTICE_DOC_SPEC = (
    ("af_practice", "af_practice", "string"),
    ("practice_id", "af_prac_id", "int"),
    ("af_acct", "af_acct", "int"),
    ("client_id", "client_id", "bigint"),
    ("lead_ref_id", "lead_ref_id", "bigint"),
    ("lead_company", "lead_company", "string"),
    ("status", "status", "string"),
    ("lead_email_form", "lead_email_form", "string"),
)

PRACTICE_TABLE = "d_practice"


def export_practice_map(directory: DataFrame, tblnm: str = PRACTICE_TABLE,
                        pre_sql: Sequence[str] = ()) -> DataFrame:
    """One row, one JSON document of the directory.

    Row indexes follow ``sheet_row`` order. The directory is a fixed-size
    sheet, so numbering it with one ordered window is bounded work.
    """
    idx = (F.row_number().over(Window.orderBy("sheet_row")) - 1).cast("string")
    indexed = directory.withColumn("_idx", idx)
    cols = F.struct(*[
        F.map_from_entries(F.collect_list(F.when(F.col(src).isNotNull(),
                                                 F.struct(F.col("_idx"), F.col(src))))).alias(out)
        for out, src, _ in PRACTICE_DOC_SPEC])
    astype = F.struct(*[F.lit(t).alias(out) for out, _, t in PRACTICE_DOC_SPEC])
    pre = F.array(*[F.lit(s) for s in pre_sql]).cast("array<string>")
    doc = F.to_json(F.struct(F.lit(tblnm).alias("tblnm"), astype.alias("astype"),
                             pre.alias("pre_sql"), cols.alias("map")))
    return indexed.groupBy().agg(doc.alias("document"))


def read_practice_map(documents: DataFrame) -> DataFrame:
    """Rows rebuilt from column-oriented documents, with the columns and types
    that the documents state under ``astype``; a column missing a row index is
    NULL, and an index under no column yields no row. A value that doesn't fit
    its type fails the job. Documents of several tables can't be read together."""
    stated = documents.select(F.get_json_object("document", "$.astype").alias("types")).distinct().limit(2).collect()
    if len(stated) != 1:
        raise ValueError("expected documents that all state the same columns")
    types = json.loads(stated[0].types)
    cells = (documents.select(F.explode(F.variant_get(F.parse_json("document"), "$.map", "map<string,map<string,variant>>")).alias("column", "cells"))
                      .select("column", F.explode("cells").alias("idx", "value")))
    wide = cells.groupBy("idx").pivot("column", list(types)).agg(F.first("value"))
    return wide.select(*(F.variant_get(F.col(f"`{name}`"), "$", of).alias(name) for name, of in types.items()))


def export_toll_map(tolls: DataFrame) -> DataFrame:
    """One row, one JSON object from toll (text) to account, given a lookup
    with one row per toll."""
    entries = F.array_sort(F.collect_list(F.struct(F.col("toll").cast("string"), F.col("account"))))
    return tolls.groupBy().agg(F.to_json(F.map_from_entries(entries)).alias("document"))


def read_toll_map(documents: DataFrame) -> DataFrame:
    """Integer toll-to-account rows from toll documents."""
    m = F.from_json("document", "map<string,string>")
    return (documents.select(F.explode(m).alias("k", "v"))
                     .select(F.col("k").cast("bigint").alias("toll"),
                             F.col("v").cast("int").alias("account")))
