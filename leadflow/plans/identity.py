"""Caller identities: phone numbers linked through the leads that carry them.

A lead names the caller id the call came from and, often, a callback number
typed by the caller or operator. When they differ, both numbers belong to one
person; chains of such links form one identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.operators.components import connected_components


def callback_number(phone: Column) -> Column:
    """Digits of a typed phone if they form a US number: 10 digits, or 11
    starting with 1 (the leading 1 dropped); else NULL."""
    digits = F.regexp_replace(phone, r"\D", "")
    return (F.when(F.length(digits) == 10, digits)
             .when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10))
             .cast("bigint"))


def caller_identity_clusters(leads: DataFrame) -> DataFrame:
    """One row per known number with its identity (smallest number of its
    component) and the identity's size."""
    pairs = leads.select(F.col("callerid").alias("src"),
                         callback_number(F.col("caller_phone")).alias("dst"))
    nodes = (pairs.select(F.col("src").alias("node"))
                  .unionByName(pairs.select(F.col("dst").alias("node")))
                  .where(F.col("node").isNotNull()).distinct())
    edges = pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
                .select(F.col("node").alias("number"), F.col("component").alias("cluster_id"),
                        "cluster_size"))
