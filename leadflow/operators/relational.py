"""Relational building blocks used across the reports.

All of them are plain DataFrame compositions, so Catalyst keeps projections
and filters pushed into the scans and aggregations get a map-side partial
step before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row smallest in ``order`` (ascending,
    strings in binary order). NULL keys compare equal.

    Expressed as ``min`` over a struct that leads with the order columns, so
    each task keeps only its local winner per key before the shuffle; a hot
    key never ships more than one row per map task.
    """
    keys = list(keys)
    order = list(order)
    payload = [c for c in (payload if payload is not None else df.columns)
               if c not in keys and c not in order]
    winner = F.min(F.struct(*[F.col(c) for c in order + payload])).alias("_w")
    out = df.groupBy(*keys).agg(winner)
    return out.select(*keys, *[F.col("_w." + c).alias(c) for c in order + payload])


def distinct_sorted(c: Column | str) -> Column:
    """Aggregate: the distinct non-null values, sorted ascending; NULL (never
    an empty array) when the group has none."""
    x = F.col(c) if isinstance(c, str) else c
    values = F.collect_set(x)
    return F.when(F.size(values) > 0, F.sort_array(values))


def merge_distinct_sorted(c: Column | str) -> Column:
    """Aggregate that unions arrays already built by :func:`distinct_sorted`."""
    x = F.col(c) if isinstance(c, str) else c
    values = F.array_distinct(F.flatten(F.collect_list(x)))
    return F.when(F.size(values) > 0, F.sort_array(values))


def last_wins_lookup(df: DataFrame, key: str, value: str, order: str,
                     key_alias: str | None = None, value_alias: str | None = None) -> DataFrame:
    """Unique-key lookup from a two-column sheet: for a repeated non-null key
    the row with the greatest ``order`` wins."""
    out = (df.where(F.col(key).isNotNull())
             .groupBy(key)
             .agg(F.max_by(F.col(value), F.col(order)).alias(value_alias or value)))
    if key_alias:
        out = out.withColumnRenamed(key, key_alias)
    return out


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (row_number, so ties
    must be broken by ``order`` itself). The ranking window sorts within each
    group's partition, and the filter keeps k rows per group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def hash_sample(df: DataFrame, key_cols: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample decided by a hash of each row's key and the seed.

    The same seed keeps the same rows whatever the partitioning or the order
    of the input, and every row is kept at most once.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)
    return df.where(u < F.lit(fraction))
