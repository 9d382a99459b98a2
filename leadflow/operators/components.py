"""Connected components of an edge list, as iterated DataFrame joins.

Each round links every node's larger neighbours to its smallest neighbour, and
then every node's smaller neighbours to the smallest of them. Both steps keep
the components as they are and shorten every path, until each component is a
star around its smallest node; the number of rounds grows with the logarithm of
the longest path. A round's links are checkpointed to the shared work folder,
which cuts the plan's lineage, so a lost executor's work is read again instead
of recomputed from the start. The smallest neighbours are checkpointed before
the join, so adaptive execution can split a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.session import work_root


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low")).checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node id of
    the node's component. ``nodes`` has a ``node`` column; ``edges`` has
    ``src`` and ``dst``; ids are comparable (e.g. bigint)."""
    work_root(nodes.sparkSession)
    links = (edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                  .where("src != dst").distinct().checkpoint())
    state = None
    while True:
        before, state = state, links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(src, dst))")).first()
        if state == before:
            break
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        large = (both.where("dst > src").join(_smallest_neighbour(both), "src")
                     .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct().checkpoint())
        low = _smallest_neighbour(large)
        links = (large.join(low, "src").where("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                      .unionByName(low.withColumnRenamed("low", "dst")).distinct().checkpoint())
    every = nodes.select("node").unionByName(edges.select(F.col("src").alias("node"))) \
                 .unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    return (every.join(links.withColumnRenamed("src", "node"), "node", "left")
                 .select("node", F.coalesce("dst", "node").alias("component")))
