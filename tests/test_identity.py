"""Caller identities against a breadth-first search over the same links."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from leadflow import jobs
from leadflow.operators.components import connected_components
from leadflow.plans.identity import callback_number


def brute_force_components(nodes, edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    label = {}
    for n in sorted(nodes):
        if n in label:
            continue
        stack, seen = [n], {n}
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        low = min(seen)
        for x in seen:
            label[x] = low
    return label


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, 100 + k) for k in range(1, 8)]
    edges = chain + star + [(500, 500)]
    nodes = {n for e in edges for n in e} | {900}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node bigint"),
                               spark.createDataFrame(edges, "src bigint, dst bigint"))
    got = {r.node: r.component for r in got.collect()}
    assert got == brute_force_components(nodes, edges)


def test_callback_number_rules(spark):
    # Made-up phone texts for the test.
    rows = [("(202) 555-0101",), ("+1 202-555-0101",), ("1-202-555-0101",), ("555-0101",),
            ("22025550101",), (None,), ("n/a",)]
    got = [r[0] for r in spark.createDataFrame(rows, "p string")
                                 .select(callback_number(F.col("p"))).collect()]
    assert got == [2025550101, 2025550101, 2025550101, None, None, None, None]


def test_identity_clusters_match_brute_force(spark, small_root):
    leads = jobs.gather_leads(spark, small_root)
    pairs = leads.select("callerid", callback_number(F.col("caller_phone")).alias("cb")).collect()
    nodes = {p.callerid for p in pairs if p.callerid is not None} | {p.cb for p in pairs if p.cb is not None}
    edges = [(p.callerid, p.cb) for p in pairs if p.callerid is not None and p.cb is not None]
    want = brute_force_components(nodes, edges)
    sizes = defaultdict(int)
    for v in want.values():
        sizes[v] += 1
    got = {r.number: (r.cluster_id, r.cluster_size)
           for r in jobs.caller_identity_clusters(spark, small_root).collect()}
    assert got == {n: (c, sizes[c]) for n, c in want.items()}
