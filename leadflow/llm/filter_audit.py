"""Show what each quality filter removes, in every order in which the filters could run.

Filters overlap, so what one removes depends on those before it. Documents are
counted once by the exact set of filters that they fail. A walk over all
subsets of filters in Gray-code order then switches one filter at a time: each
set of failures counts how many of its filters are on, and the number of
survivors changes only where that count leaves or reaches zero. With the
survivors of every subset at hand, each step of each order is a difference.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.lake import read_table
from leadflow.llm.tables import documents

#: Conditions under which a text fails; ``words`` and ``kinds`` are its words and its distinct words.
TEXT_FILTERS = {"A": "words < 100", "B": "100 * kinds < 80 * words",
                "C": "100 * (length(text) - length(regexp_replace(text, '[A-Z]+', ''))) > 10 * length(text)",
                "D": "text RLIKE '[#$%&*|]'"}
#: Fails if a document with a smaller doc_id has the same text.
COPY_FILTER = "E"
COUNTS = ["documents", "good", "toxic"]
LOSSES = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def failure_counts(docs: DataFrame, labels: DataFrame, part: Column, text_filters: dict[str, str] | None = None) -> DataFrame:
    """part, failed, documents, good, toxic: documents by the exact set of filters they fail.

    Bit i of ``failed`` stands for filter i of ``text_filters``; the bit after
    them marks a copy of a document with a smaller doc_id. A null text is empty.
    A document without a doc_id is nobody's copy and has no labels. Repeated rows
    count each, and repeated labels as one that is good or toxic if any is.
    """
    conditions = (TEXT_FILTERS if text_filters is None else text_filters).values()
    found = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    texts = docs.select("doc_id", part.alias("part"), F.coalesce("text", F.lit("")).alias("text")).withColumn("found", found) \
                .select("doc_id", "part", "text", F.size("found").alias("words"), F.size(F.array_distinct("found")).alias("kinds"))
    failed = sum((F.when(F.expr(c), 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))
    rows = texts.select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("copy")) \
                .groupBy("doc_id", "part", "failed", "copy").agg(F.count(F.lit(1)).alias("n"))
    known = labels.groupBy("doc_id").agg(*(F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(new) for c, new in (("quality", "good"), ("toxic", "toxic"))))
    # Copies of one text become a row for each part and label first, so no window holds a large group.
    same = rows.join(known, "doc_id", "left").fillna(False, ["good", "toxic"]).groupBy("copy", "failed", "part", "good", "toxic").agg(
        F.sum("n").alias("n"), F.expr("coalesce(sum(n) FILTER (WHERE doc_id IS NULL), 0)").alias("unnamed"),
        F.expr("min(struct(doc_id, n)) FILTER (WHERE doc_id IS NOT NULL)").alias("least"))
    first = F.min("least.doc_id").over(Window.partitionBy("copy"))
    originals = F.col("unnamed") + F.when(F.col("least.doc_id") == F.col("first"), F.col("least.n")).otherwise(0)
    split = same.withColumn("first", first).withColumn("originals", originals).select("part", "good", "toxic", F.inline(F.array(
        F.struct("failed", F.col("originals").alias("n")),
        F.struct((F.col("failed") + (1 << len(conditions))).alias("failed"), (F.col("n") - F.col("originals")).alias("n")))))
    return split.groupBy("part", "failed").agg(F.sum("n").alias("documents"), *(
        F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")))


def survivors(cells: np.ndarray) -> np.ndarray:
    """Counts left by every subset of filters, from counts by the exact set of filters failed.

    Row i of both arrays belongs to the set of filters whose bits are set in i.
    """
    sets = np.arange(len(cells))
    failing = np.zeros(len(cells), int)  # how many filters that are on each set fails
    running = cells.sum(axis=0)
    states = np.empty_like(cells)
    states[0], on = running, 0
    for step in range(1, len(cells)):
        switched = step & -step
        on ^= switched
        hit = sets & switched > 0
        if on & switched:
            running = running - cells[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            running = running + cells[hit & (failing == 0)].sum(axis=0)
        states[on] = running
    return states


def losses(cells: np.ndarray, names: Sequence[str]) -> Iterator[tuple[str, int, int, int, int, int, int, int, int]]:
    """Order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost and shapley of every step of every order."""
    states = survivors(cells)
    orders = list(permutations(range(len(names))))
    rows, shares, every = [], [0] * len(names), len(cells) - 1
    for order in orders:
        on = 0
        for step, f in enumerate(order, 1):
            lost = (states[on] - states[on | 1 << f]).tolist()
            on |= 1 << f
            shares[f] += lost[0]
            alone = states[every ^ 1 << f][0] - states[every][0]
            rows.append((order, step, f, int(states[on][0]), lost, int(states[0][0] - states[1 << f][0]) - lost[0], int(alone)))
    for order, step, f, kept, (removed, good, toxic), redundant, alone in rows:
        yield "".join(names[i] for i in order), step, kept, removed, redundant, alone, good, toxic, shares[f]


def order_losses(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """A row for every part, order of the filters and step, from ``failure_counts``.

    ``redundant`` documents fail the step's filter but were removed before,
    ``unique_fails`` fail no other one, and ``shapley`` sums what the filter
    removes over all orders. The rows grow with the factorial of the filters,
    not with the documents.
    """
    def walk(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for name, cells in zip(part.column("part").to_pylist(), part.column("cells").to_pylist(), strict=True):
                table = np.zeros((1 << len(names), len(COUNTS)), np.int64)
                for cell in cells:
                    table[cell["failed"]] = [cell[c] for c in COUNTS]
                rows = list(zip(*losses(table, names)))
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(rows[0]), pa.string()), pa.array(rows[0]), pa.array(rows[1], pa.int32()),
                                                  *(pa.array(c, pa.int64()) for c in rows[2:])], [f.split()[0] for f in LOSSES.split(", ")])
    return counts.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("cells")).mapInArrow(walk, LOSSES)


def filter_losses(spark: SparkSession, root: str) -> DataFrame:
    """What each text filter removes from the documents of each language, in all orders."""
    counts = failure_counts(documents(spark, root), read_table(spark, root, "labels"), F.coalesce("lang", F.lit("")))
    return order_losses(counts, [*TEXT_FILTERS, COPY_FILTER])
