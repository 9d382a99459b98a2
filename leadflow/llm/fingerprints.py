"""Fingerprints of documents that can be added and subtracted.

A fingerprint is a sum, modulo powers of two, of wide vectors hashed from the
text's paragraphs. So it doesn't depend on their order, and a paragraph is
inserted or deleted by adding or subtracting its vector. One part of the vector
stands for the whole paragraph; the other counts its short runs of characters,
from which the share of common text can be told.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.tables import documents
from leadflow.llm.words import mixed, odd_numbers

#: Characters in a run; at the end of a paragraph runs are shorter.
RUN = 12
#: Signed sums of 32 bits over all runs; an estimated likeness is off by 0.04 (at 0.75) to 0.09 (at 0).
SUMS = 128
#: Characters that are hashed at once; a longer text makes a batch of its own.
BATCH_CHARS = 500_000
PLACES = odd_numbers(1, 7)[0]


def _runs(codes: np.ndarray) -> np.ndarray:
    """Hash of the run that starts at each code point, up to the line feed that ends its paragraph.

    The hash also tells how often the paragraph has had the same run, so that
    a text's repetitions count no more than its other parts.
    """
    powers, inverse = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(codes) - 1, x, np.uint64)]), dtype=np.uint64)
                       for x in (PLACES, pow(int(PLACES), -1, 2**64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(codes.astype(np.uint64) + np.uint64(1)) * powers, dtype=np.uint64)])
    breaks = np.flatnonzero(codes == 10)
    end = np.repeat(breaks, np.diff(np.concatenate([[-1], breaks])))
    # Divided by the power of its first place, a run has the same sum wherever it starts.
    runs = (sums[np.minimum(np.arange(len(codes)) + RUN, end)] - sums[:-1]) * inverse
    own = runs ^ mixed(end.astype(np.uint64))
    order = np.argsort(own)
    first = np.flatnonzero(np.concatenate([[True], np.diff(own[order]) != 0]))
    earlier = np.empty(len(codes), np.uint64)
    earlier[order] = np.arange(len(codes)) - np.repeat(first, np.diff(np.append(first, len(codes))))
    return mixed(mixed(runs) + earlier)


def _run_sums(texts: list[str]) -> np.ndarray:
    """Every run adds one to a random sum of its text, or takes one off."""
    codes = np.frombuffer("".join(f"{text}\n" for text in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    draw = _runs(codes)
    slot = np.repeat(np.arange(len(texts)) * SUMS, [len(text) + 1 for text in texts]) + (draw & np.uint64(SUMS - 1)).astype(np.int64)
    sign = np.where(codes == 10, 0.0, np.where(draw >> np.uint64(63), 1.0, -1.0))
    return np.bincount(slot, sign, len(texts) * SUMS).astype(np.int64).astype("<u4").reshape(-1, SUMS)


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row per text: 16 sums over its paragraphs, then those over its runs, all modulo 2**32."""
    if not texts:
        return np.zeros((0, 16 + SUMS), "<u4")
    lines = [text.split("\n") for text in texts]
    hashed = np.frombuffer(b"".join(blake2b(line.encode("utf-8", "surrogatepass")).digest() for own in lines for line in own), "<u4").reshape(-1, 16)
    sums = np.add.reduceat(hashed, np.cumsum([0] + [len(own) for own in lines[:-1]]), axis=0, dtype=np.uint32)
    found, first, held = [], 0, 0
    for i, text in enumerate(texts, 1):
        held += len(text)
        if held >= BATCH_CHARS or i == len(texts):
            found.append(_run_sums(texts[first:i]))
            first, held = i, 0
    return np.concatenate([sums.astype("<u4"), np.concatenate(found)], axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of runs in common, from 0 to 1; 1 for equal fingerprints.

    Sums of different runs cancel out in the product of two fingerprints, so it
    tells how often the texts have the same runs.
    """
    x, y = (marks[:, 16:].astype("<i4").astype(float) for marks in (a, b))
    share = 2 * (x * y).sum(axis=1) / np.maximum((x * x + y * y).sum(axis=1), 1)
    return np.where((a == b).all(axis=1), 1.0, np.clip(share, 0, 1))


def _compared(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order, each followed by its successor; those marked as later only serve as successors."""
    held: tuple | None = None
    for part in parts:
        for at in range(0, part.num_rows, 200):
            rows = part.slice(at, 200)
            new = list(zip(rows.column("later").to_pylist(), rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()))
            marks = list(fingerprints([text for *_, text in new]))
            every = ([held] if held else []) + [(*row, mark) for row, mark in zip(new, marks)]
            held = every[-1]
            pairs = [(x, y) for x, y in zip(every, every[1:]) if not x[0]]
            if not pairs:
                continue
            edited = [edited_text(x[2], y[2]) for x, y in pairs]
            own, following, changed = np.array([x[3] for x, _ in pairs]), np.array([y[3] for _, y in pairs]), fingerprints(edited)
            yield pa.RecordBatch.from_arrays([
                pa.array([x[1] for x, _ in pairs], pa.int64()), pa.array([len(x[2]) for x, _ in pairs], pa.int64()),
                pa.array([sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited]),
                pa.array([b64encode(x).decode() for x in own]), pa.array([b64encode(x).decode() for x in changed]),
                pa.array(likeness(own, changed)), pa.array(likeness(own, following))],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def edited_text(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


def compared_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare it with both
    the copy and the next document, by ascending doc_id (after the last: the first).

    Null texts are empty. A null doc_id comes first, and rows with the same
    doc_id go by text. The rows are dealt out by ranges of doc_id; each range
    also gets the first rows of the next one, so texts are shuffled only once
    and no task needs more than its own range.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-2**63)).alias("place"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = np.array(docs.approxQuantile("place", [k / ranges for k in range(1, ranges)], 0.2 / ranges))

    @F.pandas_udf("long")
    def range_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, place.to_numpy(float), "right"))

    firsts = sorted(map(tuple, docs.select("place", range_of("place").alias("dealt")).groupBy("dealt").agg(F.min("place")).collect()))
    after = [(place, firsts[k - 1][0]) for k, (_, place) in enumerate(firsts)]
    # One row per range, so it is small enough to send to all tasks.
    later = docs.join(F.broadcast(spark.createDataFrame(after, "place long, dealt long")), "place").withColumn("later", F.lit(True))
    dealt = docs.withColumns({"dealt": range_of("place"), "later": F.lit(False)}).unionByName(later)
    return (dealt.repartition(ranges, "dealt").sortWithinPartitions("dealt", "later", "place", "text")
                 .select("later", "doc_id", "text")
                 .mapInArrow(_compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                        "edited_fingerprint string, near_edited double, near_next double"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return compared_with_next(documents(spark, root))
