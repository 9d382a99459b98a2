"""Find documents that hold benchmark items, also with small edits.

A window of words is embedded by CGK random walks: at each step the walk emits
the word it stands on and moves on or stays by a random bit drawn from the step
and the word. So two windows a few edits apart fall back into step, and their
edit distance becomes a small Hamming distance. Keys made of a few sampled
positions of the embeddings meet for close windows; what meets is compared by
its exact edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.lake import read_table, stored
from leadflow.llm.tables import documents
from leadflow.llm.words import Batch, Words, batches, mixed, odd_numbers, words_of

SIMILARITY = 0.8
#: Items with fewer words are too common to tell anything.
LEAST_WORDS = 5
#: Embeddings per window, keys per embedding and positions per key: these reach
#: a recall of over 0.95 for passages with a changed character in every tenth word.
WALKS, KEYS, POSITIONS = 3, 3, 4
#: Characters of benchmark items that one pass over the documents looks for.
ITEM_BLOCK = 2_000_000


class Items(NamedTuple):
    texts: dict[int, str]                                                  # words joined by a space
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]  # by size: sorted keys, item, word in it; filter


def window_keys(ids: np.ndarray, begins: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Keys of the windows of ``size`` words from ``begins``, one array for each sample of each walk."""
    steps = 2 * size
    for walk in range(WALKS):
        random = np.random.default_rng((walk, size))
        chosen = [{int(i * steps / POSITIONS + random.integers(max(1, steps // POSITIONS))) for i in range(POSITIONS)} for _ in range(KEYS)]
        turns = odd_numbers(steps, 100 + walk)
        keys = [np.full(len(begins), walk * KEYS + k + 1, np.uint64) for k in range(KEYS)]
        at, ends = begins.copy(), begins + size
        for step in range(max(map(max, chosen)) + 1):
            word = ids[np.minimum(at, len(ids) - 1)]
            word[at >= ends] = 0
            for k in range(KEYS):
                if step in chosen[k]:
                    keys[k] = (keys[k] ^ word) * np.uint64(0x9E3779B97F4A7C15)
                    keys[k] ^= keys[k] >> np.uint64(32)
            at += ((word * turns[step]) >> np.uint64(63)).astype(np.int64)
        yield from keys


def window_size(words: int) -> int:
    """Half of the power of two at or below the item's length: wherever the item
    lies in a document, a window dealt out without gaps fits inside."""
    return max(1, 1 << (words.bit_length() - 2))


def plain_words(batch: Batch, words: Words, first: int, last: int) -> str:
    """Words ``first`` to ``last`` (exclusive), joined by a space."""
    return " ".join(batch.codes[b:e].tobytes().decode("utf-32-le", "surrogatepass")
                    for b, e in zip(words.begins[first:last], words.ends[first:last]))


def prepared_items(rows: list[tuple[int, str | None]]) -> Items:
    """Every window of every item with enough words."""
    texts: dict[int, str] = {}
    found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = defaultdict(list)
    for batch in batches([text for _, text in rows]):
        words = words_of(batch)
        for i in range(batch.last - batch.first):
            a, b = int(words.starts[i]), int(words.starts[i + 1])
            if b - a >= LEAST_WORDS:
                number = batch.first + i
                texts[number] = plain_words(batch, words, a, b)
                size = window_size(b - a)
                begins = np.arange(a, b - size + 1)
                for keys in window_keys(words.ids, begins, size):
                    found[size].append((keys, np.full(len(begins), number), begins - a))
    windows = {}
    for size, parts in found.items():
        keys, item, place = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys)
        seen = np.zeros(1 << 22, bool)
        seen[(keys >> np.uint64(42)).astype(np.int64)] = True
        windows[size] = keys[order], item[order], place[order], seen
    return Items(texts, windows)


def edits_within(item: str, text: str) -> int:
    """Least edit distance between ``item`` and any part of ``text``, by bit-parallel dynamic programming."""
    if item in text:
        return 0
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = score
    for c in text:
        same = places.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        plus, minus = down | (full & ~(across | up)), up & across
        score += bool(plus & top) - bool(minus & top)
        plus, minus = (plus << 1) & full, (minus << 1) & full
        up, down = minus | (full & ~(across | plus)), plus & across
        best = min(best, score)
    return best


def _search(items: Items, names: list[int], similarity: float):
    def overlaps(batch: Batch) -> Iterator[tuple[int, int, int, float]]:
        words = words_of(batch)
        near: set[tuple[int, int, int]] = set()
        for size, (known, item, place, seen) in items.windows.items():
            counts = np.diff(words.starts) // size
            owner = np.repeat(np.arange(len(counts)), counts)
            begins = words.starts[:-1][owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * size
            if not len(begins):
                continue
            for keys in window_keys(words.ids, begins, size):
                hits = np.flatnonzero(seen[(keys >> np.uint64(42)).astype(np.int64)])
                low, high = (np.searchsorted(known, keys[hits], side) for side in ("left", "right"))
                for h, a, b in zip(hits[high > low], low[high > low], high[high > low]):
                    near.update((int(owner[h]), int(item[x]), int(begins[h] - place[x])) for x in range(a, b))
        best: dict[tuple[int, int], int] = {}
        for text, number, begin in sorted(near):
            wanted = items.texts[number]
            most = int((1 - similarity) * len(wanted) + 1e-9)
            if best.get((text, number), most + 1) == 0:
                continue
            length = wanted.count(" ") + 1
            slack = length // 4 + 2
            a, b = max(begin - slack, int(words.starts[text])), min(begin + length + slack, int(words.starts[text + 1]))
            edits = edits_within(wanted, plain_words(batch, words, a, b))
            if edits <= most:
                best[text, number] = min(edits, best.get((text, number), edits))
        for (text, number), edits in best.items():
            yield batch.first + text, number, edits, 1 - edits / len(items.texts[number])

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for batch in batches(part.column("text").to_pylist()):
                if rows := list(overlaps(batch)):
                    at, number, edits, alike = zip(*rows)
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(at)), pa.array([names[i] for i in number], pa.int64()),
                                                      pa.array(edits, pa.int64()), pa.array(alike)],
                                                     ["doc_id", "item_id", "edits", "similarity"])
    return search


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Rows (doc_id, item_id, edits, similarity) of documents that hold a benchmark item.

    ``edits`` is the least number of changed characters between the item and a
    passage of the document, both as lower-case words joined by a space;
    ``similarity`` is 1 - edits / length of the item. Every item is looked for
    in every whole text, in blocks of items small enough to send to the tasks.
    Null texts, empty texts and items of fewer than five words match nothing.
    Rows that repeat give repeated rows.
    """
    sized = benchmark.where("text IS NOT NULL").select("item_id", "text")
    total = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // ITEM_BLOCK + 1
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, edits long, similarity double")
    for block in range(blocks):
        rows = [tuple(r) for r in sized.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        if rows:
            part = docs.select("doc_id", "text").mapInArrow(_search(prepared_items(rows), [i for i, _ in rows], similarity), found.schema)
            found = part if block == 0 else found.unionByName(part)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark item."""
    held = stored(benchmark_overlaps(docs, benchmark).select("doc_id").distinct(), "benchmark-documents")
    return docs.alias("d").join(held.alias("h"), F.expr("d.doc_id <=> h.doc_id"), "left_anti")


def document_benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items held by each document that holds any."""
    return benchmark_overlaps(documents(spark, root), read_table(spark, root, "benchmark"))
