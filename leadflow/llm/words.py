"""Characters and words of whole texts as NumPy arrays, a bounded batch at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

#: Characters handled at once; a longer text makes a batch of its own.
BATCH_CHARS = 500_000


class Batch(NamedTuple):
    """Texts ``first`` to ``last`` (exclusive) of a list, lower-cased and end to end."""
    first: int
    last: int
    codes: np.ndarray    # code points, with a line feed after each text
    starts: np.ndarray   # of each text in codes, and the end of the last


class Words(NamedTuple):
    ids: np.ndarray      # 64-bit hash of each word
    begins: np.ndarray   # first code point of each word in the batch
    ends: np.ndarray     # exclusive
    starts: np.ndarray   # first word of each text, and the end of the last


def batches(texts: list[str | None], size: int = BATCH_CHARS) -> Iterator[Batch]:
    """Group whole texts (null: empty) until a batch holds ``size`` characters."""
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        held.append((text or "").lower())
        total += len(held[-1]) + 1
        if total >= size or i == len(texts) - 1:
            raw = ("\n".join(held) + "\n").encode("utf-32-le", "surrogatepass")
            starts = np.cumsum([0] + [len(t) + 1 for t in held])
            yield Batch(first, i + 1, np.frombuffer(raw, np.uint32), starts)
            first, held, total = i + 1, [], 0


@lru_cache(maxsize=None)
def character_table(kind: str) -> np.ndarray:
    """Whether each of Unicode's code points is a letter ('alpha') or a letter or digit ('alnum')."""
    test = str.isalpha if kind == "alpha" else str.isalnum
    return np.fromiter((test(chr(c)) for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=None)
def odd_numbers(count: int, seed: int) -> np.ndarray:
    """Fixed random odd 64-bit multipliers."""
    return np.random.default_rng(seed).integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def words_of(batch: Batch) -> Words:
    """Runs of letters and digits, each hashed from its characters and their places."""
    inside = character_table("alnum")[batch.codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    begins, ends = edges[::2], edges[1::2]
    lengths = ends - begins
    chars = batch.codes[inside].astype(np.uint64)
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(len(chars)) - np.repeat(offsets, lengths)
    chars = (chars + np.uint64(1)) * odd_numbers(256, 1)[place & 255]
    ids = mixed(np.add.reduceat(chars, offsets) + lengths.astype(np.uint64)) if len(begins) else np.zeros(0, np.uint64)
    return Words(ids, begins, ends, np.searchsorted(begins, batch.starts))


def shingles_of(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of ``width`` words per text, as (text number, hash, count).

    A text with fewer words has one shingle of all its words; one without
    words has none.
    """
    texts = len(words.starts) - 1
    counts = np.diff(words.starts)
    factors = odd_numbers(width, 2)
    n = len(words.ids)
    sums = np.zeros(n, np.uint64)
    owner = np.repeat(np.arange(texts), counts)
    room = words.starts[1:][owner] - np.arange(n)
    for k in range(width):
        sums[: n - k] += np.where(room[: n - k] > k, words.ids[k:] * factors[k], np.uint64(0)) if k else words.ids * factors[0]
    keep = (room >= width) | ((counts[owner] < width) & (np.arange(n) == words.starts[:-1][owner]))
    owner, sums = owner[keep], mixed(sums[keep])
    order = np.lexsort((sums, owner))
    owner, sums = owner[order], sums[order]
    new = np.ones(len(sums), bool)
    new[1:] = (sums[1:] != sums[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return owner[at], sums[at], np.diff(np.append(at, len(sums)))
