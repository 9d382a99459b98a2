"""Group near copies by the word shingles they share.

Each text becomes a ProbMinHash signature: every shingle sends random arrivals,
more often the more it is repeated, and each register keeps the shingle that
arrives first. Two signatures agree in a register with the probability Jaccard
similarity of their texts. Texts that agree in a band of registers are
candidates. Each is first compared exactly with a few leading ones, which joins
most near copies to classes. Then the texts that share a band but not a class
are compared with each other, so that no link between classes is lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.lake import stored
from leadflow.llm.tables import documents
from leadflow.llm.words import batches, mixed, shingles_of, words_of
from leadflow.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at the similarity above misses all 20 bands of 5 with a probability of 0.0004.
BANDS, ROWS = 20, 5
#: Signatures may fall short of the similarity by so much, since they only estimate it.
SLACK = 0.2
#: Words of the texts dealt to one part of a large group; a text counts as at least LEAST_WORDS.
PART_WORDS, LEAST_WORDS = 250_000, 500
#: Size of the bitmap that keeps texts without a candidate from being shuffled (8 MB).
FILTER_BITS = 1 << 26


def signatures(owner: np.ndarray, shingles: np.ndarray, counts: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash of each text, 32 bits of the first shingle to arrive per register.

    A shingle's next arrival comes after an exponential time with its count as
    rate, at a random register. A shingle stops once its time is past the
    latest of its text's registers, since it can't be first anywhere any more.
    """
    none = np.uint64(2**64 - 1)
    first = np.full((texts, registers), none)
    flat = first.reshape(-1)
    time = np.zeros(len(shingles))
    step = 0
    while len(shingles):
        step += 1
        draw = mixed(shingles + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((draw >> np.uint64(12)) + np.uint64(1)) / 2.0**52) / counts
        slot = owner * registers + (draw & np.uint64(0xFFF)).astype(np.int64) * registers // 4096
        arrival = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (shingles >> np.uint64(32))
        np.minimum.at(flat, slot, arrival)
        latest = first.max(axis=1)
        limit = np.where(latest == none, np.inf, (latest >> np.uint64(32)).astype(np.uint32).view(np.float32))
        going = time <= limit[owner]
        owner, shingles, counts, time = owner[going], shingles[going], counts[going], time[going]
    return (first & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _sketches(width: int, bands: int, rows: int):
    def sketch(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for batch in batches(part.column("text").to_pylist()):
                words = words_of(batch)
                n = batch.last - batch.first
                signed = signatures(*shingles_of(words, width), n, bands * rows)
                places = np.arange(len(words.ids)) - np.repeat(words.starts[:-1], np.diff(words.starts))
                # Two independent 64-bit sums over (word, place) name the word sequence.
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(words.ids + np.uint64(salt) * (places.astype(np.uint64) + np.uint64(1))),
                                                       dtype=np.uint64)]) for salt in (0x2545F4914F6CDD1D, 0x9E3779B97F4A7C15)]
                key = [(s[words.starts[1:]] - s[words.starts[:-1]]).view(np.int64) for s in sums]
                keys = np.zeros((n, bands), np.uint64)
                for k in range(rows):
                    keys = mixed(keys + signed[:, k::rows] + np.uint64(1))
                keys = mixed(keys + np.arange(bands, dtype=np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").slice(batch.first, n), part.column("text_hash").slice(batch.first, n),
                    pa.array(np.diff(words.starts)), *map(pa.array, key),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, n * bands + 1, bands, dtype=np.int32)), pa.array(keys.reshape(-1))),
                    pa.array([row.tobytes() for row in signed.astype(np.uint8)], pa.binary())],
                    ["doc_id", "text_hash", "words", "key1", "key2", "bands", "signature"])
    return sketch


def probability_jaccard(a: dict[int, int], b: dict[int, int]) -> float:
    """Exact probability Jaccard similarity of two shingle counts; 0 if either is empty.

    It equals the Jaccard similarity where no shingle repeats, and doesn't
    change when a text is repeated as a whole.
    """
    shared = a.keys() & b.keys()
    if not shared:
        return 0.0
    if len(a) == sum(a.values()) and len(b) == sum(b.values()):
        return len(shared) / (len(a) + len(b) - len(shared))
    # Most shingles have one of a few pairs of counts, so those are summed instead of the shingles.
    kinds = Counter((a[k], b[k]) for k in shared)
    alone = [Counter(c.values()) for c in (a, b)]
    for (p, q), n in kinds.items():
        alone[0][p] -= n
        alone[1][q] -= n
    every = [*((x, y, n) for (x, y), n in kinds.items()), *((x, 0, n) for x, n in alone[0].items()), *((0, y, n) for y, n in alone[1].items())]
    return sum(number / sum(n * max(x / p, y / q) for x, y, n in every) for (p, q), number in kinds.items())


def _shingle_counts(texts: list[str], width: int) -> list[dict[int, int]]:
    found: list[dict[int, int]] = []
    for batch in batches(texts):
        owner, shingles, number = shingles_of(words_of(batch), width)
        ends = np.searchsorted(owner, np.arange(batch.last - batch.first + 1))
        found += [dict(zip(shingles[i:j].tolist(), number[i:j].tolist(), strict=True)) for i, j in zip(ends, ends[1:])]
    return found


def _compared(width: int, similarity: float):
    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(0, part.num_rows, 200):
                rows = part.slice(at, 200)
                near = [probability_jaccard(a, b) for a, b in zip(*(_shingle_counts(rows.column(c).to_pylist(), width) for c in ("text", "other")), strict=True)]
                yield rows.select(["src", "dst"]).filter(pa.array([x >= similarity for x in near]))
    return compare


def shared_bands(texts: DataFrame) -> DataFrame:
    """One row per text and band that it shares with another text, from (node, bands).

    ``at`` is the band's place, ``count`` the size of its group, and ``band1``
    and ``band7`` are other bands of the text.
    """
    n = F.size("bands")
    rows = texts.select("node", "bands", F.posexplode("bands").alias("at", "band")).select(
        "node", "at", "band", *(F.get("bands", (F.col("at") + k) % n).alias(f"band{k}") for k in (1, 7)))
    groups = stored(rows.groupBy("band").count().where("count > 1"), "copies-bands")
    return stored(rows.join(groups, "band"), "copies-shared")


def leading_pairs(shared: DataFrame) -> DataFrame:
    """(src, dst) of each text and a few leaders of its bands' groups.

    Leaders are the text that meets most others over all bands, and the
    leaders of the smaller groups that also share a second band. These pairs
    join most near copies and grow with the texts, not with the square of a
    group; ``candidate_groups`` holds what they leave.
    """
    met = shared.groupBy("node").agg(F.sum("count").alias("met"))
    ranked = stored(shared.drop("count", "at").join(met, "node")
                    .withColumn("rank", F.col("met") * 2**20 + F.pmod(F.xxhash64("node"), F.lit(2**20))), "copies-ranked")
    pairs = None
    for by in (["band"], ["band", "band1"], ["band", "band7"]):
        leaders = stored(ranked.groupBy(*by).agg(F.max_by("node", "rank").alias("dst"), F.count(F.lit(1)).alias("n")).where("n > 1"), "copies-leaders")
        found = ranked.join(leaders, by).select(F.col("node").alias("src"), "dst").where("src != dst")
        pairs = found if pairs is None else pairs.unionByName(found)
    return pairs.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def candidate_groups(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """(group, at, node, class, apart): groups in which every two texts meet that share a band but not a class.

    ``shared`` also has each text's number of words; ``classes`` has node and
    class. Texts of a band's largest class only have to meet those ``apart``
    from it. Large groups are dealt in parts of a bounded size, and each part
    of the texts apart meets each part of all texts.
    """
    rows = shared.where("count > 2").join(classes, "node")  # two texts alone have been compared
    weight = F.sum(F.greatest("words", F.lit(LEAST_WORDS)))
    sizes = rows.groupBy("band", "class").agg(weight.alias("size"))
    largest = sizes.groupBy("band").agg(F.max(F.struct("size", "class")).alias("top"), F.sum("size").alias("all"), F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = largest.select("band", F.col("top.class").alias("top"), F.ceil(F.col("all") / PART_WORDS).alias("parts"),
                           F.ceil((F.col("all") - F.col("top.size")) / PART_WORDS).alias("apart_parts"))
    own, own_apart = F.pmod(F.xxhash64("node"), "parts"), F.pmod(F.xxhash64("node", F.lit(1)), "apart_parts")
    met = F.transform(F.sequence(F.lit(0).cast("long"), F.col("apart_parts") - 1), lambda k: F.struct(k.alias("a"), own.alias("b")))
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda k: F.struct(own_apart.alias("a"), k.alias("b")))
    dealt = rows.join(parts, "band").withColumn("apart", F.col("class") != F.col("top"))
    return dealt.select("band", "at", "node", "class", "apart", F.explode(F.when(F.col("apart"), F.array_union(met, meets)).otherwise(met)).alias("part")) \
                .select(F.xxhash64("band", "part.a", "part.b").alias("group"), "at", "node", "class", "apart")


def _joining(width: int, similarity: float):
    """Links between the classes of one group's texts, only as many as join them."""
    def links(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        node, classes, apart, at = (group.column(c).to_numpy().copy() for c in ("node", "class", "apart", "at"))
        signed = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(len(node), -1)
        bands = np.array(group.column("bands").to_pylist())
        pairs = []
        for i in np.flatnonzero(apart):
            j = np.flatnonzero((classes != classes[i]) & (~apart | (np.arange(len(node)) > i)))
            j = j[(signed[j] == signed[i]).mean(axis=1) >= similarity - SLACK]
            j = j[(bands[j] == bands[i]).argmax(axis=1) == at[i]]  # two texts are compared in the first band they share
            pairs.append(np.stack([np.full(len(j), i), j]))
        src, dst = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), int)
        used = np.unique([src, dst])
        counts = dict(zip(used.tolist(), _shingle_counts(group.column("text").take(pa.array(used)).to_pylist(), width), strict=True))
        found = []
        for i, j in zip(src.tolist(), dst.tolist()):
            if classes[i] != classes[j] and probability_jaccard(counts[i], counts[j]) >= similarity:
                found.append((i, j))
                classes[classes == classes[i]] = classes[j]
        ends = np.array(found, int).reshape(-1, 2)
        return pa.table({"src": node[ends[:, 0]], "dst": node[ends[:, 1]]})
    return links


def _alike(similarity: float):
    """Keep pairs whose signatures, of which 8 bits a register are kept, don't rule out the similarity."""
    def likely(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                a, b = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint8).reshape(part.num_rows, -1) for c in ("signature", "other"))
                yield part.select(["src", "dst"]).filter(pa.array((a == b).mean(axis=1) >= similarity - SLACK))
    return likely


def _perhaps_among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Leave out most rows whose text_hash isn't among ``wanted``, so that they aren't shuffled.

    The filter is a bitmap of fixed size. With very many hashes it lets more
    rows pass, and the join that follows still decides.
    """
    bit = F.pmod("text_hash", F.lit(FILTER_BITS))
    words = wanted.groupBy(F.floor(bit / 32).alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, CAST(pmod(text_hash, {FILTER_BITS}) % 32 AS INT)))").alias("bits"))
    found = words.toArrow()
    bitmap = np.zeros(FILTER_BITS // 32, np.uint32)
    bitmap[found.column("word").to_numpy()] = found.column("bits").to_numpy().astype(np.uint32)

    @F.pandas_udf("boolean")
    def among(text_hash: pd.Series) -> pd.Series:
        at = text_hash.to_numpy() % FILTER_BITS
        return pd.Series((bitmap[at >> 5] >> (at & 31).astype(np.uint32)) & 1 == 1)

    return docs.where(among("text_hash"))


def _first_document() -> Column:
    """doc_id, text_hash and repeats of the row with the smallest doc_id, then hash; a null doc_id comes last."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "repeats"))


def copy_classes(docs: DataFrame, similarity: float = SIMILARITY, width: int = SHINGLE_WORDS,
                 bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text_hash, class_id, kept_hash, repeats.

    Texts of the same class are linked by pairs whose probability Jaccard
    similarity over runs of ``width`` words is at least ``similarity``.
    ``class_id`` is the class's smallest doc_id, null only if it has no other, and ``kept_hash`` the hash of
    that document's text; ``repeats`` counts rows equal to it. Case and
    punctuation don't matter. A text without words, or a null one (taken as
    empty), only matches equal texts. Rows that repeat a doc_id with another
    text are documents of their own.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    sketched = stored(docs.mapInArrow(_sketches(width, bands, rows), "doc_id long, text_hash long, words long, key1 long, key2 long, "
                                      "bands array<long>, signature binary")
                      .withColumn("key1", F.when(F.col("words") == 0, F.col("text_hash")).otherwise(F.col("key1"))), "copies-signatures")
    # The number is written with the row, so that every later read sees the same one.
    unique = stored(sketched.groupBy("key1", "key2", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("repeats"))
                    .groupBy("key1", "key2").agg(_first_document().alias("first")).select("key1", "key2", *(f"first.{c}" for c in ("doc_id", "text_hash", "repeats")))
                    .withColumn("node", F.monotonically_increasing_id()), "copies-texts")
    named = sketched.where("words > 0").alias("s").join(unique.alias("u"), F.expr(
        "s.key1 = u.key1 AND s.key2 = u.key2 AND s.doc_id <=> u.doc_id AND s.text_hash = u.text_hash")).select("node", "words", "bands", "signature")
    named = stored(named, "copies-named")
    shared = shared_bands(named)

    def texts_of(nodes: DataFrame) -> DataFrame:
        wanted = stored(nodes.distinct().join(unique, "node").select("node", "doc_id", "text_hash"), "copies-wanted")
        return stored(_perhaps_among(docs, wanted).alias("d").join(wanted.alias("w"), F.expr("d.doc_id <=> w.doc_id AND d.text_hash = w.text_hash"))
                      .groupBy("node").agg(F.any_value("text").alias("text")), "copies-compared")

    pairs = stored(leading_pairs(shared), "copies-pairs")
    signed = named.select("node", "signature")
    likely = stored(pairs.join(signed.withColumnRenamed("node", "src"), "src")
                    .join(signed.select(F.col("node").alias("dst"), F.col("signature").alias("other")), "dst")
                    .mapInArrow(_alike(similarity), "src long, dst long"), "copies-likely")
    texts = texts_of(likely.select(F.explode(F.array("src", "dst")).alias("node")))
    links = stored(likely.join(texts.withColumnRenamed("node", "src"), "src")
                   .join(texts.select(F.col("node").alias("dst"), F.col("text").alias("other")), "dst")
                   .mapInArrow(_compared(width, similarity), "src long, dst long"), "copies-links")

    joined = stored(connected_components(unique.select("node"), links).withColumnRenamed("component", "class"), "copies-joined")
    groups = stored(candidate_groups(shared.join(named.select("node", "words"), "node"), joined), "copies-groups")
    others = stored(groups.join(named.select("node", "bands", "signature"), "node").join(texts_of(groups.select("node")), "node")
                    .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "group")  # few bytes, but much to compare
                    .groupBy("group").applyInArrow(_joining(width, similarity), "src long, dst long"), "copies-others")
    links = others.unionByName(joined.where("node != class").select(F.col("node").alias("src"), F.col("class").alias("dst")))
    members = stored(connected_components(unique.select("node"), links).join(unique, "node"), "copies-members")
    classes = members.groupBy("component").agg(_first_document().alias("first"))
    named_classes = stored(members.join(classes, "component")
                           .select("key1", "key2", F.col("first.doc_id").alias("class_id"), F.col("first.text_hash").alias("kept_hash"), "first.repeats"),
                           "copies-classes")
    return sketched.join(named_classes, ["key1", "key2"]).select("doc_id", "text_hash", "class_id", "kept_hash", "repeats")


def without_copies(docs: DataFrame, **settings: float) -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each class of near copies."""
    kept = stored(copy_classes(docs, **settings).where("doc_id <=> class_id AND text_hash = kept_hash")
                  .select("doc_id", "text_hash", "repeats").distinct(), "copies-kept")

    def rows(condition: str) -> DataFrame:
        hashed = docs.withColumn("_hash", F.xxhash64(F.coalesce("text", F.lit("")))).alias("d")
        return hashed.join(kept.where(condition).alias("k"), F.expr("d.doc_id <=> k.doc_id AND d._hash = k.text_hash"), "left_semi")

    return rows("repeats = 1").unionByName(rows("repeats > 1").dropDuplicates(["doc_id", "_hash"])).drop("_hash")


def document_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies of every document: doc_id, class_id."""
    return copy_classes(documents(spark, root)).select("doc_id", "class_id")
