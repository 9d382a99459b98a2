"""Identify a document's language from its text and what surrounds it.

The text's likelihood under letter-trigram models is combined by Bayes' rule
with the declared language and with what else its host publishes. Small hosts
lean on their address suffix, and small suffixes on the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from leadflow.lake import stored
from leadflow.llm.tables import documents
from leadflow.llm.words import batches, character_table

BINS = 1 << 16
#: Labelled texts of each language used to fit its trigram model, about, and characters of each.
FIT_TEXTS, FIT_CHARS = 1000, 4000
#: Rows that a host's or suffix's wider group counts as.
PRIOR_ROWS = 20.0


def declared_in_markup(html: Column) -> Column:
    """Language that an html tag declares, like 'fr' for fr-CA; empty if none."""
    return F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})""", 1))


def address_suffix(address: Column) -> Column:
    """What follows the last dot of a host name; empty if it has none."""
    return F.lower(F.regexp_extract(address, r"\.([^.:/]+)(?::\d+)?/?$", 1))


def _trigrams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and bin of every trigram with a letter in the middle; other characters count as spaces."""
    letter = character_table("alpha")[codes]
    plain = np.where(letter, codes, np.uint32(32))
    at = np.flatnonzero(letter[1:-1]) + 1
    mixed = plain[at - 1] * np.uint32(0x9E3779B1) ^ plain[at] * np.uint32(0x85EBCA77) ^ plain[at + 1] * np.uint32(0xC2B2AE3D)
    return at, (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)


def _counted(languages: list[str]):
    """Count the trigram bins of labelled texts by the language's number."""
    numbers = {x: k for k, x in enumerate(languages)}

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            labels = np.array([numbers[x] for x in part.column("l").to_pylist()], np.int64)
            for batch in batches(part.column("t").to_pylist()):
                at, bins = _trigrams(batch.codes)
                owner = np.searchsorted(batch.starts, at, "right") - 1
                cells, n = np.unique(labels[batch.first:batch.last][owner] * BINS + bins, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(n, pa.int64())], ["cell", "n"])
    return count


def fit_trigrams(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """All languages among the labels, and the log-likelihood ratio of each
    trigram bin for each of them against even use of all bins.

    ``labelled`` has texts t with labels l. Languages come from all rows; each
    one's model is fitted on a sample of its own, chosen by hash, or on all its
    texts if it has few.
    """
    labelled = labelled.withColumn("h", F.xxhash64("t", "l"))
    sizes = stored(labelled.groupBy("l").agg(F.approx_count_distinct("h", 0.02).alias("texts")), "language-labels")
    languages = sorted(r.l for r in sizes.select("l").collect())
    share = F.pmod("h", F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.join(sizes, "l").where(share * F.col("texts") < FIT_TEXTS).dropDuplicates(["h"]).select("t", "l")
    found = sample.mapInArrow(_counted(languages), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), BINS), 0.05)
    counts.reshape(-1)[found.column("cell").to_numpy()] += found.column("n").to_numpy()
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True) * BINS).astype(np.float32)


def _text_evidence(texts: list[str | None], model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each text per language and, last, for none of them; number of letters.

    Each letter is part of three trigrams, so their sum is divided by three.
    """
    scores, letters = np.zeros((len(texts), len(model) + 1)), np.zeros(len(texts), np.int64)
    for batch in batches(texts):
        at, bins = _trigrams(batch.codes)
        ends = np.searchsorted(at, batch.starts)
        letters[batch.first:batch.last] = np.diff(ends)
        for k, row in enumerate(model):
            total = np.concatenate([[0.0], np.cumsum(row[bins], dtype=np.float64)])
            scores[batch.first:batch.last, k] = (total[ends[1:]] - total[ends[:-1]]) / 3
    return scores, letters


def _guesses(model: np.ndarray):
    def guess(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            scores, letters = _text_evidence(part.column("text").to_pylist(), model)
            seen = pa.array(letters > 0)
            yield part.select(["declared", "address"]).append_column("guess", pa.array(scores.argmax(axis=1))).filter(seen)
    return guess


def surroundings(guesses: DataFrame, classes: int) -> DataFrame:
    """(declared, address, prior): log prior of each class for each combination in the corpus.

    ``guesses`` has a row (declared, address, guess) per document, the guess
    from its text alone. The host's prior is smoothed by its suffix's, and that
    by the corpus's; the declaration counts by how often documents of a
    language carry it.
    """
    per_class = F.array(*(F.sum(F.when(F.col("guess") == k, F.col("n")).otherwise(0)) for k in range(classes)))
    counts = stored(guesses.groupBy("declared", "address", "guess").agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("suffix", F.coalesce(address_suffix(F.col("address")), F.lit(""))), "language-counts")
    corpus = [float(x) for x in counts.agg(per_class).first()[0]] if counts.head(1) else [0.0] * classes
    total = sum(corpus)
    whole = F.array(*(F.lit((x + 1) / (total + classes)) for x in corpus))

    def smoothed(own: str, wider: Column) -> Column:
        size = F.aggregate(own, F.lit(0).cast("long"), lambda a, x: a + x)
        return F.zip_with(own, wider, lambda n, p: (n + PRIOR_ROWS * p) / (size + PRIOR_ROWS))

    suffixes = counts.groupBy("suffix").agg(per_class.alias("_s")).select("suffix", smoothed("_s", whole).alias("of_suffix"))
    hosts = (counts.groupBy("address", "suffix").agg(per_class.alias("_h")).join(suffixes, "suffix")
                   .select("address", smoothed("_h", F.col("of_suffix")).alias("of_host")))
    # How often a language's documents carry the declaration, against any document's chance of it.
    said = counts.groupBy("declared").agg(per_class.alias("_d")).select(
        "declared", F.zip_with("_d", F.array(*map(F.lit, corpus)), lambda n, all_: (n + 0.5) / (all_ + 1.0)).alias("of_declared"))
    found = (counts.select("declared", "address").distinct().alias("c")
                   .join(hosts.alias("h"), F.expr("c.address <=> h.address")).join(said.alias("d"), F.expr("c.declared <=> d.declared"))
                   .select("c.declared", "c.address", F.zip_with("of_host", "of_declared", lambda a, b: F.log(a) + F.log(b)).alias("prior")))
    return stored(found, "language-priors")


def _fused(model: np.ndarray, languages: list[str]):
    names = pa.array([*languages, None])

    def fuse(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            scores, letters = _text_evidence(part.column("_text").to_pylist(), model)
            scores += [p or [0.0] * scores.shape[1] for p in part.column("_prior").to_pylist()]
            scores[letters == 0, -1] = np.inf
            best = scores.argmax(axis=1)
            with np.errstate(invalid="ignore"):
                sure = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
            sure[letters == 0] = 1
            keep = [i for i, c in enumerate(part.schema.names) if c not in ("_text", "_prior")]
            yield pa.RecordBatch.from_arrays([*(part.column(i) for i in keep), names.take(pa.array(best)), pa.array(sure)],
                                             [*(part.schema.names[i] for i in keep), "language", "confidence"])
    return fuse


def identify_languages(docs: DataFrame, text: str = "text", declared: str = "lang", address: str = "source") -> DataFrame:
    """Add language and confidence (the posterior probability) to every row.

    Every language that some row declares is known, however rare. Models are
    fitted on a sample of each; everything else uses all rows. ``language`` is null for texts without
    a letter (null and empty ones too) and for those that look like none of the
    declared languages. Null declarations and addresses form groups of their
    own. Earlier columns named language and confidence are replaced.
    """
    docs = docs.drop("language", "confidence")
    languages, model = fit_trigrams(docs.select(F.substring(text, 1, FIT_CHARS).alias("t"), F.lower(declared).alias("l"))
                                        .where("t RLIKE '\\\\p{L}' AND l != ''"))
    guesses = docs.select(F.col(text).alias("text"), F.col(declared).cast("string").alias("declared"), F.col(address).cast("string").alias("address")) \
                  .mapInArrow(_guesses(model), "declared string, address string, guess long")
    priors = surroundings(guesses, len(languages) + 1)
    joined = (docs.withColumn("_text", F.col(text)).alias("_d")
                  .join(priors.alias("_p"), F.col(f"_d.{declared}").eqNullSafe(F.col("_p.declared"))
                        & F.col(f"_d.{address}").eqNullSafe(F.col("_p.address")), "left")
                  .select("_d.*", F.col("_p.prior").alias("_prior")))
    schema = StructType([*docs.schema.fields, StructField("language", StringType()), StructField("confidence", DoubleType())])
    return joined.mapInArrow(_fused(model, languages), schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, with its probability."""
    docs = documents(spark, root).select("doc_id", "text", "lang", "source")
    return identify_languages(docs).select("doc_id", "language", "confidence")
