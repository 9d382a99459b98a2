"""Mix document sources to target weights in blocks of equal word counts.

Targets per source are turned into whole blocks by Sainte-Lague apportionment
(each next block goes to the highest quotient ``votes / (2 * blocks + 1)``),
first between sources, then between the shards of each source. Each shard then
takes its quota from its documents in seeded order, so no step needs more than
one shard's ids in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.lake import stored
from leadflow.llm.tables import documents

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(parties: DataFrame, group: Sequence[str], party: str, votes: str, seats: str) -> DataFrame:
    """Add ``quota``: the party's share of its group's ``seats`` by Sainte-Lague.

    Seats that any outcome gives are computed at once; only the last few of a
    group, at most two per party, are ranked by quotient. Equal quotients go to
    the smaller party. A group without votes gets none.
    """
    whole = Window.partitionBy(*group)
    total, half = F.sum(votes).over(whole), F.count(F.lit(1)).over(whole) / 2

    def at(number: Column) -> Column:
        return F.when(F.col("_total") > 0, F.floor(F.greatest(number, F.lit(0)) * F.col(votes) / F.col("_total") + 0.5)) \
                .otherwise(0).cast("long")

    bounds = (parties.withColumns({"_total": total, "_half": half})
                     .withColumns({"_least": F.when(F.col(seats) > F.col("_half"), at(F.col(seats) - F.col("_half"))).otherwise(0),
                                   "_most": at(F.col(seats) + F.col("_half"))})
                     .withColumn("_open", F.col(seats) - F.sum("_least").over(whole)))
    ranked = Window.partitionBy(*group).orderBy(F.desc("_quotient"), party)
    last = (bounds.where("_most > _least")
                  .withColumn("_seat", F.explode(F.sequence(F.col("_least") + 1, F.col("_most"))))
                  .withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") - 1))
                  .withColumn("_rank", F.row_number().over(ranked))
                  .where("_rank <= _open")
                  .groupBy(*group, party).agg(F.count(F.lit(1)).alias("_won")))
    return (bounds.join(last, [*group, party], "left")
                  .withColumn("quota", F.col("_least") + F.coalesce("_won", F.lit(0)))
                  .drop("_total", "_half", "_least", "_most", "_open", "_won"))


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """Target words per source, from (source, source_size, source_docs).

    Sources in code-point order, null last, take ``weights`` in turn and split
    ``share`` times all words; none gets over ``most`` times its own words, and
    what that frees goes to the others by weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("_room", "source_no")
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0))) \
        / F.sum("_weight").over(after)
    return (sizes.withColumn("source_no", F.row_number().over(by_name))
                 .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1))
                 .withColumn("_cap", most * F.col("source_size"))
                 .withColumn("_room", F.col("_cap") / F.col("_weight"))
                 .withColumn("_level", level)
                 .withColumn("_level", F.min(F.when(F.col("_room") > F.col("_level"), F.struct("_room", "source_no", "_level")))
                                        .over(everything)["_level"])
                 .withColumn("target", F.least(F.col("_cap").cast("double"),
                                               F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap").cast("double"))))
                 .drop("_weight", "_cap", "_room", "_level"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: int = 2,
                block_words: int = 16, seed: int = 7) -> DataFrame:
    """Add source_size, target and taken to documents with doc_id, source and size (words).

    ``taken`` is how many of the document's words the mix holds, repeats
    counted, at most ``most`` times its size. The same rows and seed always
    give the same mix. Null sources form one source; null sizes count as 0;
    other columns stay, except that earlier columns named like the added ones
    are replaced. Rows equal in doc_id and size are interchangeable.
    """
    names = [c for c in docs.columns if c not in ("source_size", "target", "taken")]
    others = [c for c in names if c not in ("doc_id", "source", "size")]
    # Other columns travel in one, so that their names can't clash with those used here.
    docs = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                       *([F.struct(*others).alias("_row")] if others else []))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    targets = source_targets(sizes, weights, share, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    sources = stored(apportion(targets.withColumns({"_seats": blocks, "_all": F.lit(0)}), ["_all"], "source_no", "target", "_seats")
                     .select("source", "source_no", "source_size", "target", F.col("quota").alias("source_quota"),
                             F.ceil(F.sqrt("source_docs")).alias("shards")), "mix-sources")
    # About as many shards per source as documents in a shard: neither grows as fast as the input.
    dealt = (docs.withColumnRenamed("source", "_source")
                 .join(sources.withColumnRenamed("source", "_name"), F.col("_source").eqNullSafe(F.col("_name")))
                 .drop("_name").withColumnRenamed("_source", "source")
                 .withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "shards")))
    shards = dealt.groupBy("source_no", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_quota").alias("source_quota"))
    quotas = stored(apportion(shards, ["source_no"], "shard", "shard_size", "source_quota").drop("source_quota"), "mix-shards")

    order = (Window.partitionBy("source_no", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
                   .rowsBetween(Window.unboundedPreceding, 0))
    placed = (dealt.join(quotas, ["source_no", "shard"])
                   .withColumn("_end", F.sum("size").over(order))
                   .withColumn("_blocks", F.greatest(F.ceil(F.col("shard_size") / block_words), F.lit(1)))
                   .withColumn("_quota", F.col("quota") * block_words)
                   .withColumn("_rounds", F.when(F.col("shard_size") > 0, F.least(F.floor(F.col("_quota") / F.col("shard_size")), F.lit(most))).otherwise(0))
                   .withColumn("_extra", F.when(F.col("_rounds") < most, F.least("_blocks", F.round(
                       (F.col("_quota") - F.col("_rounds") * F.col("shard_size")) / block_words).cast("long"))).otherwise(0))
                   .withColumn("_shift", F.pmod(F.xxhash64("source_no", "shard", F.lit(seed + 2)), "_blocks")))

    def chosen(block: Column) -> Column:
        """Blocks before ``block`` that the last, partial round takes: evenly spaced from a seeded start."""
        return F.floor((block * F.col("_extra") + F.col("_shift")) / F.col("_blocks"))

    def taken_before(word: Column) -> Column:
        block = F.floor(word / block_words)
        return (F.col("_rounds") * word + chosen(block) * block_words
                + (chosen(block + 1) - chosen(block)) * (word - block * block_words))

    taken = taken_before(F.col("_end")) - taken_before(F.col("_end") - F.col("size"))
    return placed.withColumn("taken", taken.cast("long")).select(
        *(F.col("_row")[c].alias(c) if c in others else c for c in names), "source_size", "target", "taken")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    sized = documents(spark, root).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(stored(sized, "mix-sizes")).select("doc_id", "size", "source_size", "target", "taken")
