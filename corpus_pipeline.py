"""Turn raw documents into a training mix, one stage after another.

Every stage takes ``(spark, docs, root)``, works on all that its predecessor
kept, and returns documents with the same columns; the last one adds how many
words of each the mix takes. ``run`` writes each stage's result as Parquet to
the shared work folder and reads it back, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.lake import read_table, stored
from leadflow.llm.benchmark_overlap import without_benchmark
from leadflow.llm.credentials import without_credentials
from leadflow.llm.language import identify_languages
from leadflow.llm.near_duplicates import without_copies
from leadflow.llm.source_mix import mix_sources, word_count
from leadflow.llm.tables import documents


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter or in none of the corpus's languages."""
    return identify_languages(docs).where("language IS NOT NULL").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_copies(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without_benchmark(docs, read_table(spark, root, "benchmark"))


def hide_credentials(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return without_credentials(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the mix takes words from, with how many."""
    return mix_sources(docs.withColumn("size", word_count(F.col("text")))).where("taken > 0")


STAGES = [
    ("known languages", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark items", drop_benchmark_documents),
    ("credentials", hide_credentials),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
