"""Incremental feed vintage from a stream of file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.plans.files import FEEDS, feed_files, feed_vintage
from leadflow.streaming.common import (job_folder, overwrite_partitions, read_or_empty,
                                       run_to_completion, table_stream, touched_values)

BUCKETS = 16


def track_feed_vintage(spark: SparkSession, listings: DataFrame, folder: str,
                       feeds: dict[str, str] = FEEDS, buckets: int = BUCKETS) -> str:
    """Keep the latest listing of every file and each feed's vintage current.

    A file listed again keeps its newest modification time; the vintage table
    is re-derived from the latest listings after every batch.
    """
    table = f"{folder}/files"

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = (batch.groupBy("path").agg(F.max_by(F.struct("modification_time", "length"),
                                                     "modification_time").alias("m"))
                       .select("path", "m.modification_time", "m.length")
                       .withColumn("bucket", F.pmod(F.xxhash64("path"), F.lit(buckets)).cast("int"))
                       .persist())
        touched = touched_values(latest, "bucket")
        if touched:
            stored = read_or_empty(spark, table, latest.schema).where(F.col("bucket").isin(touched))
            both = stored.unionByName(latest)
            merged = (both.groupBy("path", "bucket")
                          .agg(F.max_by(F.struct("modification_time", "length"),
                                        "modification_time").alias("m"))
                          .select("path", "m.modification_time", "m.length", "bucket"))
            overwrite_partitions(merged, table, ["bucket"])
        latest.unpersist()
        files = spark.read.parquet(table)
        feed_vintage(files, feeds).write.mode("overwrite").parquet(f"{folder}/vintage")

    run_to_completion(listings, handle, f"{folder}/_checkpoint")
    return folder


def stream_feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Each feed's vintage and file count after every listing available."""
    folder = job_folder(spark, "stream_feed_freshness", root)
    track_feed_vintage(spark, table_stream(spark, root, "feed_files"), folder)
    return spark.read.parquet(f"{folder}/vintage").select("feed", "vintage", "files")


__all__ = ["feed_files", "stream_feed_freshness", "track_feed_vintage"]
