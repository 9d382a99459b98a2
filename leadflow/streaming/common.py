"""Plumbing shared by the incremental jobs.

Each incremental job reads a feed table as a file stream and handles every
micro-batch in ``foreachBatch``. Persisted results are Parquet tables
partitioned by a natural key; a batch merges into the partitions it touches
and replaces exactly those with dynamic partition overwrite. Every merge is
idempotent (minimum by order, set union, latest time), so a batch replayed
after a failure leaves the tables as they were, and Spark's checkpoint makes
a restarted stream resume after the last committed batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from leadflow.lake import table_path
from leadflow.session import work_root


# Version of the persisted state layout; a new layout starts new folders
# instead of resuming state written in an older one.
STATE_LAYOUT = "5"


def job_folder(spark: SparkSession, job: str, source_root: str) -> str:
    """Folder under the shared work root for one job over one source root."""
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/streams/v{STATE_LAYOUT}/{job}/{tag}"


def table_stream(spark: SparkSession, root: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed table as a stream of its Parquet files (new files are picked up
    as they land). The table is one file or a folder of part files; a pattern
    that only its own name matches finds both."""
    schema = spark.read.parquet(table_path(root, table)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(root, table).removesuffix("t") + "[t]")


def folder_stream(spark: SparkSession, folder: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace the partitions of ``path`` present in ``df``; others stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).parquet(path))


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch's rows exactly once: rows land in the batch's own
    partition, which a replay of the batch replaces."""
    overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id)), path, ["batch_id"])


def run_to_completion(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                      checkpoint: str, query_name: str | None = None, output_mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop."""
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
                    .option("checkpointLocation", checkpoint)
                    .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def touched_values(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column in a micro-batch; bounded by the
    number of partitions the batch touches."""
    return [r[0] for r in df.select(column).distinct().collect()]
