"""Tables stored in buckets of their join keys, so that later joins need no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Files over which the rows of very frequent keys are spread.
HOT_FILES = 32


def write_buckets(df: DataFrame, path: str, table: str, keys: list[str], hot: Column | None = None,
                  buckets: int | None = None) -> DataFrame:
    """Write ``df`` to ``path`` in buckets of ``keys``, enter it in the catalog as ``table`` and read it back.

    A task writes one whole bucket, sorted by its keys, so there is one file
    each. Rows that ``hot`` picks (keys known to be very frequent) are dealt
    to further tasks by all their columns, which add files to their bucket.
    Tables that are joined need the same number of buckets, by default
    ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    task = F.pmod(F.hash(*keys), F.lit(buckets))
    if hot is not None:
        task = F.when(hot, buckets + F.pmod(F.xxhash64(*df.columns), F.lit(HOT_FILES)).cast("int")).otherwise(task)
    (df.repartitionById(buckets + (0 if hot is None else HOT_FILES), task)
       .write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(table))
    return spark.table(table)
