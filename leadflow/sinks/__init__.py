"""Writers: whole-table replacement, text files and the billing ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  before_sql: list[str] = (), after_sql: list[str] = ()) -> str:
    """Replace the Parquet table at ``path`` with ``df``; returns the path.

    ``before_sql`` and ``after_sql`` run through ``spark.sql`` around the
    write (for example to drop dependent views, or to register the new
    table as a view); ``{path}`` in them is replaced by the table path.
    """
    spark = df.sparkSession
    for statement in before_sql:
        spark.sql(statement.replace("{path}", path))
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    for statement in after_sql:
        spark.sql(statement.replace("{path}", path))
    return path


def write_document(df: DataFrame, path: str, column: str = "document") -> str:
    """Write a one-row document frame as a single text file."""
    df.select(column).coalesce(1).write.mode("overwrite").text(path)
    return path


def write_text_lines(df: DataFrame, path: str, column: str, partition_by: str | None = None,
                     order_by: list[str] | None = None) -> str:
    """Write one value of ``column`` per line, optionally one folder per
    ``partition_by`` value, lines in ``order_by`` order within each."""
    cols = [column] + ([partition_by] if partition_by else [])
    out = df.select(*cols, *[c for c in (order_by or []) if c not in cols])
    if partition_by:
        out = out.repartition(partition_by)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out = out.select(*cols)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)
    return path
