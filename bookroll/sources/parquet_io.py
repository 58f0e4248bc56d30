"""Parquet sinks that replace a dataset, flat or one directory per value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bookroll.sources.object_store import ObjectStore, store_options


def overwrite_parquet(df: DataFrame, path: str, store: ObjectStore | None = None) -> None:
    """Write ``df`` as flat Parquet at ``path``, replacing all earlier content."""
    df.write.mode("overwrite").options(**store_options(store)).parquet(path)


def overwrite_partitioned(
    df: DataFrame, path: str, column: str, store: ObjectStore | None = None, rebalance: bool = True
) -> None:
    """Write ``df`` with one directory per value of ``column``, replacing them all.

    Overwrite runs in static mode, so directories of values absent from the
    new rows go too. The rows are rebalanced on ``column`` first, so each
    value's rows are written by one task (one file per directory); adaptive
    execution splits a directory that grows too large over several tasks and
    merges small ones, which keeps file sizes even at any scale. Sorting each
    task's rows by the value lets the writer keep one file open at a time.

    Rows read from a dataset with the same directories already lie together;
    ``rebalance=False`` writes them without a shuffle.
    """
    (
        (df.hint("rebalance", column) if rebalance else df)
        .sortWithinPartitions(column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .options(**store_options(store))
        .partitionBy(column)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Rewrite only the directories of the ``column`` values present in ``df``.

    Directories of other values keep their files untouched. ``df`` should come from
    a dataset with the same directories: its rows lie together by value then and are
    written without a shuffle. Others give the same rows in more files.
    """
    (
        df.sortWithinPartitions(column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Read a Parquet dataset, with a declared schema when given.

    A declared schema fixes partition column types (``'01'`` would otherwise
    come back as the integer 1) and column order.
    """
    reader = spark.read.options(**store_options(store))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*schema.fieldNames()) if schema is not None else df
