"""Delivery profiling: how often each column is null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: its name, 1-based position, null rows and total rows.

    All counts come from a single aggregation pass (partial counts per task),
    then the wide row is unpivoted into one row per column.
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.col(f"__n{i}").cast("long").alias("null_rows"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return counts.select(F.inline(entries), F.col("__total").cast("long").alias("total_rows"))


def null_profile_sql(table: str, columns: list[str]) -> str:
    """Reference SQL (DuckDB) for :func:`null_profile` over ``table``."""
    parts = [
        f"SELECT '{c}' AS column_name, {i + 1} AS position, "
        f"count(*) - count(\"{c}\") AS null_rows, count(*) AS total_rows FROM {table}"
        for i, c in enumerate(columns)
    ]
    return "\nUNION ALL\n".join(parts)
