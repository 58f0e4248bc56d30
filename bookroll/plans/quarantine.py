"""Quarantine jobs: keep failing records aside while the rest loads."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookroll.operators.cleanse import cleanse_audit
from bookroll.operators.payloads import AMOUNT_COLUMNS, RESPONSE, unpacked_responses
from bookroll.operators.validation import INVALID, listed_values, with_invalid_values
from bookroll.schemas import KEY, RECORD_ID
from bookroll.session import fresh_folder, remove_folder
from bookroll.sources import feed_lines
from bookroll.sources.parquet_io import overwrite_parquet


def quarantine_delivery(
    lines: DataFrame, quarantine_path: str, load_path: str, chunk_lines: int = 1_000_000
) -> None:
    """Write failing records (with reason and raw text) and the typed passing rows.

    The parse is kept in executor memory or disk while both outputs are
    written; it is deterministic, so a lost executor's share is simply
    recomputed.
    """
    parsed = feed_lines.parse_delivery(lines, chunk_lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        overwrite_parquet(feed_lines.bad_records(parsed), quarantine_path)
        overwrite_parquet(feed_lines.loadable_rows(parsed), load_path)
    finally:
        parsed.unpersist()


def audit_feed(feed: DataFrame, quarantine_path: str) -> DataFrame:
    """Label every feed row and write the rows not kept to ``quarantine_path``."""
    audit = cleanse_audit(feed)
    overwrite_parquet(audit.where(F.col("outcome") != "kept"), quarantine_path)
    return audit


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def payload_amounts(masters: DataFrame, quarantine_path: str) -> DataFrame:
    """Months and amounts of the master records' responses; unreadable ones go to ``quarantine_path``."""
    unpacked = unpacked_responses(masters)
    unreadable = unpacked.where("entry_no is null").select(RECORD_ID, KEY, RESPONSE)
    overwrite_parquet(unreadable, quarantine_path)
    return unpacked.where("entry_no is not null").select(AMOUNT_COLUMNS)


def validate_masters(masters: DataFrame, valid_path: str, quarantine_path: str) -> DataFrame:
    """Part master records by plausibility and list their implausible values.

    Records without such values go to ``valid_path``, the others, with their list of
    ``invalid_values``, to ``quarantine_path``.
    """
    spark = masters.sparkSession
    path = fresh_folder(spark, "checked-masters")
    with_invalid_values(masters).write.parquet(path)
    checked = spark.read.parquet(path)
    overwrite_parquet(checked.where(F.size(INVALID) == 0).drop(INVALID), valid_path)
    overwrite_parquet(checked.where(F.size(INVALID) > 0), quarantine_path)
    remove_folder(spark, path)
    return listed_values(read_quarantine(spark, quarantine_path))
