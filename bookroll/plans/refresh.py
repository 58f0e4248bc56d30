"""Incremental refresh of the bucketed master output, and withdrawal of records from it.

The master output keeps only valid winners, which is not enough to merge new
rows: a key whose newest record lacks a worker id is absent, yet an older new
row must not bring it back. The load therefore keeps a *key state* beside the
output: the newest row of every stored key, valid or not, in the same bucket
layout. A refresh

1. finds the buckets that the new rows' trimmed keys fall in (at most 200);
2. reads the key state of just those buckets (partition pruning), merges the
   new rows into it, keeps each key's newest row and writes the result, in the
   same layout, to a folder of its own on the shared checkpoint storage;
3. names that folder in the refresh log;
4. replaces the key state and the master output of the touched buckets by what
   the folder holds; a touched bucket left with no master record is replaced by
   an empty one;
5. marks the cut as applied in the log and removes the folder.

Replacing a bucket deletes its old files before the new ones are in place. If a
refresh stops there, the log still names the complete folder, and the next
refresh, of whatever cut, repeats the replacement from it before anything else.
That folder then stays on the checkpoint storage. Only one refresh of an output
may run at a time.

A withdrawal replaces buckets in the same way. The key state holds no displaced
records, so the rows of keys with withdrawn records come from the feed; all other
keys stay as the key state has them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from bookroll.functions.identifiers import hash_bucket, trim_spaces
from bookroll.operators.versions import latest_per_key
from bookroll.plans.master_load import KEY_STATE_SCHEMA, masters_from_state
from bookroll.schemas import BUCKET, BUCKET_COUNT, BUCKETED_MASTER_SCHEMA, FEED_COLUMNS, KEY, RECORD_ID
from bookroll.session import fresh_folder, remove_folder, written
from bookroll.sources.parquet_io import overwrite_partitioned, read_parquet, replace_partitions

REFRESH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("cut", T.StringType(), False),
        T.StructField("touched_buckets", T.IntegerType(), False),
        T.StructField("new_rows", T.LongType(), False),
        T.StructField("applied_at", T.TimestampType(), False),
        # Where the merged rows wait to be put in place; null once they are.
        T.StructField("merged_path", T.StringType(), True),
        # The buckets that they replace, also those left without rows.
        T.StructField("buckets", T.ArrayType(T.IntegerType()), True),
    ]
)


class MissingKeyState(RuntimeError):
    """The masters to refresh were loaded without their key state."""


@dataclass(frozen=True)
class RefreshReport:
    cut: str
    touched_buckets: list[int]
    skipped: bool


def _log(spark: SparkSession, log_path: str) -> DataFrame:
    try:
        return spark.read.schema(REFRESH_LOG_SCHEMA).parquet(log_path)
    except AnalysisException:
        return spark.createDataFrame([], REFRESH_LOG_SCHEMA)


def _write_log(spark: SparkSession, log_path: str, cut: str, touched: list[int], new_rows: int, merged_path: str | None) -> None:
    entry = [(cut, len(touched), new_rows, dt.datetime.now(dt.timezone.utc), merged_path, touched)]
    spark.createDataFrame(entry, REFRESH_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def is_applied(spark: SparkSession, log_path: str, cut: str) -> bool:
    """Does the refresh log hold ``cut`` as applied?"""
    return not _log(spark, log_path).where((F.col("cut") == cut) & F.col("merged_path").isNull()).isEmpty()


def _read_state(spark: SparkSession, state_path: str, output_path: str) -> DataFrame:
    """The key state, or an empty one before the first load.

    Masters without a key state cannot be merged with new rows; taking their
    state as empty would drop them.
    """
    try:
        return read_parquet(spark, state_path, KEY_STATE_SCHEMA)
    except AnalysisException:
        pass
    try:
        read_parquet(spark, output_path, BUCKETED_MASTER_SCHEMA)
    except AnalysisException:
        return spark.createDataFrame([], KEY_STATE_SCHEMA)
    raise MissingKeyState(f"{output_path} holds masters, but {state_path} holds no key state; load them again with a state path")


def _put_in_place(spark: SparkSession, merged_path: str, output_path: str, state_path: str, touched: list[int]) -> None:
    """Replaces the ``touched`` buckets by the merged rows; can be repeated after a stop at any point."""
    merged = read_parquet(spark, merged_path, KEY_STATE_SCHEMA)
    for rows, path in ((merged, state_path), (masters_from_state(merged), output_path)):
        held = Observation()
        replace_partitions(rows.observe(held, F.collect_set(BUCKET).alias("buckets")), path, BUCKET)
        empty = spark.createDataFrame([], rows.schema).drop(BUCKET)
        for bucket in sorted(set(touched) - set(held.get["buckets"])):
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BUCKET}={bucket}")


def finish_stopped_refreshes(spark: SparkSession, output_path: str, state_path: str, log_path: str) -> None:
    """Puts the merged rows of a refresh in place that stopped while doing so."""
    applied = F.count_if(F.col("merged_path").isNull())
    last = F.max_by(F.struct("merged_path", "buckets", "new_rows"), "applied_at").alias("last")
    # A refresh finishes its predecessor first, so there is one at most.
    for row in _log(spark, log_path).groupBy("cut").agg(applied.alias("applied"), last).where("applied = 0").collect():
        # Logs of earlier releases name no buckets; their refreshes left none without rows.
        touched = row.last.buckets or [r[0] for r in spark.read.parquet(row.last.merged_path).select(BUCKET).distinct().collect()]
        _put_in_place(spark, row.last.merged_path, output_path, state_path, touched)
        _write_log(spark, log_path, row.cut, touched, row.last.new_rows, None)


def _replace_buckets(
    newest: DataFrame, touched: list[int], output_path: str, state_path: str, log_path: str, cut: str, new_rows: int
) -> None:
    """Replaces the ``touched`` buckets of output and key state by the ``newest`` rows of their keys."""
    spark = newest.sparkSession
    merged_path = fresh_folder(spark, "refresh")
    overwrite_partitioned(newest, merged_path, BUCKET)
    _write_log(spark, log_path, cut, touched, new_rows, merged_path)
    _put_in_place(spark, merged_path, output_path, state_path, touched)
    _write_log(spark, log_path, cut, touched, new_rows, None)
    remove_folder(spark, merged_path)


def _placed(rows: DataFrame, buckets: int) -> DataFrame:
    """Feed rows that have a key, with its bucket."""
    return rows.select(*FEED_COLUMNS).where(F.col(KEY).isNotNull()).withColumn(BUCKET, hash_bucket(trim_spaces(KEY), buckets))


def refresh_bucketed_masters(
    spark: SparkSession,
    new_rows: DataFrame,
    output_path: str,
    state_path: str,
    log_path: str,
    cut: str,
    buckets: int = BUCKET_COUNT,
) -> RefreshReport:
    """Merge ``new_rows`` (feed columns) into the bucketed output and key state."""
    finish_stopped_refreshes(spark, output_path, state_path, log_path)
    if is_applied(spark, log_path, cut):
        return RefreshReport(cut, [], skipped=True)
    arrived = _placed(new_rows, buckets)
    per_bucket = arrived.groupBy(BUCKET).count().collect()
    touched = sorted(r[0] for r in per_bucket)
    arrived_rows = sum(r[1] for r in per_bucket)
    if touched:
        old = _read_state(spark, state_path, output_path).where(F.col(BUCKET).isin(touched))
        _replace_buckets(latest_per_key(old.unionByName(arrived)), touched, output_path, state_path, log_path, cut, arrived_rows)
    else:
        _write_log(spark, log_path, cut, touched, arrived_rows, None)
    return RefreshReport(cut, touched, skipped=False)


def withdraw_records(
    feed: DataFrame,
    withdrawn: DataFrame,
    output_path: str,
    state_path: str,
    log_path: str,
    buckets: int = BUCKET_COUNT,
) -> RefreshReport:
    """Take records out of the bucketed output and key state, restoring those they had displaced.

    ``withdrawn`` holds the ids to take out; rows without id stay. ``feed`` holds the
    rows loaded so far, at least all those of keys with withdrawn records. Afterwards the output is as if these rows had never been loaded.
    Only buckets that hold their keys are rewritten. A withdrawal can be repeated,
    whether it was stopped or not.
    """
    spark = feed.sparkSession
    finish_stopped_refreshes(spark, output_path, state_path, log_path)
    cut = f"withdrawal {uuid.uuid4().hex}"
    rows = _placed(feed, buckets)
    # Both lists are written, so that Spark knows their size and need not shuffle whole records to join a short one.
    withdrawn = written(withdrawn.select(RECORD_ID).distinct(), "withdrawn-records")
    changed = written(rows.join(withdrawn, RECORD_ID, "left_semi").select(KEY, BUCKET).distinct(), "withdrawn-keys")
    touched = sorted(r[0] for r in changed.select(BUCKET).distinct().collect())
    if touched:
        keys = changed.select(KEY)
        left = rows.join(keys, KEY, "left_semi").join(withdrawn, RECORD_ID, "left_anti")
        state = _read_state(spark, state_path, output_path).where(F.col(BUCKET).isin(touched))
        newest = state.join(keys, KEY, "left_anti").unionByName(latest_per_key(left))
        _replace_buckets(newest, touched, output_path, state_path, log_path, cut, 0)
    return RefreshReport(cut, touched, skipped=False)
