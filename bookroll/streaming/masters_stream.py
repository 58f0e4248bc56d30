"""Maintaining the master records continuously as feed rows arrive.

Feed rows land as Parquet files in a folder, in any batches and any order.
A Structured Streaming query picks up new files, and each micro-batch is
merged into the per-key newest-row state and the bucketed master output
exactly like an incremental refresh: only the buckets holding keys of that
batch are rewritten.

Restarts are safe. The stream's checkpoint records which files each batch
holds before the batch runs, so a batch repeated after a stop sees the same
rows; the refresh log records batch ids already applied, so a repeated batch
is skipped, and keeping the newest row is idempotent in any case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bookroll.plans.master_load import read_bucketed_masters
from bookroll.plans.refresh import refresh_bucketed_masters
from bookroll.schemas import FEED_SCHEMA, MASTER_SCHEMA


def start_masters_stream(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    state_path: str,
    log_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream from ``landing_path`` into the bucketed master output."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrivals = reader.parquet(landing_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Batches are numbered anew for each checkpoint, so the stream's id is part of the name.
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        refresh_bucketed_masters(spark, batch, output_path, state_path, log_path, cut=f"{stream}-batch-{batch_id}")

    writer = arrivals.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def published_masters(spark: SparkSession, output_path: str) -> DataFrame:
    """The current master records of the stream's output, 51 columns."""
    return read_bucketed_masters(spark, output_path).select(*MASTER_SCHEMA.fieldNames())
