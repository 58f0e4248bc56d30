from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from bookroll.operators.cleanse import cleanse_masters
from bookroll.schemas import BUCKET
from bookroll.sources import parquet_io
from bookroll.sources.object_store import ObjectStore
from tests.oracle import bag


def _feed(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "insurance_feed.parquet"))


def test_object_store_settings_come_from_the_caller():
    store = ObjectStore("http://store:9000", "key", "secret", path_style_access=True, ssl_enabled=False)
    opts = store.options()
    assert opts["fs.s3a.endpoint"] == "http://store:9000"
    assert opts["fs.s3a.path.style.access"] == "true" and opts["fs.s3a.connection.ssl.enabled"] == "false"
    assert store.session_settings()["spark.hadoop.fs.s3a.access.key"] == "key"


def test_buckets_are_replaced_from_such_buckets_without_a_shuffle(spark, folder):
    rows = spark.range(100).withColumn(BUCKET, (F.col("id") % 5).cast("int"))
    parquet_io.overwrite_partitioned(rows, f"{folder}/merged", BUCKET)
    merged = parquet_io.read_parquet(spark, f"{folder}/merged", rows.schema)
    context = spark.sparkContext
    context.setJobGroup(folder, "replace buckets")
    try:
        parquet_io.replace_partitions(merged, f"{folder}/out", BUCKET)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    assert [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(folder)] == [1]
    assert bag(parquet_io.read_parquet(spark, f"{folder}/out", rows.schema).collect()) == bag(rows.collect())
