from __future__ import annotations

import os

from pyspark.sql import functions as F

from bookroll.operators.cleanse import cleanse_masters
from bookroll.streaming.masters_stream import published_masters, start_masters_stream
from tests.oracle import bag


def test_stream_with_restart_equals_batch_cleanse(spark, data_dir, folder):
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.001", "insurance_feed.parquet"))
    parts = feed.withColumn("_p", F.pmod(F.xxhash64(*feed.columns), F.lit(4)))
    landing, out, state, log, ckpt = (f"{folder}/{n}" for n in ("landing", "out", "state", "log", "ckpt"))

    def land(p):
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(landing)

    land(2)
    land(0)
    start_masters_stream(spark, landing, out, state, log, ckpt, max_files_per_trigger=1).awaitTermination()
    land(3)
    land(1)
    land(2)  # a re-sent file: its rows are already known
    start_masters_stream(spark, landing, out, state, log, ckpt).awaitTermination()
    assert bag(published_masters(spark, out).collect()) == bag(cleanse_masters(feed).collect())


def test_new_checkpoint_with_an_old_log_loses_nothing(spark, data_dir, folder):
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.001", "insurance_feed.parquet"))
    out, state, log = (f"{folder}/{n}" for n in ("out", "state", "log"))
    for part in range(2):
        landing = f"{folder}/landing-{part}"
        feed.where(F.pmod(F.xxhash64(*feed.columns), F.lit(2)) == part).write.parquet(landing)
        start_masters_stream(spark, landing, out, state, log, f"{folder}/ckpt-{part}").awaitTermination()
    assert bag(published_masters(spark, out).collect()) == bag(cleanse_masters(feed).collect())
