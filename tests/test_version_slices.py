"""Ranking of keys that are too heavy for one task."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from bookroll.operators import versions
from bookroll.schemas import KEY, RANK, RECORD_ID, VERSION_TIME


def _rows():
    # Made-up versions: one key with a single time, one without any, one with both, and light ones.
    day = datetime.datetime(2024, 5, 1)
    one_time = [("same time", i, day) for i in range(300)]
    no_time = [("no time", i if i % 7 else None, None) for i in range(300)]
    mixed = [("mixed", i, (day, None, day + datetime.timedelta(hours=i % 50), day)[i % 4]) for i in range(400)]
    unnamed = [(None, i, day + datetime.timedelta(seconds=i % 90)) for i in range(200)]
    return one_time + no_time + mixed + unnamed + [(f"light {i % 9}", i, day) for i in range(60)]


def test_heavy_keys_get_the_positions_of_the_plain_window(spark):
    rows = spark.createDataFrame(_rows(), f"{KEY} string, {RECORD_ID} long, {VERSION_TIME} timestamp")
    ranked = versions.rank_versions(rows, heavy_rows=50, slices=8)
    assert ranked.exceptAll(versions.with_version_rank(rows)).count() == 0
    assert ranked.count() == rows.count()
    assert ranked.where(F.col(KEY) == "same time").agg(F.max(RANK)).first()[0] == 300


def test_rows_of_one_time_are_cut_by_their_ids(spark):
    rows = spark.createDataFrame(_rows(), f"{KEY} string, {RECORD_ID} long, {VERSION_TIME} timestamp")
    sliced = versions.with_slices(rows.where(F.col(KEY).isin("same time", "no time")), KEY, 50, 8, VERSION_TIME, RECORD_ID)
    sizes = sliced.groupBy(KEY, "_slice").count().groupBy(KEY).agg(F.count("*").alias("slices"), F.max("count").alias("largest")).collect()
    assert len(sizes) == 2
    for row in sizes:
        assert row.slices >= 7 and row.largest <= 60
