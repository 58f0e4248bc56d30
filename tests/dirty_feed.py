"""A small made-up feed with the awkward cases of the cleanse, built for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bookroll.schemas import FEED_COLUMNS, FEED_SCHEMA

D1 = dt.datetime(2024, 1, 1)
D2 = dt.datetime(2024, 1, 2)

# (ID, NLD_ID, SO_SO_BHXH, CREATED_AT) -> what the cleanse must do with it.
ROWS = [
    (1, 10, "A", D1),  # superseded
    (2, 10, "A", D2),  # kept
    (3, 20, "B", D1),  # same time, lower id: superseded
    (4, 20, "B", D1),  # kept
    (5, 30, "C", D1),  # kept
    (6, 30, "C", None),  # a null time sorts last: superseded
    (7, 40, "D", D1),  # valid but not promoted
    (8, None, "D", D2),  # newest but invalid: the key vanishes
    (9, 50, None, D1),  # null key
    (10, 60, " A ", D1),  # kept, becomes a second 'A'
    (11, 70, "  ", D1),  # kept, becomes ''
    (12, 80, "E", None),  # the key's only row: kept
    (13, 90, "A\t", D1),  # tab is not trimmed
    (14, 91, "\xa0F", D1),  # no-break space is not trimmed
]

KEPT_IDS = {2, 4, 5, 10, 11, 12, 13, 14}


def feed(spark: SparkSession, extra: list[tuple] | None = None) -> DataFrame:
    full = []
    for i, w, k, t in ROWS + (extra or []):
        row = [None] * len(FEED_COLUMNS)
        row[0], row[1], row[2], row[-1] = i, w, k, t
        row[3] = f"payload {i}"
        full.append(tuple(row))
    return spark.createDataFrame(full, FEED_SCHEMA)
