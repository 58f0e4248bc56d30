from __future__ import annotations

import os

from pyspark.sql import functions as F

from bookroll.plans import quarantine
from tests import dirty_feed


def test_audit_quarantine_holds_rows_not_kept(spark, folder):
    audit = quarantine.audit_feed(dirty_feed.feed(spark), f"{folder}/q")
    held = spark.read.parquet(f"{folder}/q")
    assert held.count() == audit.where(F.col("outcome") != "kept").count() == len(dirty_feed.ROWS) - len(dirty_feed.KEPT_IDS)
    assert held.where(F.col("outcome") == "kept").count() == 0
