from __future__ import annotations

import os

from bookroll.__main__ import main, reports
from tests.oracle import bag


def test_every_report_is_listed():
    names = set(reports())
    assert {"cleanse_masters", "load_counts", "master_change_replay", "feed_file_summary"} <= names
    assert "read_table" not in names


def test_runs_a_report_into_parquet(spark, data_dir, folder):
    from bookroll import jobs

    tables = os.path.join(data_dir, "sf0.001")
    main(["load_counts", tables, f"{folder}/out"])
    assert bag(spark.read.parquet(f"{folder}/out").collect()) == bag(jobs.load_counts(spark, tables).collect())
