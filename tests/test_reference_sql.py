"""Each report against its reference SQL, over the shipped tables."""

from __future__ import annotations

import os

import pytest

from bookroll import jobs
from bookroll.operators import buckets, cleanse, deliveries, insurance, validation
from bookroll.plans import person_tables
from tests.oracle import compare

CASES = {
    "cleanse_masters": (jobs.cleanse_masters, cleanse.CLEANSE_MASTERS_SQL),
    "required_fields_filter": (jobs.required_fields_filter, cleanse.REQUIRED_FIELDS_SQL),
    "trim_identifiers": (jobs.trim_identifiers, cleanse.TRIM_IDENTIFIERS_SQL),
    "version_rank": (jobs.version_rank, cleanse.VERSION_RANK_SQL),
    "latest_per_key": (jobs.latest_per_key, cleanse.LATEST_PER_KEY_SQL),
    "latest_valid_per_key": (jobs.latest_valid_per_key, cleanse.LATEST_VALID_PER_KEY_SQL),
    "load_counts": (jobs.load_counts, cleanse.LOAD_COUNTS_SQL),
    "lost_keys_report": (jobs.lost_keys_report, cleanse.LOST_KEYS_REPORT_SQL),
    "trimmed_key_collisions": (jobs.trimmed_key_collisions, cleanse.TRIMMED_KEY_COLLISIONS_SQL),
    "hash_bucket": (jobs.hash_bucket, buckets.KEY_BUCKETS_SQL),
    "worker_book_conflicts": (jobs.worker_book_conflicts, cleanse.WORKER_BOOK_CONFLICTS_SQL),
    "feed_null_profile": (jobs.feed_null_profile, jobs.FEED_NULL_PROFILE_SQL),
    "late_arrivals": (jobs.late_arrivals, cleanse.LATE_ARRIVALS_SQL),
    "master_field_drift": (jobs.master_field_drift, cleanse.MASTER_FIELD_DRIFT_SQL),
    "bucket_sizes": (jobs.bucket_sizes, buckets.BUCKET_SIZES_SQL),
    "participation_periods": (jobs.participation_periods, insurance.PARTICIPATION_PERIODS_SQL),
    "employer_arrears": (jobs.employer_arrears, insurance.EMPLOYER_ARREARS_SQL),
    "delivery_load_audit": (jobs.delivery_load_audit, deliveries.DELIVERY_LOAD_AUDIT_SQL),
    "delivery_change_feed": (jobs.delivery_change_feed, deliveries.DELIVERY_CHANGES_SQL),
    "master_validation": (jobs.master_validation, validation.MASTER_VALIDATION_SQL),
    "participation_by_month": (jobs.participation_by_month, insurance.PARTICIPATION_BY_MONTH_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name, scale):
    job, sql = CASES[name]
    folder = os.path.join(data_dir, scale)
    ok, message = compare(job(spark, folder), sql, folder)
    assert ok, message


def test_odd_tables_match_reference_sql(spark, data_dir):
    folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the test data")
    # Which two versions lead a key is open when three or more tie in the
    # version order (the odd tables have such keys), so drift counts and ratios may differ.
    tie_dependent = {"master_field_drift", "employer_arrears", "master_validation"}
    for name, (job, sql) in CASES.items():
        if name in tie_dependent:
            continue
        df = job(spark, folder)
        # Rows tied on (CREATED_AT, ID) may differ elsewhere; either may win.
        tie_free = [c for c in ("ID", "SO_SO_BHXH", "CREATED_AT", "rank") if c in df.columns]
        ok, message = compare(df, sql, folder, tie_free if "ID" in df.columns else None)
        assert ok, f"{name}: {message}"


TABLE_CASES = {
    "master_change_replay": (jobs.master_change_replay, person_tables.MASTER_CHANGE_REPLAY_SQL),
    "table_append": (jobs.table_append, person_tables.TABLE_APPEND_SQL),
    "table_merge": (jobs.table_merge, person_tables.TABLE_MERGE_SQL),
    "table_delete": (jobs.table_delete, person_tables.TABLE_DELETE_SQL),
    "table_update": (jobs.table_update, person_tables.TABLE_UPDATE_SQL),
    "table_add_column": (jobs.table_add_column, person_tables.TABLE_ADD_COLUMN_SQL),
    "table_time_travel": (jobs.table_time_travel, person_tables.TABLE_TIME_TRAVEL_SQL),
    "partitioned_table_build": (jobs.partitioned_table_build, person_tables.PARTITIONED_TABLE_BUILD_SQL),
    "partition_filter_read": (jobs.partition_filter_read, person_tables.PARTITION_FILTER_READ_SQL),
    "partition_row_counts": (jobs.partition_row_counts, person_tables.PARTITION_ROW_COUNTS_SQL),
    "duplicate_table_rows": (jobs.duplicate_table_rows, person_tables.DUPLICATE_TABLE_ROWS_SQL),
    "snapshot_diff": (jobs.snapshot_diff, person_tables.SNAPSHOT_DIFF_SQL),
    "coverage_by_province": (jobs.coverage_by_province, person_tables.COVERAGE_BY_PROVINCE_SQL),
    "province_profile": (jobs.province_profile, person_tables.PROVINCE_PROFILE_SQL),
}


@pytest.mark.parametrize("name", sorted(TABLE_CASES))
def test_person_tables_match_reference_sql(spark, data_dir, name):
    job, sql = TABLE_CASES[name]
    folder = os.path.join(data_dir, "sf0.01")
    ok, message = compare(job(spark, folder), sql, folder)
    assert ok, message


def test_table_list_counts_the_current_rows(spark, data_dir, folder):
    source = os.path.join(data_dir, "sf0.001")
    listed = {r.table_name: r for r in jobs.versioned_table_list(spark, source, folder).collect()}
    rows = dict(jobs.master_change_replay(spark, source).groupBy("table_name").count().collect())
    assert {name: r.rows for name, r in listed.items()} == {"masters": 0, "masters_partitioned": 0} | rows
    assert "MA_TINH string" in listed["masters"].columns
    assert "MA_TINH bigint" in listed["masters_partitioned"].columns
