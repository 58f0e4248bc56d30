"""Jobs over a folder of tables, one function per report or load.

Each job takes a session and the folder that holds the input tables as
``<folder>/<table>.parquet`` and returns its result as a DataFrame. The
functions only locate inputs; the work lives in the operator, source and plan
modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookroll.operators import book_groups, buckets, cleanse, deliveries, insurance, payloads, profile, versions
from bookroll.plans import person_tables
from bookroll.schemas import FEED_COLUMNS
from bookroll.plans import quarantine as quarantine_jobs
from bookroll.plans.statements import StatementLog, merge_batches
from bookroll.session import fresh_folder
from bookroll.sources import feed_lines
from bookroll.sources.parquet_io import overwrite_parquet, overwrite_partitioned


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "insurance_feed")


def cleanse_masters(spark: SparkSession, folder: str) -> DataFrame:
    """Master records: each book's newest feed record if valid, identifiers normalised."""
    return cleanse.cleanse_masters(_feed(spark, folder))


def required_fields_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows with both a worker id and a book number."""
    return cleanse.required_fields(_feed(spark, folder))


def trim_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Record id, worker id as text and trimmed book number of every feed row."""
    return cleanse.trim_identifiers_report(_feed(spark, folder))


def version_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row numbered within its stored book number, newest first."""
    return cleanse.version_rank(_feed(spark, folder))


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The newest feed row of each stored book number, valid or not."""
    return versions.latest_per_key(_feed(spark, folder))


def latest_valid_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per trimmed book number, the newest record that has a worker id."""
    return cleanse.latest_valid_per_key(_feed(spark, folder))


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows before and after the cleanse."""
    return cleanse.load_counts(_feed(spark, folder))


def cleanse_audit(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Every feed row with what the cleanse did to it; rows not kept are quarantined."""
    target = quarantine or fresh_folder(spark, "cleanse-quarantine")
    return quarantine_jobs.audit_feed(_feed(spark, folder), target)


def lost_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """Books dropped because the newest record lacks a worker id though an older one has it."""
    return cleanse.lost_keys_report(_feed(spark, folder))


def trimmed_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed book numbers shared by several master records."""
    return cleanse.trimmed_key_collisions(_feed(spark, folder))


def hash_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Each trimmed book number with its Murmur3 hash and bucket of 200."""
    return buckets.key_buckets(_feed(spark, folder))


def bucket_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Master records and books per hash bucket."""
    masters = buckets.with_bucket(cleanse.cleanse_masters(_feed(spark, folder)))
    return buckets.bucket_sizes(masters)


def feed_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of every feed column."""
    return profile.null_profile(_feed(spark, folder))


def payload_amounts(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Months and amounts in the master records' raw responses; unreadable responses are quarantined."""
    target = quarantine or fresh_folder(spark, "response-quarantine")
    return quarantine_jobs.payload_amounts(cleanse_masters(spark, folder), target)


# -- person tables --------------------------------------------------------
MASTERS, PARTITIONED = person_tables.MASTERS, person_tables.PARTITIONED


def _person_table(spark: SparkSession, folder: str, name: str = MASTERS, ops: tuple[str, ...] | None = None) -> StatementLog:
    batches, changes = (read_table(spark, folder, t) for t in ("master_batches", "master_changes"))
    return person_tables.person_table(name, batches, changes, ops)


def _stored(spark: SparkSession, folder: str, location: str | None, name: str) -> DataFrame:
    return person_tables.store_table(_person_table(spark, folder, name), location or fresh_folder(spark, "person-tables"))


def table_merge(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Insert batches merged into the masters table by book number; rejected rows are quarantined."""
    batches, changes = (read_table(spark, folder, t) for t in ("master_batches", "master_changes"))
    merges = changes.where((F.col("op") == "append") & (F.col("table_name") == MASTERS))
    rows, rejected = merge_batches(person_tables.SCHEMAS[MASTERS], batches, merges)
    overwrite_parquet(rejected, quarantine or fresh_folder(spark, "merge-quarantine"))
    return rows


def master_change_replay(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Rows of both person tables after every statement, stored at ``location``."""
    return person_tables.current_rows({name: _stored(spark, folder, location, name) for name in (MASTERS, PARTITIONED)})


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """masters rows after its appends alone."""
    return _person_table(spark, folder, ops=("append",)).rows()


def table_delete(spark: SparkSession, folder: str) -> DataFrame:
    """masters rows after its appends and deletes."""
    return _person_table(spark, folder, ops=("append", "delete")).rows()


def table_update(spark: SparkSession, folder: str) -> DataFrame:
    """masters rows after its appends, updates and column additions."""
    return person_tables.with_extra_column(_person_table(spark, folder, ops=("append", "update", "add_column")).rows())


def table_add_column(spark: SparkSession, folder: str) -> DataFrame:
    """masters rows after its appends and column additions."""
    return person_tables.with_extra_column(_person_table(spark, folder, ops=("append", "add_column")).rows())


def table_history(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots of both person tables with operation and row counts."""
    return _person_table(spark, folder, MASTERS).history().unionByName(_person_table(spark, folder, PARTITIONED).history())


def table_time_travel(spark: SparkSession, folder: str, snapshot: int | None = None) -> DataFrame:
    """masters as it stood at a snapshot; by default the last one before the column addition."""
    table = _person_table(spark, folder)
    return table.rows(table.last_before_new_column() if snapshot is None else snapshot)


def partitioned_table_build(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """masters_partitioned rows after its appends alone, stored by province."""
    table = _person_table(spark, folder, PARTITIONED, ("append",))
    return person_tables.store_table(table, location or fresh_folder(spark, "person-tables"))


def partition_filter_read(spark: SparkSession, folder: str, location: str | None = None, province: int = 1) -> DataFrame:
    """Current rows of one province of masters_partitioned."""
    return person_tables.partition_rows(_stored(spark, folder, location, PARTITIONED), province)


def partition_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows per province of masters_partitioned."""
    return person_tables.partition_row_counts(_person_table(spark, folder, PARTITIONED).rows())


def table_sorted_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 current masters rows by name."""
    return person_tables.sorted_preview(person_tables.with_extra_column(_person_table(spark, folder).rows()))


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows added and removed between masters' first and last snapshots."""
    table = _person_table(spark, folder)
    return person_tables.snapshot_diff(table, table.first_snapshot(), table.last_snapshot())


def duplicate_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current masters rows stored more than once."""
    return person_tables.duplicate_rows(person_tables.with_extra_column(_person_table(spark, folder).rows()))


# -- delivered files ------------------------------------------------------
def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def feed_csv_typed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed feed rows of every delivered data record, read permissively."""
    return feed_lines.feed_rows(feed_lines.parse_delivery(_lines(spark, folder)))


def feed_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: records, header conformity and failure counts."""
    return feed_lines.file_summary(feed_lines.parse_delivery(_lines(spark, folder)))


def feed_bad_lines(
    spark: SparkSession, folder: str, quarantine: str | None = None, loaded: str | None = None
) -> DataFrame:
    """Quarantine failing delivered records and load the rest; returns the quarantine."""
    q = quarantine or fresh_folder(spark, "feed-quarantine")
    out = loaded or fresh_folder(spark, "feed-loaded")
    quarantine_jobs.quarantine_delivery(_lines(spark, folder), q, out)
    return quarantine_jobs.read_quarantine(spark, q)


# -- further reports ------------------------------------------------------
def worker_book_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Workers whose master records carry several distinct book numbers."""
    return cleanse.worker_book_conflicts(_feed(spark, folder))


def province_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, books, sexes and ages per province of masters_partitioned."""
    return person_tables.province_profile(_person_table(spark, folder, PARTITIONED).rows())


FEED_NULL_PROFILE_SQL = profile.null_profile_sql("insurance_feed", FEED_COLUMNS)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows that arrived after a newer version of their book was known."""
    return cleanse.late_arrivals(_feed(spark, folder))


def master_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed column, how often a book's newest version changes it."""
    return cleanse.master_field_drift(_feed(spark, folder))


def participation_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of unchanged participation status per book and kind of insurance."""
    return insurance.participation_periods(_feed(spark, folder))


def employer_arrears(spark: SparkSession, folder: str) -> DataFrame:
    """Contribution arrears per employer unit and kind of insurance."""
    return insurance.employer_arrears(_feed(spark, folder))


def coverage_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Registered persons per province and social-insurance status."""
    return insurance.coverage_by_province(_person_table(spark, folder).rows(), _feed(spark, folder))


def delivery_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery, which listed records arrived and what the cleanse did with them."""
    return deliveries.delivery_load_audit(read_table(spark, folder, "delivery_records"), _feed(spark, folder))


def versioned_table_list(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The person tables, stored at ``location``, with their current columns and row counts."""
    return person_tables.table_list({name: _stored(spark, folder, location, name) for name in (MASTERS, PARTITIONED)})


def delivery_change_feed(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """What each delivery changed in the masters, stored at ``output`` with one folder a delivery."""
    changes = deliveries.delivery_changes(_feed(spark, folder), read_table(spark, folder, "delivery_records"))
    path = output or fresh_folder(spark, "delivery-changes")
    overwrite_partitioned(changes, path, deliveries.DELIVERY)
    return spark.read.schema(changes.schema).parquet(path).select(changes.columns)


def bucket_skew_history(spark: SparkSession, folder: str) -> DataFrame:
    """Records and books in each bucket of the masters after each delivery."""
    return deliveries.bucket_history(_feed(spark, folder), read_table(spark, folder, "delivery_records"))


def contribution_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly contributions of each book from all responses, with running total and gaps."""
    return payloads.contribution_statement(_feed(spark, folder))


def master_validation(spark: SparkSession, folder: str, valid: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Implausible values of the master records; sound and failing records are stored apart."""
    sound, failing = valid or fresh_folder(spark, "valid-masters"), quarantine or fresh_folder(spark, "master-quarantine")
    return quarantine_jobs.validate_masters(cleanse_masters(spark, folder), sound, failing)


def participation_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Books per participation status at every month's end, with those gained and lost."""
    return insurance.participation_by_month(_feed(spark, folder))


def book_merge_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of books that belong to one person."""
    return book_groups.book_merge_groups(_feed(spark, folder))
