"""Point lookups of master records in the bucketed layout.

The bucket of a key is a pure function of the key, so a lookup first computes
the buckets of the requested keys (at most 200 distinct values, whatever the
number of keys) and filters the scan on them: Spark prunes every other
``hash_partition`` directory before listing its files. The keys are then
matched with a semi join, which Spark broadcasts when its size estimate is
under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookroll.functions.identifiers import hash_bucket, trim_spaces
from bookroll.operators.buckets import BUCKETED_MASTERS_SQL
from bookroll.plans.master_load import read_bucketed_masters
from bookroll.schemas import BUCKET, BUCKET_COUNT, KEY, RECORD_ID, VERSION_TIME, WORKER


def lookup_keys(requests: DataFrame, column: str = KEY, buckets: int = BUCKET_COUNT) -> DataFrame:
    """Distinct non-null requested keys without edge spaces, with their bucket."""
    keys = requests.select(trim_spaces(column).alias(KEY)).where(F.col(KEY).isNotNull()).distinct()
    return keys.withColumn(BUCKET, hash_bucket(KEY, buckets))


def lookup_masters(spark: SparkSession, masters_path: str, keys: DataFrame) -> DataFrame:
    """Master records whose book number equals a requested key exactly.

    ``keys`` holds ``SO_SO_BHXH`` and ``hash_partition`` (see
    :func:`lookup_keys`). Only the buckets of those keys are read.
    """
    wanted = sorted(r[0] for r in keys.select(BUCKET).distinct().collect())
    masters = read_bucketed_masters(spark, masters_path).where(F.col(BUCKET).isin(wanted))
    found = masters.join(keys, on=[KEY, BUCKET], how="left_semi")
    return found.select(KEY, RECORD_ID, WORKER, VERSION_TIME, BUCKET)


# Reference SQL (DuckDB, over insurance_feed and master_batches).
BUCKETED_MASTER_LOOKUP_SQL = f"""
SELECT m.SO_SO_BHXH, m.ID, m.NLD_ID, m.CREATED_AT, m.hash_partition
FROM ({BUCKETED_MASTERS_SQL}) m
WHERE m.SO_SO_BHXH IN (SELECT trim(SO_SO_BHXH, ' ') FROM master_batches WHERE SO_SO_BHXH IS NOT NULL)
"""
