"""Hash buckets of master records.

The bucketed layout stores master records in ``hash_partition=<b>``
directories, ``b = |murmur3(trimmed key)| mod 200``. Spark does not know that
the directory derives from the key, so lookups add the bucket as an ordinary
filter to get partition pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookroll.functions.identifiers import hash_bucket, key_hash, trim_spaces
from bookroll.schemas import BUCKET, BUCKET_COUNT, KEY


def with_bucket(df: DataFrame, key: str = KEY, buckets: int = BUCKET_COUNT) -> DataFrame:
    """Append ``hash_partition`` computed from the (already trimmed) key."""
    return df.withColumn(BUCKET, hash_bucket(key, buckets))


def key_buckets(feed: DataFrame, buckets: int = BUCKET_COUNT) -> DataFrame:
    """Each distinct non-null trimmed book number with its hash and bucket."""
    keys = feed.select(trim_spaces(KEY).alias(KEY)).where(F.col(KEY).isNotNull()).distinct()
    return keys.select(KEY, key_hash(KEY).alias("key_hash"), hash_bucket(KEY, buckets).alias(BUCKET))


def bucket_sizes(masters: DataFrame) -> DataFrame:
    """Records and distinct books per non-empty bucket of bucketed masters.

    ``books`` is exact: distinct keys are counted with a two-step aggregation
    (keys per bucket first), which Spark pre-aggregates inside map tasks.
    """
    per_key = masters.groupBy(BUCKET, KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy(BUCKET).agg(
        F.sum("n").cast("long").alias("records"), F.count(F.lit(1)).cast("long").alias("books")
    )


def _murmur3_bucket_sql(keys_sql: str, buckets: int = BUCKET_COUNT) -> str:
    """DuckDB SQL: Spark's 32-bit Murmur3 (seed 42) of each key's UTF-8 bytes.

    ``keys_sql`` must yield distinct non-null strings in a column ``k``. Four-
    byte blocks are read little-endian; trailing bytes are mixed one at a time,
    sign-extended; the result carries ``key_hash`` and ``hash_partition``.
    """
    byte = "('0x' || substr(hx, 2 * i + {o}, 2))::HUGEINT"
    block = " + ".join(
        f"{byte.format(o=2 * j + 1)} * {256 ** j}" for j in range(4)
    )
    tail = f"CASE WHEN {byte.format(o=1)} >= 128 THEN {byte.format(o=1)} + 4294967040 ELSE {byte.format(o=1)} END"
    return f"""
WITH RECURSIVE src AS (SELECT k, hex(encode(k)) AS hx, octet_length(encode(k)) AS n FROM ({keys_sql})),
st(k, hx, n, i, h) AS (
  SELECT k, hx, n, 0, 42::HUGEINT FROM src
  UNION ALL
  SELECT k, hx, n, i + w, (((x * 8192) % 4294967296 + x // 524288) * 5 + 3864292196) % 4294967296
  FROM (SELECT k, hx, n, i, w,
               xor(h, (((m * 32768) % 4294967296 + m // 131072) * 461845907) % 4294967296) AS x
        FROM (SELECT k, hx, n, i, h, w,
                     ((CASE WHEN w = 4 THEN {block} ELSE {tail} END) * 3432918353) % 4294967296 AS m
              FROM (SELECT *, CASE WHEN i + 4 <= n THEN 4 ELSE 1 END AS w FROM st WHERE i < n)))
),
f1 AS (SELECT k, xor(h, n::HUGEINT) AS h FROM st WHERE i = n),
f2 AS (SELECT k, (xor(h, h // 65536) * 2246822507) % 4294967296 AS h FROM f1),
f3 AS (SELECT k, (xor(h, h // 8192) * 3266489909) % 4294967296 AS h FROM f2),
f4 AS (SELECT k, xor(h, h // 65536) AS h FROM f3),
f5 AS (SELECT k, CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS h FROM f4)
SELECT k, CAST(h AS INTEGER) AS key_hash, CAST(abs(h) % {buckets} AS INTEGER) AS hash_partition FROM f5
"""


# Reference SQL (DuckDB, over a view named insurance_feed).
KEY_BUCKETS_SQL = _murmur3_bucket_sql(
    "SELECT DISTINCT trim(SO_SO_BHXH, ' ') AS k FROM insurance_feed WHERE SO_SO_BHXH IS NOT NULL"
).replace("SELECT k, CAST(h AS INTEGER) AS key_hash", "SELECT k AS SO_SO_BHXH, CAST(h AS INTEGER) AS key_hash")

_CLEAN_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SO_SO_BHXH
                         ORDER BY CREATED_AT DESC NULLS LAST, ID DESC NULLS LAST) AS rn
               FROM insurance_feed)
WHERE rn = 1 AND NLD_ID IS NOT NULL AND SO_SO_BHXH IS NOT NULL
"""

BUCKET_SIZES_SQL = f"""
WITH clean AS (SELECT trim(SO_SO_BHXH, ' ') AS k FROM ({_CLEAN_SQL})),
b AS ({_murmur3_bucket_sql("SELECT DISTINCT k FROM clean")})
SELECT b.hash_partition, count(*) AS records, count(DISTINCT clean.k) AS books
FROM clean JOIN b USING (k) GROUP BY b.hash_partition
"""

# Master records with their bucket, as the bucketed layout stores them.
BUCKETED_MASTERS_SQL = f"""
WITH clean AS (
  SELECT * EXCLUDE (rn) REPLACE (CAST(NLD_ID AS VARCHAR) AS NLD_ID, trim(SO_SO_BHXH, ' ') AS SO_SO_BHXH),
         CAST(1 AS INTEGER) AS rank
  FROM ({_CLEAN_SQL})),
b AS ({_murmur3_bucket_sql("SELECT DISTINCT SO_SO_BHXH AS k FROM clean")})
SELECT clean.*, b.hash_partition FROM clean JOIN b ON b.k = clean.SO_SO_BHXH
"""
