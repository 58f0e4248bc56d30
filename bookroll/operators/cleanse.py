"""Cleansing the raw feed into master records, and the reports around it.

The cleanse keeps each stored book number's newest record, drops it when it
lacks a worker id or key, and normalises the identifiers, in that order:
validation and trimming come after ranking, so an older valid record is never
promoted and ``' A'`` and ``'A'`` both survive as ``'A'``. Callers who want the
other order use :func:`latest_valid_per_key`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookroll.functions.identifiers import trim_spaces, worker_id_text
from bookroll.operators.versions import latest_per_key, max_before, rank_versions, with_version_rank
from bookroll.schemas import FEED_COLUMNS, KEY, RANK, RECORD_ID, VERSION_TIME, WORKER


def has_required_fields(worker: str = WORKER, key: str = KEY) -> Column:
    """True when both the worker id and the book number are present.

    Empty and all-space book numbers count as present.
    """
    return F.col(worker).isNotNull() & F.col(key).isNotNull()


def required_fields(df: DataFrame) -> DataFrame:
    """Feed rows whose worker id and book number are both present."""
    return df.where(has_required_fields())


def trim_identifiers(df: DataFrame) -> DataFrame:
    """Worker id as decimal text and book number without edge spaces, in place."""
    return df.withColumns({WORKER: worker_id_text(WORKER), KEY: trim_spaces(KEY)})


def trim_identifiers_report(df: DataFrame) -> DataFrame:
    """Record id with its normalised worker id and book number."""
    return trim_identifiers(df.select(RECORD_ID, WORKER, KEY))


def cleanse_masters(feed: DataFrame) -> DataFrame:
    """Master records: the newest record of each stored key, if it is valid.

    Output is the 50 feed columns in order (NLD_ID as text, SO_SO_BHXH
    trimmed) and ``rank``, which is always 1.
    """
    newest = latest_per_key(feed, keep_rank=True)
    return trim_identifiers(newest.where(has_required_fields())).select(*FEED_COLUMNS, RANK)


def latest_valid_per_key(feed: DataFrame) -> DataFrame:
    """The other cleanse order: validate and trim first, then keep the newest.

    Keys are unique in the output, and valid older records are promoted when
    the newest one lacks a worker id.
    """
    valid = trim_identifiers(required_fields(feed))
    return latest_per_key(valid).select(*FEED_COLUMNS)


def load_counts(feed: DataFrame) -> DataFrame:
    """One row: feed rows before and after the cleanse.

    Both counts come from one scan: the clean count is the number of keys
    whose newest row is valid, computed as a partial aggregation over
    ``(key, newest order)`` pairs, so a heavy key never meets in one task.
    """
    newest = F.max(F.struct(VERSION_TIME, RECORD_ID, F.col(WORKER).isNotNull().alias("ok")))
    per_key = (
        feed.select(KEY, VERSION_TIME, RECORD_ID, WORKER)
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("n"), newest.alias("top"))
    )
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count(F.when(F.col(KEY).isNotNull() & F.col("top.ok"), True)).cast("long").alias("clean_rows"),
    )


def cleanse_audit(feed: DataFrame, heavy_rows: int = 1_000_000) -> DataFrame:
    """Every feed row labelled with what the cleanse did to it.

    ``null_key``, ``superseded`` (not its key's newest), ``missing_worker``
    (newest but without worker id) or ``kept``. The kept rows are exactly the
    rows the cleanse keeps. Positions come from
    :func:`~bookroll.operators.versions.rank_versions`, so exactly one row of
    each key is first even among exact repeats, and keys with more than
    ``heavy_rows`` rows are ranked over many tasks.
    """
    rows = feed.select(RECORD_ID, KEY, VERSION_TIME, WORKER)
    ranked = rank_versions(rows.where(F.col(KEY).isNotNull()), heavy_rows=heavy_rows)
    outcome = (
        F.when(F.col(RANK) > 1, "superseded").when(F.col(WORKER).isNull(), "missing_worker").otherwise("kept")
    )
    keyed = ranked.select(RECORD_ID, KEY, VERSION_TIME, outcome.alias("outcome"))
    unkeyed = rows.where(F.col(KEY).isNull()).select(RECORD_ID, KEY, VERSION_TIME, F.lit("null_key").alias("outcome"))
    return keyed.unionByName(unkeyed)


def lost_keys_report(feed: DataFrame) -> DataFrame:
    """Books that vanish because their newest record lacks a worker id.

    Only books where some older record does have one are listed, with the
    newest record, the newest valid record and the number of versions. All
    three are aggregates, so each key is pre-aggregated inside map tasks.
    """
    order = F.struct(VERSION_TIME, RECORD_ID)
    valid_order = F.when(F.col(WORKER).isNotNull(), order)
    per_key = (
        feed.where(F.col(KEY).isNotNull())
        .select(KEY, VERSION_TIME, RECORD_ID, WORKER)
        .groupBy(KEY)
        .agg(
            F.max(F.struct(VERSION_TIME, RECORD_ID, F.col(WORKER).isNotNull().alias("ok"))).alias("newest"),
            F.max(valid_order).alias("valid"),
            F.count(F.lit(1)).alias("versions"),
        )
    )
    return per_key.where(~F.col("newest.ok") & F.col("valid").isNotNull()).select(
        KEY,
        F.col("newest.ID").alias("newest_id"),
        F.col("newest.CREATED_AT").alias("newest_created_at"),
        F.col("valid.ID").alias("valid_id"),
        F.col("valid.CREATED_AT").alias("valid_created_at"),
        F.col("versions").cast("long").alias("versions"),
    )


def trimmed_key_collisions(feed: DataFrame) -> DataFrame:
    """Trimmed book numbers that several master records share."""
    newest = latest_per_key(feed.select(RECORD_ID, KEY, VERSION_TIME, WORKER))
    masters = newest.where(has_required_fields()).select(
        trim_spaces(KEY).alias("trimmed"), F.col(KEY).alias("raw")
    )
    return (
        masters.groupBy("trimmed")
        .agg(F.count(F.lit(1)).alias("records"), F.array_sort(F.collect_set("raw")).alias("raw_keys"))
        .where(F.col("records") >= 2)
        .select(F.col("trimmed").alias(KEY), F.col("records").cast("long"), "raw_keys")
    )


def version_rank(feed: DataFrame, heavy_rows: int = 1_000_000) -> DataFrame:
    """Every feed row numbered within its stored key, newest first.

    Keys with more than ``heavy_rows`` versions are ranked over several tasks
    (see :func:`~bookroll.operators.versions.rank_versions`).
    """
    return rank_versions(feed.select(RECORD_ID, KEY, VERSION_TIME), heavy_rows=heavy_rows).select(
        RECORD_ID, KEY, VERSION_TIME, RANK
    )


# Reference SQL (DuckDB, over a view named insurance_feed) stating what each
# report returns; the test suite compares the Spark jobs with it.
_NEWEST_FIRST_SQL = (
    "row_number() OVER (PARTITION BY SO_SO_BHXH "
    "ORDER BY CREATED_AT DESC NULLS LAST, ID DESC NULLS LAST, NLD_ID DESC NULLS LAST)"
)

CLEANSE_MASTERS_SQL = f"""
SELECT * EXCLUDE (rn) REPLACE (CAST(NLD_ID AS VARCHAR) AS NLD_ID, trim(SO_SO_BHXH, ' ') AS SO_SO_BHXH),
       CAST(1 AS INTEGER) AS rank
FROM (SELECT *, {_NEWEST_FIRST_SQL} AS rn FROM insurance_feed)
WHERE rn = 1 AND NLD_ID IS NOT NULL AND SO_SO_BHXH IS NOT NULL
"""

REQUIRED_FIELDS_SQL = """
SELECT * FROM insurance_feed WHERE NLD_ID IS NOT NULL AND SO_SO_BHXH IS NOT NULL
"""

TRIM_IDENTIFIERS_SQL = """
SELECT ID, CAST(NLD_ID AS VARCHAR) AS NLD_ID, trim(SO_SO_BHXH, ' ') AS SO_SO_BHXH FROM insurance_feed
"""

VERSION_RANK_SQL = f"""
SELECT ID, SO_SO_BHXH, CREATED_AT, CAST({_NEWEST_FIRST_SQL} AS INTEGER) AS rank FROM insurance_feed
"""

LATEST_PER_KEY_SQL = f"""
SELECT * EXCLUDE (rn) FROM (SELECT *, {_NEWEST_FIRST_SQL} AS rn FROM insurance_feed) WHERE rn = 1
"""

LATEST_VALID_PER_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT * REPLACE (CAST(NLD_ID AS VARCHAR) AS NLD_ID, trim(SO_SO_BHXH, ' ') AS SO_SO_BHXH),
         row_number() OVER (PARTITION BY trim(SO_SO_BHXH, ' ')
                            ORDER BY CREATED_AT DESC NULLS LAST, ID DESC NULLS LAST) AS rn
  FROM insurance_feed WHERE NLD_ID IS NOT NULL AND SO_SO_BHXH IS NOT NULL)
WHERE rn = 1
"""

LOAD_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM insurance_feed) AS raw_rows,
       (SELECT count(*) FROM ({CLEANSE_MASTERS_SQL})) AS clean_rows
"""

CLEANSE_AUDIT_SQL = f"""
SELECT ID, SO_SO_BHXH, CREATED_AT,
       CASE WHEN SO_SO_BHXH IS NULL THEN 'null_key'
            WHEN rn > 1 THEN 'superseded'
            WHEN NLD_ID IS NULL THEN 'missing_worker'
            ELSE 'kept' END AS outcome
FROM (SELECT *, {_NEWEST_FIRST_SQL} AS rn FROM insurance_feed)
"""

LOST_KEYS_REPORT_SQL = f"""
WITH ranked AS (SELECT *, {_NEWEST_FIRST_SQL} AS rn FROM insurance_feed WHERE SO_SO_BHXH IS NOT NULL),
valid AS (SELECT *, {_NEWEST_FIRST_SQL} AS vn FROM insurance_feed
          WHERE SO_SO_BHXH IS NOT NULL AND NLD_ID IS NOT NULL),
counts AS (SELECT SO_SO_BHXH, count(*) AS versions FROM insurance_feed
           WHERE SO_SO_BHXH IS NOT NULL GROUP BY SO_SO_BHXH)
SELECT r.SO_SO_BHXH, r.ID AS newest_id, r.CREATED_AT AS newest_created_at,
       v.ID AS valid_id, v.CREATED_AT AS valid_created_at, c.versions
FROM ranked r JOIN valid v ON v.SO_SO_BHXH = r.SO_SO_BHXH AND v.vn = 1
JOIN counts c ON c.SO_SO_BHXH = r.SO_SO_BHXH
WHERE r.rn = 1 AND r.NLD_ID IS NULL
"""

TRIMMED_KEY_COLLISIONS_SQL = f"""
SELECT trim(SO_SO_BHXH, ' ') AS SO_SO_BHXH, count(*) AS records,
       list_sort(list(DISTINCT SO_SO_BHXH)) AS raw_keys
FROM (SELECT *, {_NEWEST_FIRST_SQL} AS rn FROM insurance_feed)
WHERE rn = 1 AND NLD_ID IS NOT NULL AND SO_SO_BHXH IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

FEED_SQL = "SELECT * FROM insurance_feed"


def worker_book_conflicts(feed: DataFrame) -> DataFrame:
    """Workers whose master records carry two or more distinct book numbers.

    Such workers are likely registered twice. Books are counted exactly with
    a two-level aggregation (worker and book first), so a worker id shared by
    many books (a placeholder) is pre-aggregated in every task and never
    gathers its books in one place.
    """
    masters = cleanse_masters(feed).select(WORKER, KEY)
    per_book = masters.groupBy(WORKER, KEY).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_book.groupBy(WORKER)
        .agg(
            F.count(F.lit(1)).cast("long").alias("books"),
            F.sum("n").cast("long").alias("records"),
            F.min(KEY).alias("first_book"),
            F.max(KEY).alias("last_book"),
        )
        .where(F.col("books") >= 2)
    )


WORKER_BOOK_CONFLICTS_SQL = f"""
SELECT NLD_ID, count(DISTINCT SO_SO_BHXH) AS books, count(*) AS records,
       min(SO_SO_BHXH) AS first_book, max(SO_SO_BHXH) AS last_book
FROM ({CLEANSE_MASTERS_SQL})
GROUP BY NLD_ID HAVING count(DISTINCT SO_SO_BHXH) >= 2
"""


def late_arrivals(feed: DataFrame, heavy_rows: int = 1_000_000) -> DataFrame:
    """Feed rows that arrived after a newer version of their book was known.

    A row is late when a row of the same stored book with a smaller record id
    (an earlier arrival) has a later ``CREATED_AT``. Reports the book, the
    row's id and time, the newest time already seen and the delay in seconds.
    Rows without key, id or time are not judged.
    """
    rows = feed.select(KEY, RECORD_ID, VERSION_TIME).where(F.col(VERSION_TIME).isNotNull())
    seen = max_before(rows, KEY, RECORD_ID, VERSION_TIME, "newest_seen", heavy_rows=heavy_rows)
    late = seen.where(F.col(VERSION_TIME) < F.col("newest_seen"))
    delay = F.unix_seconds("newest_seen") - F.unix_seconds(VERSION_TIME)
    return late.select(KEY, RECORD_ID, VERSION_TIME, "newest_seen", delay.alias("delay_seconds"))


LATE_ARRIVALS_SQL = """
SELECT SO_SO_BHXH, ID, CREATED_AT, newest_seen,
       CAST(epoch(newest_seen) - epoch(CREATED_AT) AS BIGINT) AS delay_seconds
FROM (SELECT SO_SO_BHXH, ID, CREATED_AT,
             max(CREATED_AT) OVER (PARTITION BY SO_SO_BHXH ORDER BY ID
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
      FROM insurance_feed
      WHERE SO_SO_BHXH IS NOT NULL AND ID IS NOT NULL AND CREATED_AT IS NOT NULL)
WHERE CREATED_AT < newest_seen
"""


def master_field_drift(feed: DataFrame) -> DataFrame:
    """Per feed column, how often a book's newest version changes it.

    For every stored book with at least two versions, the newest version is
    compared with the one before it (newest-first order as in the cleanse);
    a change is any difference, null against a value included. One row per
    compared column: books compared, books whose value changed, and the
    share. Only each key's two leading rows leave the map tasks
    (``WindowGroupLimit``), so a heavy key costs no more than any other, and
    the per-key comparison holds just those two rows.
    """
    compared = [c for c in FEED_COLUMNS if c not in (KEY,)]
    top2 = with_version_rank(feed.where(F.col(KEY).isNotNull())).where(F.col(RANK) <= 2)
    # At most two rows per key reach this aggregation, so the list is bounded.
    paired = (
        top2.groupBy(KEY)
        .agg(F.collect_list(F.struct(*compared)).alias("_v"))
        .where(F.size("_v") == 2)
    )
    first, second = F.col("_v")[0], F.col("_v")[1]
    totals = paired.agg(
        F.count(F.lit(1)).alias("_books"),
        *[
            F.count(F.when(~first[c].eqNullSafe(second[c]), 1)).alias(f"_c{i}")
            for i, c in enumerate(compared)
        ],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(FEED_COLUMNS.index(c) + 1).alias("position"),
                F.col(f"_c{i}").cast("long").alias("changed_books"),
            )
            for i, c in enumerate(compared)
        ]
    )
    out = totals.select(F.col("_books").cast("long").alias("compared_books"), F.inline(entries))
    return out.select(
        "column_name",
        "position",
        "compared_books",
        "changed_books",
        F.try_divide("changed_books", "compared_books").alias("changed_share"),
    )


def _drift_sql() -> str:
    compared = [c for c in FEED_COLUMNS if c != KEY]
    picks = ", ".join(f'a."{c}" AS "a_{c}", b."{c}" AS "b_{c}"' for c in compared)
    parts = [
        f"SELECT '{c}' AS column_name, {FEED_COLUMNS.index(c) + 1} AS position, count(*) AS compared_books, "
        f'count(*) FILTER (WHERE "a_{c}" IS DISTINCT FROM "b_{c}") AS changed_books, '
        f'count(*) FILTER (WHERE "a_{c}" IS DISTINCT FROM "b_{c}") / count(*) AS changed_share FROM pairs'
        for c in compared
    ]
    return f"""
WITH ranked AS (SELECT *, {_NEWEST_FIRST_SQL} AS rn FROM insurance_feed WHERE SO_SO_BHXH IS NOT NULL),
pairs AS (SELECT {picks}
          FROM (SELECT * FROM ranked WHERE rn = 1) a
          JOIN (SELECT * FROM ranked WHERE rn = 2) b ON a.SO_SO_BHXH = b.SO_SO_BHXH)
""" + "\nUNION ALL\n".join(parts)


MASTER_FIELD_DRIFT_SQL = _drift_sql()
