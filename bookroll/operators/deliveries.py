"""Deliveries: checks of their lists against the feed, and what each changed in the masters.

A record arrives with the first delivery that lists its id. Records whose id is null
or listed nowhere came before all deliveries, in an initial load without number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookroll.functions.identifiers import hash_bucket, trim_spaces
from bookroll.operators.cleanse import CLEANSE_AUDIT_SQL, cleanse_audit, trim_identifiers
from bookroll.operators.versions import latest_per_key
from bookroll.schemas import BUCKET, BUCKET_COUNT, FEED_COLUMNS, KEY, RECORD_ID, VERSION_TIME, WORKER

DELIVERY = "delivery_no"
#: What orders the versions of a book.
VERSION = [VERSION_TIME, RECORD_ID, WORKER]
OUTCOMES = ["kept", "superseded", "missing_worker", "null_key"]
LISTED = ["listed", "no_id", "resent", "missing", "arrived"]


def first_deliveries(listed: DataFrame) -> DataFrame:
    """Each listed record id with the first delivery that lists it."""
    return listed.where(F.col(RECORD_ID).isNotNull()).groupBy(RECORD_ID).agg(F.min(DELIVERY).alias(DELIVERY))


def delivery_load_audit(listed: DataFrame, feed: DataFrame) -> DataFrame:
    """Per delivery: what arrived, was sent again or is missing, and what the cleanse did with it.

    A record id belongs to the first delivery that lists it; later mentions are
    resent. Feed rows whose id is null or listed nowhere are counted in a row
    without a delivery.
    """
    lists = listed.groupBy(DELIVERY).agg(F.count("*").alias("listed"), F.count_if(F.col(RECORD_ID).isNull()).alias("no_id"))
    arrivals = (
        cleanse_audit(feed)
        .groupBy(RECORD_ID)
        .agg(F.count("*").alias("feed_rows"), *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    )
    found = (
        first_deliveries(listed).join(arrivals, RECORD_ID, "full")
        .groupBy(DELIVERY)
        .agg(
            F.count_if(F.col(DELIVERY).isNotNull() & F.col("feed_rows").isNull()).alias("missing"),
            F.count_if(F.col(DELIVERY).isNotNull() & F.col("feed_rows").isNotNull()).alias("arrived"),
            *[F.sum(c).alias(c) for c in ("feed_rows", *OUTCOMES)],
        )
    )
    both = lists.unionByName(found, allowMissingColumns=True)
    sums = both.groupBy(DELIVERY).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in both.columns if c != DELIVERY])
    resent = F.col("listed") - F.col("no_id") - F.col("missing") - F.col("arrived")
    return sums.withColumn("resent", resent).select(DELIVERY, *LISTED, "feed_rows", *OUTCOMES)


DELIVERY_LOAD_AUDIT_SQL = f"""
WITH audit AS ({CLEANSE_AUDIT_SQL}),
marked AS (
  SELECT delivery_no, ID, row_number() OVER (PARTITION BY ID ORDER BY delivery_no, record_no) AS mention,
         ID IN (SELECT ID FROM insurance_feed WHERE ID IS NOT NULL) AS present
  FROM delivery_records),
lists AS (
  SELECT delivery_no, count(*) AS listed, count(*) FILTER (ID IS NULL) AS no_id,
         count(*) FILTER (ID IS NOT NULL AND mention > 1) AS resent,
         count(*) FILTER (ID IS NOT NULL AND mention = 1 AND NOT present) AS missing,
         count(*) FILTER (ID IS NOT NULL AND mention = 1 AND present) AS arrived
  FROM marked GROUP BY delivery_no),
rows AS (
  SELECT m.delivery_no, count(*) AS feed_rows,
         {', '.join(f"count(*) FILTER (outcome = '{o}') AS {o}" for o in OUTCOMES)}
  FROM audit a LEFT JOIN marked m ON m.ID = a.ID AND m.mention = 1 GROUP BY m.delivery_no)
SELECT coalesce(l.delivery_no, r.delivery_no) AS delivery_no,
       {', '.join(f'coalesce({c}, 0) AS {c}' for c in [*LISTED, 'feed_rows', *OUTCOMES])}
FROM lists l FULL JOIN rows r ON l.delivery_no = r.delivery_no
"""


def withdrawn_records(listed: DataFrame, withdrawn: list[int]) -> DataFrame:
    """The record ids that only ``withdrawn`` deliveries list."""
    only = listed.where(F.col(RECORD_ID).isNotNull()).groupBy(RECORD_ID).agg(F.every(F.col(DELIVERY).isin(withdrawn)).alias("only"))
    return only.where("only").select(RECORD_ID)


def changed_versions(feed: DataFrame, listed: DataFrame) -> DataFrame:
    """``delivery_no``, stored ``SO_SO_BHXH`` and ``change`` of each change, and which version made it.

    The version is told by ``CREATED_AT``, ``ID`` and ``NLD_ID``. Only the newest
    version that a delivery brings of a book is compared, so a book has at most as
    many rows to order as there are deliveries.
    """
    rows = feed.select(KEY, *VERSION).where(F.col(KEY).isNotNull()).join(first_deliveries(listed), RECORD_ID, "left")
    steps = Window.partitionBy(KEY).orderBy(F.col(DELIVERY).asc_nulls_first())
    version = F.struct(VERSION_TIME, RECORD_ID)
    newest = latest_per_key(rows, [KEY, DELIVERY]).withColumn(
        "earlier", F.max(version).over(steps.rowsBetween(Window.unboundedPreceding, -1))
    )
    leading = newest.where(F.col("earlier").isNull() | (F.col("earlier") < version))
    after = F.col(WORKER).isNotNull()
    before = F.coalesce(F.lag(after).over(steps), F.lit(False))
    change = F.when(after & before, "replaced").when(after, "added").when(before, "removed")
    return leading.select(DELIVERY, KEY, change.alias("change"), *VERSION).where("change is not null")


def _version_name() -> Column:
    """Text that is equal for equal versions of a book, never null."""
    parts = [F.unix_micros(VERSION_TIME), F.col(RECORD_ID), F.col(WORKER)]
    return F.concat_ws(",", *[F.coalesce(part.cast("string"), F.lit("none")) for part in parts])


def delivery_changes(feed: DataFrame, listed: DataFrame) -> DataFrame:
    """What each delivery changed in the master records, the initial load first.

    One row per delivery and stored book number (``book_key``) whose master record
    was ``added``, ``removed`` (its newest version lacks a worker id) or
    ``replaced``. The feed columns hold the master record after the delivery.
    Applied in order, the changes up to a delivery give the masters of all rows
    that had arrived by then.

    Versions are compared by their few ordering columns; whole records are looked up
    for the changes alone, so they move between tasks once.
    """
    changes = changed_versions(feed, listed).select(DELIVERY, F.col(KEY).alias("book_key"), "change", _version_name().alias("version"))
    records = feed.select(*FEED_COLUMNS).where(F.col(KEY).isNotNull()).withColumns({"book_key": F.col(KEY), "version": _version_name()})
    # A record that the feed repeats is found several times.
    found = trim_identifiers(records.join(changes, ["book_key", "version"]).dropDuplicates(["book_key", "version"]))
    return found.select(DELIVERY, "book_key", "change", *[F.when(F.col("change") != "removed", F.col(c)).alias(c) for c in FEED_COLUMNS])


DELIVERY_CHANGES_SQL = f"""
WITH arrived AS (
  SELECT f.*, d.delivery_no FROM insurance_feed f
  LEFT JOIN (SELECT ID, min(delivery_no) AS delivery_no FROM delivery_records GROUP BY ID) d ON d.ID = f.ID
  WHERE SO_SO_BHXH IS NOT NULL),
steps AS (
  SELECT step, row_number() OVER (ORDER BY step NULLS FIRST) AS place
  FROM (SELECT NULL::BIGINT AS step UNION SELECT DISTINCT delivery_no FROM delivery_records)),
newest AS (
  SELECT * FROM steps JOIN arrived ON delivery_no IS NULL OR delivery_no <= step
  QUALIFY row_number() OVER (PARTITION BY place, SO_SO_BHXH ORDER BY CREATED_AT DESC NULLS LAST, ID DESC NULLS LAST, NLD_ID DESC NULLS LAST) = 1),
masters AS (SELECT * FROM newest WHERE NLD_ID IS NOT NULL),
pairs AS (
  SELECT coalesce(a.place, b.place + 1) AS nth, coalesce(a.SO_SO_BHXH, b.SO_SO_BHXH) AS book_key,
         CASE WHEN b.place IS NULL THEN 'added' WHEN a.place IS NULL THEN 'removed' ELSE 'replaced' END AS change,
         {', '.join(f"trim(a.{c}, ' ') AS {c}" if c == KEY else f"a.{c}::VARCHAR AS {c}" if c == WORKER else f"a.{c}" for c in FEED_COLUMNS)}
  FROM masters a FULL JOIN masters b ON a.place = b.place + 1 AND a.SO_SO_BHXH = b.SO_SO_BHXH
  WHERE a.place IS NULL OR b.place IS NULL OR a.ID IS DISTINCT FROM b.ID)
SELECT step AS delivery_no, pairs.* EXCLUDE (nth) FROM pairs JOIN steps ON place = nth
"""


def bucket_history(feed: DataFrame, listed: DataFrame) -> DataFrame:
    """Master records and distinct trimmed books in each bucket after each delivery.

    Sizes are running totals of what the deliveries changed. Buckets that hold
    nothing are left out.
    """
    effect = F.when(F.col("change") == "added", 1).when(F.col("change") == "removed", -1)
    changes = changed_versions(feed, listed).select(DELIVERY, trim_spaces(KEY).alias(KEY), effect.alias("records"))
    in_order = F.col(DELIVERY).asc_nulls_first()
    # Several stored book numbers may be one book once trimmed.
    held = F.sum("records").over(Window.partitionBy(KEY).orderBy(in_order))
    books = (held > 0).cast("int") - (held > F.col("records")).cast("int")
    per_book = changes.where("records is not null").groupBy(KEY, DELIVERY).agg(F.sum("records").alias("records"))
    moved = (
        per_book.select(hash_bucket(KEY).alias(BUCKET), DELIVERY, "records", books.alias("books"))
        .groupBy(BUCKET, F.col(DELIVERY).alias("moved_by"))
        .agg(F.sum("records").alias("records"), F.sum("books").alias("books"))
    )
    deliveries = listed.select(DELIVERY).union(listed.sparkSession.range(1).select(F.lit(None).cast("long"))).distinct()
    steps = deliveries.select(DELIVERY, F.explode(F.sequence(F.lit(0), F.lit(BUCKET_COUNT - 1))).alias("bucket"))
    sizes = Window.partitionBy("bucket").orderBy(in_order)
    return (
        steps.join(moved, (F.col("bucket") == F.col(BUCKET)) & F.col(DELIVERY).eqNullSafe(F.col("moved_by")), "left")
        .select(DELIVERY, F.col("bucket").alias(BUCKET), *[F.sum(c).over(sizes).alias(c) for c in ("records", "books")])
        .where("records > 0")
    )
