"""Reports on insurance cover and contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookroll.functions.identifiers import integer_from_text, trim_spaces
from bookroll.operators.cleanse import CLEANSE_MASTERS_SQL, LATEST_VALID_PER_KEY_SQL, cleanse_masters, latest_valid_per_key
from bookroll.schemas import KEY, RECORD_ID, VERSION_TIME
from bookroll.session import written

UNIT = "DD_MA_DON_VI"
STATUSES = {kind: f"TT_TG_{kind}" for kind in ("BHXH", "BHYT", "BHTN")}
ARREARS = {kind: f"DD_TY_LE_NO_{kind}" for kind in ("BHXH", "BHYT", "BHTN", "TNLD")}


def participation_periods(feed: DataFrame) -> DataFrame:
    """Periods of unchanged participation status per trimmed book and kind of insurance.

    Versions without book or time are left out; of a book's versions with one
    time, the one with the highest record id counts. A null status is a status
    like any other, and a book's last period has no end.

    Neighbouring versions are compared within each day. Between days, one row a
    day carries the last status forwards and the next period's start backwards,
    so the versions of a very frequent book are spread over many tasks.
    """
    versions = (
        feed.where(F.col(KEY).isNotNull() & F.col(VERSION_TIME).isNotNull())
        .groupBy(trim_spaces(KEY).alias(KEY), VERSION_TIME)
        .agg(F.max(F.struct(RECORD_ID, *STATUSES.values())).alias("v"))
    )
    kinds = F.array(*[F.struct(F.lit(kind).alias("insurance"), F.col(f"v.{c}").alias("status")) for kind, c in STATUSES.items()])
    rows = versions.select(KEY, F.col(VERSION_TIME).alias("valid_from"), F.to_date(VERSION_TIME).alias("day"), F.inline(kinds))

    series = [KEY, "insurance"]
    in_day = Window.partitionBy(*series, "day").orderBy("valid_from")
    by_day = Window.partitionBy(*series).orderBy("day")
    status = F.struct("status")  # unlike the status itself, never null
    carried = (
        rows.groupBy(*series, "day")
        .agg(F.max_by(status, "valid_from").alias("last"))
        .select(*series, "day", F.lag("last").over(by_day).alias("carried"))
    )
    before = F.coalesce("before", "carried")
    starts = (
        rows.withColumn("before", F.lag(status).over(in_day))
        .join(carried, [*series, "day"])
        .where(before.isNull() | ~before["status"].eqNullSafe(F.col("status")))
        .select(*series, "day", "status", "valid_from")
    )
    later = (
        starts.groupBy(*series, "day")
        .agg(F.min("valid_from").alias("first"))
        .select(*series, "day", F.lead("first").over(by_day).alias("later"))
    )
    ended = starts.withColumn("next", F.lead("valid_from").over(in_day)).join(later, [*series, "day"])
    return ended.select(*series, "status", "valid_from", F.coalesce("next", "later").alias("valid_to"))


PARTICIPATION_PERIODS_SQL = f"""
WITH versions AS (
  SELECT *, trim(SO_SO_BHXH, ' ') AS book FROM insurance_feed
  WHERE SO_SO_BHXH IS NOT NULL AND CREATED_AT IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY book, CREATED_AT ORDER BY ID DESC NULLS LAST, {', '.join(f'{c} DESC NULLS LAST' for c in STATUSES.values())}) = 1),
statuses AS ({' UNION ALL '.join(f"SELECT book, '{k}' AS insurance, {c} AS status, CREATED_AT AS t FROM versions" for k, c in STATUSES.items())}),
starts AS (
  SELECT * FROM statuses
  WINDOW w AS (PARTITION BY book, insurance ORDER BY t)
  QUALIFY row_number() OVER w = 1 OR lag(status) OVER w IS DISTINCT FROM status)
SELECT book AS SO_SO_BHXH, insurance, status, t AS valid_from,
       lead(t) OVER (PARTITION BY book, insurance ORDER BY t) AS valid_to
FROM starts
"""


def participation_by_month(feed: DataFrame) -> DataFrame:
    """Books per kind of insurance and status at each month's end (UTC), with those gained and lost.

    A book counts from the month of its first version with a time. A status is listed
    for months at whose end, or at the end of the month before, a book has it.

    Books are reduced to one row for each month in which they may have changed, and
    these to counts, before any month is filled in.
    """
    series, states = [KEY, "insurance"], ["insurance", "status"]
    month = F.trunc(F.to_utc_timestamp("valid_from", F.current_timezone()), "month").alias("month")
    ends = participation_periods(feed).groupBy(*series, month).agg(F.max_by(F.struct("status"), "valid_from").alias("now"))
    moves = ends.withColumn("before", F.lag("now").over(Window.partitionBy(*series).orderBy("month")))
    changed = (F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("now"))).cast("int")
    gained = F.struct(F.col("now.status").alias("status"), changed.alias("gained"), F.lit(0).alias("lost"))
    lost = F.when(F.col("before").isNotNull(), F.struct(F.col("before.status").alias("status"), F.lit(0).alias("gained"), changed.alias("lost")))
    each = moves.select("month", "insurance", F.inline(F.array_compact(F.array(gained, lost))))
    counts = written(each.groupBy("month", *states).agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost")), "participation-changes")

    by_month = Window.partitionBy(*states).orderBy("month")
    last = counts.agg(F.max("month").alias("last"))
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), "last")
    spans = counts.join(F.broadcast(last)).select("*", F.sum(F.col("gained") - F.col("lost")).over(by_month).alias("books"), until.alias("until"))
    filled = spans.withColumn("at", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))))
    here = F.col("at") == F.col("month")
    counted = filled.select(
        F.date_format("at", "yyyy-MM").alias("month"),
        *states,
        "books",
        *[F.when(here, F.col(c)).otherwise(0).alias(c) for c in ("gained", "lost")],
    )
    return counted.where("books > 0 or lost > 0")


PARTICIPATION_BY_MONTH_SQL = f"""
WITH periods AS ({PARTICIPATION_PERIODS_SQL}),
months AS (SELECT unnest(generate_series(min(date_trunc('month', valid_from)), max(date_trunc('month', valid_from)), INTERVAL 1 MONTH)) AS month FROM periods),
held AS (
  SELECT month, insurance, SO_SO_BHXH AS book, status FROM months JOIN periods ON date_trunc('month', valid_from) <= month
  QUALIFY row_number() OVER (PARTITION BY month, insurance, book ORDER BY valid_from DESC) = 1),
pairs AS (
  SELECT n.*, b.book IS NULL AS is_new, b.status AS before, n.status IS DISTINCT FROM b.status AS differs
  FROM held n LEFT JOIN held b ON b.month + INTERVAL 1 MONTH = n.month AND b.book = n.book AND b.insurance = n.insurance),
counted AS (
  SELECT month, insurance, status, 1 AS books, (is_new OR differs)::INT AS gained, 0 AS lost FROM pairs
  UNION ALL SELECT month, insurance, before, 0, 0, 1 FROM pairs WHERE NOT is_new AND differs)
SELECT strftime(month, '%Y-%m') AS month, insurance, status,
       sum(books)::BIGINT AS books, sum(gained)::BIGINT AS gained, sum(lost)::BIGINT AS lost
FROM counted GROUP BY ALL
"""


def employer_arrears(feed: DataFrame) -> DataFrame:
    """Arrears ratios per employer unit and kind of insurance over the master records.

    Records without a unit form a unit of their own. Mean and highest ratio are
    null where a unit has no ratio of that kind.
    """
    figures = [
        figure
        for kind, ratio in ARREARS.items()
        for figure in (
            F.count_if(F.col(ratio) > 0).alias(f"in_arrears_{kind}"),
            F.try_divide(F.sum(ratio).cast("double"), F.count(ratio)).alias(f"mean_{kind}"),
            F.max(ratio).alias(f"max_{kind}"),
        )
    ]
    units = cleanse_masters(feed).groupBy(UNIT).agg(F.count("*").alias("records"), *figures)
    kinds = F.array(
        *[
            F.struct(
                F.lit(kind).alias("insurance"),
                F.col("records"),
                F.col(f"in_arrears_{kind}").alias("in_arrears"),
                F.col(f"mean_{kind}").alias("mean_ratio"),
                F.col(f"max_{kind}").alias("max_ratio"),
            )
            for kind in ARREARS
        ]
    )
    return units.select(UNIT, F.inline(kinds))


EMPLOYER_ARREARS_SQL = " UNION ALL ".join(
    f"""SELECT {UNIT}, '{kind}' AS insurance, count(*) AS records, count(*) FILTER ({ratio} > 0) AS in_arrears,
       CAST(sum({ratio}) AS DOUBLE) / count({ratio}) AS mean_ratio, max({ratio}) AS max_ratio
FROM ({CLEANSE_MASTERS_SQL}) GROUP BY {UNIT}"""
    for kind, ratio in ARREARS.items()
)


def coverage_by_province(persons: DataFrame, feed: DataFrame) -> DataFrame:
    """Registered persons per province and social-insurance status.

    A person is a trimmed book number; their record is the book's newest valid
    one. Persons without a record are counted too, and a book registered in two
    provinces counts in both.
    """
    registered = (
        persons.where(F.col(KEY).isNotNull())
        .select(trim_spaces(KEY).alias(KEY), integer_from_text("MA_TINH").alias("MA_TINH"))
        .distinct()
    )
    records = latest_valid_per_key(feed).select(KEY, STATUSES["BHXH"], F.lit(True).alias("found"))
    return (
        registered.join(records, KEY, "left")
        .groupBy("MA_TINH", F.col("found").isNotNull().alias("has_record"), STATUSES["BHXH"])
        .agg(F.count("*").alias("persons"))
    )


def coverage_by_province_sql(persons: str) -> str:
    """Reference SQL of the coverage report over the rows of the query ``persons``."""
    return f"""
SELECT TRY_CAST(CASE WHEN regexp_full_match(trim(p.MA_TINH, ' '), '[+-]?[0-9]+') THEN trim(p.MA_TINH, ' ') END AS BIGINT) AS MA_TINH,
       r.SO_SO_BHXH IS NOT NULL AS has_record, r.TT_TG_BHXH, count(DISTINCT trim(p.SO_SO_BHXH, ' ')) AS persons
FROM ({persons}) p LEFT JOIN ({LATEST_VALID_PER_KEY_SQL}) r ON r.SO_SO_BHXH = trim(p.SO_SO_BHXH, ' ')
WHERE p.SO_SO_BHXH IS NOT NULL
GROUP BY ALL
"""
