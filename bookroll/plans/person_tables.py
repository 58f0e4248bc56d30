"""The two person tables and the reports over them.

``masters`` keeps the province code as text; ``masters_partitioned`` keeps it
as a number and is stored with one directory per province. Both start empty and
are changed only by recorded statements (appends of insert batches, deletes and
updates by book number, column additions); see :mod:`bookroll.plans.statements`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookroll.operators.insurance import coverage_by_province_sql
from bookroll.plans.statements import StatementLog
from bookroll.schemas import MASTERS_PARTITIONED_SCHEMA, MASTERS_TABLE_SCHEMA
from bookroll.sources.parquet_io import overwrite_parquet, overwrite_partitioned, read_parquet

MASTERS = "masters"
PARTITIONED = "masters_partitioned"
PROVINCE = "MA_TINH"
EXTRA_COLUMN = "NGHE_NGHIEP"
OUTPUT_COLUMNS = ["SO_SO_BHXH", "HO_TEN", "GIOI_TINH", "MA_TINH", "TUOI", EXTRA_COLUMN]
SCHEMAS = {MASTERS: MASTERS_TABLE_SCHEMA, PARTITIONED: MASTERS_PARTITIONED_SCHEMA}


def person_table(name: str, batches: DataFrame, changes: DataFrame, ops: tuple[str, ...] | None = None) -> StatementLog:
    """The states of one of the tables."""
    return StatementLog(name, SCHEMAS[name], batches, changes, ops=ops)


def store_table(table: StatementLog, location: str) -> DataFrame:
    """Writes the current rows as Parquet to ``location`` and reads them back.

    Each state lies in its own folder, ``upto=<last statement>``. Spark makes files
    visible only when all are written, so a stopped run leaves earlier states as
    they were, and the next run replaces what it left.
    """
    path = f"{location.rstrip('/')}/{table.name}/upto={table.last_snapshot() or 0}"
    if table.name == PARTITIONED:
        overwrite_partitioned(table.rows(), path, PROVINCE)
    else:
        overwrite_parquet(table.rows(), path)
    return read_parquet(table.batches.sparkSession, path, table.schema())


def register_table(spark: SparkSession, namespace: str, table: StatementLog, location: str) -> None:
    """Stores the table and makes it known as ``namespace.name`` to SQL, replacing an earlier state there."""
    store_table(table, location)
    path = f"{location.rstrip('/')}/{table.name}/upto={table.last_snapshot() or 0}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema())
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{table.name}`")
    partitions = f"PARTITIONED BY ({PROVINCE})" if table.name == PARTITIONED else ""
    spark.sql(f"CREATE TABLE `{namespace}`.`{table.name}` ({columns}) USING parquet {partitions} LOCATION '{path}'")
    if partitions:
        spark.sql(f"ALTER TABLE `{namespace}`.`{table.name}` RECOVER PARTITIONS")


def with_extra_column(df: DataFrame) -> DataFrame:
    """The six output columns; the added column is null where it is absent."""
    if EXTRA_COLUMN not in df.columns:
        df = df.withColumn(EXTRA_COLUMN, F.lit(None).cast("string"))
    return df.select(*OUTPUT_COLUMNS)


def current_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of both tables, province code as text, with table_name."""
    parts = []
    for name in (MASTERS, PARTITIONED):
        rows = with_extra_column(tables[name]).withColumn(PROVINCE, F.col(PROVINCE).cast("string"))
        parts.append(rows.select(F.lit(name).alias("table_name"), *OUTPUT_COLUMNS))
    return parts[0].unionByName(parts[1])


def table_list(tables: dict[str, DataFrame]) -> DataFrame:
    """Each table with its columns and its number of rows."""
    parts = []
    for name, rows in tables.items():
        columns = F.array(*(F.lit(f"{f.name} {f.dataType.simpleString()}") for f in rows.schema))
        parts.append(rows.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), columns.alias("columns"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def snapshot_diff(table: StatementLog, older: int, newer: int) -> DataFrame:
    """Rows added and removed between two snapshots, compared as bags.

    A row value held m times before and n times after gives |n - m| rows. Columns
    that ``older`` lacks read null.
    """
    before, after = with_extra_column(table.rows(older)), with_extra_column(table.rows(newer))
    signed = after.withColumn("_d", F.lit(1)).unionByName(before.withColumn("_d", F.lit(-1)))
    net = signed.groupBy(*OUTPUT_COLUMNS).agg(F.sum("_d").alias("_d")).where("_d != 0")
    copies = F.explode(F.sequence(F.lit(1), F.abs("_d")))
    return net.select(F.when(F.col("_d") > 0, "added").otherwise("removed").alias("change"), *OUTPUT_COLUMNS, copies).drop("col")


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Row values stored more than once, with their number of copies."""
    cols = rows.columns
    return (
        rows.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(*cols, "copies")
    )


def sorted_preview(rows: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows by name, code-point order, nulls first."""
    return rows.orderBy(F.col("HO_TEN").asc_nulls_first()).limit(n)


def partition_rows(rows: DataFrame, province: int) -> DataFrame:
    """Stored rows of one province; only that partition's files are read."""
    return rows.where(F.col("MA_TINH") == F.lit(province).cast("bigint"))


def partition_row_counts(rows: DataFrame) -> DataFrame:
    """Rows per province, null included."""
    return rows.groupBy("MA_TINH").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def province_profile(rows: DataFrame) -> DataFrame:
    """Per province: rows, books, sexes and ages.

    Sex counts use the stored code as given ('M', 'F', anything else);
    ages outside 0..120 are counted as implausible and left out of the
    age figures.
    """
    plausible = F.col("TUOI").between(0, 120)
    per_book = rows.groupBy("MA_TINH", "SO_SO_BHXH").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("GIOI_TINH") == "F", 1)).alias("_f"),
        F.count(F.when(F.col("GIOI_TINH") == "M", 1)).alias("_m"),
        F.count(F.when(plausible, 1)).alias("_aged"),
        F.sum(F.when(plausible, F.col("TUOI"))).alias("_age_sum"),
        F.min(F.when(plausible, F.col("TUOI"))).alias("_age_min"),
        F.max(F.when(plausible, F.col("TUOI"))).alias("_age_max"),
        F.count(F.when(F.col("TUOI").isNotNull() & ~plausible, 1)).alias("_odd_age"),
    )
    return per_book.groupBy("MA_TINH").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.col("SO_SO_BHXH")).cast("long").alias("books"),
        F.sum("_f").cast("long").alias("women"),
        F.sum("_m").cast("long").alias("men"),
        (F.sum("_n") - F.sum("_f") - F.sum("_m")).cast("long").alias("other_sex"),
        F.min("_age_min").alias("min_age"),
        F.max("_age_max").alias("max_age"),
        (F.sum("_age_sum") / F.sum("_aged")).alias("mean_age"),
        F.sum("_odd_age").cast("long").alias("implausible_ages"),
    )


# Reference SQL (DuckDB, over views master_batches and master_changes) for the
# rows of a person table after its statements, stated per inserted row: a row
# survives unless a later delete names its key, and each column takes the
# value of the last later update naming its key, else the inserted value.
_VALUE_COLUMNS = ["HO_TEN", "GIOI_TINH", "MA_TINH", "TUOI", EXTRA_COLUMN]


def _sql_integer(expr: str, kind: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({expr}, ' '), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim({expr}, ' ') AS {kind}) END"
    )


def person_rows_sql(table: str, ops: tuple[str, ...] | None = None, upto: str | None = None) -> str:
    """Rows of ``table`` after its statements (optionally only ``ops``, up to a change id)."""
    numeric = table == PARTITIONED
    kinds = {"MA_TINH": "BIGINT" if numeric else None, "TUOI": "INTEGER"}
    op_filter = f" AND op IN ({', '.join(repr(o) for o in ops)})" if ops else ""
    upto_filter = f" AND change_id <= ({upto})" if upto else ""

    def convert(expr: str, col: str) -> str:
        return _sql_integer(expr, kinds[col]) if kinds.get(col) else expr

    picks = []
    for col in _VALUE_COLUMNS:
        inserted = "CAST(NULL AS VARCHAR)" if col == EXTRA_COLUMN else convert(f"i.{col}", col) if col == "MA_TINH" else f"i.{col}"
        picks.append(
            f"CASE WHEN u_{col}.rid IS NOT NULL THEN {convert(f'u_{col}.new_value', col)} ELSE {inserted} END AS {col}"
        )
    joins = "\n".join(
        f"LEFT JOIN latest u_{c} ON u_{c}.rid = i.rid AND u_{c}.column_name = '{c}'" for c in _VALUE_COLUMNS
    )
    return f"""
WITH ch AS (SELECT * FROM master_changes WHERE table_name = '{table}'{op_filter}{upto_filter}),
ins AS (SELECT row_number() OVER () AS rid, c.change_id AS a, b.SO_SO_BHXH, b.HO_TEN, b.GIOI_TINH, b.MA_TINH, b.TUOI
        FROM master_batches b JOIN ch c ON c.op = 'append' AND c.batch_no = b.batch_no),
added AS (SELECT min(change_id) AS added_at FROM ch WHERE op = 'add_column' AND column_name = '{EXTRA_COLUMN}'),
upd AS (SELECT i.rid, u.column_name, u.new_value,
               row_number() OVER (PARTITION BY i.rid, u.column_name ORDER BY u.change_id DESC) AS k
        FROM ins i JOIN ch u ON u.op = 'update' AND u.match_key = i.SO_SO_BHXH AND u.change_id > i.a
        WHERE u.column_name IN ('HO_TEN', 'GIOI_TINH', 'MA_TINH', 'TUOI')
           OR (u.column_name = '{EXTRA_COLUMN}' AND u.change_id > (SELECT added_at FROM added))),
latest AS (SELECT * FROM upd WHERE k = 1)
SELECT i.SO_SO_BHXH, {', '.join(picks)}
FROM ins i
{joins}
WHERE NOT EXISTS (SELECT 1 FROM ch d WHERE d.op = 'delete' AND d.match_key = i.SO_SO_BHXH AND d.change_id > i.a)
"""


def _five(sql: str) -> str:
    return f"SELECT SO_SO_BHXH, HO_TEN, GIOI_TINH, MA_TINH, TUOI FROM ({sql})"


_SIX = "SO_SO_BHXH, HO_TEN, GIOI_TINH, MA_TINH, TUOI, NGHE_NGHIEP"
_FIRST_SCHEMA_CHANGE = (
    f"SELECT coalesce(min(change_id), 9223372036854775807) FROM master_changes "
    f"WHERE table_name = '{MASTERS}' AND op = 'add_column'"
)
_LAST_BEFORE_CHANGE = (
    f"SELECT max(change_id) FROM master_changes WHERE table_name = '{MASTERS}' "
    f"AND op IN ('append', 'delete', 'update') AND change_id < ({_FIRST_SCHEMA_CHANGE})"
)
_SNAPSHOTS = f"master_changes WHERE table_name = '{MASTERS}' AND op IN ('append', 'delete', 'update')"

MASTER_CHANGE_REPLAY_SQL = f"""
SELECT 'masters' AS table_name, {_SIX} FROM ({person_rows_sql(MASTERS)})
UNION ALL
SELECT 'masters_partitioned', SO_SO_BHXH, HO_TEN, GIOI_TINH, CAST(MA_TINH AS VARCHAR), TUOI, NGHE_NGHIEP
FROM ({person_rows_sql(PARTITIONED)})
"""
TABLE_APPEND_SQL = _five(person_rows_sql(MASTERS, ("append",)))
TABLE_DELETE_SQL = _five(person_rows_sql(MASTERS, ("append", "delete")))
TABLE_UPDATE_SQL = f"SELECT {_SIX} FROM ({person_rows_sql(MASTERS, ('append', 'update', 'add_column'))})"
TABLE_ADD_COLUMN_SQL = f"SELECT {_SIX} FROM ({person_rows_sql(MASTERS, ('append', 'add_column'))})"
TABLE_TIME_TRAVEL_SQL = _five(person_rows_sql(MASTERS, upto=_LAST_BEFORE_CHANGE))
PARTITIONED_TABLE_BUILD_SQL = _five(person_rows_sql(PARTITIONED, ("append",)))
PARTITION_FILTER_READ_SQL = f"{_five(person_rows_sql(PARTITIONED))} WHERE MA_TINH = 1"
PARTITION_ROW_COUNTS_SQL = f"SELECT MA_TINH, count(*) AS rows FROM ({person_rows_sql(PARTITIONED)}) GROUP BY MA_TINH"
DUPLICATE_TABLE_ROWS_SQL = (
    f"SELECT {_SIX}, count(*) AS copies FROM ({person_rows_sql(MASTERS)}) GROUP BY ALL HAVING count(*) >= 2"
)
SNAPSHOT_DIFF_SQL = f"""
WITH a AS (SELECT {_SIX}, -1 AS d FROM ({person_rows_sql(MASTERS, upto=f'SELECT min(change_id) FROM {_SNAPSHOTS}')})),
b AS (SELECT {_SIX}, 1 AS d FROM ({person_rows_sql(MASTERS, upto=f'SELECT max(change_id) FROM {_SNAPSHOTS}')})),
net AS (SELECT {_SIX}, sum(d) AS d FROM (SELECT * FROM a UNION ALL SELECT * FROM b) GROUP BY ALL HAVING sum(d) <> 0)
SELECT CASE WHEN d > 0 THEN 'added' ELSE 'removed' END AS change, {_SIX}
FROM net, range(CAST(abs(d) AS BIGINT)) AS copies(n)
"""

PROVINCE_PROFILE_SQL = f"""
SELECT MA_TINH, count(*) AS rows, count(DISTINCT SO_SO_BHXH) AS books,
       count(*) FILTER (WHERE GIOI_TINH = 'F') AS women,
       count(*) FILTER (WHERE GIOI_TINH = 'M') AS men,
       count(*) - count(*) FILTER (WHERE GIOI_TINH = 'F') - count(*) FILTER (WHERE GIOI_TINH = 'M') AS other_sex,
       min(TUOI) FILTER (WHERE TUOI BETWEEN 0 AND 120) AS min_age,
       max(TUOI) FILTER (WHERE TUOI BETWEEN 0 AND 120) AS max_age,
       avg(TUOI) FILTER (WHERE TUOI BETWEEN 0 AND 120) AS mean_age,
       count(*) FILTER (WHERE TUOI IS NOT NULL AND NOT (TUOI BETWEEN 0 AND 120)) AS implausible_ages
FROM ({person_rows_sql(PARTITIONED)})
GROUP BY MA_TINH
"""

COVERAGE_BY_PROVINCE_SQL = coverage_by_province_sql(person_rows_sql(MASTERS))

# Book by book, the row of the last batch that held exactly one for it.
TABLE_MERGE_SQL = """
WITH arrived AS (
    SELECT DISTINCT change_id, SO_SO_BHXH, HO_TEN, GIOI_TINH, MA_TINH, TUOI
    FROM master_changes JOIN master_batches USING (batch_no)
    WHERE op = 'append' AND table_name = 'masters' AND SO_SO_BHXH IS NOT NULL
), accepted AS (
    SELECT * FROM arrived QUALIFY count(*) OVER (PARTITION BY change_id, SO_SO_BHXH) = 1
)
SELECT SO_SO_BHXH, HO_TEN, GIOI_TINH, MA_TINH, TUOI FROM accepted
QUALIFY row_number() OVER (PARTITION BY SO_SO_BHXH ORDER BY change_id DESC) = 1
"""
