"""Comparing a Spark result with reference SQL run in DuckDB, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def canonical(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value else "nan"
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if isinstance(value, bool):
        return bool(value)
    return value


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def bag(rows) -> Counter:
    return Counter(tuple(canonical(v) for v in row) for row in rows)


def compare(df: DataFrame, sql: str, folder: str, columns: list[str] | None = None) -> tuple[bool, str]:
    """Same columns (by name, in order) and the same bag of rows.

    With ``columns``, only those columns are compared (for results where
    rows tied in the ordering may legitimately differ elsewhere).
    """
    con = duck(folder)
    rel = con.sql(sql)
    names = list(rel.columns)
    if names != df.columns:
        return False, f"columns differ: spark {df.columns} vs sql {names}"
    if columns:
        df = df.select(*columns)
        rel = rel.select(*columns)
    got_rows = df.collect()
    want_rows = rel.fetchall()
    got, want = bag(got_rows), bag(want_rows)
    if got == want:
        return True, f"{len(got_rows)} rows match"
    extra = list((got - want).elements())[:3]
    missing = list((want - got).elements())[:3]
    return False, f"rows differ: spark {len(got_rows)} sql {len(want_rows)}; extra {extra}; missing {missing}"
