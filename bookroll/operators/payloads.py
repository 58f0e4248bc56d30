"""Amounts that source systems report in the raw responses of master records.

A response is a JSON object with a transaction, a result and, optionally, a list
of earlier months. The object itself and each element of the list is an entry
with a month and an amount.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookroll.functions.identifiers import trim_spaces
from bookroll.operators.validation import MONTH
from bookroll.schemas import KEY, RECORD_ID, VERSION_TIME

RESPONSE = "RAW_RESPONSE"
HISTORY = "lich_su"
AMOUNT_COLUMNS = [RECORD_ID, KEY, "entry_no", "ma_giao_dich", "ket_qua", "thang", "so_tien"]


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _integer(digits: str) -> int | None:
    """A JSON integer; null where it needs more than 64 bits."""
    value = int(digits) if len(digits) <= 20 else None
    return value if value is not None and -(2**63) <= value < 2**63 else None


def _text(value: object) -> str | None:
    """A JSON string; halves of a surrogate pair, which are no characters, are replaced."""
    if not isinstance(value, str):
        return None
    return value.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def entries(response: str) -> list[tuple] | None:
    """Number, transaction, result, month and amount of each entry; ``None`` if it is no JSON object."""
    try:
        found = json.loads(response, parse_int=_integer, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, dict):
        return None
    earlier = found.get(HISTORY)
    shared = _text(found.get("ma_giao_dich")), _text(found.get("ket_qua"))
    rows = []
    for number, entry in enumerate([found, *(earlier if isinstance(earlier, list) else [])]):
        entry = entry if isinstance(entry, dict) else {}
        amount = entry.get("so_tien")
        rows.append((number, *shared, _text(entry.get("thang")), amount if type(amount) is int else None))
    return rows


def unpacked_responses(records: DataFrame, carried: tuple[str, ...] = (RECORD_ID, KEY)) -> DataFrame:
    """One row per entry of each record's response, with the record's ``carried`` columns.

    A response that is no JSON object gives one row without ``entry_no`` that
    holds its text in ``RAW_RESPONSE``, which is null elsewhere. A null response
    gives no row.
    """
    text = pa.string()
    entry = [pa.field(n, t) for n, t in zip([*AMOUNT_COLUMNS[2:], RESPONSE], [pa.int32(), text, text, text, pa.int64(), text])]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = pa.schema([*list(batch.schema)[:-1], *entry])
            rows = []
            for *record, response in zip(*(column.to_pylist() for column in batch.columns)):
                found = entries(response)
                if found is None:
                    rows.append((*record, None, None, None, None, None, response))
                else:
                    rows += [(*record, *values, None) for values in found]
            columns = zip(*rows) if rows else [[]] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    given = records.where(f"{RESPONSE} is not null").select(*carried, RESPONSE)
    kept = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in given.schema[:-1])
    return given.mapInArrow(unpack, f"{kept}, entry_no int, ma_giao_dich string, ket_qua string, thang string, so_tien long, {RESPONSE} string")


def contribution_statement(feed: DataFrame) -> DataFrame:
    """Amount, running total and missing months per trimmed book and month reported.

    Every version's response counts. Where several name the same month, the newest
    version's first entry for it is taken. Entries without a proper month (MM/YYYY)
    or amount are left out.
    """
    versions = feed.where(F.col(KEY).isNotNull()).select(
        trim_spaces(KEY).alias(KEY), F.unix_micros(VERSION_TIME).alias("time"), RECORD_ID, RESPONSE
    )
    reported = unpacked_responses(versions, (KEY, "time", RECORD_ID)).where(F.col("thang").rlike(MONTH) & F.col("so_tien").isNotNull())
    month = F.concat_ws("-", F.substring("thang", 4, 4), F.substring("thang", 1, 2)).alias("month")
    newest = F.max(F.struct("time", RECORD_ID, -F.col("entry_no"), "so_tien")).alias("newest")
    months = reported.groupBy(KEY, month).agg(newest).select(KEY, "month", "newest.so_tien")
    by_month = Window.partitionBy(KEY).orderBy("month")
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    return months.select(
        KEY,
        "month",
        "so_tien",
        F.sum(F.col("so_tien").cast("decimal(28,0)")).over(by_month).cast("decimal(38,0)").alias("total"),
        (number - F.lag(number).over(by_month) - 1).alias("gap_months"),
    )
