"""Plausibility of the values of master records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookroll.operators.cleanse import CLEANSE_MASTERS_SQL
from bookroll.schemas import KEY, MASTER_SCHEMA, RECORD_ID

BOOK_LENGTH = 10
MONTH = r"\A(0[1-9]|1[0-2])/[0-9]{4}\z"
DATE = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
DATE_COLUMN = "DEN_NGAY"
FLAGS = ("IS_ERRORS", "NGHI_VIEC", "IS_CONTINUE", "TRUY_DONG")
INVALID = "invalid_values"


def is_date(text: str) -> Column:
    """True for an existing day written as DD/MM/YYYY."""
    iso = F.regexp_replace(text, DATE, "$3-$2-$1")
    return F.col(text).rlike(DATE) & iso.try_cast("date").isNotNull()


def _plausible(name: str, kind: T.DataType) -> Column | None:
    """The condition that a value of this column meets; ``None`` if it is not checked."""
    value = F.col(name)
    if name == KEY:
        return F.length(value) == BOOK_LENGTH
    if name == DATE_COLUMN:
        return is_date(name)
    if name in FLAGS:
        return value.isin(0, 1)
    if isinstance(kind, T.StringType) and "THANG" in name:
        return value.rlike(MONTH)
    if isinstance(kind, T.IntegerType) and (name.startswith("NAM_") or name == "SO_THANG_LT"):
        return value >= 0
    if isinstance(kind, T.IntegerType) and name.startswith("THANG_"):
        return value.between(0, 11)
    if name.startswith("DD_TY_LE_"):
        return value.between(0, 1)
    return None


def with_invalid_values(masters: DataFrame) -> DataFrame:
    """``masters`` with ``invalid_values``: name and text of each implausible value.

    Checked are the length of book numbers, months (MM/YYYY), the date, flags (0 or
    1), years and months counted, and ratios (0 to 1). Null is never invalid.
    """
    checks = [(field.name, _plausible(field.name, field.dataType)) for field in MASTER_SCHEMA]
    failed = [
        F.when(F.col(name).isNotNull() & ~plausible, F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value")))
        for name, plausible in checks
        if plausible is not None
    ]
    return masters.withColumn(INVALID, F.filter(F.array(*failed), lambda value: value.isNotNull()))


def listed_values(checked: DataFrame) -> DataFrame:
    """One row per record and implausible value."""
    return checked.select(RECORD_ID, KEY, F.inline(INVALID))


MASTER_VALIDATION_SQL = f"""
WITH typed AS ({CLEANSE_MASTERS_SQL}),
texts AS (UNPIVOT (SELECT ID, SO_SO_BHXH AS book, SO_SO_BHXH, DEN_NGAY, COLUMNS('^(THANG_(BD|KT)(_LT)?|TU_THANG_DVI|DEN_THANG_.*|DD_THANG_.*)$') FROM typed)
          ON COLUMNS(* EXCLUDE (ID, book)) INTO NAME column_name VALUE value),
numbers AS (UNPIVOT (SELECT ID, SO_SO_BHXH AS book, IS_ERRORS, NGHI_VIEC, IS_CONTINUE, TRUY_DONG, SO_THANG_LT, COLUMNS('^(NAM_.*|THANG_(TG|NO)_.*)$') FROM typed)
            ON COLUMNS(* EXCLUDE (ID, book)) INTO NAME column_name VALUE value),
ratios AS (UNPIVOT (SELECT ID, SO_SO_BHXH AS book, COLUMNS('^DD_TY_LE_.*$') FROM typed)
           ON COLUMNS(* EXCLUDE (ID, book)) INTO NAME column_name VALUE value)
SELECT ID, book AS SO_SO_BHXH, column_name, value FROM texts
WHERE CASE column_name
  WHEN 'SO_SO_BHXH' THEN length(value) <> 10
  WHEN 'DEN_NGAY' THEN NOT regexp_full_match(value, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') OR try_strptime(value, '%d/%m/%Y') IS NULL
  ELSE NOT regexp_full_match(value, '(0[1-9]|1[0-2])/[0-9]{{4}}') END
UNION ALL
SELECT ID, book, column_name, value::VARCHAR FROM numbers
WHERE CASE WHEN column_name IN ('IS_ERRORS', 'NGHI_VIEC', 'IS_CONTINUE', 'TRUY_DONG') THEN value NOT IN (0, 1)
  WHEN column_name LIKE 'THANG%' THEN value NOT BETWEEN 0 AND 11 ELSE value < 0 END
UNION ALL
SELECT ID, book, column_name, value::VARCHAR FROM ratios WHERE value NOT BETWEEN 0 AND 1
"""
