"""Landed files and the amounts in raw responses."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bookroll.operators.cleanse import cleanse_masters
from bookroll.operators.payloads import entries
from bookroll.plans import quarantine
from tests.oracle import bag


def test_entries_of_responses():
    # Made-up responses.
    good = {"ma_giao_dich": "T1", "ket_qua": 5, "thang": "01/2024", "so_tien": 7, "lich_su": [{"thang": "x\n", "so_tien": 1.0}, 3]}
    assert entries(" " + json.dumps(good) + "\n") == [
        (0, "T1", None, "01/2024", 7),
        (1, "T1", None, "x\n", None),
        (2, "T1", None, None, None),
    ]
    assert entries('{"so_tien": 9223372036854775808, "thang": "\\ud800"}') == [(0, None, None, "�", None)]
    assert entries('{"so_tien": true}') == [(0, None, None, None, None)]
    for text in ("", "[]", "{} x", "{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": 1,}', "﻿{}", '{"a": "\t"}', "[" * 100_000):
        assert entries(text) is None


def test_unreadable_responses_are_quarantined(spark, folder):
    masters = spark.createDataFrame([(1, "A", '{"so_tien": 3}'), (2, "B", "no"), (3, None, None)], "ID long, SO_SO_BHXH string, RAW_RESPONSE string")
    amounts = quarantine.payload_amounts(masters, f"{folder}/q")
    assert [tuple(r) for r in amounts.collect()] == [(1, "A", 0, None, None, None, 3)]
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/q").collect()] == [(2, "B", "no")]
