"""Reports that SQL states poorly, against plain Python over whole tables and odd rows."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bookroll import jobs
from bookroll.operators import book_groups, buckets, deliveries, payloads, validation
from bookroll.operators.cleanse import cleanse_masters
from bookroll.plans.quarantine import validate_masters
from bookroll.schemas import BUCKET, FEED_SCHEMA, MASTER_SCHEMA
from tests.oracle import bag


def feed_rows(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f.name) for f in FEED_SCHEMA) for r in rows], FEED_SCHEMA)


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


def merged(rows: list[tuple]) -> set[tuple]:
    """Groups by repeated merging of sets."""
    groups: list[tuple[set, set]] = []
    for worker, key in set(rows):
        if worker is None or key is None or key.strip() in ("", "0000000000"):
            continue
        workers, books = {worker}, {key.strip(" ")}
        for group in [g for g in groups if g[0] & workers or g[1] & books]:
            groups.remove(group)
            workers, books = workers | group[0], books | group[1]
        groups.append((workers, books))
    return {(b, min(books), len(books), len(workers)) for workers, books in groups if len(books) > 1 for b in books}


def test_books_of_one_person_are_grouped(spark, data_dir):
    # A chain of twelve books, each sharing a worker with the next, and rows that link nothing.
    chain = [(i // 2, f"book {(i + 1) // 2:02d}") for i in range(24)]
    odd = [(90, "0000000000 "), (0, "0000000000"), (90, "\t"), (91, " x"), (91, "x "), (92, "X"), (92, "X\t"), (None, "X"), (92, None)]
    small = chain + odd + odd
    got = book_groups.book_merge_groups(feed_rows(spark, [{"NLD_ID": w, "SO_SO_BHXH": k} for w, k in small]))
    assert {tuple(r) for r in got.collect()} == merged(small)

    folder = os.path.join(data_dir, "sf0.01")
    whole = [tuple(r) for r in jobs.read_table(spark, folder, "insurance_feed").select("NLD_ID", "SO_SO_BHXH").distinct().collect()]
    found = [tuple(r) for r in jobs.book_merge_groups(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == merged(whole)


def statement(rows: list) -> set[tuple]:
    newest: dict = {}
    for r in rows:
        if r.SO_SO_BHXH is None or r.RAW_RESPONSE is None:
            continue
        version = (r.CREATED_AT is not None, r.CREATED_AT or dt.datetime.min, r.ID is not None, r.ID or 0)
        for number, _, _, month, amount in payloads.entries(r.RAW_RESPONSE) or []:
            if month and amount is not None and re.fullmatch(r"(0[1-9]|1[0-2])/[0-9]{4}", month):
                place = r.SO_SO_BHXH.strip(" "), f"{month[3:]}-{month[:2]}"
                newest[place] = max(newest.get(place, ((False,),)), (version, -number, amount))
    by_book = defaultdict(list)
    for (book, month), (_, _, amount) in sorted(newest.items()):
        by_book[book].append((month, amount))
    found = set()
    for book, months in by_book.items():
        total, before = 0, None
        for month, amount in months:
            number = int(month[:4]) * 12 + int(month[5:])
            total += amount
            found.add((book, month, amount, total, None if before is None else number - before - 1))
            before = number
    return found


def test_contribution_statement(spark, data_dir):
    # Made-up responses: a repeated month, a later correction, a large amount, no proper month.
    rows = [
        {"ID": 1, "SO_SO_BHXH": "A ", "CREATED_AT": at(1), "RAW_RESPONSE": '{"thang": "11/2023", "so_tien": 5, "lich_su": [{"thang": "11/2023", "so_tien": 6}]}'},
        {"ID": 2, "SO_SO_BHXH": "A", "CREATED_AT": at(2), "RAW_RESPONSE": '{"lich_su": [{"thang": "02/2024", "so_tien": 9223372036854775807}]}'},
        {"ID": 3, "SO_SO_BHXH": " A", "RAW_RESPONSE": '{"thang": "02/2024", "so_tien": 1, "lich_su": [{"thang": "03/2024", "so_tien": 9223372036854775807}]}'},
        {"ID": 4, "SO_SO_BHXH": "A", "CREATED_AT": at(3), "RAW_RESPONSE": '{"thang": "13/2024", "so_tien": 1}'},
        {"ID": 5, "SO_SO_BHXH": "B", "CREATED_AT": at(3), "RAW_RESPONSE": "no JSON"},
        {"ID": 6, "CREATED_AT": at(3), "RAW_RESPONSE": '{"thang": "01/2024", "so_tien": 1}'},
    ]
    small = feed_rows(spark, rows + rows)
    got = [tuple(r) for r in payloads.contribution_statement(small).collect()]
    assert sorted(got) == [
        ("A", "2023-11", 5, 5, None),
        ("A", "2024-02", 2**63 - 1, 2**63 + 4, 2),
        ("A", "2024-03", 2**63 - 1, 2**64 + 3, 0),
    ]
    feed = jobs.read_table(spark, os.path.join(data_dir, "sf0.01"), "insurance_feed")
    found = [tuple(r) for r in payloads.contribution_statement(feed).collect()]
    assert len(found) == len(set(found)) and set(found) == statement(feed.collect())


DELIVERED = [
    {"ID": 1, "NLD_ID": 1, "SO_SO_BHXH": "A", "CREATED_AT": at(1)},
    {"ID": 2, "NLD_ID": None, "SO_SO_BHXH": "A", "CREATED_AT": at(3)},
    {"ID": 3, "NLD_ID": 3, "SO_SO_BHXH": " A", "CREATED_AT": at(2)},
    {"ID": 4, "NLD_ID": 4, "SO_SO_BHXH": "A", "CREATED_AT": at(2)},
    {"ID": 5, "NLD_ID": 5, "SO_SO_BHXH": "A", "CREATED_AT": at(4)},
    {"ID": None, "NLD_ID": 6, "SO_SO_BHXH": "B", "CREATED_AT": None},
    {"ID": 7, "NLD_ID": 7, "SO_SO_BHXH": "C", "CREATED_AT": at(1)},
]
#: Delivery 4 brings nothing new.
LISTS = [(1, 2), (2, 3), (2, 4), (3, 5), (4, 2), (4, 99), (4, None), (5, 7)]


def arrived_by(spark, delivery: int | None):
    known = {i for _, i in LISTS}
    early = {i for d, i in LISTS if delivery is not None and d <= delivery}
    return feed_rows(spark, [r for r in DELIVERED if r["ID"] is None or r["ID"] not in known or r["ID"] in early])


def test_bucket_sizes_after_each_delivery(spark):
    listed = spark.createDataFrame(LISTS, "delivery_no long, ID long")
    got = deliveries.bucket_history(feed_rows(spark, DELIVERED * 2), listed).collect()
    expected = []
    for delivery in (None, 1, 2, 3, 4, 5):
        masters = buckets.with_bucket(cleanse_masters(arrived_by(spark, delivery)))
        sizes = masters.groupBy(BUCKET).agg(F.count("*"), F.count_distinct("SO_SO_BHXH"))
        expected += [(delivery, *r) for r in sizes.collect()]
    assert bag(got) == bag(expected)


def test_sizes_after_the_last_delivery_are_the_current_ones(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    history = jobs.bucket_skew_history(spark, folder)
    last = history.agg(F.max("delivery_no")).first()[0]
    current = jobs.bucket_sizes(spark, folder).select(BUCKET, "records", "books")
    assert bag(history.where(F.col("delivery_no") == last).drop("delivery_no").collect()) == bag(current.collect())


def test_implausible_values_are_set_aside(spark, folder):
    def master(**values):
        return tuple(values.get(f.name) for f in MASTER_SCHEMA)

    masters = spark.createDataFrame(
        [
            master(ID=1, SO_SO_BHXH="0123456789", DEN_NGAY="29/02/2024", THANG_BD="12/2024", THANG_TG_BHXH=11, IS_ERRORS=1),
            master(ID=2, SO_SO_BHXH="012345678", DEN_NGAY="29/02/2023", THANG_BD="12/2024\n", THANG_TG_BHXH=12, IS_ERRORS=2, NAM_TG_BHXH=-1),
            master(),
        ],
        MASTER_SCHEMA,
    )
    got = validate_masters(masters, f"{folder}/valid", f"{folder}/bad").collect()
    assert {(r.ID, r.column_name, r.value) for r in got} == {
        (2, "SO_SO_BHXH", "012345678"), (2, "DEN_NGAY", "29/02/2023"), (2, "THANG_BD", "12/2024\n"),
        (2, "THANG_TG_BHXH", "12"), (2, "IS_ERRORS", "2"), (2, "NAM_TG_BHXH", "-1"),
    }
    assert {r.ID for r in spark.read.parquet(f"{folder}/valid").collect()} == {1, None}
    assert [r.ID for r in spark.read.parquet(f"{folder}/bad").collect()] == [2]
    assert validation.INVALID not in spark.read.parquet(f"{folder}/valid").columns


def test_changes_of_deliveries_move_whole_records_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    feed, listed = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("insurance_feed", "delivery_records"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sent = deliveries.delivery_changes(feed, listed)._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    waiting, whole = [sent.initialPlan()], 0
    while waiting:
        node = waiting.pop()
        whole += node.nodeName() == "Exchange" and "RAW_RESPONSE" in node.output().mkString(" ")
        waiting += [node.children().apply(i) for i in range(node.children().size())]
    assert whole == 1
