from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bookroll.plans import person_tables
from bookroll.plans.statements import UnknownSnapshot, merge_batches
from bookroll.schemas import MASTERS_TABLE_SCHEMA
from tests import person_model
from tests.conftest import plan_text

# Made up for these tests: one key begins two others, provinces differ in size,
# and names repeat, are missing or very long.
FIRST = [
    ("777", "same name", "F", "48", 61),
    ("81", "same name", "M", "79", None),
    ("82", None, None, "48", 0),
    ("83", "long " * 60, "M", "01", 18),
    ("84", "Ánh", "F", "92", 44),
]
SECOND = [("7770", "longer key", "M", "48", 33), ("7771", "longer key", "F", "92", 33)]
BATCH_SCHEMA = "batch_no bigint, SO_SO_BHXH string, HO_TEN string, GIOI_TINH string, MA_TINH string, TUOI int"
CHANGE_SCHEMA = "change_id bigint, table_name string, op string, batch_no bigint, match_key string, column_name string, new_value string"


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _table(spark, changes, name="masters", batches=(FIRST, SECOND)):
    rows = [(n, *row) for n, batch in enumerate(batches, 1) for row in batch]
    log = [(i, name, *(*change, None, None, None, None)[:5]) for i, change in enumerate(changes, 1)]
    return person_tables.person_table(name, spark.createDataFrame(rows, BATCH_SCHEMA), spark.createDataFrame(log, CHANGE_SCHEMA))


def _against_model(table, batches, changes, snapshots=3):
    rows, history, columns = person_model.replay(batches, changes, table.name)
    assert _bag(table.rows().select(*columns)) == person_model.bag(rows, columns)
    found = sorted((r.snapshot_id, r.operation, r.added_rows, r.removed_rows, r.total_rows) for r in table.history().collect())
    assert found == sorted(history)
    for snapshot, *_ in history[:: max(1, len(history) // snapshots)] if snapshots else []:
        then, _, columns = person_model.replay(batches, [c for c in changes if c["change_id"] <= snapshot], table.name)
        assert _bag(table.rows(snapshot).select(*columns)) == person_model.bag(then, columns)


def test_a_tables_life(spark):
    table = _table(
        spark,
        [
            ("append", 1), ("append", 2), ("delete", None, "777"), ("update", None, "81", "HO_TEN", "renamed"),
            ("add_column", None, None, "NGHE_NGHIEP", "string"), ("delete", None, "nobody"),
        ],
    )
    assert [table.rows(i).count() for i in (1, 2, 3, 4, 6)] == [5, 7, 6, 6, 6]
    assert _bag(table.rows(1)) == Counter(FIRST)
    assert table.rows(4).columns == MASTERS_TABLE_SCHEMA.names and table.rows().columns[-1] == "NGHE_NGHIEP"
    assert {r.HO_TEN for r in table.rows().where("SO_SO_BHXH = '81'").collect()} == {"renamed"}
    history = table.history().orderBy("snapshot_id").collect()
    assert [(r.operation, r.added_rows, r.removed_rows, r.total_rows) for r in history] == [
        ("append", 5, 0, 5), ("append", 2, 0, 7), ("delete", 0, 1, 6), ("overwrite", 1, 1, 6), ("delete", 0, 0, 6),
    ]
    assert [r.committed_at for r in history] == sorted({r.committed_at for r in history})
    assert (table.first_snapshot(), table.last_before_new_column(), table.last_snapshot()) == (1, 4, 6)
    for unknown in (5, 99):
        with pytest.raises(UnknownSnapshot):
            table.rows(unknown)


@pytest.mark.parametrize("name", ["masters", "masters_partitioned"])
def test_recorded_statements_match_a_model_that_applies_them_in_turn(spark, data_dir, name):
    batches, changes = (spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{t}.parquet")) for t in ("master_batches", "master_changes"))
    table = person_tables.person_table(name, batches, changes)
    _against_model(table, [r.asDict() for r in batches.collect()], [r.asDict() for r in changes.collect()])


@pytest.mark.parametrize("seed", [7, 8, 9])
def test_random_statements_match_the_model(spark, seed):
    rnd = random.Random(seed)
    keys = ["K1", "K2", " K1", "K3", None]
    batches = [
        (b, rnd.choice(keys), rnd.choice(["An", "Binh", None]), "M", rnd.choice(["01", " 2", "x"]), rnd.choice([1, None]))
        for b in range(1, 5)
        for _ in range(rnd.randint(0, 4))
    ]
    changes, at = [], 100
    for _ in range(40):
        at += rnd.choice([1, 2, 3, 1 << 21])
        op = rnd.choice(["append", "append", "delete", "update", "update", "rename", "add_column"])
        if op == "append":
            changes.append((at, "masters", op, rnd.randint(1, 4), None, None, None))
        elif op == "delete":
            changes.append((at, "masters", op, None, rnd.choice(keys), None, None))
        elif op == "update":
            column = rnd.choice(["HO_TEN", "TUOI", "NGHE_NGHIEP", "MA_TINH"])
            changes.append((at, "masters", op, None, rnd.choice(keys), column, rnd.choice(["7", "abc", None, " 9"])))
        elif op == "rename":
            changes.append((at, "masters", "update", None, rnd.choice(keys), "SO_SO_BHXH", rnd.choice(keys)))
        else:
            changes.append((at, "masters", op, None, None, "NGHE_NGHIEP", "string"))
    frames = spark.createDataFrame(batches, BATCH_SCHEMA), spark.createDataFrame(changes, CHANGE_SCHEMA)
    _against_model(person_tables.person_table("masters", *frames), *([r.asDict() for r in f.collect()] for f in frames), snapshots=1)


def test_stored_tables_prune_provinces_and_can_be_queried(spark, folder):
    table = _table(spark, [("append", 1), ("append", 2)], "masters_partitioned")
    stored = person_tables.store_table(table, folder)
    assert {r.MA_TINH: r.rows for r in person_tables.partition_row_counts(stored).collect()} == {1: 1, 48: 3, 79: 1, 92: 2}
    one = person_tables.partition_rows(stored, 48)
    assert one.count() == 3
    assert "PartitionFilters: [isnotnull(MA_TINH" in plan_text(one) and "= 48)" in plan_text(one)
    assert sorted(d for d in os.listdir(f"{folder}/masters_partitioned/upto=2") if "=" in d) == [f"MA_TINH={i}" for i in (1, 48, 79, 92)]

    for _ in range(2):  # The second call finds everything in place.
        person_tables.register_table(spark, "registry_office", table, folder)
        person_tables.register_table(spark, "registry_office", _table(spark, [("append", 2)]), folder)
    assert {r.tableName for r in spark.sql("SHOW TABLES IN registry_office").collect()} == {"masters", "masters_partitioned"}
    assert spark.sql("SELECT count(*) FROM registry_office.masters_partitioned WHERE MA_TINH = 92").first()[0] == 2
    assert _bag(spark.table("registry_office.masters")) == Counter(SECOND)
    spark.sql("DROP DATABASE registry_office CASCADE")


def test_snapshot_diff_is_a_bag_difference(spark):
    table = _table(
        spark,
        [("append", 1), ("append", 2), ("update", None, "81", "HO_TEN", "Moi"), ("delete", None, "82")],
        batches=(FIRST, FIRST[:1]),
    )
    diff = Counter((r.change, r.SO_SO_BHXH, r.HO_TEN) for r in person_tables.snapshot_diff(table, 1, 4).collect())
    assert diff == {("added", "777", "same name"): 1, ("added", "81", "Moi"): 1, ("removed", "81", "same name"): 1, ("removed", "82", None): 1}


def test_duplicates_and_preview(spark):
    rows = spark.createDataFrame(FIRST + FIRST[:2] + [(None, None, None, None, None)], MASTERS_TABLE_SCHEMA)
    dups = {r.SO_SO_BHXH: r.copies for r in person_tables.duplicate_rows(rows).collect()}
    assert dups == {"777": 2, "81": 2}
    preview = person_tables.sorted_preview(rows, 3).collect()
    assert [r.HO_TEN for r in preview] == [None, None, "long " * 60]


def test_province_profile(spark):
    # Made-up rows: one implausible age, one unknown sex code, a repeated book.
    extra = [("9201", "x", "x", "92", 130), FIRST[4]]
    table = _table(spark, [("append", 1)], "masters_partitioned", (FIRST + SECOND + extra,))
    profile = {r.MA_TINH: r for r in person_tables.province_profile(table.rows()).collect()}
    one = profile[92]
    assert (one.rows, one.books, one.women, one.men, one.other_sex) == (4, 3, 3, 0, 1)
    assert (one.min_age, one.max_age, one.implausible_ages) == (33, 44, 1)
    assert abs(one.mean_age - (44 + 33 + 44) / 3) < 1e-9
    assert sum(r.rows for r in profile.values()) == 9


def test_merges_by_book_number(spark):
    # Made-up persons: batch 2 holds two different rows of A1 and an equal pair of B2.
    rows = [(1, "A1", "x"), (1, None, "y"), (2, "A1", "p"), (2, "A1", "q"), (2, "B2", "r"), (2, "B2", "r"), (3, "A1", None)]
    batches = spark.createDataFrame(rows, "batch_no long, SO_SO_BHXH string, HO_TEN string")
    merges = spark.createDataFrame([(10, 1), (20, 2), (30, 3), (40, 3), (50, None)], "change_id long, batch_no long")

    def after(last):
        merged, rejected = merge_batches(MASTERS_TABLE_SCHEMA, batches, merges.where(F.col("change_id") <= last))
        return sorted((r[0], r[1]) for r in merged.collect()), Counter((r[0], r[1], r[2]) for r in rejected.collect())

    assert after(10)[0] == [("A1", "x")] and after(20)[0] == [("A1", "x"), ("B2", "r")]
    assert after(30) == after(40) == after(50)
    assert after(50) == ([("A1", None), ("B2", "r")], {(10, None, "y"): 1, (20, "A1", "p"): 1, (20, "A1", "q"): 1})
