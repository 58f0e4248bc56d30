from __future__ import annotations

from pyspark.sql import functions as F

from bookroll.functions.identifiers import hash_bucket
from bookroll.operators import buckets, cleanse, versions
from bookroll.schemas import FEED_COLUMNS, MASTER_SCHEMA
from tests import dirty_feed
from tests.conftest import plan_text


def test_cleanse_keeps_newest_valid_record_per_stored_key(spark):
    out = cleanse.cleanse_masters(dirty_feed.feed(spark))
    rows = {r.ID: r for r in out.collect()}
    assert set(rows) == dirty_feed.KEPT_IDS
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in MASTER_SCHEMA]
    assert rows[10].SO_SO_BHXH == "A" and rows[2].SO_SO_BHXH == "A"
    assert rows[11].SO_SO_BHXH == ""
    assert rows[13].SO_SO_BHXH == "A\t"
    assert rows[14].SO_SO_BHXH == "\xa0F"
    assert rows[2].NLD_ID == "10"
    assert all(r.rank == 1 for r in rows.values())


def test_older_valid_record_is_not_promoted(spark):
    out = cleanse.cleanse_masters(dirty_feed.feed(spark))
    assert out.where(F.col("ID") == 7).count() == 0
    promoted = {r.ID for r in cleanse.latest_valid_per_key(dirty_feed.feed(spark)).collect()}
    assert 7 in promoted


def test_latest_valid_keys_are_unique_and_cover_the_cleanse(spark):
    feed = dirty_feed.feed(spark)
    alt = cleanse.latest_valid_per_key(feed)
    assert alt.count() == alt.select("SO_SO_BHXH").distinct().count()
    assert cleanse.cleanse_masters(feed).select("SO_SO_BHXH").subtract(alt.select("SO_SO_BHXH")).count() == 0


def test_exact_repeats_change_nothing(spark):
    repeat = [(2, 10, "A", dirty_feed.D2)] * 3
    base = cleanse.cleanse_masters(dirty_feed.feed(spark)).count()
    assert cleanse.cleanse_masters(dirty_feed.feed(spark, repeat)).count() == base


def test_all_reports_pick_the_same_of_tied_versions(spark):
    tied = [(20, None, "T", dirty_feed.D1), (20, 95, "T", dirty_feed.D1)]
    for extra in (tied, tied[::-1]):
        feed = dirty_feed.feed(spark, extra)
        kept = cleanse.cleanse_masters(feed)
        assert kept.where("ID = 20").first().NLD_ID == "95"
        assert cleanse.load_counts(feed).first().clean_rows == kept.count()
        for heavy_rows in (1, 1_000_000):
            audit = cleanse.cleanse_audit(feed, heavy_rows).where("ID = 20").collect()
            assert sorted(r.outcome for r in audit) == ["kept", "superseded"]
        assert cleanse.lost_keys_report(feed).where("SO_SO_BHXH = 'T'").isEmpty()


def test_top_one_is_limited_before_the_shuffle(spark):
    text = plan_text(cleanse.cleanse_masters(dirty_feed.feed(spark)))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_version_rank_numbers_every_row(spark):
    ranked = {r.ID: r.rank for r in cleanse.version_rank(dirty_feed.feed(spark)).collect()}
    assert ranked[2] == 1 and ranked[1] == 2
    assert ranked[5] == 1 and ranked[6] == 2
    assert ranked[8] == 1 and ranked[7] == 2
    assert len(ranked) == len(dirty_feed.ROWS)


def test_latest_per_key_keeps_invalid_and_null_groups(spark):
    ids = {r.ID for r in versions.latest_per_key(dirty_feed.feed(spark)).collect()}
    assert {8, 9}.issubset(ids)


def test_audit_labels_match_the_cleanse(spark):
    audit = {r.ID: r.outcome for r in cleanse.cleanse_audit(dirty_feed.feed(spark)).collect()}
    assert {i for i, o in audit.items() if o == "kept"} == dirty_feed.KEPT_IDS
    assert audit[9] == "null_key" and audit[8] == "missing_worker" and audit[1] == "superseded"


def test_audit_gives_one_leader_among_exact_repeats(spark):
    repeat = [(2, 10, "A", dirty_feed.D2)] * 5
    audit = cleanse.cleanse_audit(dirty_feed.feed(spark, repeat), heavy_rows=2)
    a = audit.where(F.col("SO_SO_BHXH") == "A").groupBy("outcome").count().collect()
    assert dict((r.outcome, r[1]) for r in a) == {"kept": 1, "superseded": 6}


def test_lost_keys_report(spark):
    rows = cleanse.lost_keys_report(dirty_feed.feed(spark)).collect()
    assert [(r.SO_SO_BHXH, r.newest_id, r.valid_id, r.versions) for r in rows] == [("D", 8, 7, 2)]


def test_trimmed_key_collisions(spark):
    rows = {r.SO_SO_BHXH: r for r in cleanse.trimmed_key_collisions(dirty_feed.feed(spark)).collect()}
    assert set(rows) == {"A"}
    assert rows["A"].records == 2 and rows["A"].raw_keys == [" A ", "A"]


def test_load_counts(spark):
    row = cleanse.load_counts(dirty_feed.feed(spark)).first()
    assert (row.raw_rows, row.clean_rows) == (len(dirty_feed.ROWS), len(dirty_feed.KEPT_IDS))


def test_hash_buckets_of_known_keys(spark):
    df = spark.createDataFrame([("A",), ("",), ("B",), ("C",), ("E",)], "k string")
    got = {r.k: r.b for r in df.select("k", hash_bucket("k").alias("b")).collect()}
    assert got == {"A": 94, "": 172, "B": 49, "C": 111, "E": 157}


def test_bucket_of_minimum_hash_is_48(spark):
    h = F.lit(-2147483648)
    assert spark.range(1).select((F.abs(h.cast("long")) % 200).cast("int")).first()[0] == 48


def test_bucket_sizes_sum_to_clean_rows(spark):
    masters = buckets.with_bucket(cleanse.cleanse_masters(dirty_feed.feed(spark)))
    sizes = buckets.bucket_sizes(masters).collect()
    assert sum(r.records for r in sizes) == len(dirty_feed.KEPT_IDS)
    assert {r.hash_partition: r.books for r in sizes}[94] == 1


def test_null_profile_counts_nulls_not_blanks(spark):
    from bookroll.operators.profile import null_profile

    prof = {r.column_name: r for r in null_profile(dirty_feed.feed(spark)).collect()}
    assert len(prof) == len(FEED_COLUMNS)
    assert prof["SO_SO_BHXH"].null_rows == 1 and prof["SO_SO_BHXH"].position == 3
    assert prof["CREATED_AT"].null_rows == 2 and prof["ID"].total_rows == len(dirty_feed.ROWS)


def test_heavy_keys_are_ranked_exactly_across_slices(spark, data_dir):
    import os

    from tests.oracle import compare

    folder = os.path.join(data_dir, "sf0.01")
    feed = spark.read.parquet(os.path.join(folder, "insurance_feed.parquet"))
    for heavy_rows, slices in ((20, 4), (5, 64)):
        ranked = cleanse.version_rank(feed, heavy_rows=heavy_rows)
        ok, message = compare(ranked, cleanse.VERSION_RANK_SQL, folder)
        assert ok, message


def test_heavy_null_key_group_is_ranked(spark):
    extra = [(100 + i, 1, None, dirty_feed.D1 if i % 2 else None) for i in range(30)]
    plain = {r.ID: r.rank for r in cleanse.version_rank(dirty_feed.feed(spark, extra)).collect()}
    split = {r.ID: r.rank for r in cleanse.version_rank(dirty_feed.feed(spark, extra), heavy_rows=3).collect()}
    assert plain == split


def test_late_arrivals_with_heavy_keys_split(spark, data_dir):
    import os

    from tests.oracle import compare

    folder = os.path.join(data_dir, "sf0.01")
    feed = spark.read.parquet(os.path.join(folder, "insurance_feed.parquet"))
    for heavy_rows in (1_000_000, 10):
        ok, message = compare(cleanse.late_arrivals(feed, heavy_rows=heavy_rows), cleanse.LATE_ARRIVALS_SQL, folder)
        assert ok, message


def test_audit_with_heavy_keys_split_matches_reference_sql(spark, data_dir):
    import os

    from tests.oracle import compare

    folder = os.path.join(data_dir, "sf0.01")
    feed = spark.read.parquet(os.path.join(folder, "insurance_feed.parquet"))
    ok, message = compare(cleanse.cleanse_audit(feed, heavy_rows=10), cleanse.CLEANSE_AUDIT_SQL, folder)
    assert ok, message
