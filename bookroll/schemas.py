"""Declared schemas of the social-insurance feed and the person tables.

The feed is a 50-column record layout bound by position. Its column names and
types are fixed by the delivering system, so they are stated here in feed
order rather than inferred from files.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 50 feed columns in delivery order, with their declared Spark types.
FEED_FIELDS: list[tuple[str, T.DataType]] = [
    ("ID", T.LongType()),
    ("NLD_ID", T.LongType()),
    ("SO_SO_BHXH", T.StringType()),
    ("THANG_BD", T.StringType()),
    ("THANG_KT", T.StringType()),
    ("TT_TG_BHXH", T.StringType()),
    ("DT_TG_BHXH", T.StringType()),
    ("NAM_TG_BHXH", T.IntegerType()),
    ("THANG_TG_BHXH", T.IntegerType()),
    ("NAM_TG_BHXH_BB", T.IntegerType()),
    ("THANG_TG_BHXH_BB", T.IntegerType()),
    ("TT_TG_BHTN", T.StringType()),
    ("DT_TG_BHTN", T.StringType()),
    ("NAM_TG_BHTN", T.IntegerType()),
    ("THANG_TG_BHTN", T.IntegerType()),
    ("TT_TG_BHYT", T.StringType()),
    ("DT_TG_BHYT", T.StringType()),
    ("NAM_TG_BHYT", T.IntegerType()),
    ("THANG_TG_BHYT", T.IntegerType()),
    ("NAM_NO_BHXH", T.IntegerType()),
    ("THANG_NO_BHXH", T.IntegerType()),
    ("NAM_NO_BHTN", T.IntegerType()),
    ("THANG_NO_BHTN", T.IntegerType()),
    ("TT_TG_BH", T.StringType()),
    ("DT_TG_BH", T.StringType()),
    ("TU_THANG_DVI", T.StringType()),
    ("DEN_THANG_DVI", T.StringType()),
    ("DEN_THANG_HTTT", T.StringType()),
    ("DEN_THANG_BHTN", T.StringType()),
    ("THANG_BD_LT", T.StringType()),
    ("THANG_KT_LT", T.StringType()),
    ("SO_THANG_LT", T.IntegerType()),
    ("IS_ERRORS", T.IntegerType()),
    ("NGHI_VIEC", T.IntegerType()),
    ("IS_CONTINUE", T.IntegerType()),
    ("TRUY_DONG", T.IntegerType()),
    ("DEN_NGAY", T.StringType()),
    ("MA_CD", T.StringType()),
    ("MA_NHH", T.StringType()),
    ("DD_MA_DON_VI", T.StringType()),
    ("DD_THANG_DONG_DEN_XH", T.StringType()),
    ("DD_TY_LE_NO_BHXH", T.DecimalType(10, 4)),
    ("DD_THANG_DONG_DEN_YT", T.StringType()),
    ("DD_TY_LE_NO_BHYT", T.DecimalType(10, 4)),
    ("DD_THANG_DONG_DEN_TN", T.StringType()),
    ("DD_TY_LE_NO_BHTN", T.DecimalType(10, 4)),
    ("DD_THANG_DONG_DEN_TNLD", T.StringType()),
    ("DD_TY_LE_NO_TNLD", T.DecimalType(10, 4)),
    ("RAW_RESPONSE", T.StringType()),
    ("CREATED_AT", T.TimestampType()),
]

FEED_COLUMNS: list[str] = [name for name, _ in FEED_FIELDS]

# Every field is nullable: the CSV reader ignores non-null flags, and the
# feed really does carry null ids and times.
FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_FIELDS])

KEY = "SO_SO_BHXH"
WORKER = "NLD_ID"
RECORD_ID = "ID"
VERSION_TIME = "CREATED_AT"
RANK = "rank"
BUCKET = "hash_partition"
BUCKET_COUNT = 200

# Master records: the feed columns with NLD_ID as text, then the rank.
MASTER_SCHEMA = T.StructType(
    [
        T.StructField(n, T.StringType() if n == WORKER else t, True)
        for n, t in FEED_FIELDS
    ]
    + [T.StructField(RANK, T.IntegerType(), True)]
)

BUCKETED_MASTER_SCHEMA = T.StructType(
    MASTER_SCHEMA.fields + [T.StructField(BUCKET, T.IntegerType(), True)]
)

# Person tables. Province code is text in one table
# and a number (and the partition column) in the other.
PERSON_COLUMNS = ["SO_SO_BHXH", "HO_TEN", "GIOI_TINH", "MA_TINH", "TUOI"]

MASTERS_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("SO_SO_BHXH", T.StringType(), True),
        T.StructField("HO_TEN", T.StringType(), True),
        T.StructField("GIOI_TINH", T.StringType(), True),
        T.StructField("MA_TINH", T.StringType(), True),
        T.StructField("TUOI", T.IntegerType(), True),
    ]
)

MASTERS_PARTITIONED_SCHEMA = T.StructType(
    [
        T.StructField("SO_SO_BHXH", T.StringType(), True),
        T.StructField("HO_TEN", T.StringType(), True),
        T.StructField("GIOI_TINH", T.StringType(), True),
        T.StructField("MA_TINH", T.LongType(), True),
        T.StructField("TUOI", T.IntegerType(), True),
    ]
)
