"""Column expressions that normalise identifiers and place keys in buckets.

All of them are Spark built-ins, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookroll.schemas import BUCKET_COUNT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove U+0020 spaces at both ends only.

    Spark's ``trim`` strips the space character and nothing else, so tabs,
    no-break spaces, inner spaces and case are kept, and an all-space value
    becomes ''. Null stays null.
    """
    return F.trim(_col(c))


def worker_id_text(c: Column | str) -> Column:
    """A worker id as decimal text: no leading zeros, '-' for negatives."""
    return _col(c).cast("string")


def key_hash(c: Column | str) -> Column:
    """Signed 32-bit Murmur3 (x86_32, seed 42) of the value's UTF-8 bytes.

    This is Spark's own ``hash`` of a single string column: four-byte
    little-endian blocks, then each trailing byte mixed on its own,
    sign-extended.
    """
    return F.hash(_col(c))


def hash_bucket(c: Column | str, buckets: int = BUCKET_COUNT) -> Column:
    """Bucket of a key: ``|hash| mod buckets`` with the absolute value in 64 bits.

    Widening first keeps a hash of -2^31 valid (it lands in bucket 48 of 200)
    instead of overflowing, and keeps every other bucket equal to the plain
    ``abs(hash) % n`` of the batch loads.
    """
    return (F.abs(key_hash(c).cast("long")) % F.lit(buckets)).cast("int")


def strict_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """Parse text as a base-10 integer: optional sign, then ASCII digits only.

    Anything else, and values out of range for ``type_name``, give null.
    """
    text = _col(c)
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(type_name))


def integer_from_text(c: Column | str, type_name: str = "bigint") -> Column:
    """Text with its edge spaces removed, read as a base-10 integer, else null."""
    return strict_integer(trim_spaces(c), type_name)
