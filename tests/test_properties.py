"""Property tests of the identifier expressions against plain-Python versions."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from bookroll.functions.identifiers import hash_bucket, integer_from_text, key_hash, trim_spaces


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Murmur3 x86_32 with trailing bytes mixed one by one, sign-extended."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def mix(h: int, k: int) -> int:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        return (h * 5 + 0xE6546B64) & mask

    h = seed
    whole = len(data) - len(data) % 4
    for i in range(0, whole, 4):
        h = mix(h, int.from_bytes(data[i : i + 4], "little"))
    for b in data[whole:]:
        h = mix(h, (b - 256 if b >= 128 else b) & mask)
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


KEYS = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=24) | st.sampled_from(
    ["", " ", "A", " A ", "\tA", "A\xa0", "0000000000", "  0000000000 "]
)


@settings(max_examples=30, deadline=None)
@given(st.lists(KEYS, min_size=1, max_size=40))
def test_trim_hash_and_bucket_match_python(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    out = df.select("k", trim_spaces("k").alias("t"), key_hash(trim_spaces("k")).alias("h"), hash_bucket(trim_spaces("k")).alias("b"))
    for row in out.collect():
        trimmed = row.k.strip(" ")
        assert row.t == trimmed
        h = murmur3_32(trimmed.encode("utf-8"))
        assert row.h == h
        assert row.b == abs(h) % 200


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=12), st.integers().map(str), st.integers().map(lambda i: f" {i:+d} ")), min_size=1, max_size=40))
def test_integer_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(integer_from_text("t", "int")).collect()]
    for text, value in zip(texts, got):
        expected = None
        if text is not None and re.fullmatch(r"[+-]?[0-9]+", text.strip(" ")):
            n = int(text.strip(" "))
            expected = n if -(2**31) <= n < 2**31 else None
        assert value == expected, text

