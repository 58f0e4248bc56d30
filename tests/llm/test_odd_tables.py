"""Empty tables, repeated rows and clashing columns; conversations against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from bookroll.llm import bit_sliced, chat, embedding_links, language_id, minhash, packing, pieces, quality, warc

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no vocabularies")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversation_digests_equal_plain_python(spark):
    # Made-up turns put together from control strings, so that they imitate a format.
    chosen = random.Random(4)
    parts = ["<|im_start|>", "<|im_end|>", "<", "\\", "|", "\n", "assistant", "é🤖", " ok "]
    rows = [
        (conv, turn, chosen.choice(["user", "assistant", "system"]), chosen.choice([None, "", *("".join(chosen.choices(parts, k=6)) for _ in range(8))]))
        for conv in range(40) for turn in range(1 + conv % 7)
    ]
    rows += [(50, 0, "user", "again"), (50, 0, "user", "again"), (50, None, "assistant", "first")]
    chosen.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("score", F.lit("own"))
    found = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, row in found.items():
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[3] is not None, r[3] or ""))
        turns = [(role, text or "") for _, _, role, text in own]
        loss = "".join(text for role, text in turns if role == "assistant")
        marked = "".join(f"<|im_start|>{role}\n" + re.sub(r"<(\\*)\|", r"<\\\1|", text) + "<|im_end|>\n" for role, text in turns)
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha256("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha256(loss))
        assert row.formatted_chars == len(marked)
    assert chat.conversation_digests(table.limit(0)).isEmpty()


def test_empty_tables_of_vectors_and_pages(spark, folder):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert embedding_links.linked_vectors(none).isEmpty()
    assert bit_sliced.top_matches(none, none).isEmpty()
    warc.write_captures(spark.createDataFrame([], "capture_id long, url string, payload string"), f"{folder}/archive")
    assert warc.assemble(warc.read_records(spark, f"{folder}/archive")).isEmpty()


def test_repeated_vectors_and_pages(spark, folder):
    rows = [(1, [1.0, 0.0], 0, "a"), (1, [1.0, 0.0], 0, "a"), (2, [1.0, 0.1], 0, "b"), (3, [0.0, 1.0], 0, "c")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, component_id string")
    found = sorted(tuple(r) for r in embedding_links.linked_vectors(table).collect())
    assert [(i, group, kept) for i, _, group, kept in found] == [(1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]
    captures = spark.createDataFrame([(1, "http://example.org", "x" * 100)] * 2, "capture_id long, url string, payload string")
    warc.write_captures(captures, f"{folder}/archive")
    assert warc.assemble(warc.read_records(spark, f"{folder}/archive")).count() == 2


@needs_tokenizers
def test_texts_with_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "The same text.", "x"), (1, "The same text.", "x"), (2, None, None)]
    vocabulary, model = (os.path.join(TOKENIZERS, name) for name in (packing.VOCABULARY, pieces.MODEL))

    def table(*names):
        plain = spark.createDataFrame(rows, "doc_id long, text string, clash string")
        return plain.select("doc_id", "text", *(F.col("clash").alias(name) for name in names))

    # Each task fills sequences of its own.
    one_task = table("start", "length", "offset", "sequence_id").coalesce(1)
    packed = packing.packed_documents(one_task, vocabulary).collect()
    longest = max(r.length for r in packed)
    assert sorted((r.doc_id, r.offset) for r in packed) == [(1, 0), (1, longest), (2, 2 * longest)]
    assert packing.packed_documents(table().limit(0), vocabulary).isEmpty()

    read = pieces.decode_ids(pieces.encode_texts(table("ids", "decoded"), model), model)
    assert sorted((r.doc_id, r.decoded) for r in read.collect()) == [(1, "The same text."), (1, "The same text."), (2, "")]
    assert pieces.encode_texts(table().limit(0), model).isEmpty()


def test_judged_texts_with_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "The same text.", "x"), (1, "The same text.", "x"), (2, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, score string")
    assert sorted((r.doc_id, r.score) for r in quality.with_quality(table, None).collect()) == [(1, 0.5), (1, 0.5), (2, 0.5)]
    clashing = table.withColumn("lang_pred", F.lit(1))
    assert sorted((r.doc_id, r.lang_pred) for r in language_id.with_language(clashing, None).collect()) == [(1, "und"), (1, "und"), (2, "und")]
    groups = minhash.near_duplicates(table.withColumn("group_id", F.lit("own"))).collect()
    assert sorted((r.doc_id, r.group_id) for r in groups) == [(1, 1), (1, 1), (2, 2)]
