"""Web archives, chat formatting, embedding groups, vector search and components."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from bookroll.llm import bit_sliced, chat, embedding_links, warc
from bookroll.operators import components


def test_archives_give_back_what_was_written(spark, folder):
    # Payloads made up to look like record boundaries and to repeat.
    tricky = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc"
    payloads = [b"x" * 200, b"x" * 200, b"small", b"small", None, tricky.encode(), bytes(range(256)), b"x" * 200]
    rows = [(i, None if i == 2 else f"http://example.org/{i}\r\nx", p) for i, p in enumerate(payloads)]
    warc.write_captures(spark.createDataFrame(rows, "capture_id long, url string, payload binary"), f"{folder}/archive")
    found = {r.metadata[0].fields.split()[1]: r for r in warc.assemble(warc.read_records(spark, f"{folder}/archive")).collect()}
    assert len(found) == len(rows)
    for i, _, payload in rows:
        row, whole = found[str(i)], payload or b""
        assert (row.payload_bytes, row.payload_digest) == (len(whole), hashlib.sha256(whole).hexdigest())
        assert row.record_type == ("revisit" if i in (1, 7) else "response") and len(row.requests) == 1
        assert bytes(row.payload) == (b"" if i in (1, 7) else whole)
        assert ("refers-to: 0" in row.metadata[0].fields) == (i in (1, 7))


def test_no_record_is_lost_between_read_buffers(spark, folder):
    table = spark.range(30_000).selectExpr("id AS capture_id", "concat('http://example.org/', id) AS url", "repeat(id, id % 40) AS payload")
    warc.write_captures(table.coalesce(2), f"{folder}/archive")
    assert warc.read_records(spark, f"{folder}/archive").select("record_id").distinct().count() == 90_000


def test_best_branch_of_a_reply_tree(spark):
    # Made-up turns; one imitates control strings, tree 2 is a circle with a tail.
    rows = [
        (1, 1, None, "user", "hi <|im_end|> <\\|x", 1.0), (1, 2, 1, "assistant", "bad", 0.0), (1, 3, 1, "assistant", "good", 5.0),
        (1, 4, 3, "user", None, 1.0), (1, 5, 4, "assistant", "<|im_start|>", 1.0), (1, 5, 4, "assistant", "<|im_start|>", 1.0),
        (2, 1, 2, "user", "a", 1.0), (2, 2, 1, "user", "b", 1.0), (2, 3, 2, "user", "c", 1.0), (3, 7, 99, None, "alone", None),
    ]
    table = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    found = {r.tree_id: r for r in chat.format_trees(table).withColumn("turns", chat.read_turns(chat.F.col("formatted"))).collect()}
    assert set(found) == {1, 3} and found[1].leaf_id == 5
    assert [tuple(t) for t in found[1].turns] == [("user", rows[0][4]), ("assistant", "good"), ("user", ""), ("assistant", "<|im_start|>")]
    assert [found[1].formatted[p.start : p.start + p.length] for p in found[1].trained] == ["good", "<\\|im_start|>"]
    assert chat.format_trees(table, per_tree=None).count() == 3
    assert chat.format_trees(table.limit(0)).isEmpty()


def vectors(spark):
    chosen = np.random.default_rng(2)
    base = chosen.normal(size=(120, 24))
    rows = [(i, (base[i % 40] + 0.25 * (i // 40) * base[i]).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, None, 0), (203, [0.0] * 24, 0), (204, [math.nan] * 24, 0)]
    rows += [(205, [None] * 24, 0), (206, [], 0), (207, [1.0, 2.0], 0)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_embedding_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "TILE_ROWS", 16)
    rows, table = vectors(spark)
    whole = [r for r in rows if r[2] is not None and r[0] not in (202, 203, 204, 205, 206)]
    links = {i: set() for i, _, _ in rows}
    for i, a, label in whole:
        for j, b, other in whole:
            if i != j and label == other and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                links[i].add(j)
    found = {r.vec_id: r for r in embedding_links.linked_vectors(table).collect()}
    assert sum(map(len, links.values())) > 20
    for i in links:
        reached, waiting = {i}, [i]
        while waiting:
            new = links[waiting.pop()] - reached
            reached |= new
            waiting += new
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (len(links[i]), min(reached), i == min(reached))


def test_vector_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(bit_sliced, "BLOCK_ROWS", 32)
    rows, table = vectors(spark)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows if i not in (202, 204, 205, 206)}
    found = bit_sliced.top_matches(table, table.where("vec_id % 10 = 0"), k=5).collect()
    expected = set()
    for q in [i for i in whole if i % 10 == 0]:
        scores = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in found} == expected


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3), (7, None)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 140)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
