"""Token counts, texts rearranged to fill in their middle, and whitened embeddings."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from bookroll.llm import fill_in_middle, token_counts, whitening

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no vocabularies")
ODD_TEXTS = [None, "", " ", "\n", "\n\n", "a", "a\n", "\na", "x  \n\n y", "it's we'll 'tis x're'ss  's", "naïve  café\t日本語 🤖\n²", "a<|endoftext|> b  <|endoftext|>"]
# Texts made up of stretches on which tokenizers and line counters trip.
PARTS = ["a", "'", "s", "re", "ll", " ", "  ", "\n", "\r\n", "\t", "1", "é", "日", "!", "the", "ing", "🤖", "՘", "<|endoftext|>", "　"]


def mixed(seed, parts=PARTS):
    chosen = random.Random(seed)
    return "".join(chosen.choice(parts) for _ in range(chosen.randrange(200)))


@needs_tokenizers
def test_token_counts_are_those_of_the_library(spark):
    from tokenizers import Tokenizer

    texts = [*ODD_TEXTS, *map(mixed, range(400)), " " * 200_001, "ab" * 100_000 + " c", "the end. " * 50_000]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    path = os.path.join(TOKENIZERS, token_counts.VOCABULARY)
    counted = token_counts.with_token_counts(documents, path, limit=20).collect()
    library = Tokenizer.from_file(path)
    expected = [len(library.encode(text or "", add_special_tokens=False).ids) for text in texts]
    assert len(counted) == len(rows)
    for row in counted:
        assert row.n_tokens == expected[row.doc_id]
        assert row.over_limit == (row.n_tokens > 20)
        assert row.n_bytes == len((texts[row.doc_id] or "").encode())


@needs_tokenizers
def test_states_compiled_anew_count_the_same(monkeypatch):
    counter = token_counts.TokenCounter(os.path.join(TOKENIZERS, token_counts.VOCABULARY))
    kinds, texts = token_counts.character_kinds(), [mixed(i) for i in range(100)]
    first = counter.count(texts, kinds)
    monkeypatch.setattr(token_counts, "MOST_STATES", 10)
    assert (np.concatenate([counter.count([text], kinds) for text in texts]) == first).all()


def test_texts_are_cut_at_the_lines_drawn_by_their_id(spark):
    texts = [*ODD_TEXTS, "has <S> inside", "no line end" * 20_000, *(mixed(i, PARTS + ["\n"] * 5) for i in range(300)), "shared line\n" * 20_000 + "own"]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string")
    changed = fill_in_middle.fill_in_middle(documents, rearranged=90)
    back = changed.withColumn("restored", fill_in_middle.restored("output", "form")).collect()
    assert len(back) == len(rows)
    for row in back:
        text = texts[row.doc_id] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{row.doc_id}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        low, high = sorted(n % (len(lines) + 1) for n in h[:2])
        prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
        assert row.n == len(lines) and row.restored == text
        if not text or "<S>" in text or h[2] % 100 >= 90:
            assert (row.form, row.prefix_chars, row.middle_chars, row.output) == ("plain", None, None, text)
            continue
        assert (row.prefix_chars, row.middle_chars) == (len(prefix), len(middle))
        if h[3] % 100 < 50:
            assert (row.form, row.output) == ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            assert (row.form, row.output) == ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_chunks_end_where_the_text_says():
    shared = ("".join(map(str, np.random.default_rng(1).integers(0, 10**9, 3000)))).encode()
    first, second = b"x" * 777 + shared, b"yz" * 2000 + shared
    ends = [set(len(t) - fill_in_middle.chunk_ends(t, np.array([len(t)]))) for t in (first, second)]
    assert len({e for e in ends[0] if e < len(shared) - 64}) > 10
    assert {e for e in ends[0] if e < len(shared) - 64} == {e for e in ends[1] if e < len(shared) - 64}
    assert np.diff(fill_in_middle.chunk_ends(b"a" * 300_000, np.array([300_000])), prepend=0).max() <= fill_in_middle.LONGEST_CHUNK


@pytest.mark.parametrize("size", [1, 5, 300])
def test_leading_eigenpairs_reach_double_precision(size):
    source = np.random.default_rng(size).standard_normal((2 * size + 3, size)) * np.linspace(1, 3, size)
    matrix = source.T @ source
    values, vectors = whitening.leading_eigenpairs(lambda x: matrix @ x, size, 16)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], rtol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-12 * values[0]


def test_whitened_vectors_against_a_dense_solution(spark):
    random_numbers = np.random.default_rng(3)
    vectors = (random_numbers.standard_normal((300, 24)) * np.linspace(0.2, 2, 24)).round(3)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(i, vectors[7].tolist(), "x") for i in range(300, 400)]
    odd = [None, [], [None] * 24, [float("nan")] + [0.0] * 23, [float("inf")] * 24, [1.0, 2.0], [1e300] + [0.0] * 23]
    rows += [(i, v, "x") for i, v in enumerate(odd, 1000)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")).collect()
    assert len(found) == 400 * 16 and max(r.vec_id for r in found) == 399

    x = np.floor(vectors * 64).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    covariance = np.cov(fitted.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    result = np.zeros((400, 16))
    for r in found:
        own = x[r.vec_id if r.vec_id < 300 else 7]
        assert (r.n, r.deviation) == (n, int(((n * own - sums) ** 2).sum()))
        assert r.explained == pytest.approx(values[-r.component] / np.trace(covariance), rel=1e-9)
        assert 0 <= r.identity_error < 1e-9
        assert abs(r.whitened) == pytest.approx(abs((own - sums / n) @ directions[:, -r.component]) / values[-r.component] ** 0.5, abs=1e-6)
        result[r.vec_id, r.component - 1] = r.whitened
    assert np.allclose(result[:300].T @ result[:300] / n, np.eye(16), atol=1e-9)


def test_vectors_without_variance_and_empty_tables(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0
    flat = whitening.whiten(spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], schema)).collect()
    assert {r.component for r in flat} == {1} and len(flat) == 9
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.fill_in_middle(documents).count() == 0
    if TOKENIZERS:
        assert token_counts.with_token_counts(documents, os.path.join(TOKENIZERS, token_counts.VOCABULARY)).count() == 0
