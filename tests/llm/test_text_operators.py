"""Packing, piece encoding, language, quality, near-duplicates and recurring lines."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql import functions as F
from bookroll.llm import batches, language_id, line_templates, minhash, packing, pieces, quality

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no vocabularies")
ODD_TEXTS = [None, "", " ", "\n\n", "a", "naïve  café\t日本語 🤖", "x" * 5000, "▁a▁▁b", "<s> <0x41> <|endoftext|>", "word " * 3000]


def documents(spark, texts, first=0):
    return spark.createDataFrame(list(enumerate(texts, first)), "doc_id long, text string")


def prose(seed, words):
    chosen = random.Random(seed)
    return " ".join(f"w{chosen.randrange(5000)}" for _ in range(words))


@needs_tokenizers
def test_packed_pieces_hold_every_id_once(spark):
    from tokenizers import Tokenizer

    spaces = [" " * 2_000_000, f"a{' ' * 2_000_000}b", f"a\n{' ' * 20_000}<|endoftext|> {chr(10) * 20_000}\tb{' ' * 20_000}"]
    texts = ODD_TEXTS + spaces + [prose(i, 40 * i) for i in range(40)]
    rows = packing.packed_documents(documents(spark, texts), os.path.join(TOKENIZERS, packing.VOCABULARY)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024


def test_best_fit_takes_the_tightest_sequence():
    lengths = np.array([random.Random(i).randrange(1, 101) for i in range(500)])
    sequence, offset, used = packing.best_fit_decreasing(lengths, 100)
    rooms, expected = [], {}
    for piece in np.argsort(-lengths, kind="stable"):
        fitting = [room for room in rooms if room >= lengths[piece]]
        room = min(fitting, default=100)
        if fitting:
            rooms.remove(room)
        rooms.append(room - lengths[piece])
        expected[piece] = 100 - room
    assert used == len(rooms) and [expected[i] for i in range(500)] == offset.tolist()


@needs_tokenizers
def test_piece_encoding_equals_the_library_and_decodes(spark):
    import sentencepiece

    path = os.path.join(TOKENIZERS, pieces.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    chosen = random.Random(3)
    texts = ODD_TEXTS + ["".join(chosen.choice("aeinst h.*1é▁\n") for _ in range(200)) for _ in range(200)]
    rows = pieces.decode_ids(pieces.encode_texts(documents(spark, texts), path), path).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert row.ids == library.encode(text or "")
        assert row.decoded == library.decode(row.ids)


def test_language_of_held_out_texts(spark):
    # Made-up languages of different letters.
    letters = {"aa": "abcde", "bb": "defgh", "cc": "ghijk"}
    chosen = random.Random(1)
    rows = [
        (i, " ".join("".join(chosen.choices(letters[lang], k=4)) for _ in range(30)), lang)
        for i, lang in enumerate(list(letters) * 40)
    ] + [(900, None, "aa"), (901, "12 !", "aa"), (902, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("own"))
    model = language_id.train_on(table.where("doc_id < 60"))
    found = {r.doc_id: r for r in language_id.with_language(table, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[60:120])
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902))
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.with_language(table, language_id.train_on(table.limit(0))).where("lang_pred != 'und'").isEmpty()

    least = language_id.lowest_score(table.where("doc_id >= 60"), model)
    other = documents(spark, ["".join(chosen.choices("αβγδε ", k=200)), "".join(chosen.choices("vwxyz ", k=200))])
    assert language_id.with_language(other, model).where(F.col("score") >= least).isEmpty()
    assert all(r.score >= least for r in found.values() if 60 <= r.doc_id < 120)


def test_quality_is_learned_from_good_and_unlabelled_texts(spark):
    texts = [prose(i, 60) if i % 4 else (f"W{i}!! " * 60) for i in range(400)]
    table = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    model = quality.train_on(table.where("doc_id < 200"), labels)
    found = {r.doc_id: r.score for r in quality.with_quality(table, model).collect()}
    assert np.mean([(found[i] >= quality.ACCEPTED) == (i % 4 > 0) for i in range(200, 400)]) > 0.97
    assert len(found) == 402 and all(0 <= s <= 1 for s in found.values())
    assert quality.with_quality(table, quality.train_on(table.limit(0), labels.limit(0))).where("score != 0.5").isEmpty()


def shingles(text):
    words = (text or "").split()
    width = min(5, len(words))
    return Counter(tuple(words[i : i + width]) for i in range(len(words) - width + 1)) if words else Counter()


def test_near_duplicates_equal_brute_force(spark):
    chosen = random.Random(5)
    texts = [*ODD_TEXTS, "a", "short text", "short text"]
    for i in range(60):
        words = prose(i, chosen.randrange(20, 200)).split()
        texts.append(" ".join(words))
        for _ in range(chosen.randrange(4)):
            words = list(words)
            for _ in range(len(words) // 60):
                words[chosen.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and (a & b).total() >= 0.8 * (a | b).total():
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = {r.doc_id: r for r in minhash.near_duplicates(documents(spark, texts)).collect()}
    assert [found[i].group_id for i in range(len(texts))] == group
    assert all(r.kept == (r.group_id == r.doc_id) for r in found.values())
    assert minhash.near_duplicates(documents(spark, ["a"]).limit(0)).isEmpty()


def test_tiles_of_a_large_bucket_find_all_links(spark, monkeypatch):
    monkeypatch.setattr(minhash, "TILE_DOCUMENTS", 4)
    texts = [f"{prose(1, 200)} end {i}" for i in range(30)]
    assert {r.group_id for r in minhash.near_duplicates(documents(spark, texts)).collect()} == {0}


def test_recurring_lines_stay_in_their_first_document(spark):
    shared = "all rights reserved by the made up company since 1999"
    field = "report of the day for {} with every figure that was seen in town hall"
    texts = [
        f"first own line\n{shared}\n{field.format('alice')}",
        f"second own line\n{shared.replace('1999', '2024')}\n\n{field.format('bob')}",
        "too short\nfirst own line", None, "", f"{shared}\n{shared}",
    ]
    table = documents(spark, texts).withColumn("dropped_lines", F.lit("own"))
    found = {r.doc_id: (r.text, r.dropped_lines) for r in line_templates.drop_recurring_lines(table).collect()}
    assert found == {
        0: (texts[0], 0), 1: ("second own line\n", 2), 2: (texts[2], 0), 3: (None, 0), 4: ("", 0), 5: ("", 2),
    }


def dropped_lines(spark, texts):
    found = line_templates.drop_recurring_lines(documents(spark, texts)).collect()
    return [r.dropped_lines for r in sorted(found, key=lambda r: r.doc_id)]


def test_short_lines_recur_if_many_documents_share_them(spark):
    texts = [f"{'abcdefghijkl'[i] * 9}\nAll rights\treserved.\n{'Thank you' if i < 4 else 'Yours ' + 'abcdefghijkl'[i]}" for i in range(12)]
    assert dropped_lines(spark, texts) == [0] + [1] * 11
    assert dropped_lines(spark, ["Go on.\n" * 20, "Go on."]) == [0, 0]


def test_lines_without_spaces_recur(spark):
    chinese = "本网站所有内容均受版权保护未经许可不得转载"
    tabs = "name\tprice\tstock\tcolour\tsize"
    assert dropped_lines(spark, [f"{chinese}\n{tabs}", f"{tabs}\n{chinese}", "\u3000\n\t", "\u3000\n\t"]) == [0, 2, 0, 0]


def test_templates_with_several_variable_parts_recur(spark):
    # Names and sections are made up for the test.
    names = ["Ada", "Ben", "Cem", "Dora", "Eli", "Fay"]
    sections = ["sports", "travel", "sports", "food", "music", "travel"]
    begins = "Posted by {} in {} on Monday"
    ends = "{} wrote about {} for all of our readers"
    long = "the weekly letter from {} tells every member of the club what is new in {} and when the next meeting will be held"
    texts = ["\n".join(line.format(name, section) for line in (begins, ends, long)) for name, section in zip(names, sections)]
    assert dropped_lines(spark, texts) == [0] + [3] * 5
    assert dropped_lines(spark, ["Posted by Ada in sports on Monday", "Posted by Ben in travel on Monday"]) == [0, 0]


def lettered(seed, words):
    """Prose without numbers, which recurring lines may differ in."""
    return prose(seed, words).translate(str.maketrans("0123456789", "ghijklmnop"))


def test_recurring_lines_equal_brute_force(spark):
    chosen = random.Random(11)
    bases = [lettered(i, words).split() for i, words in enumerate((3, 7, 14, 30, 31))]

    def changed(words):
        """The words with up to two of them replaced."""
        words = list(words)
        for _ in range(chosen.randrange(3)):
            words[chosen.randrange(len(words))] = f"x{chosen.choice('abc')}"
        return words

    texts = [[changed(chosen.choice(bases)) for _ in range(6)] for _ in range(4)]

    def alike(a, b):
        if len(a) != len(b) or len(a) < 5 or a[:3] != b[:3]:
            return False
        width = -(-(len(a) - 3) // 4)
        different = sum(a[i : i + width] != b[i : i + width] for i in range(3, len(a), width))
        return different <= (len(a) >= 12)

    expected = [sum(any(alike(line, other) for earlier in texts[:i] for other in earlier) for line in lines) for i, lines in enumerate(texts)]
    assert 5 < sum(expected) < 15
    assert dropped_lines(spark, ["\n".join(map(" ".join, lines)) for lines in texts]) == expected


def test_texts_that_meet_no_other_are_not_shuffled(spark, monkeypatch):
    words = [" ".join(f"w{i * 40 + k}" for k in range(40)) for i in range(300)]
    texts = spark.createDataFrame([*enumerate(words), (300, words[7] + " more"), (None, words[8])], "doc_id long, text string")
    rows_setting, seen, with_cells = "spark.sql.execution.arrow.maxRecordsPerBatch", [], minhash._with_cells
    before = spark.conf.get(rows_setting)

    def watched(found):
        shuffled = found._jdf.queryExecution().sparkPlan().toString()
        seen.append((shuffled.count("LeftSemi"), "BroadcastHashJoin" in shuffled, sorted(r.doc_id for r in found.collect())))
        return with_cells(found)

    monkeypatch.setattr(minhash, "_with_cells", watched)
    groups = minhash.near_duplicates(texts).where("not kept").collect()
    assert [(r.doc_id, r.group_id) for r in groups] == [(300, 7)]
    assert seen == [(2, True, [7, 300])]
    assert spark.conf.get(rows_setting) == before


@pytest.mark.parametrize("find", [minhash.near_duplicates, line_templates.recurring_lines])
def test_texts_are_read_few_at_a_time(spark, folder, monkeypatch, find):
    setting, seen, bounded = "spark.sql.parquet.columnarReaderBatchSize", [], batches.few_rows_at_once
    documents(spark, [prose(i, 20) for i in range(20)]).write.parquet(f"{folder}/texts")
    before = spark.conf.get(setting)

    @contextmanager
    def watched(session):
        with bounded(session):
            seen.append(int(session.conf.get(setting)))
            yield

    for module in (minhash, line_templates):
        monkeypatch.setattr(module, "few_rows_at_once", watched)
    find(spark.read.parquet(f"{folder}/texts")).collect()
    assert seen and max(seen) <= batches.TEXTS_AT_ONCE < int(before)
    assert spark.conf.get(setting) == before
