"""Packs tokenised documents into fixed-length training sequences.

Documents are tokenised and cut into windows of the sequence length; what is
left of each document is placed by best-fit decreasing: the longest remainders
first, each into the open sequence with the least room that still holds it. A
segment tree over the remaining room finds that sequence in logarithmic time.

Sequences are filled from the documents of one input partition, so nothing is
shuffled and a lost task is repeated on its own. A partition leaves a few
sequences partly empty; repartition tables of very many tiny files first.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookroll.llm.batches import small_batches

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's text is split before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Tokens written as text that stand for one id.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: The split pattern fails on white space of about a million characters; longer runs than this are cut out.
LONG_SPACE = regex.compile(r"\s{10000,}")
#: Pieces are placed together up to this many tokens; bounds a task's memory.
TOKENS_AT_ONCE = 8_000_000


class BytePairs:
    """A byte-level BPE tokenizer for texts of any kind and length."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.text = tiktoken.Encoding("byte_pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
        self.word = tiktoken.Encoding("one_word", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text. Of a long run of white space, all but the last character is one word, as the pattern has it."""
        found, start = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            rest = text[run.end() :]
            last = run.end() if not rest or rest.startswith(tuple(SPECIAL_TOKENS)) else run.end() - 1
            found += [self.text.encode_to_numpy(text[start : run.start()], allowed_special="all"), self.word.encode_to_numpy(text[run.start() : last])]
            start = last
        return np.concatenate([*found, self.text.encode_to_numpy(text[start:], allowed_special="all")])


@lru_cache(maxsize=2)
def byte_pair_encoding(path: str) -> BytePairs:
    """The tokenizer of a rank file; the file is read once in each process."""
    return BytePairs(path)


def token_windows(
    documents: DataFrame, vocabulary: str, window: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Each document's token ids, closed by ``end_id``, cut into windows.

    Returns ``doc_id``, ``start`` (ids of the document before the window),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit) and
    ``doc_tokens`` (all ids of the document). A null text counts as empty and
    gives the closing id alone. A special token written inside a text is its one
    id. Repeated rows are tokenised repeatedly.
    """
    columns = ["doc_id", "start", "length", "ids", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_pair_encoding(vocabulary)
        for batch in small_batches(batches):
            rows: list[list] = [[], [], [], [], []]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encoding.encode(text.as_py() or ""), end_id).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    for column, value in zip(rows, (doc_id, start, len(piece), piece.tobytes(), len(ids))):
                        column.append(value)
            kinds = (batch["doc_id"].type, pa.int64(), pa.int64(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds)], columns)

    id_type = documents.schema["doc_id"].dataType
    schema = T.StructType(
        [
            T.StructField("doc_id", id_type),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
        ]
    )
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


class OpenSequences:
    """Sequences with room left, found by the room they have.

    The leaves of the segment tree are amounts of room; each node counts the
    open sequences below it.
    """

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def take_tightest(self, needed: int) -> tuple[int, int] | None:
        """Removes and returns the room and number of the fullest sequence that holds ``needed``."""
        node = self.leaves + needed
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.open[room].pop()


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence number and offset of each piece, and how many sequences there are."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms, used = OpenSequences(window), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = rooms.take_tightest(length) if length < window else None
        if found is None:
            found, used = (window, used), used + 1
        room, number = found
        sequence[piece], offset[piece] = number, window - room
        if room > length:
            rooms.add(room - length, number)
    return sequence, offset, used


def pack(pieces: DataFrame, window: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``window``.

    All other columns are kept; columns named like the two added ones are
    replaced. Sequence ids are unique over the table but not consecutive.
    """
    kept = pieces.drop("sequence_id", "offset")

    names = [*kept.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        waiting, tokens = [], 0

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal first, waiting, tokens
            lengths = np.concatenate([batch["length"].to_numpy() for batch in waiting])
            sequence, offset, used = best_fit_decreasing(lengths, window)
            start = 0
            for batch in waiting:
                end = start + batch.num_rows
                added = [pa.array(sequence[start:end] + first), pa.array(offset[start:end])]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], names)
                start = end
            first, waiting, tokens = first + used, [], 0

        for batch in batches:
            waiting.append(batch)
            tokens += pc.sum(batch["length"]).as_py() or 0
            if tokens >= TOKENS_AT_ONCE:
                yield from placed()
        if waiting:
            yield from placed()

    schema = T.StructType([*kept.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return kept.mapInArrow(place, schema)


def packed_documents(documents: DataFrame, vocabulary: str, window: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    pieces = token_windows(documents, vocabulary, window)
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), window)


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Packs the table ``documents`` into sequences of 1024 tokens."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return packed_documents(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
