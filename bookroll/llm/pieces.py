"""Encodes texts into the ids of a merge-type piece model, and decodes them.

The encoding equals what repeated merging of the best-scored neighbours gives,
but is found by backtracking: at each position the longest vocabulary piece is
tried first, then shorter ones. A piece is accepted if merging it together with
its predecessor from scratch gives back just these two; a bitfield remembers
the positions from which no encoding goes on. An Aho-Corasick automaton finds
all vocabulary pieces of a stretch of text in one pass.

Merges never cross a place where no vocabulary piece has the two characters
side by side, so texts are encoded in short stretches, and frequent stretches
are remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookroll.llm.batches import small_batches

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Stretches and pairs remembered by each process; ones not met for long are worked out anew.
REMEMBERED = 500_000


class Stretches(dict):
    """Ids of stretches of text as 32-bit numbers, worked out when first asked for."""

    def __init__(self, encode):
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        found = self.older.get(text)
        if found is None:
            found = self.encode(text)
        if len(self) >= REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        self[text] = found
        return found


class PieceModel:
    """A merge-type piece model read from a sentencepiece file."""

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.normalize = model.normalize
        self.score: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        surface: list[bytes] = []
        self.byte_ids = [0] * 256
        self.unknown = model.unk_id()
        self.matches = ahocorasick.Automaton()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:-1], 16)
                self.byte_ids[value] = i
                surface.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i):
                surface.append(b" \xe2\x81\x87 " if model.is_unknown(i) else b"")
            else:
                surface.append(piece.replace(SPACE, " ").encode())
                if not model.is_unused(i):
                    self.score[piece], self.ids[piece] = model.get_score(i), i
                    if len(piece) > 1:
                        self.matches.add_word(piece, len(piece))
        self.matches.make_automaton()
        self.surfaces = pa.array(surface, pa.large_binary())
        self.bytes_known = any(self.byte_ids)
        self.neighbours = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        inside = any(pair[1] == SPACE != pair[0] for pair in self.neighbours)
        self.stretches = re.compile("(?s).+" if inside else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known = Stretches(self._stretch)
        self.pairs: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Repeated merging of the best-scored neighbours, the leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, before: str, piece: str) -> bool:
        """Whether merging the two from scratch gives them back."""
        known = self.pairs.get((before, piece))
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.pairs[before, piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return known

    def cut(self, text: str) -> list[str]:
        """The pieces of a stretch of text."""
        ends = [[i] for i in range(1, len(text) + 1)]
        for last, length in self.matches.iter(text):
            ends[last + 1 - length].append(last + 1)
        pairs, pieces, starts, at, failed = self.pairs, [""], [], 0, 0
        while at < len(text):
            before, longest_last = pieces[-1], ends[at]
            while longest_last:
                end = longest_last.pop()
                piece = text[at:end]
                fits = pairs.get((before, piece))
                if not failed >> end & 1 and (self.fits(before, piece) if fits is None else fits):
                    pieces.append(piece)
                    starts.append(at)
                    at = end
                    break
            else:
                failed |= 1 << at
                pieces.pop()
                at = starts.pop()
        return pieces[1:]

    def _ids_of(self, piece: str) -> list[int]:
        """The id of a piece; a character that the vocabulary lacks is spelt in bytes."""
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.byte_ids[b] for b in piece.encode()] if self.bytes_known else [self.unknown]

    def _stretch(self, text: str) -> bytes:
        """Ids of a stretch; its independent parts may be known."""
        breaks = [i for i, pair in enumerate(map(add, text, text[1:]), 1) if pair not in self.neighbours]
        if breaks:
            return b"".join([self.known[text[a:b]] for a, b in zip([0, *breaks], [*breaks, len(text)])])
        pieces = self.cut(text)
        try:
            ids = [self.ids[piece] for piece in pieces]
        except KeyError:
            ids = [i for piece in pieces for i in self._ids_of(piece)]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        stretches = self.stretches.findall(self.normalize(text))
        return np.frombuffer(b"".join(map(self.known.__getitem__, stretches)), np.int32)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids, without the space that encoding puts in front."""
        spelt = self.surfaces.take(ids.flatten())
        if not len(spelt):
            return [""] * len(ids)
        _, places, written = spelt.buffers()
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        bounds = np.frombuffer(places, np.int64)[np.cumsum([0, *lengths])].tolist()
        written = memoryview(written)
        texts = [str(written[a:b], "utf-8", "replace") for a, b in zip(bounds, bounds[1:])]
        return [text[1:] if text[:1] == " " else text for text in texts]


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model of a file; it is read once in each process."""
    return PieceModel(path)


def _added(rows: DataFrame, source: str, target: str, kind: T.DataType, change) -> DataFrame:
    """``rows`` with the column ``target``, made from the Arrow column ``source``."""
    kept = rows.drop(target) if source != target else rows
    schema = T.StructType([*(f for f in kept.schema if f.name != target), T.StructField(target, kind)])
    names = [f.name for f in schema]

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            made = change(batch[source])
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names[:-1]), made], names)

    return kept.mapInArrow(extended, schema)


def encode_texts(rows: DataFrame, model: str, source: str = "text", target: str = "ids") -> DataFrame:
    """Adds the ids of each text as an array of int; a null text has none."""

    def encode(texts: pa.Array) -> pa.Array:
        encoder, lengths, ids = piece_model(model), [0], []
        for text in texts:
            ids.append(encoder.encode(text.as_py() or ""))
            lengths.append(len(ids[-1]))
        values = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), pa.array(values))

    return _added(rows, source, target, T.ArrayType(T.IntegerType()), encode)


def decode_ids(rows: DataFrame, model: str, source: str = "ids", target: str = "decoded") -> DataFrame:
    """Adds the text of each array of ids; null gives an empty text."""

    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(piece_model(model).decode(ids), pa.string())

    return _added(rows, source, target, T.StringType(), decode)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encodes and decodes the table ``documents``; returns digests of ids and text."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL)
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(texts, model).select("doc_id", "ids")
    digests = encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        "ids",
    )
    return decode_ids(digests, model).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
