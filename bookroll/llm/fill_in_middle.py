"""Moves the middle of texts to their end, so that a model learns to fill gaps.

A text is cut at two line borders into prefix, middle and suffix, which are put
together again in another order with marks between them. Where the borders lie
depends on the number of lines, and that is counted by content-defined chunks: a
rolling hash of the last bytes says where a chunk ends, so that passages which
texts share fall into the same chunks wherever they stand. What is known of a
chunk (line ends and characters) is remembered by its content and not counted
again. Running totals over a text's chunks tell in which chunk a border lies; only
this one is searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookroll.llm.batches import batches_by_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SEED = 7
#: Per cent of the texts that are rearranged, and of these, that begin with the suffix.
REARRANGED, SUFFIX_FIRST_SHARE = 100, 50

#: The rolling hash covers this many bytes, one bit each.
WINDOW = 32
#: A chunk ends where as many leading bits of the hash are zero; 1024 bytes on average.
ZERO_BITS = 10
#: Longer chunks are cut.
LONGEST_CHUNK = 1 << 16
#: Bytes of chunks remembered by each process.
REMEMBERED = 1 << 26

#: One random-looking number for each byte.
_SCATTER = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(29)).astype(np.uint32)


class ChunkCache(dict):
    """Line ends and characters of chunks, found by the chunks' content."""

    held = 0

    def __missing__(self, chunk: bytes) -> tuple[int, int]:
        if self.held > REMEMBERED:
            self.clear()
            self.held = 0
        self.held += len(chunk)
        self[chunk] = summary = chunk.count(b"\n"), len(chunk) - _continued(chunk)
        return summary


def _continued(data: bytes) -> int:
    """How many bytes go on with a character that began before them."""
    return int(np.count_nonzero(np.frombuffer(data, np.int8) < -64))


def chunk_ends(data: bytes, borders: np.ndarray) -> np.ndarray:
    """Where chunks end in texts that follow each other and end at ``borders``."""
    rolling = _SCATTER[np.frombuffer(data, np.uint8)]
    width = 1
    while width < WINDOW:
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint32(width))
        width *= 2
    found = np.flatnonzero(rolling >> np.uint32(32 - ZERO_BITS) == 0) + 1
    starts = np.append(0, borders)[np.searchsorted(borders, found, "left")]
    found = np.union1d(found[found - starts >= WINDOW], borders)
    gaps = np.diff(found, prepend=0)
    long = np.flatnonzero(gaps > LONGEST_CHUNK)
    cut = [np.arange(found[i] - gaps[i] + LONGEST_CHUNK, found[i], LONGEST_CHUNK) for i in long]
    return np.union1d(found, np.concatenate(cut)) if cut else found


class LineBorders:
    """Finds line borders of one text by the totals over its chunks."""

    def __init__(self, text: bytes, ends: list[int], cache: ChunkCache):
        self.text, self.ends = text, [0, *ends]
        known = [cache[text[a:b]] for a, b in zip(self.ends, self.ends[1:])]
        self.lines = np.cumsum([0, *(lines for lines, _ in known)])
        self.characters = np.cumsum([0, *(characters for _, characters in known)])
        self.count = int(self.lines[-1]) + (not text.endswith(b"\n") and text != b"")

    def after(self, lines: int) -> tuple[int, int]:
        """Bytes and characters of the first ``lines`` lines."""
        if lines == 0:
            return 0, 0
        if lines == self.count:
            return len(self.text), int(self.characters[-1])
        chunk = int(np.searchsorted(self.lines, lines)) - 1
        at = self.ends[chunk]
        for _ in range(lines - int(self.lines[chunk])):
            at = self.text.index(b"\n", at) + 1
        inside = self.text[self.ends[chunk] : at]
        return at, int(self.characters[chunk]) + len(inside) - _continued(inside)


def _rearranged(text: bytes, lines: LineBorders, numbers: tuple[int, ...], rearranged: int, suffix_first: int) -> tuple:
    """Form, characters of prefix and middle, and the text in its new order."""
    marked = any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or numbers[2] % 100 >= rearranged:
        return PLAIN, None, None, text
    (first, before), (second, until) = (lines.after(n) for n in sorted(h % (lines.count + 1) for h in numbers[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if numbers[3] % 100 < suffix_first:
        form, parts = SUFFIX_FIRST, ((SUFFIX, suffix), (PREFIX, prefix), (MIDDLE, middle))
    else:
        form, parts = PREFIX_FIRST, ((PREFIX, prefix), (SUFFIX, suffix), (MIDDLE, middle))
    return form, before, until - before, b"".join(mark.encode() + part for mark, part in parts)


def fill_in_middle(
    documents: DataFrame, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST_SHARE
) -> DataFrame:
    """Adds ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, replacing columns of these names.

    ``n`` is the number of lines. The two borders, and whether and how a text is
    rearranged, depend on ``seed``, ``doc_id`` and ``n`` alone, so rows that repeat
    an id and text come out equal. Texts that are empty or hold one of the marks
    stay ``plain``, with null counts of characters. A null text counts as empty, a
    null id as the word null.
    """
    added = {"n": T.LongType(), "form": T.StringType(), "prefix_chars": T.LongType(), "middle_chars": T.LongType(), "output": T.StringType()}
    kept = documents.drop(*added)
    names = [*kept.columns, *added]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache()
        for batch in batches_by_bytes(batches):
            texts = [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]
            borders = np.cumsum([len(text) for text in texts])
            ends = chunk_ends(b"".join(texts), borders)
            rows = []
            for doc_id, text, border in zip(batch["doc_id"].to_pylist(), texts, borders.tolist()):
                start = border - len(text)
                own = ends[np.searchsorted(ends, start, "right") : np.searchsorted(ends, border, "right")] - start
                lines = LineBorders(text, own.tolist(), cache)
                digest = hashlib.sha256(f"{seed}:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
                numbers = tuple(int(digest[i : i + 8], 16) for i in range(0, 32, 8))
                rows.append((lines.count, *_rearranged(text, lines, numbers, rearranged, suffix_first)))
            n, form, before, middle, output = zip(*rows)
            counts = [pa.array(c, pa.int64()) for c in (n, before, middle)]
            new = [counts[0], pa.array(form, pa.string()), *counts[1:], pa.array(output, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names)

    return kept.mapInArrow(rearrange, T.StructType([*kept.schema, *(T.StructField(*c) for c in added.items())]))


def restored(output: Column | str, form: Column | str) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))

    def between(first: str, last: str | None) -> Column:
        rest = F.split_part(output, F.lit(first), F.lit(2))
        return F.split_part(rest, F.lit(last), F.lit(1)) if last else rest

    prefix = F.when(form == SUFFIX_FIRST, between(PREFIX, MIDDLE)).otherwise(between(PREFIX, SUFFIX))
    suffix = F.when(form == SUFFIX_FIRST, between(SUFFIX, PREFIX)).otherwise(between(SUFFIX, MIDDLE))
    return F.when(form == PLAIN, output).otherwise(F.concat(prefix, between(MIDDLE, None), suffix))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of each text of the table ``documents``, rearranged and put back."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored("output", "form"), 256).alias("restored_sha256")]
    return fill_in_middle(documents).select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
