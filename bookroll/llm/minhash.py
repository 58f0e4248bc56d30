"""Near-duplicate documents by weighted MinHash with darts.

A document is a set of five-word shingles weighted by how often they occur. Each
shingle owns a region as high as its weight, cut into unit cells. Random darts,
a function of the cell alone, arrive in each cell one after the other; every dart
belongs to one coordinate of the signature, and the earliest dart of a coordinate
is its value. Two documents agree in a coordinate with a probability equal to
their weighted Jaccard similarity. Only darts that arrive early enough to matter
are thrown, so a signature costs about the same for short and long texts.

Documents that agree in a band of coordinates meet in a bucket; buckets with the
same documents are one. There their shingles are compared: those linked to a
document join its group and are compared with the rest in turn, until no
document can join any more. So large groups of copies take few comparisons, no
group is missed, and a bucket returns one link per document, never all pairs.
Very large buckets are dealt out in tiles that bring every two documents together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookroll.llm.batches import few_rows_at_once, small_batches
from bookroll.operators.components import connected_components
from bookroll.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at the threshold shares no band with a probability of 0.0002.
BANDS, BAND_ROWS = 28, 6
COORDINATES = BANDS * BAND_ROWS
#: Documents of a bucket that a tile takes two times of.
TILE_DOCUMENTS = 500
#: Hashed ids by which texts that meet no other are left out early; bounds that table.
ID_SLOTS = 1 << 20

ODD = 0x9E3779B97F4A7C15
GOLDEN = np.uint64(ODD)
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``ODD`` and its inverse, modulo 2**64, to the powers below ``2**bits``."""
    inverse = pow(ODD, -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full((1 << bits) - 1, x, np.uint64)]) for x in (ODD, inverse))


def cells(text: str | None) -> np.ndarray:
    """One hash for each occurrence of each shingle, sorted; equal for equal occurrences.

    Words are divided by white space. A text of fewer than five words is one
    shingle; a text without words has none.
    """
    raw = np.frombuffer((text or "").encode(), np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[False, raw > 32, False]))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _powers(max(17, len(raw).bit_length()))
    sums = np.r_[np.uint64(0), np.cumsum(raw * powers[: len(raw)], dtype=np.uint64)]
    words = _mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
    width = min(SHINGLE_WORDS, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        shingles = _mixed(shingles * GOLDEN + words[i : len(words) - width + 1 + i])
    shingles.sort()
    first = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]])
    occurrence = np.arange(len(shingles)) - np.repeat(first, np.diff(np.r_[first, len(shingles)]))
    found = _mixed(shingles + occurrence.astype(np.uint64) * GOLDEN)
    found.sort()
    return found


def groups_of(documents: list[np.ndarray], least: float) -> np.ndarray:
    """The first member of each document's group, by weighted Jaccard similarity of :func:`cells`."""
    sizes = np.array([len(d) for d in documents])
    distinct, numbers = np.unique(np.concatenate(documents), return_inverse=True)
    places = np.split(numbers, np.cumsum(sizes)[:-1])
    first, rest, waiting = np.arange(len(documents)), np.arange(len(documents)), []
    of_rest, owner = numbers, np.repeat(rest, sizes)
    while len(rest):
        if not waiting:
            waiting, seed = [rest[0]], rest[0]
            joined = rest[:1]
        else:
            here = waiting.pop()
            marked = np.zeros(len(distinct), bool)
            marked[places[here]] = True
            both = np.bincount(owner, marked[of_rest], len(documents))[rest]
            joined = rest[both >= least * (sizes[rest] + sizes[here] - both) - 1e-9]
            waiting += joined.tolist()
            first[joined] = seed
        if len(joined):
            out = np.zeros(len(documents), bool)
            out[joined] = True
            rest, keep = rest[~out[rest]], ~out[owner]
            of_rest, owner = of_rest[keep], owner[keep]
    return first


def signatures(documents: list[np.ndarray]) -> np.ndarray:
    """The earliest dart of each coordinate for each document (documents x coordinates)."""
    sizes = np.array([len(d) for d in documents])
    best = np.full(len(documents) * COORDINATES, NONE)
    limit = COORDINATES * (np.log(COORDINATES) + 2) / np.maximum(sizes, 1)
    unfinished = np.flatnonzero(sizes)
    while len(unfinished):
        cell = np.concatenate([documents[i] for i in unfinished])
        owner, arrival = np.repeat(unfinished, sizes[unfinished]), np.zeros(len(cell))
        while len(cell):
            cell = _mixed(cell + GOLDEN)
            arrival = arrival - np.log1p(-(cell >> np.uint64(11)).astype(float) * 2.0**-53)
            early = arrival < limit[owner]
            cell, owner, arrival = cell[early], owner[early], arrival[early]
            dart = _mixed(cell ^ GOLDEN)
            time = arrival.astype(np.float32).view(np.uint32).astype(np.uint64)
            place = owner * COORDINATES + (dart % np.uint64(COORDINATES)).astype(np.int64)
            np.minimum.at(best, place, time << np.uint64(32) | dart >> np.uint64(32))
        empty = (best.reshape(-1, COORDINATES)[unfinished] == NONE).any(1)
        unfinished = unfinished[empty]
        limit[unfinished] *= 2
    return best.reshape(-1, COORDINATES)


def band_keys(found: np.ndarray) -> np.ndarray:
    """One key for each band of each signature."""
    bands = found.reshape(len(found), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_ROWS):
        keys = _mixed(keys * GOLDEN + bands[:, :, i])
    return keys.view(np.int64)


def _banded(documents: DataFrame) -> DataFrame:
    """``doc_id``, a digest of the text and its band keys; without texts that have no words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch["text"].to_pylist()
            found = [cells(text) for text in texts]
            some = np.array([len(f) > 0 for f in found], bool)
            keys = band_keys(signatures([f for f in found if len(f)]))
            digests = [hashlib.blake2b(t.encode(), digest_size=16).digest() for t, ok in zip(texts, some) if ok]
            offsets = pa.array(np.arange(len(keys) + 1) * BANDS, pa.int32())
            listed = pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))
            columns = [batch["doc_id"].filter(pa.array(some)), pa.array(digests, pa.binary()), listed]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "keys"])

    rows = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return rows.mapInArrow(sign, "doc_id long, digest binary, keys array<long>")


def _with_cells(documents: DataFrame) -> DataFrame:
    """``doc`` and the first halves of its text's cells, as little-endian 32-bit numbers."""

    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            halves = [(cells(text.as_py()) >> np.uint64(32)).astype("<u4").tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(halves, pa.binary())], ["doc", "cells"])

    return documents.mapInArrow(halve, "doc long, cells binary")


def _links(tiles: DataFrame, least: float) -> DataFrame:
    """Links ``a``-``b`` of the groups within each tile; a tile's rows follow each other."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch[name].to_pylist() for name in ("key", "tile", "doc", "cells")))

        a, b = [], []
        for _, tile in groupby(rows(), key=lambda row: row[:2]):
            documents = {doc: np.frombuffer(raw, "<u4") for _, _, doc, raw in tile}
            ids = list(documents)
            for i, j in enumerate(groups_of(list(documents.values()), least).tolist()):
                if i != j:
                    a.append(ids[i])
                    b.append(ids[j])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return tiles.select("key", "tile", "doc", "cells").mapInArrow(link, "a long, b long")


def _texts_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents in ``ids``.

    Most texts meet no other. A small table of hashed ids leaves nearly all of these
    out where they are read, so that they are not shuffled to join the exact ids.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS))
    slots = F.broadcast(ids.select(slot.alias("slot")).distinct())
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.join(slots, slot == F.col("slot"), "left_semi").join(ids, "doc_id", "left_semi")


def near_duplicates(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Groups documents whose five-word shingles are at least ``least`` similar.

    Takes ``doc_id`` (long) and ``text``. Groups are connected: each member is
    similar to another one, not always to all. Returns ``doc_id``, ``group_id``
    (the group's smallest id) and ``kept`` (is that id itself) for each row.
    Texts that are null or have no words are groups of their own, and so are rows
    without id. Equal texts are always in one group.
    """
    checkpoint_root(documents.sparkSession)
    with few_rows_at_once(documents.sparkSession):
        banded = _banded(documents).checkpoint()
    classes = banded.groupBy("digest").agg(F.min("doc_id").alias("doc"), F.first("keys").alias("keys"))
    keyed = classes.select("doc", F.explode("keys").alias("key"))
    same = [F.bit_xor(F.xxhash64("doc", F.lit(i))).alias(f"set_{i}") for i in range(2)]
    buckets = keyed.groupBy("key").agg(F.count("*").alias("size"), *same).where("size > 1")
    buckets = buckets.groupBy("size", "set_0", "set_1").agg(F.min("key").alias("key")).select("key", "size")
    members = keyed.join(buckets, "key").checkpoint()

    texts = _texts_of(documents, members.select(F.col("doc").alias("doc_id")).distinct())
    blocks = F.ceil(F.col("size") / TILE_DOCUMENTS).cast("int")
    own = F.pmod(F.xxhash64("doc", "key"), blocks).cast("int")
    tile = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other))
    tiles = members.select("key", "doc", F.explode(tile).alias("tile")).join(_with_cells(texts), "doc")
    tiles = tiles.repartition("key", "tile").sortWithinPartitions("key", "tile", "doc")
    with few_rows_at_once(documents.sparkSession):
        groups = connected_components(_links(tiles, least))

    of_class = classes.select("digest", "doc").join(groups, F.col("doc") == F.col("node"), "left")
    group = banded.select("doc_id", "digest").join(of_class, "digest").select("doc_id", F.coalesce("component", "doc").alias("group_id"))
    rows = documents.select(F.col("doc_id").cast("long")).join(group.distinct(), "doc_id", "left")
    group_id = F.coalesce("group_id", "doc_id")
    return rows.select("doc_id", group_id.alias("group_id"), F.coalesce(group_id == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate texts of the table ``documents``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
