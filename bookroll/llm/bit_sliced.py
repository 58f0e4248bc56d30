"""Exact top-k search by inner product over a bit-sliced index.

Vectors are turned into integers and spread over blocks of rows. Within a block
each component is quantised to a few bits, and bit ``b`` of component ``d`` of
all rows forms one bitmap (a slice). A query adds the slices that its own
quantised weights call for, with bitwise adders on whole bitmaps, which yields
every row's approximate score in slices again. Walking these from the most
significant one down finds the k-th best approximate score; rows that could
still reach the k best, by a bound on the quantisation error, are scored
exactly. The result is therefore exact.

Every query block meets every row block once: the work is the product of both,
split into cells of bounded size. Only each cell's best rows are kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
BLOCK_QUERIES = 2048
SLICE_BITS = 6
WEIGHT_BITS = 6
#: Queries whose bitmaps are added together; keeps them in the processor's cache.
QUERIES_AT_ONCE = 64
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _packed(bits: np.ndarray) -> np.ndarray:
    """Booleans along the last axis as 64-bit words."""
    spare = -bits.shape[-1] % 64
    padded = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, spare)])
    return np.ascontiguousarray(np.packbits(padded, axis=-1, bitorder="little")).view("<u8")


class BlockIndex:
    """The bit slices of a block of integer vectors (rows x components)."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.low = values.min(0).astype(float)
        self.step = max(1.0, np.ceil((values.max(0) - self.low + 1).max() / 2**SLICE_BITS))
        levels = ((values - self.low) // self.step).astype(np.int64)
        self.middle = (2**SLICE_BITS - 1) / 2
        self.spread = np.sqrt(((levels - self.middle) ** 2).sum(1).max())
        rest = values - (self.low + self.step * (levels + 0.5))
        self.rest = np.sqrt((rest**2).sum(1).max())
        self.slices = np.stack([_packed((levels.T >> b & 1).astype(bool)) for b in range(SLICE_BITS)])
        self.present = _packed(np.ones(len(ids), bool))

    def _sums(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices of each query's weighted sum of levels (queries x words), lowest first.

        For a negative weight the inverted level counts, so all terms are positive.
        """
        columns: list[list[np.ndarray]] = []

        def put(place: int, bitmap: np.ndarray) -> None:
            while True:
                while len(columns) <= place:
                    columns.append([])
                waiting = columns[place]
                waiting.append(bitmap)
                if len(waiting) < 3:
                    return
                a, b, c = waiting
                either = a ^ b
                columns[place] = [either ^ c]
                bitmap, place = (a & b) | (either & c), place + 1

        inverted = np.where(weights < 0, ALL, np.uint64(0))
        chosen = [np.where(np.abs(weights) >> b & 1, ALL, np.uint64(0)) for b in range(WEIGHT_BITS)]
        for d in range(weights.shape[1]):
            for b in range(SLICE_BITS):
                level = self.slices[b, d] ^ inverted[:, d, None]
                for c, mask in enumerate(chosen):
                    put(b + c, level & mask[:, d, None])
        sums, place = [], 0
        while place < len(columns):
            waiting = columns[place]
            if len(waiting) == 2:
                a, b = waiting
                columns[place] = [a ^ b]
                put(place + 1, a & b)
            sums.append(columns[place][0])
            place += 1
        return sums

    def _candidates(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Booleans (queries x rows) that include each query's k best rows."""
        terms = queries * self.step
        unit = np.maximum(np.abs(terms).max(1) / (2**WEIGHT_BITS - 1), 1e-300)
        weights = np.rint(terms / unit[:, None]).astype(np.int64)
        missed = terms - unit[:, None] * weights
        error = np.sqrt((missed**2).sum(1)) * self.spread + np.sqrt((queries**2).sum(1)) * self.rest
        sums = self._sums(weights)
        above = np.zeros_like(sums[0])
        equal = np.broadcast_to(self.present, above.shape)
        kth = np.zeros(len(queries))
        for place in reversed(range(len(sums))):
            more = equal & sums[place]
            enough = np.bitwise_count(above | more).sum(1) >= k
            kth += enough * 2.0**place
            above = np.where(enough[:, None], above, above | more)
            equal = np.where(enough[:, None], more, equal & ~sums[place])
        least = np.maximum(0, np.floor(kth - 2 * error * (1 + 1e-9) / unit) - 1).astype(np.int64)
        above, equal = np.zeros_like(above), np.broadcast_to(self.present, above.shape)
        for place in reversed(range(len(sums))):
            asked = np.where(least >> place & 1, ALL, np.uint64(0))[:, None]
            above = above | (equal & sums[place] & ~asked)
            equal = equal & ~(sums[place] ^ asked)
        found = np.ascontiguousarray(above | equal).view(np.uint8)
        return np.unpackbits(found, axis=1, bitorder="little", count=len(self.ids)).astype(bool)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """(query id, row id, score) of each query's k best other rows of the block."""
        out = []
        for first in range(0, len(queries), QUERIES_AT_ONCE):
            some = slice(first, first + QUERIES_AT_ONCE)
            close = self._candidates(queries[some].astype(float), k + 1)
            for query_id, query, rows in zip(query_ids[some].tolist(), queries[some], close):
                rows = np.flatnonzero(rows)
                ids, scores = self.ids[rows], self.values[rows] @ query
                order = np.lexsort((ids, -scores))
                order = order[ids[order] != query_id][:k]
                out += zip([query_id] * len(order), ids[order].tolist(), scores[order].tolist())
        return out


def _usable(vector: Column) -> Column:
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & (F.size(vector) > 0), F.lit(False))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest integer inner product for each query.

    Both tables have ``vec_id`` (unique, long) and ``embedding`` (array of
    numbers). Each component x counts as floor(scale * x). A row is no match of
    a query with its own id. Ties go to the smaller ``vec_id``. Vectors that are
    null, empty or hold null or non-finite components take no part; a query
    meets the vectors of its own length only. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; scores have to fit in 64 bits.
    """

    def prepared(table: DataFrame) -> DataFrame:
        whole = table.where(_usable(F.col("embedding"))).select("vec_id", "embedding")
        values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
        return whole.select("vec_id", values.alias("vector"), F.size("embedding").alias("length"))

    rows, asked = prepared(vectors), prepared(queries)
    row_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    cell = ["length", "row_block", "query_block"]
    rows = rows.withColumn("row_block", block(row_blocks)).withColumn("query_block", every(query_blocks))
    asked = asked.withColumn("query_block", block(query_blocks)).withColumn("row_block", every(row_blocks))

    def search(some_rows: pd.DataFrame, some_queries: pd.DataFrame) -> pd.DataFrame:
        found: list = []
        if len(some_rows) and len(some_queries):
            index = BlockIndex(some_rows["vec_id"].to_numpy(), np.stack(some_rows["vector"]))
            found = index.best(some_queries["vec_id"].to_numpy(), np.stack(some_queries["vector"]), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    best = rows.groupBy(cell).cogroup(asked.groupBy(cell)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches among all ``embeddings`` for those whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
