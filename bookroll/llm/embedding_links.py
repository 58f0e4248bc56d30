"""Near-duplicate embeddings: exact links by cosine, and the groups they form.

Vectors are compared in square tiles of a bounded number of rows. Both sides of
a tile are turned to the principal axes of a sample, so that the leading
dimensions carry most of the length. Products are accumulated over growing
numbers of leading dimensions; what the rest can add is at most the product of
the rests' lengths, and pairs that cannot reach the threshold any more are
given up. The axes affect speed only; links are decided on full products.

A tile returns how many links each vector has and one link per vector to its
group within the tile, never all pairs. Exact copies are compared once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookroll.operators.components import connected_components
from bookroll.session import checkpoint_root

COSINE = 0.93
TILE_ROWS = 2048
#: Vectors that the principal axes are taken from: those with the smallest hashes.
AXES_ROWS = 5000
#: Below this share of open pairs they are finished one by one.
FEW = 0.02


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthogonal axes of the unit rows, the one with most of the length first."""
    units = unit_rows(vectors)
    return np.linalg.eigh(units.T @ units)[1][:, ::-1]


def close_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray | None, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of unit vectors with a cosine of at least ``least``."""
    a, b = (left, right) if axes is None else (left @ axes, right @ axes)
    rows, columns = np.arange(len(a)), np.arange(len(b))
    size, done, upto = a.shape[1], 0, 8
    sums = np.zeros((len(a), len(b)))
    while upto < size:
        sums += a[rows, done:upto] @ b[columns, done:upto].T
        rest = np.sqrt((a[rows, upto:] ** 2).sum(1))[:, None] * np.sqrt((b[columns, upto:] ** 2).sum(1))
        open_ = sums + rest >= least - 1e-9
        if open_.mean() < FEW:
            i, j = np.nonzero(open_)
            i, j = rows[i], columns[j]
            near = np.concatenate(
                [np.einsum("ij,ij->i", left[i[k : k + 50_000]], right[j[k : k + 50_000]]) for k in range(0, len(i), 50_000)]
                or [np.zeros(0)]
            )
            return i[near >= least], j[near >= least]
        keep_rows, keep_columns = open_.any(1), open_.any(0)
        sums, rows, columns = sums[keep_rows][:, keep_columns], rows[keep_rows], columns[keep_columns]
        done, upto = upto, 2 * upto
    i, j = np.nonzero(left[rows] @ right[columns].T >= least)
    return rows[i], columns[j]


def smallest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node reachable by the links ``i``-``j``."""
    lowest = np.arange(n)
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, i, before[j])
        np.minimum.at(lowest, j, before[i])
        lowest = lowest[lowest]
        if (lowest == before).all():
            return lowest


def linked_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Direct links and group of every row of ``vectors``.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of numbers) and
    ``label``. Two vectors are linked if their labels are equal and their cosine
    is at least ``cosine``. Vectors that are null, empty, zero or hold null or
    non-finite components, vectors without label and vectors of different
    lengths are linked with nothing. Returns ``vec_id``, ``n_links``,
    ``component_id`` (smallest id reachable) and ``kept`` (is that id itself).
    """
    checkpoint_root(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", "embedding", usable.alias("usable"))

    sample = rows.where("usable").orderBy(F.xxhash64("vec_id")).limit(AXES_ROWS).select("embedding").toPandas()["embedding"]
    lengths = sample.map(len)
    axes = {int(n): principal_axes(np.stack(sample[lengths == n]).astype(float)) for n in lengths.unique()}

    same = ["label", "embedding"]
    classes = rows.where("usable").groupBy(same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    sizes = classes.groupBy("label").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = classes.join(sizes, "label").withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"row": F.least("own", "other"), "column": F.greatest("own", "other"), "size": F.size("embedding")})

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("id", ignore_index=True)
        units = unit_rows(np.stack(tile["embedding"]).astype(float))
        turn = axes.get(units.shape[1])
        if tile["row"][0] == tile["column"][0]:
            i, j = close_pairs(units, units, turn, cosine)
            i, j = i[i < j], j[i < j]
        else:
            first = (tile["own"] == tile["row"]).to_numpy()
            left, right = np.flatnonzero(first), np.flatnonzero(~first)
            if not len(left) or not len(right):
                return pd.DataFrame({"id": [], "links": [], "root": []})
            i, j = close_pairs(units[left], units[right], turn, cosine)
            i, j = left[i], right[j]
        copies, ids = tile["copies"].to_numpy(), tile["id"].to_numpy()
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        found = pd.DataFrame({"id": ids, "links": links.astype(np.int64), "root": ids[smallest_linked(len(ids), i, j)]})
        return found[links > 0]

    found = (
        dealt.select("id", "copies", "embedding", "own", "row", "column", "label", "size")
        .groupBy("label", "size", "row", "column")
        .applyInPandas(compare, "id long, links long, root long")
        .checkpoint()
    )
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "root"))
    of_class = classes.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    of_class = of_class.select(*same, "id", "copies", "links", "component")
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    component = F.coalesce("component", "id", "vec_id")
    return (
        rows.join(of_class, same, "left")
        .select("vec_id", n_links.cast("long").alias("n_links"), component.alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate vectors of the table ``embeddings``."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
