"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookroll.session import checkpoint_root


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """``a``, ``b`` and the smallest neighbour ``m`` of ``a``, itself included.

    The minimum is taken before the shuffle and joined back, so that a node with
    very many neighbours is spread over many tasks.
    """
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of all linked nodes.

    ``links`` has two columns of node ids; direction and repetition do not
    matter, null ends and links of a node to itself are ignored. Each round
    connects every node's larger neighbours, then its smaller ones, to the
    smallest node next to it, until all nodes hang on the smallest node of
    their component. Rounds grow with the logarithm of the longest path. Each is
    written to the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns[:2]
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    pairs, before = pairs.distinct().checkpoint(), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _smallest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smaller = _smallest_neighbour(larger)
        pairs = (
            smaller.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("p"))
            .select("p.a", "p.b")
            .where("a != b")
            .distinct()
            .checkpoint()
        )
    roots = pairs.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
