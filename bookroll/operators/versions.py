"""Ordering record versions within a business key.

A key's versions are ordered newest first: version time descending with null
after every time, then record id descending with null last. Of versions equal in
both, the one with the highest worker id leads, so that every report and load
picks alike. The order is a
window specification, so Spark plans the top-1 case as a ``WindowGroupLimit``
that keeps only the leading row of each key inside every map task before the
shuffle: a key that holds a large share of the feed sends one row per task
across the network, not all of its versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from bookroll.schemas import KEY, RANK, RECORD_ID, VERSION_TIME, WORKER
from bookroll.session import written


def newest_first(
    df: DataFrame, time_col: str = VERSION_TIME, id_col: str = RECORD_ID
) -> list[Column]:
    """Sort keys for newest-first order of ``df`` with nulls after every value."""
    columns = [time_col, id_col, *(c for c in df.columns if c == WORKER)]
    return [F.col(c).desc_nulls_last() for c in columns]


def version_window(
    df: DataFrame,
    keys: list[str | Column] | None = None,
    time_col: str = VERSION_TIME,
    id_col: str = RECORD_ID,
) -> WindowSpec:
    """Window over each key's versions, newest first."""
    return Window.partitionBy(*(keys or [KEY])).orderBy(*newest_first(df, time_col, id_col))


def with_version_rank(
    df: DataFrame,
    keys: list[str | Column] | None = None,
    rank_col: str = RANK,
    time_col: str = VERSION_TIME,
    id_col: str = RECORD_ID,
) -> DataFrame:
    """Number each key's rows 1, 2, 3 ... newest first, with no gaps or ties."""
    w = version_window(df, keys, time_col, id_col)
    return df.withColumn(rank_col, F.row_number().over(w))


def version_rank(df: DataFrame) -> DataFrame:
    """Every feed row with its position among its key's versions."""
    return with_version_rank(df).select(RECORD_ID, KEY, VERSION_TIME, RANK)


def latest_per_key(
    df: DataFrame,
    keys: list[str | Column] | None = None,
    keep_rank: bool = False,
    time_col: str = VERSION_TIME,
    id_col: str = RECORD_ID,
) -> DataFrame:
    """The newest row of each key, valid or not; null keys form one group.

    Keeps the whole winning row (unlike ``dropDuplicates``, which keeps an
    arbitrary one).
    """
    ranked = with_version_rank(df, keys, RANK, time_col, id_col).where(F.col(RANK) == 1)
    return ranked if keep_rank else ranked.drop(RANK)


def heavy_keys(df: DataFrame, key: str, heavy_rows: int) -> DataFrame:
    """``_hk``: the keys with more than ``heavy_rows`` rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return written(counts.where(F.col("_n") > heavy_rows).select(F.col(key).alias("_hk")), "heavy-keys")


def _cuts(slices: int) -> list[float]:
    return [i / slices for i in range(1, slices)]


def with_slices(hot: DataFrame, key: str, most_rows: int, slices: int, time_col: str, id_col: str) -> DataFrame:
    """Add ``_slice``, which rises from a key's newest rows to its oldest.

    Times are cut at approximate quantiles. A time at which a cut lies is a slice
    of its own, and so are the rows without time. If such a slice has more than
    ``most_rows`` rows it is cut again at quantiles of the record ids. Rows equal in
    time and id share a slice.
    """
    micros = F.unix_micros(F.col(time_col))
    times = hot.groupBy(F.col(key).alias("_hk")).agg(F.percentile_approx(micros, _cuts(slices), 10_000).alias("_times"))
    times = written(times, "version-times")
    newer = F.size(F.filter("_times", lambda t: t > micros)) * 2 + F.array_contains("_times", micros).cast("int")
    placed = hot.join(times, hot[key].eqNullSafe(times["_hk"])).drop("_hk")
    placed = placed.withColumn("_time", F.when(micros.isNull(), F.lit(2 * slices + 1)).otherwise(newer)).drop("_times")

    one_time = placed.where("_time % 2 = 1").groupBy(F.col(key).alias("_hk"), F.col("_time").alias("_ht"))
    ids = one_time.agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx(id_col, _cuts(slices), 10_000).alias("_ids"))
    ids = written(ids.where(F.col("_n") > most_rows).drop("_n"), "version-ids")
    found = placed.join(ids, placed[key].eqNullSafe(ids["_hk"]) & (placed["_time"] == ids["_ht"]), "left")
    higher = F.when(F.col(id_col).isNull(), F.lit(slices)).otherwise(F.size(F.filter("_ids", lambda i: i > F.col(id_col))))
    part = F.when(F.col("_ids").isNull(), F.lit(0)).otherwise(higher)
    return found.withColumn("_slice", F.struct(F.col("_time").alias("time"), part.alias("ids"))).drop("_hk", "_ht", "_ids", "_time")


def rank_versions(
    df: DataFrame,
    key: str = KEY,
    rank_col: str = RANK,
    heavy_rows: int = 1_000_000,
    slices: int = 1024,
    time_col: str = VERSION_TIME,
    id_col: str = RECORD_ID,
) -> DataFrame:
    """Exact newest-first position of every row within its key, skew-proof.

    Keys with at most ``heavy_rows`` rows are ranked by an ordinary window. Heavier
    ones are cut into slices (:func:`with_slices`); each slice is ranked in its own
    task and shifted by the number of the key's rows in newer slices, so the
    numbering equals the plain window's.
    """
    heavy = heavy_keys(df, key, heavy_rows)
    if heavy.isEmpty():
        return with_version_rank(df, [key], rank_col, time_col, id_col)
    is_heavy = df[key].eqNullSafe(heavy["_hk"])
    light = with_version_rank(df.join(heavy, is_heavy, "left_anti"), [key], rank_col, time_col, id_col)

    sliced = with_slices(df.join(heavy, is_heavy, "left_semi"), key, heavy_rows, slices, time_col, id_col)
    sizes = sliced.groupBy(F.col(key).alias("_hk"), F.col("_slice").alias("_hs")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("_hk").orderBy("_hs").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_hk", "_hs", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(key, "_slice").orderBy(*newest_first(df, time_col, id_col))
    sliced = sliced.withColumn("_local", F.row_number().over(local))
    ranked = sliced.join(offsets, sliced[key].eqNullSafe(offsets["_hk"]) & (sliced["_slice"] == offsets["_hs"]))
    ranked = ranked.withColumn(rank_col, (F.col("_local") + F.col("_offset")).cast("int"))
    return light.unionByName(ranked.select(*df.columns, rank_col))


def max_before(
    df: DataFrame,
    key: str,
    order_col: str,
    value_col: str,
    out_col: str,
    heavy_rows: int = 1_000_000,
    slices: int = 1024,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among the key's rows with a
    strictly smaller ``order_col`` (a whole number). Rows with a null key or
    order are left out.

    Light keys use one window. A heavy key (more than ``heavy_rows`` rows) is
    cut into ``slices`` ranges of ``order_col`` at approximate quantiles; each
    range computes its own running maximum, and the maxima of earlier ranges
    (one row per range) are carried in, so the result is exact and no key is
    processed by one task.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(order_col).isNotNull())
    heavy = heavy_keys(rows, key, heavy_rows)
    earlier = Window.partitionBy(key).orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    if heavy.isEmpty():
        return rows.withColumn(out_col, F.max(value_col).over(earlier))
    light = rows.join(heavy, rows[key] == heavy["_hk"], "left_anti").withColumn(
        out_col, F.max(value_col).over(earlier)
    )

    hot = rows.join(heavy, rows[key] == heavy["_hk"], "left_semi")
    bounds = hot.groupBy(F.col(key).alias("_hk")).agg(F.percentile_approx(F.col(order_col), _cuts(slices), 10_000).alias("_bounds"))
    bounds = written(bounds, "order-cuts")
    sliced = (
        hot.join(bounds, hot[key] == bounds["_hk"])
        .withColumn("_slice", F.size(F.filter("_bounds", lambda b: b < F.col(order_col))))
        .drop("_hk", "_bounds")
    )
    local = Window.partitionBy(key, "_slice").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    sliced = sliced.withColumn("_local", F.max(value_col).over(local))
    per_slice = sliced.groupBy(key, "_slice").agg(F.max(value_col).alias("_slice_max"))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.withColumn("_carry", F.max("_slice_max").over(before)).select(
        F.col(key).alias("_hk"), F.col("_slice").alias("_hs"), "_carry"
    )
    joined = sliced.join(carry, (sliced[key] == carry["_hk"]) & (sliced["_slice"] == carry["_hs"]))
    hot_out = joined.withColumn(out_col, F.greatest("_local", "_carry")).select(*df.columns, out_col)
    return light.drop("_hk").select(*df.columns, out_col).unionByName(hot_out)
