"""Whitens embeddings: their leading directions become uncorrelated, each with variance one.

The directions are eigenvectors of the covariance, which is never built. The
Jacobi-Davidson method needs only its products with a few vectors at a time, and
each such product is one Spark job over all vectors: tasks centre their vectors,
multiply, and add up a small matrix. On the driver there are only such matrices,
one number a dimension and direction.

The search goes on until the residual of every direction is down to rounding.
Directions that are so far are locked: they stay in the subspace and are not
corrected any more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookroll.session import fresh_folder, remove_folder

COMPONENTS = 16
#: Vectors are put on a grid, as whole numbers: ``floor(GRID * value) + OFFSET``.
GRID, OFFSET = 64, 1_000_000
#: Values beyond it count as infinite; on the grid they would not fit in a long.
LARGEST = 1e15
#: A residual counts as rounding below this share of the largest eigenvalue.
ROUNDING = 2e-14
#: Directions without as large a share of the largest eigenvalue have no variance.
NO_VARIANCE = 1e-12
#: Directions searched beside the wanted ones, so that none is missed.
SPARE = 8
#: Products for one round of corrections.
INNER_STEPS = 6
MOST_ROUNDS = 200

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column, advancing together."""

    def divided(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b > 0)

    solution = before = direction = direction_before = np.zeros_like(right)
    size = np.linalg.norm(right, axis=0)
    vector, left = divided(right, size), size
    cosine = cosine_before = np.ones_like(size)
    sine = sine_before = np.zeros_like(size)
    for _ in range(steps):
        image = product(vector)
        overlap = (vector * image).sum(0)
        image = image - overlap * vector - size * before
        next_size = np.linalg.norm(image, axis=0)
        diagonal = cosine * overlap - cosine_before * sine * size
        length = np.hypot(diagonal, next_size)
        above, far_above = sine * overlap + cosine_before * cosine * size, sine_before * size
        cosine_before, sine_before = cosine, sine
        cosine, sine = divided(diagonal, length), divided(next_size, length)
        direction, direction_before = divided(vector - far_above * direction_before - above * direction, length), direction
        solution = solution + cosine * left * direction
        left = -sine * left
        before, vector, size = vector, divided(image, next_size), next_size
    return solution


def _orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the orthonormal columns ``against``."""
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1e-300)
    for _ in range(2):
        vectors = vectors - against @ (against.T @ vectors)
        left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, sizes > 1e-10]
    return vectors


def leading_eigenpairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    The matrix has ``size`` rows, no negative eigenvalues, and is known by its
    ``product`` with the columns of a matrix.
    """
    wanted = min(wanted, size)
    width = min(wanted + SPARE, size)
    basis = _orthonormal(np.random.default_rng(0).standard_normal((size, width)), np.zeros((size, 0)))
    images = product(basis)
    for _ in range(MOST_ROUNDS):
        projected = basis.T @ images
        values, turns = np.linalg.eigh((projected + projected.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        vectors, moved = basis @ turns[:, :width], images @ turns[:, :width]
        residuals = moved - vectors * values[:width]
        open_pairs = np.flatnonzero(np.linalg.norm(residuals[:, :wanted], axis=0) > ROUNDING * values[0])
        if not len(open_pairs) or basis.shape[1] == size:
            return values[:wanted], vectors[:, :wanted]
        shifts = values[open_pairs]

        def projected_out(x: np.ndarray) -> np.ndarray:
            return x - vectors @ (vectors.T @ x)

        def correction(x: np.ndarray) -> np.ndarray:
            x = projected_out(x)
            return projected_out(product(x) - x * shifts)

        steps = minres(correction, -projected_out(residuals[:, open_pairs]), INNER_STEPS)
        if basis.shape[1] + len(open_pairs) > max(4 * width, width + wanted):
            basis, images = basis @ turns[:, : 2 * width], images @ turns[:, : 2 * width]
        new = _orthonormal(steps, basis)
        if not new.shape[1]:
            return values[:wanted], vectors[:, :wanted]
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
    raise ArithmeticError(f"no convergence to double precision after {MOST_ROUNDS} rounds")


def on_grid(vector: Column | str) -> Column:
    """The vector's whole numbers; null if it is null, empty or holds null or non-finite values."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v.cast("double")) < LARGEST, F.lit(False)))
    whole = F.transform(vector, lambda v: F.floor(v.cast("double") * GRID) + OFFSET)
    return F.when(finite & (F.size(vector) > 0), whole)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass
class Whitening:
    """What is known of the fitted vectors; ``components`` has one column for each direction."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float

    def scaled(self, vectors: np.ndarray) -> np.ndarray:
        """``count * vectors - sums``, exactly."""
        if self.count * (int(np.abs(vectors).max(initial=0)) + 1) < 1 << 62:
            return vectors * self.count - self.sums.astype(np.int64)
        return vectors.astype(object) * self.count - self.sums

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Sums of the squares of :meth:`scaled`; ``None`` where a long can't hold them."""
        scaled = self.scaled(vectors)
        if vectors.shape[1] * (int(np.abs(scaled).max(initial=0)) + 1) ** 2 < 1 << 63:
            return (scaled.astype(np.int64) ** 2).sum(1).tolist()
        return [d if d < 1 << 63 else None for d in (scaled.astype(object) ** 2).sum(1).tolist()]

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        centred = self.scaled(vectors).astype(float) / self.count
        return centred @ self.components / np.sqrt(self.variances)


def _covariance_product(fitted: DataFrame, count: int, sums: np.ndarray) -> Product:
    """Multiplies the covariance of the column ``x`` with matrices, one job each."""
    centring = Whitening(count, sums, np.empty(0), np.empty((len(sums), 0)), 0.0, 0.0)

    def product(right: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(right)
            for batch in batches:
                centred = centring.scaled(_matrix(batch["x"])).astype(float) / count
                total += centred.T @ (centred @ right)
            rows = pa.array(list(total), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), rows], ["dimension", "part"])

        parts = fitted.mapInArrow(partial, "dimension int, part array<double>")
        added = parts.groupBy("dimension").agg(F.array(*(F.sum(F.col("part")[i]) for i in range(right.shape[1]))).alias("total"))
        return np.array([row["total"] for row in sorted(added.collect())]) / count

    return product


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Finds the leading directions of the distinct vectors ``x`` (arrays of longs of one length).

    There are fewer than ``components`` if the vectors have no variance in more
    directions; ``None`` without any vector.
    """
    spark = vectors.sparkSession
    folder = fresh_folder(spark, "distinct-vectors")
    vectors.select("x").distinct().write.parquet(folder)
    fitted = spark.read.parquet(folder)
    places = fitted.select(F.posexplode("x").alias("place", "value")).groupBy("place")
    sums = places.agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total"), F.count("*").alias("count")).orderBy("place").collect()
    if not sums:
        remove_folder(spark, folder)
        return None
    count = sums[0]["count"]
    totals = np.array([int(row["total"]) for row in sums], object)
    product = _covariance_product(fitted, count, totals)
    values, directions = leading_eigenpairs(product, len(totals), components)
    real = values > NO_VARIANCE * values[0]
    values, directions = values[real], directions[:, real]
    roots = np.sqrt(values)
    error = np.abs(directions.T @ product(directions) / np.outer(roots, roots) - np.eye(len(values))).max(initial=0.0) if len(values) else 0.0
    means = [int(t) / count for t in totals]
    squares = F.aggregate(F.zip_with("x", F.array(*map(F.lit, means)), lambda x, m: (x - m) * (x - m)), F.lit(0.0), lambda a, b: a + b)
    total_variance = fitted.agg(F.sum(squares)).first()[0] / count
    remove_folder(spark, folder)
    return Whitening(count, totals, values, directions, total_variance, float(error))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Adds ``x``, the vector on the grid, and leaves out rows without one.

    All vectors need the same length: those of another than the commonest (of
    equally common ones, the greatest) are left out too.
    """
    placed = embeddings.drop("x").withColumn("x", on_grid("embedding")).where("x is not null")
    length = placed.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return placed.where(F.size("x") == (length["length"] if length else 0))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and direction, directions by falling variance from 1.

    Repeated rows come out repeatedly, though equal vectors count once in the
    fit. Rows that :func:`usable_vectors` leaves out are missing. Returns
    ``vec_id``, ``component``, ``n`` (distinct vectors), ``deviation`` (the squared
    distance from the mean, times ``n`` squared, exact; null if beyond a long),
    ``whitened``, ``explained`` (share of the total variance) and
    ``identity_error`` (how far the covariance of the result is from identity).
    """
    usable = usable_vectors(embeddings.select("vec_id", "embedding"))
    model = fit_whitening(usable, components)
    names = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    kinds = [T.IntegerType(), T.LongType(), T.LongType(), T.DoubleType(), T.DoubleType(), T.DoubleType()]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = len(model.variances) if model else 0
        for batch in batches:
            if not directions:
                continue
            vectors = _matrix(batch["x"])
            rows = len(vectors)
            each = np.repeat(np.arange(rows), directions)
            columns = [
                batch["vec_id"].take(pa.array(each)),
                pa.array(np.tile(np.arange(1, directions + 1, dtype=np.int32), rows)),
                pa.array(np.full(len(each), model.count)),
                pa.array(model.deviations(vectors), pa.int64()).take(pa.array(each)),
                pa.array(model.whitened(vectors).ravel()),
                pa.array(np.tile(model.variances / model.total_variance, rows)),
                pa.array(np.full(len(each), model.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", *names])

    schema = T.StructType([usable.schema["vec_id"], *(T.StructField(*c) for c in zip(names, kinds))])
    return usable.select("vec_id", "x").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading 16 directions of the table ``embeddings``, whitened."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
