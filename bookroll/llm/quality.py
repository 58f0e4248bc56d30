"""Text quality learned from trusted good texts and unlabelled ones.

Only good examples are labelled with confidence; web text is a mixture of good
and bad. The classifier minimises the non-negative risk of positive-unlabelled
learning: the loss of good texts taken as good, weighted with the share of good
texts (the class prior), plus the loss of unlabelled texts taken as bad, less
what good texts contribute to it. That difference is never let below zero,
which keeps the model from overfitting.

Texts are described by their style over the whole text: letters, symbols,
repetition, word lengths. Training uses a bounded number of texts; their
descriptions are made in Spark and only these go to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookroll.llm.batches import small_batches

#: Most texts of each kind, good and unlabelled, that a model is trained on.
TRAINING_TEXTS = 10_000
ACCEPTED = 0.3
KNOTS = 7
STEPS = 500
RATE = 0.05
DECAY = 1e-4

UPPER, LOWER, DIGITS = (np.arange(ord(a), ord(b) + 1) for a, b in ("AZ", "az", "09"))
SYMBOLS = np.array([i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,;:?'\"()-"])


def style(text: str | None) -> list[float]:
    """Describes a text by numbers that do not depend on its language or topic."""
    text = text or ""
    raw = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    words = text.split()
    n, size = max(len(words), 1), max(int(raw.sum()), 1)
    upper, lower = int(raw[UPPER].sum()), int(raw[LOWER].sum())
    distinct, pairs = len(set(words)), len(set(zip(words, words[1:])))
    repeated = sum(map(str.__eq__, words, words[1:]))
    return [
        np.log1p(n),
        upper / max(upper + lower, 1),
        raw[DIGITS].sum() / size,
        raw[SYMBOLS].sum() / n,
        raw[SYMBOLS].max() / n,
        (raw[46] + raw[44]) / n,
        raw[10] / n,
        raw[128:].sum() / size,
        distinct / n,
        np.log1p(distinct) / np.log1p(n),
        pairs / n,
        repeated / n,
        size / n,
    ]


@dataclass
class QualityModel:
    knots: np.ndarray
    weights: np.ndarray

    def score(self, styles: np.ndarray) -> np.ndarray:
        """0 to 1, higher for texts that are likelier good."""
        return 1 / (1 + np.exp(-np.clip(_curves(styles, self.knots) @ self.weights, -30, 30)))


def _curves(styles: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Each number as piecewise linear ramps between its knots, and a constant."""
    low, high = knots[:-1], knots[1:]
    ramps = np.clip((styles[:, None, :] - low) / np.maximum(high - low, 1e-9), 0, 1)
    return np.column_stack([ramps.reshape(len(styles), -1), np.ones(len(styles))])


def train(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel | None:
    """Minimises the non-negative risk; ``None`` if either kind of text is missing."""
    if not len(good) or not len(unlabelled):
        return None
    both = np.vstack([good, unlabelled])
    knots = np.vstack([np.quantile(both, np.linspace(0, 1, KNOTS), axis=0), both.mean(0)])
    knots.sort(axis=0)
    p, u = _curves(good, knots), _curves(unlabelled, knots)
    weights, first, second = np.zeros(p.shape[1]), np.zeros(p.shape[1]), np.zeros(p.shape[1])
    for step in range(1, STEPS + 1):
        of_p, of_u = p @ weights, u @ weights
        sure_p, sure_u = 1 / (1 + np.exp(-of_p)), 1 / (1 + np.exp(-of_u))
        as_good = prior * p.T @ (sure_p - 1) / len(p)
        as_bad = u.T @ sure_u / len(u) - prior * p.T @ sure_p / len(p)
        negative_risk = np.logaddexp(0, of_u).mean() - prior * np.logaddexp(0, of_p).mean()
        slope = (as_good + as_bad if negative_risk >= 0 else -as_bad) + DECAY * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= RATE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(knots, weights)


def with_style(rows: DataFrame) -> DataFrame:
    """Replaces ``text`` by its description ``style``."""
    kept = rows.drop("style")
    names = [c for c in kept.columns if c != "text"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            styles = [style(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(styles, pa.list_(pa.float64()))], [*names, "style"]
            )

    fields = [f for f in kept.schema if f.name != "text"]
    return kept.mapInArrow(describe, T.StructType([*fields, T.StructField("style", T.ArrayType(T.DoubleType()))]))


def train_on(documents: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> QualityModel | None:
    """A model for ``labels.quality`` from up to ``most`` good and ``most`` unlabelled texts.

    The good ones are documents labelled 1, the unlabelled ones any documents
    without a look at their labels; those with the smallest hashes are taken.
    The class prior is the share of 1 among the labels.
    """
    known = labels.where(F.col("quality").isNotNull())
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]

    def styles(ids: DataFrame, kind: str) -> np.ndarray:
        some = ids.select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(kind)), "doc_id").limit(most)
        rows = with_style(documents.select("doc_id", "text").join(F.broadcast(some), "doc_id", "left_semi")).orderBy("doc_id")
        return np.array([row["style"] for row in rows.collect()])

    return train(styles(known.where("quality = 1"), "good"), styles(documents, "any"), prior or 0.0)


def with_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """Adds ``score`` (0 to 1), replacing a column of this name.

    A null text counts as empty. Without a model every score is 0.5.
    """
    kept = documents.drop("score")
    names = [*kept.columns, "score"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            styles = np.array([style(text.as_py()) for text in batch["text"]]).reshape(batch.num_rows, -1)
            scores = model.score(styles) if model and len(styles) else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names)

    return kept.mapInArrow(rate, T.StructType([*kept.schema, T.StructField("score", T.DoubleType())]))


def is_held_out() -> Column:
    """The fifth of documents whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_on_tables(documents: DataFrame, labels: DataFrame) -> QualityModel | None:
    """A model from the documents and labels that are not held out."""
    return train_on(documents.where(~is_held_out()), labels.where(~is_held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each text of the table ``documents``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_on_tables(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    rated = with_quality(documents.select("doc_id", "text"), model)
    accepted = (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    return rated.select("doc_id", is_held_out().alias("held_out"), "score", accepted)
