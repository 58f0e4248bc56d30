"""Language identification with a string kernel.

The kernel counts the letter sequences of one to four bytes that two texts
share, whatever their frequency, and divides by the geometric mean of how many
each has. A text is compared with a fixed number of training texts, the
landmarks; the Nystroem method turns these similarities into features, and one
ridge regression for each language decides. Scoring a batch of texts is one
matrix product.

Training takes a bounded number of labelled texts of each language to the
driver; everything else runs on whole texts in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookroll.llm.batches import small_batches

UNDETERMINED = "und"
#: Sequences are hashed to this many places.
PLACES = 1 << 14
LENGTHS = (1, 2, 3, 4)
LANDMARKS = 160
#: Most training texts of each language.
TEXTS_OF_LANGUAGE = 400
RIDGE = 1e-3
TEXTS_AT_ONCE = 256


def _letters() -> np.ndarray:
    """Maps ASCII bytes that are no letters to a space and keeps all others."""
    table = np.arange(256, dtype=np.uint32)
    table[[i for i in range(128) if not chr(i).isalpha()]] = 32
    return table


LETTERS = _letters()


def presence(texts: list[str | None]) -> np.ndarray:
    """Which hashed letter sequences each text has: texts x ``PLACES``, 0 or 1."""
    out = np.zeros((len(texts), PLACES), np.float32)
    for row, text in zip(out, texts):
        letters = LETTERS[np.frombuffer((text or "").lower().encode(), np.uint8)]
        mixed = np.zeros(len(letters), np.uint32)
        for n in LENGTHS:
            if len(letters) < n:
                break
            mixed = (mixed[: len(letters) - n + 1] + letters[n - 1 :]) * np.uint32(0x9E3779B1)
            row[(mixed ^ (mixed >> np.uint32(15))) % PLACES] = 1
    return out


def similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The kernel of all pairs of two presence matrices; 0 for texts without sequences."""
    sizes = np.sqrt(np.outer(left.sum(1), right.sum(1)))
    return (left @ right.T) / np.maximum(sizes, 1)


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Texts x languages; near 1 for the language of a text and 0 for others."""
        near = similarity(presence(texts), np.unpackbits(self.landmarks, axis=1).astype(np.float32))
        return np.column_stack([near, np.ones(len(texts))]) @ self.weights


def train(seen: np.ndarray, languages: list[str]) -> LanguageModel | None:
    """Ridge regressions on Nystroem features of texts' :func:`presence`; ``None`` without texts."""
    if not languages:
        return None
    names = sorted(set(languages))
    chosen = seen[np.linspace(0, len(seen) - 1, min(LANDMARKS, len(seen))).astype(int)]
    values, vectors = np.linalg.eigh(similarity(chosen, chosen).astype(float))
    usable = values > 1e-6 * values.max()
    root = vectors[:, usable] / np.sqrt(values[usable])
    features = np.column_stack([similarity(seen, chosen) @ root, np.ones(len(seen))])
    targets = np.array([[language == name for name in names] for language in languages], float)
    balance = np.sqrt(1 / targets.sum(0) @ targets.T)[:, None]
    weighted = features * balance
    solved = np.linalg.solve(
        weighted.T @ weighted + RIDGE * np.eye(features.shape[1]), weighted.T @ (targets * balance)
    )
    return LanguageModel(names, np.packbits(chosen.astype(bool), axis=1), np.vstack([root @ solved[:-1], solved[-1:]]))


def train_on(documents: DataFrame, most: int = TEXTS_OF_LANGUAGE) -> LanguageModel | None:
    """A model from the ``text`` and ``lang`` of documents.

    Takes up to ``most`` texts of each language, those whose ids have the
    smallest hashes. Rows without text or language are left out. Only hashed letter
    sequences of these texts reach the driver, a bounded number of bits each.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    drawn = F.xxhash64("doc_id").cast("double") / 2.0**64 + 0.5
    # Hashes are spread evenly, so three times the wanted share surely holds enough.
    shares = known.groupBy("lang").agg((F.lit(3.0 * most) / F.count("*")).alias("share"))
    # One row for each language; a join by language would gather its texts in one task.
    few = known.join(F.broadcast(shares), "lang").where((drawn <= F.col("share")) | (F.col("share") > 0.5))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = few.select("doc_id", "lang", "text").withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, TEXTS_AT_ONCE):
            bits = np.packbits(presence(batch["text"].to_pylist()).astype(bool), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["place"], batch["lang"], batch["doc_id"], pa.array([row.tobytes() for row in bits], pa.binary())], ["place", "lang", "doc_id", "bits"]
            )

    schema = T.StructType([*(chosen.schema[c] for c in ("place", "lang", "doc_id")), T.StructField("bits", T.BinaryType())])
    rows = chosen.mapInArrow(sequences, schema).orderBy("place", "lang", "doc_id").collect()
    bits = np.frombuffer(b"".join(row["bits"] for row in rows), np.uint8).reshape(len(rows), -1) if rows else np.zeros((0, PLACES // 8), np.uint8)
    return train(np.unpackbits(bits, axis=1).astype(np.float32), [row["lang"] for row in rows])


def lowest_score(documents: DataFrame, model: LanguageModel | None) -> float:
    """A score below which a text is in no learned language.

    Half of what all but one in a thousand of the ``documents`` reach whose language
    is known and recognised. They should not have been trained on.
    """
    known = documents.where("lang is not null").select("doc_id", "text", "lang")
    right = with_language(known, model).where("lang_pred = lang")
    return (right.agg(F.percentile_approx("score", 0.001)).first()[0] or 0.0) / 2


def with_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1), replacing columns of these names.

    A text that is null or has no letter gets ``und`` and score 0, and so do all
    texts if there is no model.
    """
    kept = documents.drop("lang_pred", "score")
    names = [*kept.columns, "lang_pred", "score"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, TEXTS_AT_ONCE):
            lettered = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False).to_numpy(False)
            if model is None:
                lettered[:] = False
                scores = np.zeros((batch.num_rows, 1))
            else:
                scores = model.scores(batch["text"].to_pylist())
            best = scores.argmax(1)
            language = [model.languages[i] if ok else UNDETERMINED for i, ok in zip(best, lettered)]
            score = np.where(lettered, np.clip(scores.max(1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(language, pa.string()), pa.array(score)], names)

    schema = T.StructType([*kept.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return kept.mapInArrow(predict, schema)


def is_held_out() -> Column:
    """The quarter of documents that no model is trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each text of the table ``documents``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_on(documents.where(~is_held_out()))
    predicted = with_language(documents.select("doc_id", "text"), model)
    return predicted.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
