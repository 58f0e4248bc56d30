"""Arrow batches of a bounded number of texts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Texts that a task works on at a time; bounds its memory.
TEXTS_AT_ONCE = 500
#: The same in bytes of text; a longer text is worked on alone.
BYTES_AT_ONCE = 2_000_000
#: Rows that a task hands to Python at a time, and rows that it reads from Parquet at a time.
ROWS_SETTINGS = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")


@contextmanager
def few_rows_at_once(spark: SparkSession, rows: int = TEXTS_AT_ONCE) -> Iterator[None]:
    """Jobs that run meanwhile read at most ``rows`` rows at a time, and hand no more to Python.

    Otherwise a task holds 4,096 texts of each column in one buffer, which is copied
    whenever it grows, and the Python worker gets a batch of 10,000.
    """
    before = {name: spark.conf.get(name) for name in ROWS_SETTINGS}
    for name, value in before.items():
        spark.conf.set(name, str(min(int(value), rows) if int(value) > 0 else rows))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = TEXTS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def batches_by_bytes(batches: Iterator[pa.RecordBatch], most: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Slices of batches with a ``text`` that have about ``most`` bytes of it."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size, dtype=np.int64) // most
        borders = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for first, end in zip(borders, borders[1:]):
            if end > first:
                yield batch.slice(first, end - first)
