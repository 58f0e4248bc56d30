"""Session-level helpers: the shared folder for checkpoints and job output.

Jobs that must cut lineage or need a scratch location use the folder the
cluster names in ``spark.checkpoint.dir``. It has to be shared storage that
every executor can reach; the library never falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(
            f"Set {CHECKPOINT_CONF} to a shared folder (for example an object-store "
            "or HDFS URI) before running jobs that checkpoint or stage data."
        )
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def written(frame: DataFrame, label: str) -> DataFrame:
    """``frame``, computed once and read back from the shared folder.

    Later stages see the same rows even if tasks are repeated. Spark knows the size
    then and broadcasts a small result by itself.
    """
    path = fresh_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that this run made with :func:`fresh_folder`."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
