"""Loading newly landed feed files into the bucketed master records.

Deliveries land in a folder as Parquet line tables (``line_no, line``), each file in
a folder of its own, ``file_name=<name>``, so that a run reads new files only. It takes the files that no earlier run recorded, sets failing records
aside and merges the others into the masters. The files are recorded last, so a
run stopped anywhere before is done again; merging a record twice changes
nothing, and set-aside records count only if their run was recorded.

Run as a standalone job::

    python -m bookroll.plans.landed LANDING_FOLDER OUTPUT_PATH [--endpoint URL --access-key K --secret-key S]
"""

from __future__ import annotations

import argparse
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from bookroll.plans.master_load import read_bucketed_masters
from bookroll.plans.quarantine import quarantine_delivery
from bookroll.plans.refresh import refresh_bucketed_masters
from bookroll.schemas import FEED_SCHEMA
from bookroll.session import fresh_folder, remove_folder
from bookroll.sources.feed_lines import FILE
from bookroll.sources.object_store import add_store_arguments, session_for

LANDED_SCHEMA = f"line_no long, line string, {FILE} string"
LOADED_FILES_SCHEMA = "file_name string, run string, loaded_at timestamp"


@dataclass(frozen=True)
class LandedReport:
    """Files and valid records that a run loaded, and the master records after it."""

    files: int
    raw_rows: int
    clean_rows: int


def _beside(output_path: str, name: str) -> str:
    return f"{output_path.rstrip('/')}-{name}"


def loaded_files(spark: SparkSession, output_path: str) -> DataFrame:
    """The files loaded into the masters at ``output_path``, each with its run."""
    try:
        return spark.read.schema(LOADED_FILES_SCHEMA).parquet(_beside(output_path, "loaded-files"))
    except AnalysisException:
        return spark.createDataFrame([], LOADED_FILES_SCHEMA)


def quarantined_records(spark: SparkSession, output_path: str) -> DataFrame:
    """Records that failed, with file name, first line, reason and text."""
    runs = loaded_files(spark, output_path).select("run").distinct()
    return spark.read.parquet(_beside(output_path, "quarantine")).join(runs, "run", "left_semi").drop("run")


def load_landed_files(spark: SparkSession, landing_path: str, output_path: str) -> LandedReport:
    """Load the files in ``landing_path`` that are not in ``output_path`` yet.

    Key state, refresh log, quarantine and the list of loaded files lie beside the
    output. A file has to land as a whole. One run at a time.
    """
    lines = spark.read.schema(LANDED_SCHEMA).parquet(landing_path)
    # Names come from the folders; no line is read for them.
    files = lines.select(FILE).distinct().join(loaded_files(spark, output_path), FILE, "left_anti")
    names = [r[0] for r in files.collect()]
    count = len(names)
    raw_rows = 0
    if count:
        run = uuid.uuid4().hex
        valid = fresh_folder(spark, "landed-records")
        new = lines.where(F.col(FILE).isin(names))
        quarantine_delivery(new, f"{_beside(output_path, 'quarantine')}/run={run}", valid)
        rows = spark.read.schema(FEED_SCHEMA).parquet(valid)
        raw_rows = rows.count()
        refresh_bucketed_masters(
            spark, rows, output_path, _beside(output_path, "key-state"), _beside(output_path, "refresh-log"), cut=run
        )
        record = spark.createDataFrame([(name, run) for name in names], f"{FILE} string, run string")
        record.withColumn("loaded_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(_beside(output_path, "loaded-files"))
        remove_folder(spark, valid)
    try:
        clean_rows = read_bucketed_masters(spark, output_path).count()
    except AnalysisException:  # No valid record has landed yet.
        clean_rows = 0
    return LandedReport(count, raw_rows, clean_rows)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Load newly landed feed files into the master records.")
    parser.add_argument("landing")
    parser.add_argument("output")
    add_store_arguments(parser)
    args = parser.parse_args(argv)
    report = load_landed_files(session_for("bookroll landed files", args), args.landing, args.output)
    print(f"files: {report.files}  raw rows: {report.raw_rows}  clean rows: {report.clean_rows}")


if __name__ == "__main__":
    main()
