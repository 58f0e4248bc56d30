"""Run one report over a folder of tables and write its result as Parquet.

    python -m bookroll REPORT TABLES_FOLDER OUTPUT_PATH [--endpoint URL --access-key K --secret-key S]
    python -m bookroll --list

``TABLES_FOLDER`` holds ``<table>.parquet`` datasets (``insurance_feed``,
``feed_lines``, ``master_batches``, ``master_changes``). The output is
replaced.
"""

from __future__ import annotations

import argparse
import inspect

from bookroll import jobs
from bookroll.sources.object_store import add_store_arguments, session_for


def reports() -> dict[str, object]:
    """Every job of :mod:`bookroll.jobs` taking a session and a tables folder."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__ or name == "read_table":
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bookroll", description="Run one report over a folder of tables.")
    parser.add_argument("report", nargs="?")
    parser.add_argument("tables")
    parser.add_argument("output")
    add_store_arguments(parser)
    known = reports()
    if argv is not None and argv[:1] == ["--list"]:
        print("\n".join(sorted(known)))
        return
    args = parser.parse_args(argv)
    if args.report not in known:
        parser.error(f"unknown report {args.report!r}; choose from: {', '.join(sorted(known))}")
    spark = session_for(f"bookroll {args.report}", args)
    known[args.report](spark, args.tables).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    import sys

    main(sys.argv[1:])
