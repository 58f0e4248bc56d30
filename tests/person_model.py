"""A plain-Python model of the person tables, applying statements one by one.

It is the brute-force counterpart of the Spark replay: rows are a list, a
delete filters the list, an update rewrites matching rows.
"""

from __future__ import annotations

import re
from collections import Counter

INT_RANGE = {"int": 2**31, "bigint": 2**63}
_INTEGER = re.compile(r"[+-]?[0-9]+")


def to_integer(text, kind="bigint"):
    if text is None:
        return None
    t = text.strip(" ")
    if not _INTEGER.fullmatch(t):
        return None
    v = int(t)
    limit = INT_RANGE[kind]
    return v if -limit <= v < limit else None


BASE = ["SO_SO_BHXH", "HO_TEN", "GIOI_TINH", "MA_TINH", "TUOI"]


def replay(batches, changes, table, ops=None):
    """Current rows (list of dicts) and history rows of ``table``."""
    types = {"SO_SO_BHXH": "string", "HO_TEN": "string", "GIOI_TINH": "string",
             "MA_TINH": "bigint" if table == "masters_partitioned" else "string", "TUOI": "int"}
    columns = list(BASE)
    by_batch = {}
    for b in batches:
        by_batch.setdefault(b["batch_no"], []).append(b)
    rows, history = [], []

    def convert(value, col):
        kind = types[col]
        return value if kind == "string" else to_integer(value, kind)

    for ch in sorted(changes, key=lambda c: c["change_id"]):
        if ch["table_name"] != table or (ops is not None and ch["op"] not in ops):
            continue
        op = ch["op"]
        if op == "append":
            new = []
            for b in by_batch.get(ch["batch_no"], []):
                r = {c: None for c in columns}
                for c in BASE:
                    r[c] = convert(b[c], c) if types[c] != "string" and isinstance(b[c], str) else b[c]
                new.append(r)
            rows.extend(new)
            history.append((ch["change_id"], "append", len(new), 0, len(rows)))
        elif op == "delete":
            keep = [r for r in rows if not (ch["match_key"] is not None and r["SO_SO_BHXH"] == ch["match_key"])]
            history.append((ch["change_id"], "delete", 0, len(rows) - len(keep), len(keep)))
            rows = keep
        elif op == "update":
            col = ch["column_name"]
            n = 0
            if col in columns and ch["match_key"] is not None:
                for r in rows:
                    if r["SO_SO_BHXH"] == ch["match_key"]:
                        r[col] = convert(ch["new_value"], col)
                        n += 1
            history.append((ch["change_id"], "overwrite", n, n, len(rows)))
        elif op == "add_column":
            if ch["column_name"] not in columns:
                columns.append(ch["column_name"])
                types[ch["column_name"]] = ch["new_value"] or "string"
                for r in rows:
                    r[ch["column_name"]] = None
    return rows, history, columns


def bag(rows, columns):
    return Counter(tuple(r.get(c) for c in columns) for r in rows)
