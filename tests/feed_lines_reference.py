"""Brute-force reading of delivered files with Python's csv module.

The test counterpart of ``bookroll.sources.feed_lines``: each file is rebuilt
from its lines in order and parsed in one go on the driver, which is fine for
test-sized deliveries only.
"""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io
import re

from bookroll.schemas import FEED_COLUMNS, FEED_FIELDS

_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
_TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
LIMITS = {"bigint": 2**63, "int": 2**31}


def typed(text, kind):
    if text is None:
        return None
    if kind == "string":
        return text
    if kind in LIMITS:
        if not _INT.fullmatch(text):
            return None
        v = int(text)
        return v if -LIMITS[kind] <= v < LIMITS[kind] else None
    if kind.startswith("decimal"):
        if not _DEC.fullmatch(text):
            return None
        v = decimal.Decimal(text).quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)
        return v if abs(v) < decimal.Decimal("1000000") else None
    if kind == "timestamp":
        if not _TS.fullmatch(text):
            return None
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    raise TypeError(kind)


KINDS = [t.simpleString() for _, t in FEED_FIELDS]


def records(lines):
    """{file: [(first_line, raw, cells)]} from (file_name, line_no, line) rows."""
    files = {}
    for f, n, line in sorted(lines):
        files.setdefault(f, []).append((n, line[:-1] if line.endswith("\r") else line))
    out = {}
    for f, rows in files.items():
        recs, cur, start, parity = [], [], None, 0
        for n, line in rows:
            if not cur and line == "":
                continue
            if not cur:
                start = n
            cur.append(line)
            parity = (parity + line.count('"')) % 2
            if parity == 0:
                raw = "\n".join(cur)
                cells = next(csv.reader(io.StringIO(raw), quoting=csv.QUOTE_NOTNULL, strict=False), [])
                recs.append((start, raw, cells))
                cur = []
        if cur:
            raw = "\n".join(cur)
            cells = next(csv.reader(io.StringIO(raw + '"'), quoting=csv.QUOTE_NOTNULL, strict=False), [])
            recs.append((start, raw, cells))
        out[f] = recs
    return out


def reason(cells):
    n = len(cells)
    if n < 50:
        return "short"
    if n > 50:
        return "long"
    if cells[0] in (None, "") or typed(cells[0], "bigint") is None:
        return "bad_id"
    if cells[49] not in (None, "") and typed(cells[49], "timestamp") is None:
        return "bad_created_at"
    for i, k in enumerate(KINDS):
        if k != "string" and cells[i] not in (None, "") and typed(cells[i], k) is None:
            return "bad_value"
    return None


def typed_row(cells):
    return tuple(typed(cells[i] if i < len(cells) else None, k) for i, k in enumerate(KINDS))


def summary(recs):
    out = []
    for f, rs in recs.items():
        header, data = rs[0], rs[1:]
        h = header[2][:]
        if h and h[0] is not None and h[0].startswith("\ufeff"):
            h[0] = h[0][1:]
        seen, rep = set(), 0
        for _, _, c in data:
            t = tuple(c)
            rep += t in seen
            seen.add(t)
        bad = sum(
            any(k != "string" and i < len(c) and c[i] not in (None, "") and typed(c[i], k) is None
                for i, k in enumerate(KINDS))
            for _, _, c in data
        )
        out.append((f, len(data), h == FEED_COLUMNS, sum(len(c) < 50 for _, _, c in data),
                    sum(len(c) > 50 for _, _, c in data), bad, rep))
    return out
