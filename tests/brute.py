"""Plain-Python versions of the feed and CSV rules, for checking the Spark jobs."""

from __future__ import annotations

import csv
import json

import duckdb

DECLARED = {
    "vin": "string", "manufacturer": "string", "year": "int", "model": "string",
    "latitude": "double", "longitude": "double", "timestamp": "bigint", "velocity": "int",
    "frontLeftDoorState": "string", "wipersState": "boolean", "gearPosition": "string",
    "driverSeatbeltState": "string",
}


def table(data_dir, name):
    con = duckdb.connect()
    rel = con.sql(f"SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def verdict(resp):
    st, body = resp["status_code"], resp["body"]
    if not 200 <= st <= 299:
        return "http_error", None
    if body is None:
        return "no_body", None
    try:
        v = json.loads(body)
    except ValueError:
        return "unparseable", None
    if not isinstance(v, list):
        return "not_array", None
    if not v:
        return "empty", v
    return "ok", v


def records(data_dir):
    out = []
    for r in table(data_dir, "feed_responses"):
        kind, v = verdict(r)
        if kind == "ok":
            out.extend((r["response_id"], i, e) for i, e in enumerate(v))
    return out


def typed(value, kind):
    if value is None:
        return None
    if kind == "string":
        return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    if kind in ("int", "bigint"):
        if isinstance(value, int) and not isinstance(value, bool):
            lim = 2**31 if kind == "int" else 2**63
            return value if -lim <= value < lim else None
        return None
    if kind == "double":
        if isinstance(value, (int, float)) and not isinstance(value, bool):
            return float(value)
        return None
    if kind == "boolean":
        return value if isinstance(value, bool) else None
    raise ValueError(kind)


def csv_files(data_dir):
    files: dict[str, list] = {}
    for r in table(data_dir, "csv_drop_lines"):
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    return {k: sorted(v) for k, v in files.items()}


def split(line):
    return next(csv.reader([line], strict=False)) if line != "" else [""]


def json_kind(v):
    """Type of one JSON value under the inference rules; None for null."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return ("struct", {k: json_kind(x) for k, x in v.items()})
    elem = None
    for x in v:
        elem = merge(elem, json_kind(x))
    return ("array", elem)


def merge(a, b):
    if a is None:
        return b
    if b is None or a == b:
        return a
    if isinstance(a, str) and isinstance(b, str) and {a, b} == {"bigint", "double"}:
        return "double"
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0]:
        if a[0] == "array":
            return ("array", merge(a[1], b[1]))
        fields = dict(a[1])
        for k, t in b[1].items():
            fields[k] = merge(fields.get(k), t)
        return ("struct", fields)
    return "string"


def render(k):
    if k is None:
        return "string"
    if isinstance(k, str):
        return k
    if k[0] == "array":
        return f"array<{render(k[1])}>"
    return "struct<" + ",".join(f"{n}:{render(t)}" for n, t in sorted(k[1].items())) + ">"
