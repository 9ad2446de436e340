"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from tests.conftest import duck


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    return v


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_sql(data_dir, sql, columns=None):
    con = duck(data_dir)
    rel = con.sql(sql)
    names = rel.columns
    out = rel.fetchall()
    if columns:
        idx = [names.index(c) for c in columns]
        out = [tuple(r[i] for i in idx) for r in out]
    return [tuple(_norm(v) for v in r) for r in out]


def assert_same_rows(df, data_dir, sql, columns=None):
    cols = columns or df.columns
    got = Counter(rows_of_spark(df, cols))
    want = Counter(rows_of_sql(data_dir, sql, cols))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
