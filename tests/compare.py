"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["detail_history", "summary_revisions", "topic_records", "feed_frames", "symbol_directory", "ticker_requests"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return repr(tuple(float(f"{v:.6g}") if isinstance(v, float) else v for v in row))


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=_key)


def rows_of_duck(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = []
    for row in res.fetchall():
        rec = dict(zip(names, row))
        out.append(tuple(_norm(rec[c]) for c in columns))
    return sorted(out, key=_key)


def _close(a, b, rel=1e-9):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-12):
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_rows, duck_rows, name):
    assert len(spark_rows) == len(duck_rows), f"{name}: {len(spark_rows)} rows vs reference {len(duck_rows)}"
    bad = [(a, b) for a, b in zip(spark_rows, duck_rows) if not _close(a, b)]
    assert not bad, f"{name}: {len(bad)} differing rows, first {bad[:3]}"
