"""Run reference SQL in DuckDB over a data folder and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "merchants", "monthly_sales", "customer_mix", "district_rent", "district_flow",
    "level_texts", "analysis_responses",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return norm_value(float(v))
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def diff_rows(spark_rows, sql_rows, limit: int = 5) -> list[str]:
    a = norm_rows(spark_rows)
    b = norm_rows(sql_rows)
    if a == b:
        return []
    msgs = [f"row counts: spark {len(a)} vs sql {len(b)}"]
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    msgs += [f"  spark only: {r}" for r in only_a]
    msgs += [f"  sql only:   {r}" for r in only_b]
    return msgs
