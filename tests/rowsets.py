"""Compare Spark rows with DuckDB rows as multisets of normalized values."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import Row

TABLES = ("trade_pnl", "trade_pnl_copy", "invoice_ledger", "table_catalog", "copy_manifests",
          "copy_run_log", "compare_requests", "trade_mark", "trade_mark_copy")


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", format(v.normalize(), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("num", f"{v:.9g}")
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return ("num", str(v))
    return v


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def as_multiset(rows):
    return sorted((norm(tuple(r)) for r in rows), key=repr)
