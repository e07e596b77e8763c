"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["customers", "accounts", "categories", "txns", "loan_payments", "instruments", "raw_payloads",
          "trades", "flag_reviews", "api_run_log"]


def duck(path: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (Decimal, int)) and not isinstance(v, bool):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(spark_df, con, sql: str, columns: list[str] | None = None):
    """Return (ok, message). Compares the columns both sides have, as multisets of rows."""
    got = spark_df.collect()
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    want = res.fetchall()
    cols = [c for c in (columns or spark_df.columns) if c in dcols]
    gi = [spark_df.columns.index(c) for c in cols]
    wi = [dcols.index(c) for c in cols]
    g = sorted((tuple(_norm(r[i]) for i in gi) for r in got), key=_key)
    w = sorted((tuple(_norm(r[i]) for i in wi) for r in want), key=_key)
    if g == w:
        return True, f"{len(g)} rows match on {cols}"
    gs, ws = set(g), set(w)
    extra = [r for r in g if r not in ws][:5]
    missing = [r for r in w if r not in gs][:5]
    return False, f"spark {len(g)} rows, duckdb {len(w)} rows on {cols}\n extra: {extra}\n missing: {missing}"
