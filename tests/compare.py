"""Helpers to compare a Spark result with a DuckDB query of the expected result over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["raw_transactions", "counterparty_limits", "position_summary"]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    try:
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        return con.execute(sql).fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", v.quantize(decimal.Decimal("0.000001")))
    if isinstance(v, int):
        return ("num", decimal.Decimal(v).quantize(decimal.Decimal("0.000001")))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("float", float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("date", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("str", str(v))


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in (r if isinstance(r, tuple) else tuple(r))) for r in rows]
    return sorted(out, key=repr)


def diff(spark_rows, duck_rows, limit: int = 5) -> str | None:
    """None when the two multisets of rows are equal, else a short description."""
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark={len(a)} duckdb={len(b)}\n  only spark: {only_a}\n  only duckdb: {only_b}"
