"""Comparing a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("customers", "subscriptions", "invoices", "risk_replies")


def duck_connection(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "tolist"):
        return tuple(value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(value)
    if isinstance(value, (int,)) and not isinstance(value, bool):
        return int(value)
    return value


def _rows(records) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def spark_rows(df) -> list[tuple]:
    return _rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, _rows(rel.fetchall())


def compare(df, con, sql: str, tol: float = 1e-9) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when they agree)."""
    problems = []
    cols, expected = duck_rows(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark {df.columns} vs sql {cols}")
    got = spark_rows(df)
    if len(got) != len(expected):
        problems.append(f"row count differs: spark {len(got)} vs sql {len(expected)}")
    bad = 0
    for g, e in zip(got, expected):
        if len(g) != len(e) or not all(_close(a, b, tol) for a, b in zip(g, e)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: spark {g} vs sql {e}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
