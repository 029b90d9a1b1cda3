"""Comparing a Spark result with the rows of a DuckDB statement."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

INPUT_TABLES = [
    "filer_rows", "contribution_rows", "receipt_rows", "expense_rows", "debt_rows",
    "summary_pages", "portal_pages", "stored_files", "layout_docs", "code_lists",
]


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def duckdb_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def diff(df, con, sql: str, show: int = 5) -> str:
    """Empty when both sides hold the same multiset of rows, else a report."""
    cols, got = spark_rows(df)
    want = duckdb_rows(con, sql, cols)
    if got == want:
        return ""
    extra = list((got - want).items())[:show]
    missing = list((want - got).items())[:show]
    return (f"columns {cols}: spark {sum(got.values())} rows, duckdb {sum(want.values())} rows\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}")
