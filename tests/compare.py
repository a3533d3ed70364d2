"""Helpers that compare a Spark DataFrame with the rows of reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

import duckdb

RAW_TABLES = ("games", "plays", "players", "tackles", "tracking", "pbp", "survey", "survey_export")


def duck(folder: str, tables: Iterable[str] = RAW_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)) if x is not None else "", x if x is not None else 0)
                 for x in row)


def rows_of_spark(df, columns: Sequence[str] | None = None, digits: int = 9):
    cols = list(columns or df.columns)
    return sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.select(*cols).collect()),
                  key=_key)


def rows_of_sql(con, sql: str, columns: Sequence[str], digits: int = 9):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i], digits) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same_rows(df, con, sql: str, digits: int = 9, columns: Sequence[str] | None = None):
    cols = list(columns or df.columns)
    got = rows_of_spark(df, cols, digits)
    want = rows_of_sql(con, sql, cols, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
