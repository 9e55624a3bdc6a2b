"""Helpers that compare a Spark result with the same query run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["money_transfers", "invoice_lines", "jokes", "joke_ratings", "movie_titles",
          "rating_block_lines", "rating_messages"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def canon(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           if not isinstance(x, tuple) else (False, "t", str(x))
                                           for x in r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(folder: str, sql: str):
    return duck(folder).execute(sql).fetchall()


def assert_same(df, folder: str, sql: str, digits=6):
    got = canon(spark_rows(df), digits)
    want = canon(duck_rows(folder, sql), digits)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    assert got == want
