"""Compares whole results with what a DuckDB statement gives."""

import math
import os

import duckdb

TABLES = ("listing_raw", "listing_page", "shop_selector", "market_ref", "file_inventory")


def duck_for(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def _key(t):
    return tuple((x is None, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in t)


def rows_of_spark(df):
    cols = df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def _same(u, v, rel, abs_tol):
    if isinstance(u, float) and isinstance(v, (float, int)) or isinstance(v, float) and isinstance(u, (float, int)):
        return math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol)
    return u == v


def assert_same_rows(spark_df, con, sql, rel=1e-9, abs_tol=1e-9):
    cols = spark_df.columns
    a = rows_of_spark(spark_df)
    b = rows_of_duck(con, sql, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if not all(_same(u, v, rel, abs_tol) for u, v in zip(x, y))]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
