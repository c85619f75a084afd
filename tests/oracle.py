"""Compare a Spark result with the same statement run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("player", "game", "offense", "play", "sack", "injury", "projection",
          "expert_rank", "draft_market", "scoring_rule", "draws")


def data_dir(scale: str) -> str:
    """Folder of one scale under TEST_DATA_DIR (no default on purpose)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, columns, digits=6):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and not hasattr(v, "__len__") and pd.isna(v)) else v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, folder: str, sql: str, digits: int = 6):
    """Multiset equality of rows, doubles rounded to ``digits`` decimals."""
    got = spark_df.toPandas()
    want = duckdb_result(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got, got.columns, digits), rows_of(want, want.columns, digits)
    assert len(g) == len(w), (len(g), len(w))
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, bad[:5]
