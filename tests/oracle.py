"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["shop_events", "log_files", "game_messages", "players", "signups", "score_writes",
          "room_creates", "room_joins", "channel_messages"]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    import numpy as np
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if v is None or v is pd.NaT:
        return ("0null",)
    if isinstance(v, bool):
        return ("6bool", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("2num", float(f"{float(v):.9g}"))
    if isinstance(v, (list, tuple)):
        return ("3seq", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("4map", tuple((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return ("3seq", tuple(_norm(x) for x in v))
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("5ts", ts.isoformat())
    return ("7str", str(v))


def rows_of(records) -> list:
    return sorted((tuple(_norm(x) for x in rec) for rec in records), key=repr)


def spark_rows(df):
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(df, tables_dir: str, sql: str):
    e_cols, expected = duck(tables_dir, sql)
    g_cols, got = spark_rows(df)
    assert g_cols == e_cols, (g_cols, e_cols)
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e), (len(g), len(e))
    mism = [(a, b) for a, b in zip(g, e) if a != b]
    assert not mism, mism[:5]
