"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dict):
        return (6, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return (2, int(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return (3, tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        return (4, v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat())
    if v is pd.NaT:
        return (0, "")
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if hasattr(v, "isoformat"):
        return (4, pd.Timestamp(v).isoformat())
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, int):
        return (2, v)
    return (5, str(v))


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    cols = table.column_names
    return cols, [tuple(r[c] for c in cols) for r in table.to_pylist()]


def normalized(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, tables_dir: str, sql: str, float_tol: float = 1e-6) -> int:
    gcols, grows = spark_rows(spark_df)
    wcols, wrows = duck_rows(tables_dir, sql)
    assert gcols == wcols, (gcols, wcols)
    g, w = normalized(grows), normalized(wrows)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        if a != b:
            for x, y in zip(a, b):
                if x == y:
                    continue
                if x[0] == 2 and y[0] == 2 and isinstance(x[1], float | int) and isinstance(y[1], float | int):
                    assert abs(x[1] - y[1]) <= float_tol * max(1.0, abs(y[1])), (a, b)
                else:
                    raise AssertionError(f"row differs:\n spark {a}\n duck  {b}")
    return len(g)
