"""Compare a Spark result with a DuckDB check query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from importlib import resources

import duckdb


def sql_text(module: str, name: str) -> str:
    return resources.files(module).joinpath(f"{name}.sql").read_text()


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_rows, duck, ordered: bool = False):
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in duck]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    na, nb = (normalized(a), normalized(b)) if not ordered else (
        [tuple(_norm(v) for v in r) for r in a], [tuple(_norm(v) for v in r) for r in b])
    for x, y in zip(na, nb):
        assert len(x) == len(y), f"column counts differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-7, abs_tol=1e-9), f"{x} != {y}"
            else:
                assert u == v, f"{x} != {y}"
