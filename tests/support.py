"""Helpers for the tests: data folders and comparison with reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

INPUT_TABLES = ("timeseries", "districts", "district_series", "population",
                "state_snapshot", "raw_feed")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding the test tables")
    return root


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v))
                 for v in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> str | None:
    """None if the two row multisets match, values compared with float tolerance."""
    if len(a) != len(b):
        return f"row counts differ: {len(a)} != {len(b)}"
    sa = sorted((tuple(_norm(v) for v in r) for r in a), key=_key)
    sb = sorted((tuple(_norm(v) for v in r) for r in b), key=_key)
    for i, (x, y) in enumerate(zip(sa, sb)):
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return f"row {i} col {j}: {u!r} != {v!r}\n{x}\n{y}"
                elif not math.isclose(u, v, rel_tol=rel, abs_tol=1e-9):
                    return f"row {i} col {j}: {u!r} != {v!r}\n{x}\n{y}"
            elif u != v:
                return f"row {i} col {j}: {u!r} != {v!r}\n{x}\n{y}"
    return None
