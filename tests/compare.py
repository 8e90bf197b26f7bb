"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb

TABLES = [
    "model_levels", "surface_fields", "surface_pressure", "surface_geopotential", "flashes",
    "hybrid_levels", "grid_cells", "network_scores", "baseline_scores", "attributions", "elevation_pixels",
]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v, digits: int = 7):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, list):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool) or v is None or isinstance(v, (int, str)):
        return v
    if hasattr(v, "__float__"):
        return norm(float(v), digits)
    return v


def canon(rows, digits: int = 7):
    out = [tuple(norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def close(a, b, rel: float = 1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)))
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 7) -> None:
    cols, expected = duck_rows(sql, data_dir)
    got_rows = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    got, exp = canon(got_rows, digits), canon(expected, digits)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not all(close(x, y) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs sql {bad[0][1]}"
