"""Comparison helpers: results as multisets of rows, floats within tolerance."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb

TABLES = ["weather_obs", "weather_locations", "obs_csv_lines", "etl_log_writes"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the delivered tables as views under their names."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _canon(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_canon(v) for v in r) for r in records]


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> str:
    """'ok' when ``a`` and ``b`` hold the same rows in any order, else a description."""
    if len(a) != len(b):
        return f"row count {len(a)} vs {len(b)}"

    def group(rows):
        g = defaultdict(list)
        for r in rows:
            g[tuple(x for x in r if not isinstance(x, float))].append(r)
        return g

    ga, gb = group(a), group(b)
    if ga.keys() != gb.keys():
        return f"only left: {list(ga.keys() - gb.keys())[:2]} only right: {list(gb.keys() - ga.keys())[:2]}"

    def order(r):
        return tuple((x is None, x if isinstance(x, float) else 0.0) for x in r)

    for k in ga:
        for x, y in zip(sorted(ga[k], key=order), sorted(gb[k], key=order)):
            for u, v in zip(x, y):
                if isinstance(u, float) or isinstance(v, float):
                    if u is None or v is None:
                        if u is not v:
                            return f"{x} vs {y}"
                    elif not math.isclose(u, v, rel_tol=rel, abs_tol=rel):
                        return f"{x} vs {y}"
    return "ok"
