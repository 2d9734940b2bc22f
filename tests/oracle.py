"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
from decimal import Decimal
from pathlib import Path

import duckdb


def duck(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for p in Path(sf_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((x is not None, str(type(x)) if x is not None else "", x if x is not None else 0)
                 for x in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, sf_dir: str, sql: str, ordered: bool = False, rel: float = 1e-9) -> str | None:
    """None when both sides hold the same rows (same order if ``ordered``), else a description."""
    s_cols, s_rows = rows_of(spark_df)
    d_cols, d_rows = duck(sf_dir, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    s = [tuple(_norm(x) for x in r) for r in s_rows]
    d = [tuple(_norm(x) for x in r) for r in d_rows]
    if len(s) != len(d):
        return f"row counts differ: spark {len(s)} vs sql {len(d)}"
    if not ordered:
        s, d = sorted(s, key=_key), sorted(d, key=_key)
    for a, b in zip(s, d):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            return f"first differing row: spark {a} vs sql {b}"
    return None
