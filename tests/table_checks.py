"""Compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

TABLES = ["issues", "change_events", "issue_comments", "accounts", "status_taxonomy", "value_rules",
          "planned_tickets"]


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int | None = None):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) if digits is not None else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(records, columns):
    """Rows as tuples of plain values, ordered by a rounded key so float noise does not reorder them."""
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(_norm(x, 6))) for x in t))


def assert_same_rows(df, sql: str, tables_dir: str, columns: list[str] | None = None) -> int:
    """Compare a Spark DataFrame with a DuckDB query as multisets of rows (floats to 1e-9)."""
    columns = columns or df.columns
    got = rows_of([r.asDict(recursive=True) for r in df.collect()], columns)
    con = duck(tables_dir)
    rel = con.sql(sql)
    names = rel.columns
    want = rows_of([dict(zip(names, t)) for t in rel.fetchall()], columns)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    for a, b in zip(got, want):
        assert _close(a, b), f"row differs:\n spark  {a}\n duckdb {b}"
    return len(got)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b
