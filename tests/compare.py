"""Comparison helpers: DuckDB reference results and order-insensitive row equality."""

import math
import os

TABLES = ["site_orders", "production_lots", "staff_roster", "supplier_register", "site_teams"]


def duck(base_dir: str, sql: str):
    """Run DuckDB SQL with the raw tables of ``base_dir`` registered as views."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def rows_key(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, base_dir, sql, drop=("generated_at",)):
    """The Spark result equals the SQL result as a multiset (columns by name)."""
    expected, names = duck(base_dir, sql)
    cols = [c for c in names if c not in drop]
    got = df.select(*cols).collect()
    idx = [names.index(c) for c in cols]
    exp = [tuple(r[i] for i in idx) for r in expected]
    a, b = rows_key(got), rows_key(exp)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
