"""Order-free comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck_connection(base_dir: str):
    """DuckDB views over the parquet tables of one folder."""
    con = duckdb.connect()
    for f in sorted(os.listdir(base_dir)):
        if f.endswith(".parquet"):
            path = os.path.join(base_dir, f).replace("'", "''")
            con.execute(f"CREATE VIEW {f[:-len('.parquet')]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same_rows(df, con, sql, rel_tol=1e-6):
    """Columns must match by name and order; rows as multisets."""
    names, expected = rows_of_duck(con, sql)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    actual = rows_of_spark(df)
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    actual.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for a, e in zip(actual, expected):
        for name, x, y in zip(names, a, e):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, float(y), rel_tol=rel_tol, abs_tol=1e-6), (name, a, e)
            elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
                assert math.isclose(float(x), y, rel_tol=rel_tol, abs_tol=1e-6), (name, a, e)
            else:
                assert x == y, (name, a, e)
