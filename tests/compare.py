"""Order-insensitive comparison of Spark results with DuckDB reference SQL.

Rows are matched as multisets. Non-float values must be equal; floats are
compared with a relative tolerance, since two engines may round the last
bit of an average or a ratio differently.
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import duckdb

from martlake.specs import ALL_SPECS


def normalise(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, float):
        return None if v != v else float(v)
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.01")), "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(normalise(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def _split(row: tuple) -> tuple[tuple, tuple]:
    exact = tuple("<float>" if isinstance(x, float) else x for x in row)
    floats = tuple(x for x in row if isinstance(x, float))
    return exact, floats


def spark_rows(df) -> list[tuple]:
    return [tuple(normalise(x) for x in r) for r in df.collect()]


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for spec in ALL_SPECS:
        con.execute(f"CREATE VIEW {spec.raw_table} AS SELECT * FROM read_parquet('{source_dir}/{spec.raw_table}.parquet')")
    rel = con.sql(sql)
    return rel.columns, [tuple(normalise(x) for x in r) for r in rel.fetchall()]


def same_rows(got: list[tuple], expected: list[tuple], rel: float = 1e-9) -> str | None:
    """None when the two row lists match as multisets, else a short description."""
    if len(got) != len(expected):
        return f"{len(got)} rows, expected {len(expected)}"
    g, e = collections.defaultdict(list), collections.defaultdict(list)
    for r in got:
        k, f = _split(r)
        g[k].append(f)
    for r in expected:
        k, f = _split(r)
        e[k].append(f)
    if g.keys() != e.keys():
        missing = [k for k in e if k not in g][:3]
        extra = [k for k in g if k not in e][:3]
        return f"missing e.g. {missing}, extra e.g. {extra}"
    for k in e:
        a, b = sorted(g[k], key=lambda t: [(x is None, x or 0) for x in t]), sorted(
            e[k], key=lambda t: [(x is None, x or 0) for x in t])
        if len(a) != len(b):
            return f"group {k}: {len(a)} rows, expected {len(b)}"
        for fa, fb in zip(a, b):
            for x, y in zip(fa, fb):
                if (x is None) != (y is None) or (x is not None and not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)):
                    return f"group {k}: {fa} != {fb}"
    return None


def assert_same(df, sql: str, source_dir: str) -> None:
    cols, expected = duckdb_rows(sql, source_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    problem = same_rows(spark_rows(df), expected)
    assert problem is None, problem
