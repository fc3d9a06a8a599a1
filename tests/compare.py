"""Row-set comparison of a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck_connection(folder: str):
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


def duck_rows(folder: str, sql: str):
    con = duck_connection(folder)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else None
    return v


def _exact(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, float_cols=()):
    """Same columns, same multiset of rows (floats within tolerance)."""
    cols, expected = duck_rows(folder, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"{len(got)} rows from Spark, {len(expected)} from SQL"
    float_idx = {i for i, c in enumerate(cols) if c in float_cols}

    def sort_key(row):
        return _key(tuple(None if i in float_idx else _norm(x) for i, x in enumerate(row)))

    got_sorted = sorted(got, key=sort_key)
    exp_sorted = sorted(expected, key=sort_key)
    bad = []
    for g, e in zip(got_sorted, exp_sorted):
        if not all(_close(_exact(a), _exact(b)) for a, b in zip(g, e)):
            bad.append((g, e))
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
