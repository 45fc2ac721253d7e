"""Helpers comparing Spark results with DuckDB queries over the same Parquet tables."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

import duckdb

from quayside.sources.schemas import ENTITIES


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ENTITIES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row, idx):
    return tuple((0, "") if row[i] is None else (1, row[i]) for i in idx)


def assert_same_rows(spark_df, root: str, sql: str, keys: Sequence[str], tol: float = 1e-6):
    """Same columns, same rows (matched on ``keys``), numbers equal within ``tol``."""
    cols, drows = duck_rows(root, sql)
    assert cols == spark_df.columns, (cols, spark_df.columns)
    srows = [tuple(r) for r in spark_df.collect()]
    idx = [cols.index(k) for k in keys]
    srows = sorted(srows, key=lambda r: _key(r, idx))
    drows = sorted(drows, key=lambda r: _key(r, idx))
    assert len(srows) == len(drows), (len(srows), len(drows))
    for s, d in zip(srows, drows):
        for c, a, b in zip(cols, s, d):
            a, b = _norm(a), _norm(b)
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, (c, s, d)
                if a is not None:
                    assert abs(a - b) <= tol * max(1.0, abs(b)), (c, s, d)
            else:
                assert a == b, (c, s, d)
