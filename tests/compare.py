"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb


def _norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in records)


def duckdb_rows(sql: str, views: dict[str, str]):
    con = duckdb.connect()
    for name, path in views.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


def diff(spark_df, sql: str, views: dict[str, str]):
    """(missing from Spark, extra in Spark) row counters; both empty when the results agree."""
    ref, cols = duckdb_rows(sql, views)
    got = [r.asDict(recursive=True) for r in spark_df.select(*cols).collect()]
    a, b = rows_of(ref, cols), rows_of(got, cols)
    return a - b, b - a
