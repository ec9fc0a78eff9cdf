"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def duck(folder: str, tables=None):
    """A DuckDB connection with the folder's tables (by default all of them) as views."""
    tables = tables or sorted(n.removesuffix(".parquet") for n in os.listdir(folder) if n.endswith(".parquet"))
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.001")))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return f"{v:.6g}"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (int, bool)):
        return str(int(v)) if not isinstance(v, bool) else str(v)
    return v


def rows_of(values):
    return Counter(tuple(_norm(v) for v in r) for r in values)


def assert_same(df, sql: str, folder: str, ordered: bool = False):
    con = duck(folder)
    ref = con.execute(sql)
    ref_cols = [d[0] for d in ref.description]
    ref_rows = ref.fetchall()
    got = df.collect()
    assert df.columns == ref_cols, (df.columns, ref_cols)
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in got]
        b = [tuple(_norm(v) for v in r) for r in ref_rows]
        assert a == b
        return
    a, b = rows_of(got), rows_of(ref_rows)
    if a != b:
        missing = list((b - a).elements())[:5]
        extra = list((a - b).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(ref_rows)}; missing {missing}; extra {extra}")
