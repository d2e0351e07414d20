"""Compare a Spark result with the same query run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from stockgap.sources.tables import SCHEMAS, table_path


def duck_connection(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        path = table_path(tables_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else "") for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same_rows(actual, expected, label=""):
    a, e = normalized(actual), normalized(expected)
    if a != e:
        from collections import Counter
        ca, ce = Counter(a), Counter(e)
        extra = list((ca - ce).elements())[:10]
        missing = list((ce - ca).elements())[:10]
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(e)} expected\n only in result: {extra}\n"
            f" only in expected: {missing}")


def assert_matches_sql(df, tables_dir: str, sql: str, label: str = ""):
    con = duck_connection(tables_dir)
    expected = duck_rows(con, sql)
    desc = [d[0] for d in con.execute(sql).description]
    assert df.columns == desc, f"{label}: columns {df.columns} vs {desc}"
    assert_same_rows(spark_rows(df), expected, label)
