"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return round(float(v), 4)
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(df, con, sql):
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    expected_rows = expected.fetchall()
    assert df.columns == names
    got, want = normalized(df.collect()), normalized(expected_rows)
    assert len(got) == len(want)
    assert got == want
