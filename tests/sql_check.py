"""Run a query on Spark and its reference SQL on DuckDB over the same tables, and compare."""

import datetime
import decimal
import glob
import math
import os

import duckdb


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def compare(spark_df, tables_dir, sql):
    """Assert equal bags of rows, columns matched by name."""
    rows, cols = duck_rows(tables_dir, sql)
    assert sorted(cols) == sorted(spark_df.columns), (cols, spark_df.columns)
    order = [cols.index(c) for c in spark_df.columns]
    expected = sorted((tuple(_norm(r[i]) for i in order) for r in rows), key=repr)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=repr)
    assert len(got) == len(expected)
    assert got == expected
