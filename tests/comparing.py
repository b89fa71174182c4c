"""Rows of Spark and DuckDB results in one comparable form."""

import datetime as dt
import math
import os

from pyspark.sql import Row


def norm(value):
    """A hashable, engine-neutral form of one result value."""
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows_of(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def duck_rows(folder, sql):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return sorted((norm(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)
