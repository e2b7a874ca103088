"""Compare a job's rows with its reference SQL run by DuckDB over the same tables."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_tables(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (float, decimal.Decimal)):
        value = float(value)
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(values):
    return sorted((tuple(_norm(v) for v in row) for row in values), key=repr)


def compare(df, con, sql):
    spark_rows = rows_of(df.collect())
    duck_rows = rows_of(con.execute(sql).fetchall())
    return spark_rows, duck_rows
