"""Helpers comparing Spark results with DuckDB over the same Parquet tables."""

import datetime
import decimal
import math

import duckdb
from pyspark.sql import Row

from storewarden.sources.tables import SCHEMAS


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return sorted((norm(r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str):
    return sorted((norm(r) for r in con.sql(sql).fetchall()), key=repr)
