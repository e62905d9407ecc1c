"""Comparing a Spark result with the reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("inventory_forecasting", "feed_increment", "report_slices", "supply_terms")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the feed tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            path = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    return v


def normalised(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def diff(spark_rows, sql_rows) -> tuple[Counter, Counter]:
    """Rows only in the Spark result and rows only in the SQL result (as multisets)."""
    a = Counter(normalised(spark_rows))
    b = Counter(normalised(sql_rows))
    return a - b, b - a


def compare(df, sql: str, data_dir: str, ordered_by: list[str] | None = None) -> list[str]:
    """Differences between a Spark DataFrame and the SQL; empty when they agree.

    Checks column names, row multisets and, with ``ordered_by``, that the
    Spark rows come in the same order of those columns as the SQL rows.
    """
    problems = []
    spark_rows = [tuple(r) for r in df.collect()]
    res = duck(data_dir).execute(sql)
    cols = [d[0] for d in res.description]
    sql_rows = res.fetchall()
    if cols != df.columns:
        problems.append(f"columns differ: spark {df.columns} sql {cols}")
    only_spark, only_sql = diff(spark_rows, sql_rows)
    if only_spark or only_sql:
        problems.append(
            f"{sum(only_spark.values())} rows only in spark, {sum(only_sql.values())} only in sql; "
            f"e.g. spark {list(only_spark)[:3]} sql {list(only_sql)[:3]}"
        )
    if ordered_by and not problems:
        idx = [cols.index(c) for c in ordered_by]
        a = [tuple(_norm(r[i]) for i in idx) for r in spark_rows]
        b = [tuple(_norm(r[i]) for i in idx) for r in sql_rows]
        if a != b:
            problems.append(f"order of {ordered_by} differs")
    return problems
