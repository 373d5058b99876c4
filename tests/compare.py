"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

SOURCE_TABLES = ("businesses", "checkins", "users", "reviews", "tips", "review_feed")


def duckdb_connection(source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return normalised([tuple(r) for r in df.collect()])


def sql_rows(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalised(cur.fetchall())


def assert_same(df, con, sql: str, name: str = "") -> None:
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    actual = spark_rows(df)
    if actual != expected:
        missing = [r for r in expected if r not in set(actual)][:5]
        extra = [r for r in actual if r not in set(expected)][:5]
        raise AssertionError(
            f"{name}: {len(actual)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )
