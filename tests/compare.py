"""Order-insensitive comparison of a Spark result with the same statement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from vitrine.schemas import FEED_NAMES


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd feed folders, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck_connection(feeds_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEED_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feeds_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, int, float)) and not isinstance(v, bool):
        return float(v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    rel = con.execute(sql)
    cols = [c[0] for c in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff(spark_df, con, sql, limit=5) -> list[str]:
    """Differences between the Spark result and the SQL result; empty when they agree."""
    problems = []
    cols, expected = rows_of_duck(con, sql)
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark={spark_df.columns} sql={cols}")
        return problems
    got = rows_of_spark(spark_df)
    if len(got) != len(expected):
        problems.append(f"row count: spark={len(got)} sql={len(expected)}")
    got.sort(key=_key)
    expected.sort(key=_key)
    bad = 0
    for g, e in zip(got, expected):
        if not all(_close(a, b) for a, b in zip(g, e)):
            bad += 1
            if bad <= limit:
                problems.append(f"spark={g}\n  sql={e}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
