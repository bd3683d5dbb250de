"""Helpers that compare a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import os
from datetime import date

import duckdb
import pandas as pd

TABLES = ["movie_catalog", "rating_history", "feed_messages", "score_requests"]


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normal(value):
    if value is None or (not isinstance(value, (list, tuple)) and pd.isna(value)):
        return (0, "")
    if isinstance(value, date):
        value = pd.Timestamp(value)
    if isinstance(value, pd.Timestamp):
        stamp = value.tz_convert("UTC") if value.tzinfo else value.tz_localize("UTC")
        return (1, float(stamp.value))
    if hasattr(value, "item"):
        value = value.item()
    if isinstance(value, bool):
        return (1, value)
    if isinstance(value, (int, float)):
        return (1, float(f"{float(value):.10g}"))
    return (1, value)


def canonical(frame: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_normal(v) for v in rec) for rec in frame.itertuples(index=False)]
    return sorted(rows, key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = canonical(got), canonical(expected)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
