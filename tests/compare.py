"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("edr", "mime_lookup", "mime_csv_lines", "ggsn_rules", "ggsn_xml")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def cell(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        return int(v) if v.is_integer() else round(v, 9)
    if hasattr(v, "__len__") and not isinstance(v, (str, bytes)):
        return tuple(cell(x) for x in v)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    return sorted(
        (tuple(cell(v) for v in r) for r in df.astype(object).itertuples(index=False)), key=repr
    )


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns)
    a, b = rows(got), rows(duck_df)
    assert len(a) == len(b)
    assert a == b


def assert_same_rows(spark_df, relation) -> None:
    """As :func:`assert_same`, but without pandas, which rounds large integers beside NULLs."""
    assert spark_df.columns == relation.columns
    got, want = (sorted((tuple(cell(v) for v in r) for r in found), key=repr) for found in (spark_df.collect(), relation.fetchall()))
    assert got == want
