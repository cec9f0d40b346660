"""Run expected-result SQL with DuckDB and compare result sets with Spark's."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(sql: str, table_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(table_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def normalise(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return int(value) if value.is_integer() else round(value, 9)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):  # DuckDB hands dates over as timestamps
        return dt.datetime.combine(value, dt.time()).isoformat()
    if isinstance(value, (list, tuple)) or type(value).__name__ == "ndarray":
        return tuple(normalise(v) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if hasattr(value, "item"):
        return normalise(value.item())
    return value


def rows(frame: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in rec)
                   for rec in frame.itertuples(index=False, name=None)),
                  key=repr)


def assert_same(spark_df, sql: str, table_dir: str) -> None:
    got = spark_df.toPandas()
    want = duckdb_frame(sql, table_dir)
    assert list(got.columns) == list(want.columns)
    got_rows, want_rows = rows(got), rows(want)
    if got_rows != want_rows:
        only_got = sorted(set(got_rows) - set(want_rows), key=repr)[:5]
        only_want = sorted(set(want_rows) - set(got_rows), key=repr)[:5]
        raise AssertionError(
            f"{len(got_rows)} vs {len(want_rows)} rows; only in Spark: "
            f"{only_got}; only in SQL: {only_want}")
