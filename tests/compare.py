"""Compare a Spark result with DuckDB reference SQL over the same stored tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["anime_raw", "catalog_backup", "page_fetches", "watch_lists", "seed_requests", "access_log", "principals",
          "securables", "permission_grants", "role_members"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, base_dir: str, sql: str) -> None:
    expected = duck(base_dir, sql)
    got_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    columns = spark_df.columns
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = sorted(got_rows, key=lambda r: tuple((x is None, str(x)) for x in r))
    want = rows_of(expected, columns)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
