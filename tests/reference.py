"""Helpers comparing a Spark job with reference SQL run by DuckDB."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "feed_configs", "batch_rules", "watermarks", "adapter_routes", "landed_lines", "landed_objects",
    "batch_runs", "pull_attempts", "queue_deliveries", "final_game_tx", "change_events", "player_accounts",
    "final_wallet_tx", "final_players", "player_snapshots",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _number(v) -> str:
    f = float(v)
    if f.is_integer():
        return str(int(f))
    return f"{f:.6f}"


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (decimal.Decimal, float, int)):
        return _number(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return str(v)


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple("" if x is None else x for x in r))


def compare(spark_df, con, sql: str) -> tuple[list[tuple], list[tuple], list[str]]:
    expected = con.execute(sql).fetchdf()
    columns = list(expected.columns)
    got = spark_df.select(*columns).toPandas()
    return rows(got, columns), rows(expected, columns), columns
