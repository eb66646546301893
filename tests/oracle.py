"""Run a reference SQL statement in DuckDB over the dataset's Parquet tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

TABLES = ("order_lines", "txn_feed", "partner_feed", "header_map", "field_vocab")


def duck_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_plain(v) for v in r) for r in con.execute(sql).fetchall()]


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_plain(v) for v in r) for r in df.collect()]
