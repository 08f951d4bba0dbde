"""Run reference SQL in DuckDB over the Parquet tables and normalise rows like ``plain_rows``."""

from __future__ import annotations

import datetime as dt

import duckdb

import model

TABLES = (
    "topics", "requests", "send_log", "records", "consumer_commits", "consumer_runs", "conversations", "events",
)


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    out = []
    for row in con.execute(sql).fetchall():
        out.append(tuple(_plain(v) for v in row))
    con.close()
    return out


def _plain(v):
    if isinstance(v, dt.datetime):
        return model.micros(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, bool):
        return v
    return v
