"""DuckDB connection with the input tables of a folder registered as views."""

from __future__ import annotations

import os

import duckdb

TABLES = ("ratings", "catalogue", "rating_lines", "catalogue_lines")


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run(data_dir: str, sql: str):
    return connect(data_dir).sql(sql).fetchall()
