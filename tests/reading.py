"""The test-data folders, and reading tables and results to compare."""

from __future__ import annotations

import os

import duckdb

from reelhouse.schema import TABLE_SCHEMAS

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``folder`` registered as a view under its own name."""
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(r) for r in con.execute(sql).fetchall()), key=repr)
