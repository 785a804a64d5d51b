"""The test-data folders, and comparison of a query with reference SQL."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb

from fxledger.sources.tables import INPUT_TABLES, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(data_root(), scale)


def _norm(value):
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral_value() else value.normalize()
    if isinstance(value, float):
        return round(value, 6)
    return value


def normalise_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duckdb_rows(data_folder: str, sql: str):
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(
            f"create view {name} as select * from read_parquet('{table_path(data_folder, name)}')"
        )
    return con.execute(sql).fetchall()


def assert_same_rows(df, data_folder: str, sql: str):
    got = normalise_rows(tuple(r) for r in df.collect())
    want = normalise_rows(duckdb_rows(data_folder, sql))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
