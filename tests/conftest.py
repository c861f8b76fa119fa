"""Test fixtures: one local Spark session and the folders of the test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` (and the
small ``odd`` copy with nulls and repeats, when present).
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from fundscope.session import build_session
from fundscope.sources.tables import PAGE_TABLES, STORED_TABLES, table_path

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_root(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def roots() -> list[str]:
    """Table folders the comparison tests run over."""
    out = [data_root("sf0.01")]
    if os.path.isdir(data_root("odd")):
        out.append(data_root("odd"))
    return out


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fundscope-test-")
    session = build_session(
        master="local[8]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.fundscope.store.dir": os.path.join(scratch, "store"),
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the input tables of ``root`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PAGE_TABLES + STORED_TABLES + ("pages",):
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    pdf = con.execute(sql).df()
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return rows_of(pdf.to_dict("records"), columns)


def assert_same_rows(df, con, sql: str):
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
