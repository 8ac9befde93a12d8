"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from statline.plans.warehouse import wide_rows
from statline.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="statline-test-"))
    yield session


@pytest.fixture(scope="session")
def wide(spark, data_dir) -> dict[str, list[dict]]:
    """The wide rows of the small and the odd tables."""
    return {scale: [r.asDict() for r in wide_rows(spark, f"{data_dir}/{scale}").collect()] for scale in ("sf0.001", "odd")}


def duck_rows(folder: str, sql: str):
    """Run SQL in DuckDB over views named like the Parquet tables in ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if v != v else round(v, 6)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_rows(a, b) -> str | None:
    """None when the two row lists agree up to order and float rounding, else a message."""
    ra = sorted([tuple(_norm(v) for v in r) for r in a], key=_key)
    rb = sorted([tuple(_norm(v) for v in r) for r in b], key=_key)
    if len(ra) != len(rb):
        return f"row count {len(ra)} vs {len(rb)}"
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > 1e-6 * max(1.0, abs(u)):
                    return f"{x} vs {y}"
            elif u != v:
                return f"{x} vs {y}"
    return None
